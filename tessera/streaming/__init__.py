"""Streaming jobs over arriving raw line files, with exactly-once state."""

from tessera.streaming.jobs import (
    checkin_counts_store,
    checkin_counts_stream,
    checkin_probability_stream,
    join_batch,
    merge_checkin_counts,
    set_similarity_stream,
    top_terms_stream,
)
from tessera.streaming.store import AppendLog, BatchStore, MergedLog

__all__ = [
    "AppendLog",
    "BatchStore",
    "MergedLog",
    "checkin_counts_store",
    "checkin_counts_stream",
    "checkin_probability_stream",
    "join_batch",
    "merge_checkin_counts",
    "set_similarity_stream",
    "top_terms_stream",
]
