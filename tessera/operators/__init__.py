"""DataFrame-to-DataFrame operators shared by the jobs."""

from tessera.operators.components import connected_components
from tessera.operators.minhash import minhash_join
from tessera.operators.ranking import number_rows, share_of_group_total, top_k_per_group
from tessera.operators.setsim import (
    candidate_pairs,
    order_tokens,
    prefix_postings,
    similarity_join,
    token_frequency,
    verify_pairs,
)
from tessera.operators.shingles import shingle_counts, shingle_overlap, shingle_positions

__all__ = [
    "candidate_pairs",
    "connected_components",
    "minhash_join",
    "number_rows",
    "order_tokens",
    "prefix_postings",
    "share_of_group_total",
    "shingle_counts",
    "shingle_positions",
    "similarity_join",
    "token_frequency",
    "top_k_per_group",
    "verify_pairs",
]
