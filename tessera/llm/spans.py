"""Spans of texts found by per-text scanners, and their summary columns."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Span(NamedTuple):
    """Code points ``start:end`` of a text, end exclusive."""

    kind: str
    start: int
    end: int


def span_text(spans: Sequence[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` of every span, by start and then by the order of ``kinds``, joined by commas."""
    order = {kind: k for k, kind in enumerate(kinds)}
    ordered = sorted(spans, key=lambda s: (s.start, order[s.kind], s.end))
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in ordered)


def scan_spans(
    docs: DataFrame,
    find: Callable[[str], tuple[list[Span], list[Span]]],
    base_kinds: Sequence[str],
    kinds: Sequence[str],
) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with counts and texts of its spans.

    ``find`` returns a text's base spans and the further ones. The result has
    ``doc_id``, one count column for each base kind, ``base_sha256`` and ``spans``.
    Null texts are scanned as empty ones.
    """
    counts = [f"n_{kind}" for kind in base_kinds]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {name: [] for name in [*counts, "base_sha256", "spans"]}
            for text in batch.column("text"):
                base, more = find(text.as_py() or "")
                for kind, name in zip(base_kinds, counts, strict=True):
                    found[name].append(sum(s.kind == kind for s in base))
                found["base_sha256"].append(hashlib.sha256(span_text(base, kinds).encode()).hexdigest())
                found["spans"].append(span_text([*base, *more], kinds))
            columns = [pa.array(found[name], pa.int64()) for name in counts]
            columns += [pa.array(found[name], pa.string()) for name in ("base_sha256", "spans")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *found])

    schema = ", ".join(["doc_id long", *(f"{name} long" for name in counts), "base_sha256 string", "spans string"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
