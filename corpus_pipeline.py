"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept, and its result is written
before the next begins, so a lost executor never sets the run back by more than a
stage. All stages but the last return the columns of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.decontamination import drop_contaminated
from tessera.llm.language_id import keep_known_languages
from tessera.llm.mixing import mix_stage
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.token_planes import token_stage
from tessera.runtime import materialize

STAGES = [
    ("language ID", keep_known_languages),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_stage),
    ("token-ID / binary output", token_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table; the result has one row per kept document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
