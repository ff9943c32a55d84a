"""Session-level helpers: the checkpoint folder and intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that reliable checkpoints go to.

    On a cluster this must be a shared folder named by ``spark.checkpoint.dir``
    (or set on the context); the session's setting is always used when present.
    Only a local-mode session without any setting gets a fresh folder of its
    own, since there the local disk is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tessera-checkpoint-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and read it back.

    Used where later steps must see exactly the same rows twice (for example
    ids assigned per partition), where a result feeds several steps, and to
    keep iterative plans short. Unlike an RDD checkpoint, which computes its
    input once for the action and again for the file write, this computes it
    once. A lost executor never forces a recomputation from the start. Its size is
    known to the planner, which broadcasts it in a join if it is small enough.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
