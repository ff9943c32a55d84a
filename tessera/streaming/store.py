"""Tables kept in a folder that advance batch by batch, exactly once.

``BatchStore`` writes a whole snapshot for each batch: for small results that change
throughout. ``MergedLog`` appends what a batch adds and merges on reading: for state that
grows with the input. ``AppendLog`` holds rows that are never merged.

Layout of a ``BatchStore`` under its folder::

    versions/v000000000042/   Parquet snapshot after merging batch 42
    merged/000000000042       marker: batch 42 is merged into its snapshot

A merge writes the new snapshot first and the marker last, so a batch is
merged exactly when its marker exists. Merging a batch whose marker exists
does nothing, which makes stream replays after a failure harmless: Structured
Streaming replays an unfinished micro-batch with the same id and data.

Without a table format offering MERGE, each merge writes a full snapshot;
earlier snapshots stay as they are, which also keeps every state readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_WIDTH = 12


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


class BatchStore:
    """A table in ``folder`` that advances one committed batch at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/merged/{batch_id:0{_WIDTH}d}"

    def _version(self, batch_id: int) -> str:
        return f"{self.folder}/versions/v{batch_id:0{_WIDTH}d}"

    def merged_batches(self) -> list[int]:
        fs, path, jvm = _fs(self.spark, f"{self.folder}/merged")
        if not fs.exists(path):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(path))

    def is_merged(self, batch_id: int) -> bool:
        fs, path, _ = _fs(self.spark, self._marker(batch_id))
        return fs.exists(path)

    def current(self) -> DataFrame | None:
        """The snapshot after the last merged batch, or None before the first."""
        done = self.merged_batches()
        if not done:
            return None
        return self.spark.read.parquet(self._version(done[-1]))

    def merge(self, batch_id: int, step: Callable[[DataFrame | None], DataFrame]) -> bool:
        """Write ``step(current snapshot)`` as the snapshot of ``batch_id``.

        Returns False, changing nothing, when the batch was merged before.
        """
        if self.is_merged(batch_id):
            return False
        done = [b for b in self.merged_batches() if b < batch_id]
        previous = self.spark.read.parquet(self._version(done[-1])) if done else None
        step(previous).write.mode("overwrite").parquet(self._version(batch_id))
        fs, path, _ = _fs(self.spark, self._marker(batch_id))
        fs.create(path, True).close()
        return True


class AppendLog:
    """Rows appended batch by batch to ``folder``, each batch exactly once.

    Batch ``N`` is written to ``batches/b<N>`` and then marked in ``done/<N>``;
    a batch already marked is skipped, and a half-written one is overwritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.folder}/done/{batch_id:0{_WIDTH}d}"

    def _data(self, batch_id: int) -> str:
        return f"{self.folder}/batches/b{batch_id:0{_WIDTH}d}"

    def committed(self) -> list[int]:
        fs, path, _ = _fs(self.spark, f"{self.folder}/done")
        if not fs.exists(path):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(path))

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        fs, path, _ = _fs(self.spark, self._marker(batch_id))
        if fs.exists(path):
            return False
        rows.write.mode("overwrite").parquet(self._data(batch_id))
        fs.create(path, True).close()
        return True

    def read(self, schema: str) -> DataFrame:
        """All committed rows; an empty frame of ``schema`` before the first batch."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._data(b) for b in done])


class MergedLog:
    """Rows appended batch by batch, each batch exactly once, and combined on reading.

    ``combine`` merges rows into fewer, as a sum by key does; it must not matter how often
    and in which groups it is applied. A batch writes only its own rows, as a run of level 0.
    When ``fan`` runs of one level stand in a row, they are combined into one run of the next
    level. So every row is written again once a level, and reading opens at most ``fan - 1``
    runs of each level.

    A run is the folder ``runs/<first batch>-<last batch>`` and counts once it is marked in
    ``done``. An unmarked one is written anew after a failure. A run within a wider marked one
    is no longer read; it stays on disk.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, combine: Callable[[DataFrame], DataFrame], fan: int = 8):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schema = schema
        self.combine = combine
        self.fan = fan

    def runs(self) -> list[tuple[int, int, int]]:
        """``(first batch, last batch, level)`` of the runs that hold the state, in order."""
        fs, path, _ = _fs(self.spark, f"{self.folder}/done")
        marked = [tuple(map(int, s.getPath().getName().split("-"))) for s in fs.listStatus(path)] if fs.exists(path) else []
        chosen: list[tuple[int, int, int]] = []
        for first, last, level in sorted(marked, key=lambda r: (r[0], -r[2])):
            if not chosen or first > chosen[-1][1]:
                chosen.append((first, last, level))
        return chosen

    def _write(self, run: tuple[int, int, int], rows: DataFrame) -> None:
        name = "-".join(f"{n:0{_WIDTH}d}" for n in run)
        rows.write.mode("overwrite").parquet(f"{self.folder}/runs/{name}")
        fs, path, _ = _fs(self.spark, f"{self.folder}/done/{name}")
        fs.create(path, True).close()

    def _read(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        folders = [f"{self.folder}/runs/" + "-".join(f"{n:0{_WIDTH}d}" for n in run) for run in runs]
        return self.spark.read.schema(self.schema).parquet(*folders)

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Add the rows of a batch; returns False, changing nothing, when it was added before."""
        if any(first <= batch_id <= last for first, last, _ in self.runs()):
            return False
        self._write((batch_id, batch_id, 0), rows)
        while True:
            runs = self.runs()
            tail = runs[-self.fan :]
            if len(tail) < self.fan or len({level for _, _, level in tail}) > 1:
                return True
            self._write((tail[0][0], tail[-1][1], tail[0][2] + 1), self.combine(self._read(tail)))

    def current(self) -> DataFrame:
        """All rows, combined; without any batch, none."""
        runs = self.runs()
        return self.combine(self._read(runs)) if runs else self.spark.createDataFrame([], self.schema)
