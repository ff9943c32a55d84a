"""Writing raw lines as plain text files, byte for byte.

Spark's text writer ends every row with a separator. Raw line files must keep
their own endings instead: a line that ends in CR keeps it (so the file has
CRLF there), and the last line of each file has no final newline. Each task
therefore writes its own files through the Arrow file system layer, which
reaches local, HDFS and object-store paths alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import strip_cr

RESULT_SCHEMA = "file_id long, n_lines long"


def _filesystem(path: str):
    """The Arrow file system and in-system path for a local path or URI."""
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def _file_name(file_id: int) -> str:
    return f"part-{file_id:05d}.txt"


def _writer(path: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _filesystem(path)
        out = None
        current = None
        last_line = None
        written: list[tuple[int, int]] = []

        def close():
            if out is not None:
                # An empty last line would vanish without a line end after it.
                if last_line == "":
                    out.write(b"\n")
                out.close()

        for batch in batches:
            for file_id, line in zip(batch["file_id"].tolist(), batch["raw_line"].tolist()):
                if file_id != current:
                    close()
                    out = filesystem.open_output_stream(f"{root}/{_file_name(file_id)}")
                    current = file_id
                    written.append((file_id, 0))
                    out.write(line.encode("utf-8"))
                else:
                    out.write(b"\n" + line.encode("utf-8"))
                last_line = line
                written[-1] = (file_id, written[-1][1] + 1)
        close()
        yield pd.DataFrame(written, columns=["file_id", "n_lines"])

    return write


def write_raw_lines(lines: DataFrame, path: str, files: int) -> int:
    """Write ``raw_line`` values in ``line_no`` order as up to ``files`` text files.

    Files hold consecutive line ranges. Their boundaries are approximate
    quantiles of the non-empty lines, so every file but the last ends in a
    non-empty line (an empty last line cannot be told from a missing one).
    Returns the number of lines written.
    """
    from pyarrow import fs as pafs

    filesystem, root = _filesystem(path)
    info = filesystem.get_file_info(root)
    if info.type != pafs.FileType.NotFound:
        raise FileExistsError(path)
    filesystem.create_dir(root, recursive=True)

    rows = lines.select("line_no", "raw_line").where(F.col("raw_line").isNotNull())
    fractions = [i / files for i in range(1, files)]
    bounds = (
        rows.where(strip_cr("raw_line") != "").approxQuantile("line_no", fractions, 0.0005)
        if fractions
        else []
    )
    bound_array = F.array(*[F.lit(int(b)) for b in sorted(set(bounds))]).cast("array<long>")
    file_id = F.size(F.filter(bound_array, lambda b: b < F.col("line_no"))).cast("long")
    staged = (
        rows.withColumn("file_id", file_id)
        .repartition(max(files, 1), "file_id")
        .sortWithinPartitions("file_id", "line_no")
        .select("file_id", "raw_line")
    )
    result = staged.mapInPandas(_writer(path), RESULT_SCHEMA).agg(F.sum("n_lines")).first()[0]
    return int(result or 0)
