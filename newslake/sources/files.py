"""Writing rows as individually named files, from the executors.

Spark's writers choose their own file names, but a landing folder is keyed
by name. Each task writes its rows through the Arrow filesystem of the
target URI (local, HDFS or object stores), first under a temporary name and
then moved into place, so readers never see half-written files. Only the
per-task counts of files written come back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_named_files(df: DataFrame, root: str, name_col: str, body_col: str, overwrite: bool = False) -> int:
    """Write ``body_col`` of each row to ``root/<name_col>``; returns the number
    of files written. Existing files are kept unless ``overwrite``."""
    root = root.rstrip("/")

    def write_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        written = 0
        for batch in batches:
            for name, body in zip(batch[name_col], batch[body_col]):
                target = f"{base}/{name}"
                if not overwrite and filesystem.get_file_info(target).type != fs.FileType.NotFound:
                    continue
                parent = target.rsplit("/", 1)[0]
                filesystem.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{uuid.uuid4().hex}.tmp"
                with filesystem.open_output_stream(tmp) as out:
                    out.write((body if isinstance(body, str) else "").encode("utf-8"))
                filesystem.move(tmp, target)
                written += 1
        yield pd.DataFrame({"written": [written]})

    counts = df.select(name_col, body_col).mapInPandas(write_batches, "written long")
    return int(counts.agg(F.sum("written")).collect()[0][0] or 0)
