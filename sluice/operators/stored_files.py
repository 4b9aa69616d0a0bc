"""Archives given as a table of their files, (path, content) with paths below the archive root.

Parquet files are read from their bytes, so a few damaged ones among very many do not stop a restore: they add no
rows and are listed instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions import unpack_frame

BATCH_FILE = r"\A([^/]+)/batch_id=(\d+)/[^/._][^/]*\z"
TYPES = [pa.string(), pa.string(), pa.binary(), pa.string()]


def in_directory(path: Column, pattern: str) -> Column:
    """Whether ``path`` lies directly in a directory that matches ``pattern``; ``*`` is any run of characters except ``/``."""
    parts = "[^/]*".join(re.escape(part) for part in pattern.strip("/").split("*"))
    return path.rlike(rf"\A{parts}/[^/]+\z")


def read_stored_payloads(files: DataFrame, pattern: str = "*/batch_id=*") -> DataFrame:
    """(path, layout, batch_id, decoded_body, problem) of the Parquet files directly inside matching directories.

    ``pattern`` selects directories ``<layout>/batch_id=<n>``. One row per stored row; packed frames are unpacked and
    give null if malformed. A file that is not complete Parquet gives one row, with the ``problem``. Empty files
    and names starting with ``.`` or ``_`` hold no rows.
    """
    path = F.col("path")
    wanted = files.where(in_directory(path, pattern) & path.rlike(BATCH_FILE) & (F.octet_length("content") > 0))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "text", "frame", "problem"]
        for batch in batches:
            for name, content in zip(*(batch.column(c) for c in ("path", "content"))):
                try:
                    # Read to the end before any row is passed on, as damage may lie anywhere.
                    parts = list(pq.ParquetFile(pa.BufferReader(content.as_buffer())).iter_batches(columns=["decoded_body"]))
                except (pa.ArrowException, OSError, ValueError) as problem:
                    yield pa.record_batch([pa.array([x], t) for x, t in zip((name.as_py(), None, None, str(problem)), TYPES)], names)
                    continue
                for part in parts:
                    body, none = part.column(0), pa.nulls(part.num_rows)
                    packed = pa.types.is_binary(body.type) or pa.types.is_large_binary(body.type)
                    columns = [pa.array([name.as_py()] * part.num_rows), none if packed else body, body if packed else none, none]
                    yield pa.record_batch([c.cast(t) for c, t in zip(columns, TYPES)], names)

    rows = wanted.select("path", "content").mapInArrow(read, "path string, text string, frame binary, problem string")
    return rows.select(
        "path", F.regexp_extract(path, BATCH_FILE, 1).alias("layout"), F.regexp_extract(path, BATCH_FILE, 2).cast("bigint").alias("batch_id"),
        F.coalesce("text", unpack_frame("frame")).alias("decoded_body"), "problem",
    )
