"""Writers for archives and result tables.

Every writer names its codec and save mode explicitly. Archives are written one directory per capture batch
(``<root>/batch_id=<n>``) so that a rewritten batch replaces exactly its own files and readers discover
``batch_id`` by partition discovery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice import fs
from sluice.functions import content_key, deflate_text, pack_frame
from sluice.sources.archives import CSV_NULL, compacted_folders
from sluice.sources.tables import current_version, versions_folder

PARQUET_CODECS = ("none", "uncompressed", "snappy", "gzip", "zstd", "lz4")
TABLE_FORMATS = ("parquet", "orc", "json", "delta", "iceberg")

# Names Hadoop's zlib compressor accepts for levels 0..9 (the value of ``zlib.compress.level``).
ZLIB_LEVEL_NAMES = {
    0: "NO_COMPRESSION",
    1: "BEST_SPEED",
    2: "TWO",
    3: "THREE",
    4: "FOUR",
    5: "FIVE",
    6: "SIX",
    7: "SEVEN",
    8: "EIGHT",
    9: "BEST_COMPRESSION",
}


def _check_codec(codec: str) -> str:
    if codec not in PARQUET_CODECS:
        raise ValueError(f"unsupported Parquet codec {codec!r}; expected one of {PARQUET_CODECS}")
    return codec


def write_batch_directories(df: DataFrame, root: str, codec: str = "zstd") -> None:
    """Write rows carrying ``batch_id`` into ``<root>/batch_id=<n>``, replacing only the batches present.

    Rows are range-partitioned on (batch_id, place in the input): neighbouring small batches share a task, so each
    directory gets few files, while one very large batch spans several tasks and is still written in parallel, even if its
    rows are all alike. Batches that have been compacted cannot be replaced, as their captured files are no longer read.
    """
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    clustered = placed.repartitionByRange("batch_id", "_place").drop("_place")
    writer = clustered.write.mode("overwrite").option("compression", _check_codec(codec)).partitionBy("batch_id")
    if fs.exists(df.sparkSession, root):
        compacted = compacted_folders(df.sparkSession, root)
        if compacted and not df.where(F.col("batch_id") <= fs.output_number(compacted[-1])).isEmpty():
            raise ValueError(f"batches up to {fs.output_number(compacted[-1])} of {root} have been compacted")
        # Replace only the batches present; other batch directories of the archive stay as they are.
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(root)


def write_batch_directory(df: DataFrame, root: str, batch_id: int, codec: str = "zstd") -> str:
    """Write one batch's rows (no ``batch_id`` column) to ``<root>/batch_id=<n>``, replacing what it held."""
    target = f"{root.rstrip('/')}/batch_id={int(batch_id)}"
    df.write.mode("overwrite").option("compression", _check_codec(codec)).parquet(target)
    return target


def write_plain_archive(df: DataFrame, root: str, text_column: str = "decoded_body", codec: str = "zstd") -> None:
    """Payload text as zstd Parquet, one overwritten directory per ``batch_id``."""
    write_batch_directories(df.select("batch_id", F.col(text_column).alias("decoded_body")), root, codec)


def write_packed_archive(df: DataFrame, root: str, text_column: str = "decoded_body", codec: str = "zstd") -> None:
    """Payload text packed into MessagePack bin frames, as zstd Parquet per ``batch_id``."""
    write_batch_directories(df.select("batch_id", pack_frame(text_column).alias("decoded_body")), root, codec)


def write_json_lines(df: DataFrame, path: str, compression: str | None = None, mode: str = "overwrite") -> None:
    """One JSON object per row; null fields are written as JSON null instead of being left out."""
    writer = df.write.mode(mode).option("ignoreNullFields", "false")
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def keyed_rows(df: DataFrame, text_column: str = "decoded_body", level: int = -1) -> DataFrame:
    """Keyed archive rows for non-null texts: deflated base64 body beside the MD5 of the original text."""
    return df.where(F.col(text_column).isNotNull()).select(
        deflate_text(text_column, level).alias("compressed_decoded_body"),
        content_key(text_column).alias("md5_hash_decoded_body"),
    )


def write_keyed_archive(df: DataFrame, path: str, text_column: str = "decoded_body", level: int = -1, mode: str = "overwrite") -> None:
    """Keyed archive as gzip JSON lines (``*.json.gz`` part files)."""
    write_json_lines(keyed_rows(df, text_column, level), path, compression="gzip", mode=mode)


def write_compressed_csv(df: DataFrame, path: str, compression: str = "gzip", mode: str = "overwrite") -> None:
    """CSV with a header row. Every non-null value is quoted, so null (a marker) and '' stay distinct and
    quotes, commas, line breaks and outer spaces survive the round trip."""
    (
        df.write.mode(mode)
        .option("header", "true")
        .option("compression", compression)
        .option("escape", '"')
        .option("quoteAll", "true")
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def write_gzip_text(lines: DataFrame, path: str, level: int = 9, mode: str = "overwrite") -> None:
    """Lines (a single string column) as gzip text files at the given zlib level, each line ending in '\\n'."""
    if level not in ZLIB_LEVEL_NAMES:
        raise ValueError("gzip level must be 0..9")
    (
        lines.write.mode(mode)
        .option("compression", "gzip")
        .option("zlib.compress.level", ZLIB_LEVEL_NAMES[level])
        .option("lineSep", "\n")
        .text(path)
    )


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", codec: str | None = None) -> None:
    """Write a result table by path. Unknown formats raise instead of silently writing nothing."""
    if fmt not in TABLE_FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; expected one of {TABLE_FORMATS}")
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be overwrite or append")
    writer = df.write.format(fmt).mode(mode)
    if codec:
        writer = writer.option("compression", codec)
    writer.save(path)


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a result table with new rows; ``read_result_table`` then finds nothing of the previous content.

    Files are written as a new version beside the current one, which readers keep using until the new one is whole, also
    if the job fails. Earlier versions stay for scans under way; the caller removes them. Delta and Iceberg tables keep
    versions themselves.
    """
    if fmt in ("delta", "iceberg"):
        write_table(df, path, fmt, mode="overwrite")
        return
    current = current_version(df.sparkSession, path)
    number = 0 if current == path else fs.output_number(current) + 1
    write_table(df, f"{versions_folder(path)}/{number}-{uuid.uuid4().hex[:8]}", fmt, mode="overwrite")


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table by path, creating it when absent; earlier rows are never touched."""
    write_table(df, current_version(df.sparkSession, path), fmt, mode="append")
