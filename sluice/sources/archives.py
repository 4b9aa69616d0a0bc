"""Scans of stored archives, and ``restore_archive`` which turns any of them back into payload text.

Layouts (each under its own root; a scan never mixes layouts):

* plain  - zstd Parquet, ``<root>/batch_id=<n>/``, ``decoded_body STRING``
* packed - zstd Parquet, ``<root>/batch_id=<n>/``, ``decoded_body BINARY`` holding MessagePack bin frames
* keyed  - gzip JSON lines, ``compressed_decoded_body`` (base64 zlib) beside ``md5_hash_decoded_body``
* csv    - compressed CSV with a header row, payload text in ``decoded_body``
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.functions import inflate_text, unpack_frame

# Text that a gzip file is unpacked to before it is passed on.
UNPACKED_BYTES = 8 << 20
PLAIN_SCHEMA = T.StructType([T.StructField("decoded_body", T.StringType()), T.StructField("batch_id", T.LongType())])
PACKED_SCHEMA = T.StructType([T.StructField("decoded_body", T.BinaryType()), T.StructField("batch_id", T.LongType())])
KEYED_SCHEMA = T.StructType(
    [T.StructField("compressed_decoded_body", T.StringType()), T.StructField("md5_hash_decoded_body", T.StringType())]
)

# Marker a CSV writer puts for null, so that null and '' stay apart. NUL characters cannot occur in text
# written by this library's CSV writer for any other reason, because it quotes every non-null value.
CSV_NULL = "\u0000null\u0000"


def compacted_folders(spark: SparkSession, root: str) -> list[str]:
    """Where compaction has put batches of the archive: ``<root>/_compacted/<last batch>-<id>``, in order of batches."""
    return fs.finished_outputs(spark, f"{root.rstrip('/')}/_compacted")


def scan_parquet_archive(spark: SparkSession, root: str, schema: T.StructType = PLAIN_SCHEMA, extra_columns: bool = False) -> DataFrame:
    """Every ``batch_id=<n>`` directory under ``root``, or matching it as a path pattern, as one table; ``batch_id`` comes from the directory name.

    The schema is declared, so a root holding the other layout fails instead of being read as the wrong type.
    With ``extra_columns`` the file schema is read from the footers instead (e.g. a ``captured_at`` column).
    Batches that have been compacted are read from their compacted files; a path pattern reads what it matches.
    """
    # Of a pattern such as <root>/batch_id=1*, the base is what precedes the first part with a wildcard.
    parts = root.rstrip("/").split("/")
    fixed = next((i for i, part in enumerate(parts) if any(c in part for c in "*?[{")), len(parts))

    def scan(path: str, base: str) -> DataFrame:
        reader = spark.read.option("basePath", base)
        if not extra_columns:
            reader = reader.schema(schema)
        return reader.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))

    captured = scan(root, "/".join(parts[:fixed]))
    compacted = compacted_folders(spark, root) if fixed == len(parts) else []
    if compacted:
        captured = captured.where(F.col("batch_id") > fs.output_number(compacted[-1]))
    for folder in compacted:
        captured = captured.unionByName(scan(folder, folder), allowMissingColumns=extra_columns)
    return captured


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType | str, rejected_column: str | None = None) -> DataFrame:
    """JSON lines with a declared schema. With ``rejected_column`` malformed lines keep their raw text there."""
    reader = spark.read.schema(schema)
    if rejected_column:
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", rejected_column)
    return reader.json(path)


def scan_gzip_json(spark: SparkSession, root: str, schema: T.StructType = KEYED_SCHEMA) -> DataFrame:
    """All ``*.gz`` JSON-lines files under ``root`` as one table with a declared schema and the file name."""
    df = (
        spark.read.schema(schema)
        .option("pathGlobFilter", "*.gz")
        .option("recursiveFileLookup", "true")
        .json(root)
    )
    return df.select(F.col("_metadata.file_name").alias("archive_file"), *schema.fieldNames())


def scan_compressed_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Compressed CSV files with a header row, matched to ``columns`` (name -> type) by header name.

    The codec follows the file suffix. Every column is first read as text by its header name, then cast,
    so files whose columns come in another order still line up.
    """
    raw = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("emptyValue", "")
        .option("inferSchema", "false")
        .csv(path)
    )
    present = set(raw.columns)
    return raw.select(
        *[(F.col(name) if name in present else F.lit(None)).cast(dtype).alias(name) for name, dtype in columns.items()]
    )


ARCHIVE_FORMATS = ("plain", "packed", "keyed", "csv")


def restore_archive(spark: SparkSession, path: str | None, fmt: str, text_column: str = "decoded_body") -> DataFrame:
    """Scan an archive and return its payloads as text in ``text_column``, lazily.

    ``plain`` is returned as stored, ``packed`` frames are unpacked and ``keyed`` bodies inflated; anything
    that does not restore becomes null. An unset path or unknown format raises before anything is read.
    """
    if not path:
        raise ValueError("archive path is not set")
    if fmt not in ARCHIVE_FORMATS:
        raise ValueError(f"unknown archive format {fmt!r}; expected one of {ARCHIVE_FORMATS}")
    if fmt == "plain":
        return scan_parquet_archive(spark, path, PLAIN_SCHEMA).select("batch_id", F.col("decoded_body").alias(text_column))
    if fmt == "packed":
        df = scan_parquet_archive(spark, path, PACKED_SCHEMA)
        return df.select("batch_id", unpack_frame("decoded_body").alias(text_column))
    if fmt == "keyed":
        df = scan_gzip_json(spark, path)
        return df.select("archive_file", "md5_hash_decoded_body", inflate_text("compressed_decoded_body").alias(text_column))
    df = scan_compressed_csv(spark, path, {"batch_id": "bigint", "decoded_body": "string"})
    return df.select("batch_id", F.col("decoded_body").alias(text_column))


def unpacked_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path, line_no, line) of gzip files given as (path, content), in batches of about ``UNPACKED_BYTES``."""
    for batch in batches:
        for path, content in zip(*batch.columns):
            first, lines, held = 1, [], 0
            with gzip.open(io.BytesIO(content.as_py())) as unpacked:
                for line in chain(unpacked, [None]):
                    if lines and (line is None or held >= UNPACKED_BYTES):
                        numbers = pa.array(range(first, first + len(lines)), pa.int64())
                        yield pa.record_batch([pa.array([path.as_py()] * len(lines)), numbers, pa.array(lines)], ["path", "line_no", "line"])
                        first, lines, held = first + len(lines), [], 0
                    if line is not None:
                        lines.append(line.removesuffix(b"\n").decode("utf-8"))
                        held += len(line)


def read_gzip_lines(spark: SparkSession, root: str, glob: str = "*.gz") -> DataFrame:
    """Lines of gzip text files under ``root`` as (path, line_no, line), byte for byte.

    Spark's text source drops a byte-order mark at the start of each file and splits on CR as well as LF;
    this reader splits on LF only and keeps every character. Each file is unpacked by one task, as a stream, so
    writers bound file sizes (``maxRecordsPerFile``).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(root)
    return files.select("path", "content").mapInArrow(unpacked_lines, "path string, line_no bigint, line string")
