"""Storage reports from a file listing (path, length, modification_time).

A listing comes either from a stored inventory table or from ``list_files``, which reads only the metadata
of every file under a root with Spark's ``binaryFile`` source (the content column is never selected, so no
file is opened). Data files are those whose name starts with neither '.' nor '_' (checksums and markers are
not data).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import utc_day


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, length, modification_time) of every file under ``root``, hidden and marker files included."""
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .load(root)
    )
    return df.select("path", "length", F.col("modificationTime").alias("modification_time"))


def file_name(path="path"):
    return F.substring_index(F.col(path), "/", -1)


def is_data_file(path="path"):
    name = file_name(path)
    return ~name.startswith(".") & ~name.startswith("_")


def with_layout(files: DataFrame, root_depth: int = 1) -> DataFrame:
    """Add ``layout``: the path segment after the archive root (``/archive/<layout>/...``)."""
    return files.withColumn("layout", F.split(F.col("path"), "/").getItem(root_depth + 1))


def data_files(files: DataFrame, root_depth: int = 1) -> DataFrame:
    return with_layout(files.where(is_data_file()), root_depth)


def storage_footprint(files: DataFrame) -> DataFrame:
    """Data files and bytes per layout, non-empty files only, with KB and MB in units of 1024."""
    nonempty = data_files(files).where(F.col("length") > 0)
    per_layout = nonempty.groupBy("layout").agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    return per_layout.select("layout", "files", "bytes", (F.col("bytes") / 1024.0).alias("kb"), (F.col("bytes") / 1048576.0).alias("mb"))


def storage_by_layout_and_day(files: DataFrame) -> DataFrame:
    """Data files (zero-length included) and bytes per layout and UTC day of modification."""
    return (
        data_files(files)
        .groupBy("layout", utc_day("modification_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    )


BATCH_FILE_PATTERN = r"\A/archive/([^/]+)/batch_id=(\d+)/([^/]+)\z"


def small_file_report(files: DataFrame, threshold: int = 131_072, pattern: str = BATCH_FILE_PATTERN) -> DataFrame:
    """Per layout and batch directory: data files, bytes and files below ``threshold`` bytes."""
    parts = files.select(
        F.regexp_extract("path", pattern, 1).alias("layout"),
        F.regexp_extract("path", pattern, 2).alias("batch"),
        F.regexp_extract("path", pattern, 3).alias("name"),
        "length",
    )
    data = parts.where((F.col("layout") != "") & ~F.col("name").startswith(".") & ~F.col("name").startswith("_"))
    return data.groupBy("layout", F.col("batch").cast("bigint").alias("batch_id")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.count(F.when(F.col("length") < threshold, 1)).alias("small_files"),
    )


ORIGINAL_PATTERN = r"\A/archive/json/([^/]+\.json)\z"
GZIP_PATTERN = r"\A/archive/gzip/([^/]+\.json)\.gz\z"


def percent_saved(original: str, output: str):
    """round(100 * (original - output) / original, 2); negative when the output grew, null for an empty original."""
    return F.when(
        F.col(original) != 0,
        F.round(F.lit(100.0) * (F.col(original) - F.col(output)) / F.col(original), 2),
    )


def compression_savings(files: DataFrame, original_pattern: str = ORIGINAL_PATTERN, gzip_pattern: str = GZIP_PATTERN) -> DataFrame:
    """Each original JSON file paired with its gzip copy, with the percentage saved."""
    originals = files.select(F.regexp_extract("path", original_pattern, 1).alias("file_name"), F.col("length").alias("original_bytes"))
    copies = files.select(F.regexp_extract("path", gzip_pattern, 1).alias("file_name"), F.col("length").alias("output_bytes"))
    pairs = originals.where(F.col("file_name") != "").join(copies.where(F.col("file_name") != ""), "file_name")
    return pairs.select("file_name", "original_bytes", "output_bytes", percent_saved("original_bytes", "output_bytes").alias("percent_saved"))


def archive_footprint(spark: SparkSession, archive_root: str) -> DataFrame:
    """Data files and bytes per layout of a live archive folder (``<root>/<layout>/...``), from file metadata
    only: non-empty files of whose path below the root no part starts with '.' or '_' (markers and leftovers)."""
    root = archive_root.rstrip("/")
    files = list_files(spark, root)
    # Listed paths carry the file system's scheme, so what lies below the root follows the name of its folder.
    below = F.regexp_extract("path", r"/" + _last_segment(root) + r"/(.+)", 1)
    data = files.where(~below.rlike(r"(\A|/)[._]") & (F.col("length") > 0)).withColumn("layout", F.substring_index(below, "/", 1))
    per_layout = data.groupBy("layout").agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"))
    return per_layout.select("layout", "files", "bytes", (F.col("bytes") / 1024.0).alias("kb"), (F.col("bytes") / 1048576.0).alias("mb"))


def _last_segment(path: str) -> str:
    import re

    return re.escape(path.rsplit("/", 1)[-1])
