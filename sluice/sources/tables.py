"""Input tables stored as ``<root>/<name>.parquet``, and result tables that are replaced as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import fs

DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    spread: bool = True,
    columns: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """A stored table, optionally filtered by ``where`` and reduced to ``columns``; both are applied first,
    so the scan receives the pushed filter and reads only those columns. With ``spread``, an input smaller
    than one wave of file splits is spread over all cores.

    A small Parquet file written as one row group scans as a single task, so decoding and parsing would use
    one core. Below ``parallelism x split size`` bytes the input may have fewer row groups than cores, and the
    round-robin spread costs at most one wave of reading; larger inputs already scan as many splits and are
    left as they are, with no shuffle.

    The optimizer pushes filters through a repartition, which would move expensive filter expressions
    (decoding, hashing) back into the single scan task. After the spread every row is re-emitted through a
    one-element ``inline``; filters on its output stay above it, in the spread tasks.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if columns:
        df = df.select(*columns)
    if not spread:
        return df
    parallelism = spark.sparkContext.defaultParallelism
    if parallelism > 1 and fs.is_smaller_than(spark, path, parallelism * DEFAULT_SPLIT_BYTES):
        spread_rows = df.repartition(parallelism)
        df = spread_rows.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
    return df


def versions_folder(path: str) -> str:
    return f"{path.rstrip('/')}/_versions"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with the newest whole version of a result table; ``path`` itself if it was never replaced."""
    versions = fs.finished_outputs(spark, versions_folder(path))
    return versions[-1] if versions else path


def read_result_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A result table as last replaced (and appended to) as a whole, also while another job replaces it."""
    return spark.read.format(fmt).load(current_version(spark, path))
