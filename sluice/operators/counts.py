"""Row and payload counts over restored archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import content_key


def count_records(df: DataFrame) -> DataFrame:
    """One row with the row count (every row, duplicates and nulls included)."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by_payload(df: DataFrame, column: str = "decoded_body") -> DataFrame:
    """Rows per exact payload text; null payloads form one group.

    Grouping runs as a partial aggregate before the shuffle, so each distinct text crosses the network at
    most once per task.
    """
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def payload_catalog(archive: DataFrame) -> DataFrame:
    """Each distinct payload text of a captured archive with its key, its number of copies and its first capture."""
    first = F.min(F.struct("batch_id", "captured_at"))
    texts = archive.where("decoded_body IS NOT NULL").groupBy("decoded_body").agg(first.alias("first"), F.count("*").alias("copies"))
    return texts.select(
        content_key("decoded_body").alias("md5_key"), "decoded_body", F.col("first.batch_id").alias("first_batch_id"),
        F.col("first.captured_at").alias("first_captured_at"), "copies",
    )
