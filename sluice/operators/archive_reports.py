"""Reports over restored archives: packing overhead, de-duplication by key, layout reconciliation and comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import content_key, header_bytes, header_class, unpack_frame, utf8_length
from sluice.operators.storage import data_files

# Stands in for a null text in join keys; a SHA-256 hex digest never equals it.
NULL_TEXT_KEY = "null"


def text_digest(column: str = "decoded_body"):
    """SHA-256 hex of a text, or a fixed marker for null: a narrow, exact-for-practice join key for texts."""
    return F.coalesce(F.sha2(F.col(column), 256), F.lit(NULL_TEXT_KEY))


def packing_overhead(plain: DataFrame, column: str = "decoded_body") -> DataFrame:
    """What packing adds per header class: payloads, text bytes, packed bytes and the overhead percentage."""
    sized = plain.where(F.col(column).isNotNull()).select(utf8_length(column).cast("bigint").alias("n"))
    per_class = sized.groupBy(header_class("n").alias("header_class")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("n").cast("bigint").alias("text_bytes"),
        F.sum(F.col("n") + header_bytes("n")).cast("bigint").alias("packed_bytes"),
    )
    pct = F.try_divide(F.lit(100.0) * (F.col("packed_bytes") - F.col("text_bytes")), F.col("text_bytes"))
    return per_class.withColumn("overhead_pct", F.when(F.col("text_bytes") != 0, pct))


def dedup_payloads_by_key(plain: DataFrame, column: str = "decoded_body") -> DataFrame:
    """One row per distinct non-null text: its MD5 key, first batch, first capture time and copy count."""
    grouped = plain.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.min("batch_id").alias("first_batch_id"),
        F.min("captured_at").alias("first_captured_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(content_key(column).alias("md5_key"), F.col(column).alias("decoded_body"), "first_batch_id", "first_captured_at", "copies")


def reconcile_archive_layouts(plain: DataFrame, packed: DataFrame) -> DataFrame:
    """Per batch_id in either archive: row counts per layout and whether the payload multisets agree.

    Texts are compared through their SHA-256 digests (null as its own value), so the shuffle carries
    (batch, digest, count) triples instead of payloads.
    """
    p = plain.select("batch_id", text_digest().alias("h")).groupBy("batch_id", "h").agg(F.count(F.lit(1)).alias("pc"))
    restored = packed.select("batch_id", unpack_frame("decoded_body").alias("decoded_body"))
    k = restored.select("batch_id", text_digest().alias("h")).groupBy("batch_id", "h").agg(F.count(F.lit(1)).alias("kc"))
    both = p.join(k, ["batch_id", "h"], "full")
    per_batch = both.groupBy("batch_id").agg(
        F.coalesce(F.sum("pc"), F.lit(0)).cast("bigint").alias("plain_rows"),
        F.coalesce(F.sum("kc"), F.lit(0)).cast("bigint").alias("packed_rows"),
        F.max((F.coalesce("pc", F.lit(0)) != F.coalesce("kc", F.lit(0))).cast("int")).alias("differs"),
    )
    status = (
        F.when(F.col("plain_rows") == 0, F.lit("missing_plain"))
        .when(F.col("packed_rows") == 0, F.lit("missing_packed"))
        .when(F.col("differs") == 1, F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return per_batch.select("batch_id", "plain_rows", "packed_rows", status.alias("status"))


def _layout_summary(texts: DataFrame, layout: str) -> DataFrame:
    return texts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct(F.sha2(F.col("decoded_body"), 256)).alias("distinct_payloads"),
        F.count(F.when(F.col("decoded_body").isNull(), 1)).alias("unreadable_rows"),
    ).select(F.lit(layout).alias("layout"), "*")


def compare_layouts(plain: DataFrame, packed: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Plain and packed archives side by side: rows, batches, distinct payloads, unreadable rows, stored bytes."""
    restored = packed.select("batch_id", unpack_frame("decoded_body").alias("decoded_body"))
    summary = _layout_summary(plain.select("batch_id", "decoded_body"), "plain").unionByName(_layout_summary(restored, "packed"))
    sizes = data_files(stored_files).groupBy("layout").agg(F.sum("length").cast("bigint").alias("stored_bytes"))
    return summary.join(sizes, "layout", "left").select(
        "layout", "rows", "batches", "distinct_payloads", "unreadable_rows", F.coalesce("stored_bytes", F.lit(0)).cast("bigint").alias("stored_bytes")
    )
