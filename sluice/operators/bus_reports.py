"""Reports over bus messages: traffic by key, payload sizes, distinct and frequent payloads, redeliveries.

Every report aggregates with partial (map-side) aggregation first, so what crosses the shuffle is one row per
group and task, never the raw messages. Approximate reports use mergeable sketches (KLL-style quantiles,
theta sketches, frequent-items sketches) whose state is bounded whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import content_key, decode_body, utc_day, utf8_length

POSITION = ["topic", "partition", "offset"]


def hot_partition_keys(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` partition keys by deliveries, with their share of all messages (null keys in the total)."""
    total = messages.agg(F.count(F.lit(1))).scalar()
    per_key = messages.where(F.col("partition_key").isNotNull()).groupBy("partition_key").agg(F.count(F.lit(1)).alias("deliveries"))
    ranked = per_key.orderBy(F.desc("deliveries"), F.asc("partition_key")).limit(top)
    order = Window.orderBy(F.desc("deliveries"), F.asc("partition_key"))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "partition_key",
        "deliveries",
        (F.col("deliveries") / total).alias("share"),
    )


def payload_size_stats(messages: DataFrame) -> DataFrame:
    """Per topic: messages, decodable ones and their UTF-8 size statistics by packing header class."""
    size = utf8_length(decode_body("body", "null"))
    sized = messages.select("topic", size.alias("size"))
    return sized.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("size").alias("decoded"),
        F.min("size").cast("bigint").alias("min_bytes"),
        F.max("size").cast("bigint").alias("max_bytes"),
        F.avg("size").alias("avg_bytes"),
        F.sum("size").cast("bigint").alias("total_bytes"),
        F.count(F.when(F.col("size") <= 255, 1)).alias("small_payloads"),
        F.count(F.when((F.col("size") > 255) & (F.col("size") <= 65535), 1)).alias("medium_payloads"),
        F.count(F.when(F.col("size") > 65535, 1)).alias("large_payloads"),
    )


def payload_size_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of decoded payload size per topic (rank error about 1/accuracy)."""
    size = utf8_length(decode_body("body", "null"))
    sized = messages.select("topic", size.cast("bigint").alias("size")).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("topic").agg(q.alias("q")).select(
        "topic",
        F.col("q")[0].cast("bigint").alias("p50_bytes"),
        F.col("q")[1].cast("bigint").alias("p90_bytes"),
        F.col("q")[2].cast("bigint").alias("p99_bytes"),
    )


def approx_distinct_payloads(messages: DataFrame, lg_nominal_entries: int = 16) -> DataFrame:
    """Estimated distinct payload texts per topic and UTC day, with a theta sketch.

    The sketch is exact while a group has fewer than 2**lg_nominal_entries distinct texts and has a relative
    standard error near 1/sqrt(2**lg_nominal_entries) above that (0.4% at the default).
    """
    # The sketch ignores empty strings, so it is fed each text's content key (never empty) instead.
    texts = messages.select("topic", utc_day("enqueued_time").alias("day"), content_key(decode_body("body", "null")).alias("text"))
    return (
        texts.where(F.col("text").isNotNull())
        .groupBy("topic", "day")
        .agg(F.expr(f"theta_sketch_estimate(theta_sketch_agg(text, {int(lg_nominal_entries)}))").cast("bigint").alias("distinct_payloads"))
    )


def heavy_hitter_payloads(messages: DataFrame, top: int = 20, max_items_tracked: int = 10_000, min_share: float = 0.0075) -> DataFrame:
    """Most frequent payload texts, found with a frequent-items sketch over their content keys.

    Pass one builds the sketch, from decodable messages only, and counts all messages; with ``max_items_tracked`` slots the count error is a
    small fraction of the message count. Keys estimated below ``min_share`` of all messages are dropped. The
    winners (at most ``top`` rows) are fetched and pass two looks up their texts with a literal key filter.
    """
    keyed = messages.select(content_key(decode_body("body", "null")).alias("k"))
    summary = keyed.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(k, {int(top)}, {int(max_items_tracked)}) FILTER (WHERE k IS NOT NULL)").alias("top"),
    ).first()
    n, items = summary["n"], summary["top"] or []
    winners = {e["item"]: e["count"] for e in items if e["item"] is not None and e["count"] >= n * min_share}
    texts = messages.select(decode_body("body", "null").alias("decoded_body")).where(F.col("decoded_body").isNotNull())
    texts = texts.withColumn("k", content_key("decoded_body")).where(F.col("k").isin(list(winners)))
    counts = F.create_map(*[F.lit(x) for kv in winners.items() for x in kv]) if winners else F.create_map().cast("map<string,bigint>")
    found = texts.groupBy("k").agg(F.first("decoded_body").alias("decoded_body"))
    return found.select("decoded_body", counts[F.col("k")].cast("bigint").alias("estimated_count"))


def largest_payloads(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest decodable payloads by UTF-8 size, one per bus position, ranked."""
    sized = messages.select(*POSITION, utf8_length(decode_body("body", "null")).cast("bigint").alias("payload_bytes"))
    # Copies of a position are equal, so max() is the position's size; only narrow rows are shuffled.
    per_position = sized.where(F.col("payload_bytes").isNotNull()).groupBy(*POSITION).agg(F.max("payload_bytes").alias("payload_bytes"))
    order = [F.desc("payload_bytes"), F.asc("topic"), F.asc("partition"), F.asc("offset")]
    best = per_position.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *POSITION, "payload_bytes")


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Bus positions delivered more than once, with their delivery count."""
    return messages.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("deliveries")).where(F.col("deliveries") > 1)
