"""Analytics over a capture's checkpoint offset log (one row per query, batch, topic and partition with the
offset range ``[start_offset, end_offset)`` it planned and the time it was committed, null if never).

Questions answered: which messages a restart must reprocess, how far each query lags per partition, which
batch covered each message, and how long messages waited for it. The last two are range lookups; they run as
equi-joins on offset buckets, so each message meets only the few batches whose range shares its bucket, never every
batch of its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.broadcast import broadcast_if_small

PARTITION = ["topic", "partition"]


def committed_marks(checkpoints: DataFrame, query_name: str | None = None) -> DataFrame:
    """Per (query_name, topic, partition): end_offset of the highest committed batch, as ``mark``."""
    log = checkpoints.where(F.col("committed_at").isNotNull())
    if query_name is not None:
        log = log.where(F.col("query_name") == query_name)
    return log.groupBy("query_name", *PARTITION).agg(F.max_by("end_offset", "batch_id").alias("mark"))


def pending_after_checkpoint(messages: DataFrame, checkpoints: DataFrame, query_name: str = "capture-archive") -> DataFrame:
    """Messages a restarted query must process: offset at or above its partition's committed mark (all
    messages of a partition without one). Planned but uncommitted batches are thus reprocessed."""
    marks = committed_marks(checkpoints, query_name).drop("query_name")
    joined = messages.join(marks, PARTITION, "left")
    return joined.where(F.col("mark").isNull() | (F.col("offset") >= F.col("mark"))).select("topic", "partition", "offset", "enqueued_time")


def consumer_lag_by_partition(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Per query, topic and partition of the log: committed and latest offsets, pending distinct offsets and
    the enqueue time of the oldest pending one."""
    partitions = checkpoints.select("query_name", *PARTITION).distinct()
    marks = committed_marks(checkpoints)
    # One row per capture query and partition of the log: small, attached to every position by broadcast.
    keyed = partitions.join(marks, ["query_name", *PARTITION], "left")
    positions = messages.groupBy(*PARTITION, "offset").agg(F.min("enqueued_time").alias("enqueued_time"))
    pending_row = F.col("mark").isNull() | (F.col("offset") >= F.col("mark"))
    # A single pass over the positions gives the latest offset and the pending ones for every query.
    per_query = (
        positions.join(broadcast_if_small(keyed), PARTITION)
        .groupBy("query_name", *PARTITION)
        .agg(
            F.max("offset").alias("latest_offset"),
            F.count(F.when(pending_row, 1)).alias("pending_messages"),
            F.min(F.when(pending_row, F.col("enqueued_time"))).alias("oldest_pending_time"),
        )
    )
    return (
        keyed.join(per_query, ["query_name", *PARTITION], "left")
        .select(
            "query_name", *PARTITION,
            F.col("mark").alias("committed_offset"),
            "latest_offset",
            F.coalesce("pending_messages", F.lit(0)).cast("bigint").alias("pending_messages"),
            "oldest_pending_time",
        )
    )


def bucket_width(checkpoints: DataFrame) -> int:
    """Offset bucket width for range lookups: the median span of non-empty batches (at least 1)."""
    spans = checkpoints.where(F.col("end_offset") > F.col("start_offset")).select((F.col("end_offset") - F.col("start_offset")).alias("s"))
    median = spans.agg(F.percentile_approx("s", 0.5, 1000)).first()[0]
    return max(1, int(median or 1))


def batch_ranges(checkpoints: DataFrame, width: int) -> DataFrame:
    """Non-empty batch ranges, one row per offset bucket each range touches."""
    ranges = checkpoints.where(F.col("end_offset") > F.col("start_offset"))
    first = F.floor(F.col("start_offset") / width)
    last = F.floor((F.col("end_offset") - 1) / width)
    return ranges.withColumn("bucket", F.explode(F.sequence(first, last)))


def batch_of_message(messages: DataFrame, checkpoints: DataFrame, width: int | None = None) -> DataFrame:
    """For each query in the log and each message: the batch whose range covers its offset, and whether that
    batch was committed (nulls when no batch covers it)."""
    width = width or bucket_width(checkpoints)
    # One name per capture query: a handful of values, fetched once and attached to every message.
    names = sorted(r[0] for r in checkpoints.select("query_name").distinct().collect())
    msgs = messages.select(*PARTITION, "offset").withColumn("bucket", F.floor(F.col("offset") / width))
    tagged = msgs.withColumn("query_name", F.explode(F.array(*[F.lit(n) for n in names])))
    ranges = batch_ranges(checkpoints, width).select(
        "query_name", *PARTITION, "bucket", "batch_id", "start_offset", "end_offset", "committed_at"
    )
    cond = [
        tagged["query_name"] == ranges["query_name"],
        tagged["topic"] == ranges["topic"],
        tagged["partition"] == ranges["partition"],
        tagged["bucket"] == ranges["bucket"],
        tagged["offset"] >= ranges["start_offset"],
        tagged["offset"] < ranges["end_offset"],
    ]
    joined = tagged.alias("m").join(ranges.alias("r"), cond, "left")
    return joined.select(
        F.col("m.query_name").alias("query_name"),
        F.col("m.topic").alias("topic"),
        F.col("m.partition").alias("partition"),
        F.col("m.offset").alias("offset"),
        F.col("r.batch_id").alias("batch_id"),
        F.when(F.col("r.batch_id").isNotNull(), F.col("r.committed_at").isNotNull()).alias("committed"),
    )


def messages_of_batches(messages: DataFrame, checkpoints: DataFrame, query_name: str, from_batch: int, width: int | None = None) -> DataFrame:
    """Messages (all columns plus ``batch_id``) covered by the query's batches numbered ``from_batch`` or more."""
    log = checkpoints.where((F.col("query_name") == query_name) & (F.col("batch_id") >= from_batch))
    width = width or bucket_width(checkpoints)
    ranges = batch_ranges(log, width).select(*PARTITION, "bucket", "batch_id", "start_offset", "end_offset")
    msgs = messages.withColumn("bucket", F.floor(F.col("offset") / width))
    cond = [
        msgs["topic"] == ranges["topic"],
        msgs["partition"] == ranges["partition"],
        msgs["bucket"] == ranges["bucket"],
        msgs["offset"] >= ranges["start_offset"],
        msgs["offset"] < ranges["end_offset"],
    ]
    joined = msgs.alias("m").join(ranges.alias("r"), cond)
    return joined.select("m.*", F.col("r.batch_id").alias("batch_id")).drop("bucket")


def capture_latencies(messages: DataFrame, checkpoints: DataFrame, width: int | None = None) -> DataFrame:
    """(query_name, topic, hour_start, latency in microseconds) of every distinct message that a query has committed.

    The earliest of several commits counts. Redeliveries fall together in the same aggregation.
    """
    log = checkpoints.where(F.col("committed_at").isNotNull())
    width = width or bucket_width(log)
    ranges = batch_ranges(log, width).select("query_name", *PARTITION, "bucket", "start_offset", "end_offset", "committed_at")
    placed = messages.select(*PARTITION, "offset", "enqueued_time", F.floor(F.col("offset") / width).alias("bucket"))
    covered = placed.join(ranges, [*PARTITION, "bucket"]).where("offset >= start_offset AND offset < end_offset")
    captured = covered.groupBy("query_name", *PARTITION, "offset").agg(
        F.min("enqueued_time").alias("enqueued_time"), F.min("committed_at").alias("committed_at")
    )
    hour = F.timestamp_seconds(F.floor(F.unix_micros("enqueued_time") / F.lit(3_600_000_000)) * 3600)
    return captured.select(
        "query_name", "topic", hour.alias("hour_start"), (F.unix_micros("committed_at") - F.unix_micros("enqueued_time")).alias("latency")
    )


def capture_latency_report(latencies: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Messages, exact latency percentiles and the greatest latency, in seconds, per query, topic and hour.

    A count per second of latency tells in which second each percentile lies, and only that second's messages are put in
    order. So no task sorts a whole hour of a busy topic.
    """
    group = ["query_name", "topic", "hour_start"]
    second = F.floor(F.col("latency") / F.lit(1_000_000)).alias("second")
    counts = latencies.groupBy(*group, second).agg(F.count(F.lit(1)).alias("n"), F.max("latency").alias("greatest"))
    whole = Window.partitionBy(*group)
    running = F.sum("n").over(whole.orderBy("second"))
    placed = counts.select(
        *group, "second", (running - F.col("n")).alias("before"), running.alias("upto"),
        F.sum("n").over(whole).alias("messages"), F.max("greatest").over(whole).alias("greatest"),
    )
    rank = F.floor((F.col("percent") * F.col("messages") + 99) / 100)
    wanted = (
        placed.withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
        .where((rank > F.col("before")) & (rank <= F.col("upto")))
        .select(*group, "second", "messages", "greatest", "percent", (rank - F.col("before")).alias("place"))
    )
    by_second = wanted.groupBy(*group, "second", "messages", "greatest").agg(F.map_from_entries(F.collect_list(F.struct("percent", "place"))).alias("places"))
    ordered = latencies.select(*group, second, "latency").join(by_second, [*group, "second"]).withColumn(
        "place", F.row_number().over(Window.partitionBy(*group, "second").orderBy("latency"))
    )
    seconds = [
        (F.max(F.when(F.col("places")[p] == F.col("place"), F.col("latency"))) / F.lit(1e6)).alias(f"p{p}_seconds") for p in percents
    ]
    return ordered.groupBy(*group, "messages", "greatest").agg(*seconds).select(
        *group, "messages", *[f"p{p}_seconds" for p in percents], (F.col("greatest") / F.lit(1e6)).alias("max_seconds")
    )
