"""Streaming jobs over the stored bus table, streamed in place; each returns its result as read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import fs
from sluice.functions import inflate_text
from sluice.session import run_folder
from sluice.sources.archives import KEYED_SCHEMA, scan_gzip_json
from sluice.sources.bus import landed_table_stream
from sluice.streaming import bus_streams as bs
from sluice.streaming.capture import ArchiveCapture

# The stored table is streamed in place, at most this many files per micro-batch, so a large table is taken
# in bounded batches and nothing is copied.
FILES_PER_BATCH = 64


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_table_stream(spark, f"{tables_dir.rstrip('/')}/bus_messages.parquet", {"maxFilesPerTrigger": FILES_PER_BATCH})


STREAM_INGEST_SQL = """
SELECT topic, "partition", "offset", enqueued_time AS timestamp, body FROM bus_messages
"""


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus message through the streaming source with the declared transport schema."""
    run = run_folder(spark, "ingest")
    bs.run(bs.append_to_parquet(bs.ingest(_table_stream(spark, tables_dir)), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp, body binary").parquet(f"{run}/out")


PUBLISH_RATE_PER_MINUTE_SQL = """
SELECT topic, time_bucket(INTERVAL 1 MINUTE, enqueued_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, enqueued_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS messages, count(DISTINCT ("partition", "offset")) AS positions, count(*) > 100000 AS over_target
FROM bus_messages GROUP BY 1, 2
"""


def publish_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-topic, per-minute message and position counts of the bus read as a stream."""
    run = run_folder(spark, "rate")
    bs.run(bs.replace_each_batch(bs.rate_per_minute(_table_stream(spark, tables_dir)), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


DEDUP_MESSAGES_BY_POSITION_SQL = """
SELECT DISTINCT topic, "partition", "offset", enqueued_time, partition_key, body FROM bus_messages
"""


def dedup_messages_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bus read as a stream with each position kept once, across micro-batches."""
    run = run_folder(spark, "dedup")
    bs.run(bs.append_to_parquet(bs.dedup_by_position(_table_stream(spark, tables_dir)), f"{run}/out", f"{run}/checkpoint"))
    out = spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp, partition_key string, body binary").parquet(f"{run}/out")
    return out.select("topic", "partition", "offset", F.col("timestamp").alias("enqueued_time"), "partition_key", "body")


def sensor_minute_averages_with_watermark(spark: SparkSession, tables_dir: str, watermark: str = "10 minutes") -> DataFrame:
    """Per-sensor, per-minute averages emitted as windows close under an event-time watermark."""
    run = run_folder(spark, "sensorwm")
    agg = bs.sensor_window_averages(_table_stream(spark, tables_dir), watermark)
    bs.run(bs.append_to_parquet(agg, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/out")


def _keyed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a captured keyed archive; a capture that found no messages has written none."""
    return scan_gzip_json(spark, root) if fs.exists(spark, root) else spark.createDataFrame([], KEYED_SCHEMA)


def capture_keyed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the bus into a keyed gzip JSON-lines archive (one directory per micro-batch); read back."""
    run = run_folder(spark, "keyedcap")
    capture = ArchiveCapture(f"{run}/archive", f"{run}/checkpoint", layouts=("keyed",), spread_to=spark.sparkContext.defaultParallelism)
    capture.run_available(_table_stream(spark, tables_dir))
    back = _keyed_rows(spark, capture.layout_root("keyed"))
    return back.select("md5_hash_decoded_body", "compressed_decoded_body", inflate_text("compressed_decoded_body").alias("decompressed_decoded_body"))


QUARANTINE_SCHEMA = (
    "topic string, partition int, offset bigint, enqueued_time timestamp, partition_key string, body binary, reason string"
)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture that moves undecodable or non-JSON messages to a quarantine table; the table read back."""
    run = run_folder(spark, "quarantine")
    capture = ArchiveCapture(f"{run}/archive", f"{run}/checkpoint", spread_to=spark.sparkContext.defaultParallelism)
    bs.run(bs.QuarantineCapture(capture, f"{run}/quarantine").start(_table_stream(spark, tables_dir)))
    if not fs.exists(spark, f"{run}/quarantine"):  # no bad message
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    out = spark.read.option("basePath", f"{run}/quarantine").parquet(f"{run}/quarantine")
    return out.select("topic", "partition", "offset", "enqueued_time", "partition_key", "body", "reason")



def capture_unique_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the bus into a keyed archive holding each distinct payload once, across micro-batches and
    restarts; read back as (key, restored text)."""
    run = run_folder(spark, "unique")
    bs.run(bs.capture_unique_payloads(_table_stream(spark, tables_dir), f"{run}/keyed", f"{run}/checkpoint"))
    back = _keyed_rows(spark, f"{run}/keyed")
    return back.select("md5_hash_decoded_body", inflate_text("compressed_decoded_body").alias("decompressed_decoded_body"))


def latest_customer_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each customer account, kept up to date from the bus read as a stream."""
    run = run_folder(spark, "profiles")
    bs.run(bs.keep_customer_profiles(_table_stream(spark, tables_dir), f"{run}/profiles", f"{run}/checkpoint"))
    return bs.current_customer_profiles(spark, f"{run}/profiles")
