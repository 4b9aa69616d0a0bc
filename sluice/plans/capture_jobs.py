"""Capture jobs: land the bus table on the file transport, capture it with Structured Streaming, read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import fs
from sluice.functions import decode_body
from sluice.operators.broadcast import broadcast_if_small
from sluice.operators.checkpoints import messages_of_batches
from sluice.operators.counts import count_by_payload, payload_catalog
from sluice.plans.sql_common import DECODED_BUS_DUCKDB
from sluice.session import run_folder
from sluice.sinks.archives import replace_table, write_packed_archive, write_plain_archive
from sluice.sources.archives import scan_parquet_archive
from sluice.sources.bus import landed_messages, landed_table_stream, publish_to_bus
from sluice.sources.tables import read_result_table, read_table
from sluice.streaming.capture import ArchiveCapture


def land_bus(spark: SparkSession, tables_dir: str, run: str, max_records_per_file: int | None = None) -> str:
    """Publish the landed ``bus_messages`` table onto a file transport under ``run``; returns its path."""
    bus = f"{run}/bus"
    publish_to_bus(landed_messages(read_table(spark, tables_dir, "bus_messages")), bus, max_records_per_file)
    return bus


# Files of the stored table taken per micro-batch: a large table is captured in bounded batches.
FILES_PER_BATCH = 64


def _table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_table_stream(spark, f"{tables_dir.rstrip('/')}/bus_messages.parquet", {"maxFilesPerTrigger": FILES_PER_BATCH})


def capture_table(spark: SparkSession, tables_dir: str, run: str, layouts=("plain", "packed")) -> ArchiveCapture:
    """Capture the stored ``bus_messages`` table, streamed in place, into archives under ``run``."""
    capture = ArchiveCapture(
        f"{run}/archive", f"{run}/checkpoint", layouts=tuple(layouts), spread_to=spark.sparkContext.defaultParallelism
    )
    capture.run_available(_table_stream(spark, tables_dir))
    return capture


PAYLOAD_ARRIVAL_COUNTS_SQL = f"""
SELECT decoded_text AS decoded_body, count(*) AS count FROM ({DECODED_BUS_DUCKDB}) GROUP BY 1
"""

CAPTURED_DELIVERIES_SQL = f"""
SELECT layout, decoded_text AS decoded_body
FROM ({DECODED_BUS_DUCKDB}), (VALUES ('plain'), ('packed')) AS l(layout)
"""


def payload_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each payload arrived: capture the bus into the packed archive, restore it, count per text
    and keep the counts as a Parquet result table (returned as read back)."""
    run = run_folder(spark, "arrivals")
    capture = capture_table(spark, tables_dir, run, layouts=("packed",))
    restored = capture.read_layout(spark, "packed")
    result = f"{run}/payload_counts"
    replace_table(count_by_payload(restored), result)
    return read_result_table(spark, result)


def capture_stream_to_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the whole bus into plain and packed archives; both read back, tagged by layout."""
    run = run_folder(spark, "capture")
    capture = capture_table(spark, tables_dir, run)
    return _both_layouts(spark, capture)


def _both_layouts(spark: SparkSession, capture: ArchiveCapture) -> DataFrame:
    parts = [
        capture.read_layout(spark, layout).select(F.lit(layout).alias("layout"), "batch_id", "decoded_body")
        for layout in ("plain", "packed")
    ]
    return parts[0].unionByName(parts[1])


def rebuild_batches(messages: DataFrame, checkpoints: DataFrame, archive_root: str, query_name: str, from_batch: int) -> None:
    """Rewrite a capture's batch directories from ``from_batch`` on, in both layouts, from the bus and the
    checkpoint log (committed or not). Directories of earlier batches are left as they are."""
    covered = messages_of_batches(messages, checkpoints, query_name, from_batch)
    texts = covered.select("batch_id", decode_body("body", "null").alias("decoded_body"))
    write_plain_archive(texts, f"{archive_root}/plain")
    write_packed_archive(texts, f"{archive_root}/packed")


def rebuild_archive_from_batch(spark: SparkSession, tables_dir: str, query_name: str = "capture-archive", from_batch: int = 20) -> DataFrame:
    """Rebuild a capture's archive from a batch onwards; the rebuilt plain batches read back."""
    run = run_folder(spark, "rebuild")
    rebuild_batches(
        read_table(spark, tables_dir, "bus_messages"), read_table(spark, tables_dir, "stream_checkpoints"), f"{run}/archive", query_name, from_batch
    )
    plain = scan_parquet_archive(spark, f"{run}/archive/plain")
    return plain.where(F.col("batch_id") >= from_batch).select("batch_id", "decoded_body")


REBUILD_ARCHIVE_FROM_BATCH_SQL = f"""
SELECT c.batch_id, b.decoded_text AS decoded_body
FROM ({DECODED_BUS_DUCKDB}) b JOIN stream_checkpoints c
  ON c.query_name = 'capture-archive' AND c.batch_id >= 20 AND c.topic = b.topic AND c."partition" = b."partition"
 AND b."offset" >= c.start_offset AND b."offset" < c.end_offset
"""


def capture_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the bus into both archives and report, per micro-batch, the messages archived, the time the
    batch took to archive and the resulting messages per second."""
    run = run_folder(spark, "throughput")
    capture = ArchiveCapture(
        f"{run}/archive", f"{run}/checkpoint", spread_to=spark.sparkContext.defaultParallelism
    )
    capture.run_available(_table_stream(spark, tables_dir))
    # One small value per micro-batch; Spark's own progress reports go back a hundred batches only.
    durations = {batch: round(1000 * seconds) for batch, seconds in capture.batch_seconds.items()}
    timing = spark.createDataFrame(sorted(durations.items()), "batch_id bigint, duration_ms bigint")
    archived = capture.read_layout(spark, "plain").groupBy("batch_id").agg(F.count(F.lit(1)).alias("messages"))
    return archived.join(broadcast_if_small(timing), "batch_id").select(
        "batch_id", "messages", "duration_ms",
        F.when(F.col("duration_ms") > 0, F.col("messages") / (F.col("duration_ms") / 1000.0)).alias("messages_per_second"),
    )


def capture_payload_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture the bus into both archives, stamped with the capture time, and list the distinct payloads in them."""
    capture = capture_table(spark, tables_dir, run_folder(spark, "catalog"))
    root = capture.layout_root("plain")
    columns = "decoded_body string, captured_at timestamp, batch_id bigint"
    archive = spark.read.schema(columns).parquet(root) if fs.exists(spark, root) else spark.createDataFrame([], columns)
    return payload_catalog(archive)
