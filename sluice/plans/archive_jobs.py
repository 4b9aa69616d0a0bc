"""Jobs over stored archives (plain, packed, keyed), the file listing and the checkpoint log."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import content_key, inflate_text, pack_frame, unpack_frame
from sluice.operators import archive_reports as ar
from sluice.operators import checkpoints as ck
from sluice.operators import payloads as pl
from sluice.operators import storage as st
from sluice.operators import validation as va
from sluice.operators.counts import count_by_payload as count_by_payload_op
from sluice.session import run_folder
from sluice.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str, *columns: str, spread: bool = False) -> DataFrame:
    """An input table reduced to ``columns`` (all when none are named). Jobs with heavy per-row work (zlib,
    JSON checks, decoding) ask for ``spread`` so that a small input still uses every core."""
    return read_table(spark, tables_dir, name, spread=spread, columns=list(columns) or None)


# --- counts ----------------------------------------------------------------------------------------------------

COUNT_RECORDS_SQL = """
SELECT 'plain' AS archive, count(*) AS rows FROM plain_archive
UNION ALL SELECT 'packed', count(*) FROM packed_archive
UNION ALL SELECT 'keyed', count(*) FROM keyed_archive
"""


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each archive, every row counted."""
    parts = [
        _t(spark, tables_dir, f"{name}_archive").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("archive"), "rows")
        for name in ("plain", "packed", "keyed")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


COUNT_BY_PAYLOAD_SQL = "SELECT decoded_body, count(*) AS count FROM plain_archive GROUP BY 1"


def count_by_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact payload text of the plain archive."""
    return count_by_payload_op(_t(spark, tables_dir, "plain_archive", "decoded_body"))


# --- payload projections ----------------------------------------------------------------------------------------

KEY_PAYLOADS_SQL = "SELECT batch_id, decoded_body, md5(decoded_body) AS md5_key FROM plain_archive"


def key_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain archive rows with their content key."""
    return pl.key_payloads(_t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body"))


PACK_PAYLOADS_SQL = """
SELECT file_path, line_no,
       unhex(CASE WHEN n <= 255 THEN 'C4' || lpad(hex(n), 2, '0') WHEN n <= 65535 THEN 'C5' || lpad(hex(n), 4, '0')
                  ELSE 'C6' || lpad(hex(n), 8, '0') END) || encode(line) AS packed
FROM (SELECT *, octet_length(encode(line)) AS n FROM landed_json_lines)
"""


def pack_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines packed into MessagePack bin frames."""
    lines = _t(spark, tables_dir, "landed_json_lines")
    return pl.pack_payloads(lines, "line", out="packed").select("file_path", "line_no", "packed")


def unpack_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed archive frames restored to text in place (null-on-error mode)."""
    return pl.unpack_payloads(_t(spark, tables_dir, "packed_archive"), on_error="null").select("batch_id", "captured_at", "decoded_body")


def deflate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain archive rows with their base64 zlib payload."""
    return pl.deflate_payloads(_t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body", spread=True))


def inflate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed archive rows with their inflated text."""
    return pl.inflate_payloads(_t(spark, tables_dir, "keyed_archive", spread=True))


def restore_keyed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed archive rows as (file, stored key, restored text)."""
    keyed = _t(spark, tables_dir, "keyed_archive", spread=True)
    return keyed.select("archive_file", "md5_hash_decoded_body", inflate_text("compressed_decoded_body").alias("decompressed_decoded_body"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A preview of ``n`` archive rows; with ``order_by`` it is the first ``n`` in that order."""
    plain = _t(spark, tables_dir, "plain_archive")
    if order_by:
        plain = plain.orderBy(*order_by)
    return plain.limit(n)


def union_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain, packed (unpacked) and keyed (inflated) archives concatenated by column name."""
    plain = _t(spark, tables_dir, "plain_archive")
    packed = pl.unpack_payloads(_t(spark, tables_dir, "packed_archive"), on_error="null")
    keyed = _t(spark, tables_dir, "keyed_archive", spread=True).select(
        "archive_file", "md5_hash_decoded_body", inflate_text("compressed_decoded_body").alias("decoded_body")
    )
    out = plain.unionByName(packed, allowMissingColumns=True).unionByName(keyed, allowMissingColumns=True)
    return out.select("batch_id", "captured_at", "decoded_body", "archive_file", "md5_hash_decoded_body")


# --- reports ------------------------------------------------------------------------------------------------------

PACKING_OVERHEAD_SQL = """
SELECT header_class, count(*) AS payloads, CAST(sum(n) AS BIGINT) AS text_bytes, CAST(sum(n + h) AS BIGINT) AS packed_bytes,
       CASE WHEN sum(n) = 0 THEN NULL ELSE 100.0 * (sum(n + h) - sum(n)) / sum(n) END AS overhead_pct
FROM (SELECT n, CASE WHEN n <= 255 THEN 'C4' WHEN n <= 65535 THEN 'C5' ELSE 'C6' END AS header_class,
             CASE WHEN n <= 255 THEN 2 WHEN n <= 65535 THEN 3 ELSE 5 END AS h
      FROM (SELECT octet_length(encode(decoded_body)) AS n FROM plain_archive WHERE decoded_body IS NOT NULL))
GROUP BY 1
"""


def packing_overhead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes the packed layout adds per header class."""
    return ar.packing_overhead(_t(spark, tables_dir, "plain_archive", "decoded_body"))


DEDUP_PAYLOADS_BY_KEY_SQL = """
SELECT md5(decoded_body) AS md5_key, decoded_body, min(batch_id) AS first_batch_id, min(captured_at) AS first_captured_at,
       count(*) AS copies
FROM plain_archive WHERE decoded_body IS NOT NULL GROUP BY decoded_body
"""


def dedup_payloads_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct archived payload with first capture and copy count."""
    return ar.dedup_payloads_by_key(_t(spark, tables_dir, "plain_archive"))


def reconcile_archive_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-by-batch comparison of the plain and packed archives."""
    return ar.reconcile_archive_layouts(_t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body"), _t(spark, tables_dir, "packed_archive", "batch_id", "decoded_body"))


def compare_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain and packed archives side by side, with stored bytes from the file listing."""
    return ar.compare_layouts(
        _t(spark, tables_dir, "plain_archive", "batch_id", "decoded_body"), _t(spark, tables_dir, "packed_archive", "batch_id", "decoded_body"), _t(spark, tables_dir, "stored_files", "path", "length")
    )


def validate_packed_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed packed values with the reason."""
    return va.validate_packed_frames(_t(spark, tables_dir, "packed_archive", "batch_id", "decoded_body"))


def verify_keyed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed rows that do not restore or whose key does not match."""
    return va.verify_keyed_archive(_t(spark, tables_dir, "keyed_archive", spread=True))


def validate_customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value-rule violations of queued customer records."""
    return va.validate_customer_records(_t(spark, tables_dir, "customer_records"))


# --- storage ------------------------------------------------------------------------------------------------------

STORAGE_FOOTPRINT_SQL = """
SELECT layout, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes, sum(length) / 1024.0 AS kb, sum(length) / 1048576.0 AS mb
FROM (SELECT split_part(path, '/', 3) AS layout, length, regexp_extract(path, '[^/]*$') AS name FROM stored_files)
WHERE name NOT LIKE '.%' AND name NOT LIKE '\\_%' ESCAPE '\\' AND length > 0 GROUP BY 1
"""


def storage_footprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored data bytes per archive layout."""
    return st.storage_footprint(_t(spark, tables_dir, "stored_files"))


STORAGE_BY_LAYOUT_AND_DAY_SQL = """
SELECT layout, day, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes
FROM (SELECT split_part(path, '/', 3) AS layout, CAST(timezone('UTC', modification_time) AS DATE) AS day, length,
             regexp_extract(path, '[^/]*$') AS name FROM stored_files)
WHERE name NOT LIKE '.%' AND name NOT LIKE '\\_%' ESCAPE '\\' GROUP BY 1, 2
"""


def storage_by_layout_and_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored data files and bytes per layout and day."""
    return st.storage_by_layout_and_day(_t(spark, tables_dir, "stored_files"))


SMALL_FILE_REPORT_SQL = """
SELECT layout, CAST(batch AS BIGINT) AS batch_id, count(*) AS files, CAST(sum(length) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE length < 131072) AS small_files
FROM (SELECT regexp_extract(path, '^/archive/([^/]+)/batch_id=([0-9]+)/([^/]+)$', 1) AS layout,
             regexp_extract(path, '^/archive/([^/]+)/batch_id=([0-9]+)/([^/]+)$', 2) AS batch,
             regexp_extract(path, '^/archive/([^/]+)/batch_id=([0-9]+)/([^/]+)$', 3) AS name, length FROM stored_files)
WHERE layout <> '' AND name NOT LIKE '.%' AND name NOT LIKE '\\_%' ESCAPE '\\' GROUP BY 1, 2
"""


def small_file_report(spark: SparkSession, tables_dir: str, threshold: int = 131_072) -> DataFrame:
    """Batch directories with their file count, bytes and small files."""
    return st.small_file_report(_t(spark, tables_dir, "stored_files"), threshold)


COMPRESSION_SAVINGS_SQL = """
SELECT o.file_name, o.length AS original_bytes, g.length AS output_bytes,
       CASE WHEN o.length = 0 THEN NULL ELSE round(100.0 * (o.length - g.length) / o.length, 2) END AS percent_saved
FROM (SELECT regexp_extract(path, '^/archive/json/([^/]+\\.json)$', 1) AS file_name, length FROM stored_files) o
JOIN (SELECT regexp_extract(path, '^/archive/gzip/([^/]+\\.json)\\.gz$', 1) AS file_name, length FROM stored_files) g
  ON o.file_name = g.file_name
WHERE o.file_name <> ''
"""


def compression_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage saved by each gzip copy against its original JSON file."""
    return st.compression_savings(_t(spark, tables_dir, "stored_files"))


# --- checkpoint log -------------------------------------------------------------------------------------------------

PENDING_AFTER_CHECKPOINT_SQL = """
WITH marks AS (
  SELECT topic, "partition", arg_max(end_offset, batch_id) AS mark FROM stream_checkpoints
  WHERE query_name = 'capture-archive' AND committed_at IS NOT NULL GROUP BY 1, 2)
SELECT b.topic, b."partition", b."offset", b.enqueued_time FROM bus_messages b
LEFT JOIN marks m ON b.topic = m.topic AND b."partition" = m."partition"
WHERE m.mark IS NULL OR b."offset" >= m.mark
"""


def pending_after_checkpoint(spark: SparkSession, tables_dir: str, query_name: str = "capture-archive") -> DataFrame:
    """Messages a restarted capture must process."""
    return ck.pending_after_checkpoint(_t(spark, tables_dir, "bus_messages", "topic", "partition", "offset", "enqueued_time"), _t(spark, tables_dir, "stream_checkpoints"), query_name)


CAPTURE_LATENCY_SQL = """
WITH captured AS (
  SELECT c.query_name, b.topic, b."partition", b."offset", min(b.enqueued_time) AS enqueued, min(c.committed_at) AS committed
  FROM bus_messages b JOIN stream_checkpoints c
    ON b.topic = c.topic AND b."partition" = c."partition" AND b."offset" >= c.start_offset AND b."offset" < c.end_offset
  WHERE c.committed_at IS NOT NULL GROUP BY 1, 2, 3, 4),
waits AS (
  SELECT query_name, topic, date_trunc('hour', enqueued) AS hour_start,
         list_sort(list((epoch_us(committed) - epoch_us(enqueued)) / 1e6)) AS w FROM captured GROUP BY 1, 2, 3)
SELECT query_name, topic, hour_start, len(w) AS messages, w[(50 * len(w) + 99) // 100] AS p50_seconds,
       w[(95 * len(w) + 99) // 100] AS p95_seconds, w[(99 * len(w) + 99) // 100] AS p99_seconds, w[-1] AS max_seconds
FROM waits
"""


def capture_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long messages waited until each capture query committed them, per topic and hour."""
    messages = _t(spark, tables_dir, "bus_messages", "topic", "partition", "offset", "enqueued_time")
    return ck.capture_latency_report(ck.capture_latencies(messages, _t(spark, tables_dir, "stream_checkpoints")))


CONSUMER_LAG_BY_PARTITION_SQL = """
WITH parts AS (SELECT DISTINCT query_name, topic, "partition" FROM stream_checkpoints),
marks AS (SELECT query_name, topic, "partition", arg_max(end_offset, batch_id) AS mark FROM stream_checkpoints
          WHERE committed_at IS NOT NULL GROUP BY 1, 2, 3),
pos AS (SELECT topic, "partition", "offset", min(enqueued_time) AS t FROM bus_messages GROUP BY 1, 2, 3)
SELECT p.query_name, p.topic, p."partition", m.mark AS committed_offset,
       (SELECT max("offset") FROM pos WHERE pos.topic = p.topic AND pos."partition" = p."partition") AS latest_offset,
       (SELECT count(*) FROM pos WHERE pos.topic = p.topic AND pos."partition" = p."partition"
          AND (m.mark IS NULL OR pos."offset" >= m.mark)) AS pending_messages,
       (SELECT min(t) FROM pos WHERE pos.topic = p.topic AND pos."partition" = p."partition"
          AND (m.mark IS NULL OR pos."offset" >= m.mark)) AS oldest_pending_time
FROM parts p LEFT JOIN marks m USING (query_name, topic, "partition")
"""


def consumer_lag_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each capture query per partition."""
    return ck.consumer_lag_by_partition(_t(spark, tables_dir, "bus_messages", "topic", "partition", "offset", "enqueued_time"), _t(spark, tables_dir, "stream_checkpoints"))


BATCH_OF_MESSAGE_SQL = """
SELECT q.query_name, b.topic, b."partition", b."offset", c.batch_id,
       CASE WHEN c.batch_id IS NULL THEN NULL ELSE c.committed_at IS NOT NULL END AS committed
FROM bus_messages b CROSS JOIN (SELECT DISTINCT query_name FROM stream_checkpoints) q
LEFT JOIN stream_checkpoints c ON c.query_name = q.query_name AND c.topic = b.topic AND c."partition" = b."partition"
     AND b."offset" >= c.start_offset AND b."offset" < c.end_offset
"""


def batch_of_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which checkpoint batch of each capture query covered each message."""
    return ck.batch_of_message(_t(spark, tables_dir, "bus_messages", "topic", "partition", "offset"), _t(spark, tables_dir, "stream_checkpoints"))


def train_compression_dictionary(spark: SparkSession, tables_dir: str, max_bytes: int = 16_384) -> DataFrame:
    """Learn a preset dictionary from archived payloads, store it beside the run, and report how much it
    shrinks per-row compression for each payload size class."""
    from sluice.operators import dictionary as dc
    from sluice.session import run_folder

    plain = _t(spark, tables_dir, "plain_archive", "decoded_body", spread=True)
    dictionary = dc.build_dictionary(dc.frequent_shingles(plain), max_bytes)
    run = run_folder(spark, "dictionary")
    spark.createDataFrame([(bytearray(dictionary),)], "dictionary binary").write.mode("overwrite").parquet(f"{run}/dictionary")
    return dc.evaluate_dictionary(plain, dictionary)


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived payloads with their sensor reading as typed fields; fields that are missing or mistyped are null."""
    archive = read_table(spark, tables_dir, "plain_archive", spread=False, columns=["batch_id", "decoded_body"])
    return pl.parse_payloads(archive, "sensor_id string, temperature double, humidity double, timestamp double")


def migrate_keyed_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move the keyed archive into a packed one that holds each verified payload once; the new archive read back.

    Rows that do not restore, or whose key is that of another text, go to ``quarantine`` beside it with the reason.
    """
    run = run_folder(spark, "migrate")
    keyed = read_table(spark, tables_dir, "keyed_archive").withColumn("text", inflate_text("compressed_decoded_body"))
    # Inflated once for both outputs.
    checked = keyed.withColumn(
        "reason",
        F.when(F.col("text").isNull(), "unreadable").when(~F.lower("md5_hash_decoded_body").eqNullSafe(content_key("text")), "key_mismatch"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    checked.where("reason IS NOT NULL").drop("text").write.parquet(f"{run}/quarantine")
    payloads = checked.where("reason IS NULL").groupBy("text").agg(F.count("*").alias("copies"), F.min("archive_file").alias("first_file"))
    packed = payloads.select(content_key("text").alias("md5_key"), pack_frame("text").alias("decoded_body"), "copies", "first_file")
    packed.write.option("compression", "zstd").parquet(f"{run}/packed")
    checked.unpersist()
    stored = spark.read.schema("md5_key string, decoded_body binary, copies bigint, first_file string").parquet(f"{run}/packed")
    return stored.withColumn("decoded_body", unpack_frame("decoded_body"))
