"""Jobs over the landed bus table: traffic, payload sizes, frequencies, validation, payload extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import bus_reports as br
from sluice.operators import payload_json as pj
from sluice.operators import validation as va
from sluice.operators.payloads import decode_events as decode_op
from sluice.operators.payloads import select_payload as select_op
from sluice.operators.sensor_scores import score_readings
from sluice.plans.sql_common import DECODED_BUS_DUCKDB
from sluice.sources.tables import read_table


POSITION = ["topic", "partition", "offset"]


def _bus(spark: SparkSession, tables_dir: str, *columns: str, spread: bool = True, topic: str | None = None) -> DataFrame:
    """The bus table, reduced to ``columns`` and one ``topic`` when given; spread over all cores when small."""
    where = F.col("topic") == F.lit(topic) if topic else None
    return read_table(spark, tables_dir, "bus_messages", spread=spread, columns=list(columns) or None, where=where)


# --- decoding -----------------------------------------------------------------------------------------------

DECODE_EVENTS_SQL = f"""
SELECT topic, "partition", "offset", enqueued_time, partition_key, body, decoded_text AS decoded_body FROM ({DECODED_BUS_DUCKDB})
"""


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bus message with its decoded payload text (null-on-error mode)."""
    return decode_op(_bus(spark, tables_dir), on_error="null")


SELECT_PAYLOAD_SQL = f"SELECT decoded_text AS decoded_body FROM ({DECODED_BUS_DUCKDB})"


def select_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the decoded payload of every message, duplicates kept."""
    return select_op(decode_op(_bus(spark, tables_dir, "body"), on_error="null"))


# --- traffic and sizes -------------------------------------------------------------------------------------

HOT_PARTITION_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, partition_key) AS INTEGER) AS rank, partition_key, deliveries,
       deliveries / (SELECT count(*) FROM bus_messages) AS share
FROM (SELECT partition_key, count(*) AS deliveries FROM bus_messages WHERE partition_key IS NOT NULL GROUP BY 1)
ORDER BY deliveries DESC, partition_key LIMIT 10
"""


def hot_partition_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten partition keys carrying most deliveries, with their share of all traffic."""
    return br.hot_partition_keys(_bus(spark, tables_dir, "partition_key", spread=False))


PAYLOAD_SIZE_STATS_SQL = f"""
SELECT topic, count(*) AS messages, count(n) AS decoded, min(n) AS min_bytes, max(n) AS max_bytes, avg(n) AS avg_bytes,
       CAST(sum(n) AS BIGINT) AS total_bytes, count(*) FILTER (WHERE n <= 255) AS small_payloads,
       count(*) FILTER (WHERE n > 255 AND n <= 65535) AS medium_payloads, count(*) FILTER (WHERE n > 65535) AS large_payloads
FROM (SELECT topic, octet_length(encode(decoded_text)) AS n FROM ({DECODED_BUS_DUCKDB})) GROUP BY topic
"""


def payload_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload size statistics per topic, with counts per packing header class."""
    return br.payload_size_stats(_bus(spark, tables_dir, "topic", "body"))


def payload_size_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of decoded payload size per topic."""
    return br.payload_size_percentiles(_bus(spark, tables_dir, "topic", "body"))


def approx_distinct_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct payload texts per topic and UTC day."""
    return br.approx_distinct_payloads(_bus(spark, tables_dir, "topic", "enqueued_time", "body"))


def heavy_hitter_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent payload texts, from a frequent-items sketch."""
    return br.heavy_hitter_payloads(_bus(spark, tables_dir, "body"))


LARGEST_PAYLOADS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY payload_bytes DESC, topic, "partition", "offset") AS INTEGER) AS rank,
       topic, "partition", "offset", payload_bytes
FROM (SELECT topic, "partition", "offset", max(octet_length(encode(decoded_text))) AS payload_bytes
      FROM ({DECODED_BUS_DUCKDB}) WHERE decoded_text IS NOT NULL GROUP BY 1, 2, 3)
ORDER BY payload_bytes DESC, topic, "partition", "offset" LIMIT 10
"""


def largest_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest decodable payloads, one per bus position."""
    return br.largest_payloads(_bus(spark, tables_dir, *POSITION, "body"))


REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries FROM bus_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bus positions delivered more than once."""
    return br.redelivered_messages(_bus(spark, tables_dir, *POSITION, spread=False))


# --- validation -----------------------------------------------------------------------------------------------

def message_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries and distinct positions per topic and validation outcome."""
    return va.message_error_summary(_bus(spark, tables_dir, *POSITION, "body"))


# --- payload extraction ---------------------------------------------------------------------------------------

def explode_purchase_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per purchase in customer-event payloads."""
    return pj.explode_purchase_history(_bus(spark, tables_dir, *POSITION, "body", topic=pj.CUSTOMER_TOPIC))


def order_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-tracking entries and payloads per status."""
    return pj.order_status_counts(_bus(spark, tables_dir, *POSITION, "body", topic=pj.CUSTOMER_TOPIC))


def sensor_readings_from_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sensor readings with event time."""
    return pj.sensor_readings(_bus(spark, tables_dir, *POSITION, "partition_key", "enqueued_time", "body", topic=pj.SENSOR_TOPIC))


def late_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor readings that reached the bus more than an hour after they were taken."""
    return pj.late_sensor_readings(pj.sensor_readings(_bus(spark, tables_dir, *POSITION, "partition_key", "enqueued_time", "body", topic=pj.SENSOR_TOPIC)))


def sensor_minute_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sensor, per-minute averages of temperature and humidity over event time."""
    return pj.sensor_minute_averages(pj.sensor_readings(_bus(spark, tables_dir, *POSITION, "partition_key", "enqueued_time", "body", topic=pj.SENSOR_TOPIC)))


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of more than six hours in which a sensor took no readings, late uploads counted."""
    return pj.sensor_outages(pj.delivered_readings(_bus(spark, tables_dir, *POSITION, "partition_key", "enqueued_time", "body", topic=pj.SENSOR_TOPIC)))


def score_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each temperature reading scored against the same sensor's preceding day, to find faulty sensors."""
    readings = pj.sensor_readings(_bus(spark, tables_dir, *POSITION, "partition_key", "enqueued_time", "body", topic=pj.SENSOR_TOPIC))
    return score_readings(readings)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level field profile of the JSON payloads per topic."""
    return pj.payload_field_profile(_bus(spark, tables_dir, *POSITION, "body"))



def forecast_ingest_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly messages and payload bytes per topic forecast for the day after the bus history."""
    from sluice.operators.forecast import forecast_next_day

    return forecast_next_day(_bus(spark, tables_dir, "topic", "enqueued_time", "body"))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields per topic and day, marked new, steady or gone against the previous day."""
    return pj.payload_schema_drift(_bus(spark, tables_dir, *POSITION, "enqueued_time", "body"))
