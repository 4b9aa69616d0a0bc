"""Publishing jobs: encode records and archived payloads as wire messages and send them in paced rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import encode_body, utf8_length
from sluice.session import run_folder
from sluice.sources.bus import publish_to_bus
from sluice.sources.tables import read_table
from sluice.operators.next_fit import next_fit_batches
from sluice.streaming import publish as pb

REPLAY_TOPIC = "archive-replay"
CUSTOMER_TOPIC = "customer-events"


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queued customer records as wire messages (base64 of the JSON of a one-element array)."""
    records = read_table(spark, tables_dir, "customer_records")
    return pb.encode_records(records, exclude=["round_no", "seq_in_round"], keep=["round_no", "seq_in_round"])


def assign_send_batches(spark: SparkSession, tables_dir: str, max_bytes: int = pb.DEFAULT_MAX_BYTES) -> DataFrame:
    """Send batches of each landed file's lines (one send round per file) by next-fit under a byte cap."""
    lines = read_table(spark, tables_dir, "landed_json_lines")
    n = utf8_length("line")
    sized = lines.select("file_path", "line_no", (F.lit(4) * F.ceil(n / F.lit(3))).cast("bigint").alias("message_bytes"))
    return next_fit_batches(sized, ["file_path"], ["line_no"], "message_bytes", max_bytes)


PUBLISHED_BODIES_SQL = """
SELECT encode(to_base64(encode(decoded_body))) AS body FROM plain_archive WHERE decoded_body IS NOT NULL
"""


def publish_events(
    spark: SparkSession,
    tables_dir: str,
    num_events_per_batch: int = pb.DEFAULT_EVENTS_PER_ROUND,
    target_events_per_minute: int = pb.DEFAULT_TARGET_PER_MINUTE,
    total_events: int | None = None,
) -> DataFrame:
    """Send archived payload texts (non-null) as base64 messages in paced rounds, up to an exact total."""
    texts = read_table(spark, tables_dir, "plain_archive").where(F.col("decoded_body").isNotNull())
    messages = texts.select(F.lit(None).cast("string").alias("partition_key"), F.col("decoded_body").alias("body"))
    if total_events is not None:
        messages = messages.limit(int(total_events))
    topic = run_folder(spark, "publish")
    sent = pb.paced_messages(
        messages, REPLAY_TOPIC, spark.sparkContext.defaultParallelism, events_per_round=num_events_per_batch, target_per_minute=target_events_per_minute
    )
    # Texts take less room than their base64, so they are encoded after they have been dealt to the senders.
    publish_to_bus(sent.withColumn("body", encode_body("body")), topic)
    return spark.read.schema("body binary").parquet(topic)


def publish_customer_events(
    spark: SparkSession,
    tables_dir: str,
    max_bytes: int = pb.DEFAULT_MAX_BYTES,
    target_events_per_minute: int = pb.DEFAULT_TARGET_PER_MINUTE,
) -> DataFrame:
    """Publish queued customer records in rounds, each in order and split into byte-capped send batches."""
    records = read_table(spark, tables_dir, "customer_records")

    def sized(rows: DataFrame) -> DataFrame:
        encoded = pb.encode_records(rows, exclude=["round_no", "seq_in_round"], keep=["round_no", "seq_in_round"])
        return encoded.withColumn("message_bytes", F.octet_length("body"))

    batched = next_fit_batches(records, ["round_no"], ["seq_in_round"], "message_bytes", max_bytes, prepare=sized).drop("message_bytes")
    topic = run_folder(spark, "publishcust")
    sent = pb.paced_messages(
        batched.withColumn("partition_key", F.lit(None).cast("string")), CUSTOMER_TOPIC, spark.sparkContext.defaultParallelism,
        "round_no", ("seq_in_round",), target_per_minute=target_events_per_minute,
    )
    publish_to_bus(sent, topic, extra_columns=("round_no", "seq_in_round", "send_batch"))
    return spark.read.schema("round_no bigint, seq_in_round int, send_batch int, body binary").parquet(topic)
