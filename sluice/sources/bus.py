"""The message bus as a Spark source.

A bus message has a fixed transport schema modelled on Spark's Kafka source: ``topic``, ``partition``,
``offset``, ``timestamp`` (broker time), ``partition_key`` and the opaque ``body``. ``read_bus_stream``
subscribes through any Spark streaming format; options pass through unchanged, and a format whose connector is
not installed fails in Spark's own lookup rather than falling back to something else.

The file transport (format ``parquet`` over a folder) is the offline bus: ``publish_to_bus`` appends
messages as Parquet files, and the file stream source reads them in arrival order. It lets captures run and
be tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs

BUS_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)
BUS_COLUMNS = [f.name for f in BUS_SCHEMA.fields]

# Compressed size of the row groups in the file transport's files. Tasks can share a file by its row groups, so a large
# file of a few groups would be decoded by a few tasks.
ROW_GROUP_BYTES = 8 << 20

# Formats whose rows already carry Kafka's column names (value, key, ...).
KAFKA_LIKE = ("kafka",)


def normalise_bus(df: DataFrame, fmt: str) -> DataFrame:
    """Rename a source's columns to the bus schema."""
    if fmt in KAFKA_LIKE:
        return df.select(
            "topic", "partition", "offset", "timestamp",
            F.col("key").cast("string").alias("partition_key"), F.col("value").alias("body"),
        )
    return df.select(*BUS_COLUMNS)


def read_bus_stream(spark: SparkSession, fmt: str = "parquet", path: str | None = None, options: dict | None = None) -> DataFrame:
    """Subscribe to the bus and yield every message as an unbounded table with the bus schema.

    The schema is declared for file transports and fixed by the connector for brokers; it is never inferred.
    """
    reader = spark.readStream.format(fmt).options(**{k: str(v) for k, v in (options or {}).items()})
    if fmt not in KAFKA_LIKE:
        reader = reader.schema(BUS_SCHEMA)
    df = reader.load(path) if path is not None else reader.load()
    return normalise_bus(df, fmt)


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)


def landed_table_stream(spark: SparkSession, table_path: str, options: dict | None = None) -> DataFrame:
    """A stored landed-message table (``enqueued_time`` as broker time) read in place as a bus stream.

    The file stream source reads folders. A table stored as a folder of part files is streamed itself; for one
    stored as a single file its folder is watched with a filter on the file's name. Nothing is copied.
    """
    path, opts = table_path.rstrip("/"), {k: str(v) for k, v in (options or {}).items()}
    if not fs.is_folder(spark, path):
        path, name = path.rsplit("/", 1)
        opts = {"pathGlobFilter": name, **opts}
    return landed_messages(spark.readStream.schema(LANDED_SCHEMA).options(**opts).parquet(path))


def read_bus(spark: SparkSession, path: str) -> DataFrame:
    """The file transport's messages as a bounded table."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def landed_messages(messages: DataFrame) -> DataFrame:
    """Rows of a landed-message table (``enqueued_time`` as broker time) in the bus schema."""
    return messages.select(
        "topic", "partition", "offset", F.col("enqueued_time").alias("timestamp"), "partition_key", "body"
    )


def publish_to_bus(messages: DataFrame, path: str, max_records_per_file: int | None = None, extra_columns: tuple[str, ...] = ()) -> None:
    """Append bus-schema rows to the file transport at ``path`` as one new set of files.

    ``extra_columns`` travel with each message like broker headers; stream readers with the bus schema
    ignore them.
    """
    writer = messages.select(*BUS_COLUMNS, *extra_columns).write.mode("append").option("parquet.block.size", str(ROW_GROUP_BYTES))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)
