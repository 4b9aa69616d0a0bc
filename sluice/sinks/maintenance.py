"""Table maintenance without a transactional table format: compaction, keyed inserts and count merges.

* ``compact_batch_directories`` rewrites the ``batch_id=<n>`` directories captured since the last compaction into about
  ``bytes / target`` files each. Readers turn to the new files once all are whole; until then, and if the job fails,
  they read the captured ones, which compaction leaves in place.
* ``insert_new_by_key`` appends only rows whose key is not in the table yet; existing files are not touched.
* ``merge_counts`` appends changes of counts and ``read_counts`` sums them, so a merge leaves existing files as they
  are; ``fold_counts`` writes a table with many changes anew.
* ``repair_layouts`` rebuilds batches that one archive layout lacks, or holds damaged, from the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.functions import frame_problem, pack_frame, unpack_frame
from sluice.operators.broadcast import broadcast_if_small
from sluice.operators.storage import is_data_file, list_files
from sluice.sinks.archives import write_batch_directories
from sluice.sources.archives import PACKED_SCHEMA, PLAIN_SCHEMA, compacted_folders, scan_parquet_archive


def compact_batch_directories(
    spark: SparkSession,
    root: str,
    schema,
    target_file_bytes: int = 134_217_728,
    codec: str = "zstd",
    through: int | None = None,
) -> int | None:
    """Rewrite each batch directory of a Parquet archive into fewer files; rows and values are unchanged.

    Each call takes the batches after those compacted before, up to ``through`` (default: all), so its cost grows with
    new batches only. A batch that may still be written must come after ``through``. One compaction runs at a time.
    Returns the last compacted batch, or None. The captured directories up to it are no longer read by new scans and
    can be removed by the caller when earlier scans have ended.
    """
    root = root.rstrip("/")
    earlier = compacted_folders(spark, root)
    done = fs.output_number(earlier[-1]) if earlier else None
    batch = F.regexp_extract("path", r"batch_id=(\d+)/", 1).cast("bigint")
    data = list_files(spark, root).where(is_data_file() & batch.isNotNull())
    if done is not None:
        data = data.where(batch > done)
    if through is not None:
        data = data.where(batch <= through)
    per_batch = data.select(
        batch.alias("batch_id"), "length"
    ).groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    # One row per batch directory: the number of output files it gets (never more than it has now).
    plan = per_batch.select(
        "batch_id",
        F.least(F.col("files"), F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_file_bytes)))).cast("int").alias("slots"),
    )
    rows = spark.read.schema(schema).option("basePath", root).parquet(root)
    # Every slot is a shuffle partition of its own, so no file receives the rows of two.
    before = F.sum("slots").over(Window.orderBy("batch_id")) - F.col("slots")
    numbered = plan.select("batch_id", "slots", before.cast("int").alias("first_slot"))
    total, last = plan.agg(F.sum("slots"), F.max("batch_id")).first()
    if last is None:
        return done
    columns = [F.col(c) for c in schema.fieldNames() if c != "batch_id"]
    slot = F.pmod(F.xxhash64(*columns, "row_in_scan"), F.col("slots")).cast("int")
    slotted = rows.withColumn("row_in_scan", F.monotonically_increasing_id()).join(numbered, "batch_id").withColumn("slot", F.col("first_slot") + slot)
    (
        slotted.repartitionById(total, "slot")
        .drop("slot", "slots", "first_slot", "row_in_scan")
        .write.mode("errorifexists")
        .option("compression", codec)
        .partitionBy("batch_id")
        .parquet(f"{root}/_compacted/{last}-{uuid.uuid4().hex[:8]}")
    )
    return last


def insert_new_by_key(
    table: DataFrame,
    candidates: DataFrame,
    key: str,
    table_key: str,
    path: str,
    fmt: str = "json",
    options: dict | None = None,
    build=None,
) -> None:
    """Append the candidates whose key (compared without case) is absent from the table's keys.

    Only keys are joined; ``build`` (DataFrame -> DataFrame) then turns the surviving candidates into the
    rows to append, so costly encoding runs on new rows only.
    """
    existing = table.select(F.lower(F.col(table_key)).alias("_k")).distinct()
    new = candidates.join(existing, F.lower(candidates[key]) == existing["_k"], "left_anti")
    rows = build(new) if build is not None else new
    rows.write.format(fmt).options(**(options or {})).mode("append").save(path)


def merge_counts(new_counts: DataFrame, path: str) -> None:
    """Add counts (a key column and ``count``) to a count table, which may not exist yet.

    The new counts are appended as changes, so the cost grows with them and not with the table.
    """
    new_counts.write.mode("append").parquet(path)


def read_counts(spark: SparkSession, path: str, key: str = "decoded_body") -> DataFrame:
    """The current count of each key: the sum of its changes. Null is a key of its own."""
    return spark.read.parquet(path).groupBy(key).agg(F.sum("count").cast("bigint").alias("count"))


def fold_counts(spark: SparkSession, path: str, target: str, key: str = "decoded_body") -> None:
    """Write the count table at ``path`` to ``target``, a new folder, with one row per key again."""
    read_counts(spark, path, key).write.mode("errorifexists").parquet(target)


def repair_layouts(spark: SparkSession, plain_root: str, packed_root: str) -> DataFrame:
    """Make good what an interrupted capture left undone in its plain and packed archives, each from the other.

    A batch that the packed archive lacks, or holds with a malformed frame, is written anew from the plain one; a batch
    that only the packed archive has is added to the plain one. Directories of other batches are not touched, so a
    second repair finds nothing to do. Returns the repaired batches as (batch_id, layout).
    """

    def scan(root: str, schema: T.StructType) -> DataFrame:
        return scan_parquet_archive(spark, root, T.StructType([*schema, T.StructField("captured_at", T.TimestampType())]))

    held = scan(plain_root, PLAIN_SCHEMA).groupBy("batch_id").agg(F.lit(True).alias("in_plain"))
    problem = frame_problem("decoded_body").isNotNull()
    frames = scan(packed_root, PACKED_SCHEMA).groupBy("batch_id").agg(F.max(problem).alias("damaged"))
    layout = F.when(F.col("in_plain").isNull(), "plain").when(F.coalesce("damaged", F.lit(True)), "packed")
    # One row per batch, stored since the repair changes what the list was made from.
    listed = f"{packed_root.rstrip('/')}.repaired-{uuid.uuid4().hex[:8]}"
    held.join(frames, "batch_id", "full").select("batch_id", layout.alias("layout")).where("layout IS NOT NULL").write.parquet(listed)
    faults = spark.read.schema("batch_id bigint, layout string").parquet(listed)

    def rewrite(layout: str, root: str, source: str, schema: T.StructType, body: Column) -> None:
        batches = faults.where(F.col("layout") == layout).select("batch_id")
        if not batches.isEmpty():
            rows = scan(source, schema).join(broadcast_if_small(batches), "batch_id")
            write_batch_directories(rows.withColumn("decoded_body", body), root)

    rewrite("packed", packed_root, plain_root, PLAIN_SCHEMA, pack_frame("decoded_body"))
    rewrite("plain", plain_root, packed_root, PACKED_SCHEMA, unpack_frame("decoded_body"))
    return faults
