"""Capture of the message bus into archives with Structured Streaming.

``ArchiveCapture`` decodes every message of a micro-batch once (cached when several layouts read it) and
writes it to each layout under ``<archive_root>/<layout>/batch_id=<n>`` with overwrite:

* an empty micro-batch writes nothing (the emptiness check runs before any write);
* a replayed batch (after a crash, even between two layout writes) rewrites its own directories, so every
  delivery appears exactly once per layout;
* a failing batch fails the query, and a restart with the same checkpoint resumes after the last commit;
* an archive root is bound to one checkpoint: a new checkpoint on a root that already holds data is refused,
  since batch ids restart at 0 and would overwrite history.

Layouts: ``plain`` (text), ``packed`` (MessagePack bin frames) and ``keyed`` (deflated base64 text beside
its MD5, as gzip JSON lines, undecodable messages left out).
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice import fs
from sluice.functions import decode_body, pack_frame
from sluice.operators.broadcast import broadcast_if_small
from sluice.sinks.archives import keyed_rows, write_batch_directory, write_json_lines

LAYOUTS = ("plain", "packed", "keyed")
MARKS_SUFFIX = "_start_marks"
# File in the archive root naming the checkpoint that writes it; names starting with '_' are not data.
BINDING_FILE = "_capture_checkpoint"


class CaptureRefused(RuntimeError):
    """Raised when a new checkpoint would write over an archive that already holds data."""


@dataclass
class ArchiveCapture:
    archive_root: str
    checkpoint: str
    layouts: tuple[str, ...] = ("plain", "packed")
    codec: str = "zstd"
    on_error: str = "null"
    keyed_level: int = -1
    skip_backlog: bool = False
    # Spread a micro-batch read as fewer partitions than this over this many tasks before decoding (a
    # source made of a few large files, each one row group, would otherwise decode in one task).
    spread_to: int | None = None
    # Called between two layout writes with (layout, batch_id); lets callers stop a batch midway.
    between_writes: Callable[[str, int], None] | None = field(default=None, repr=False)

    # Seconds that each micro-batch of this object's runs took to archive, by batch id.
    batch_seconds: dict[int, float] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        unknown = set(self.layouts) - set(LAYOUTS)
        if unknown:
            raise ValueError(f"unknown layouts {sorted(unknown)}")
        self.archive_root = self.archive_root.rstrip("/")
        self.checkpoint = self.checkpoint.rstrip("/")

    # -- paths -------------------------------------------------------------------------------------------
    def layout_root(self, layout: str) -> str:
        return f"{self.archive_root}/{layout}"

    @property
    def marks_path(self) -> str:
        return self.checkpoint + MARKS_SUFFIX

    # -- batch writer --------------------------------------------------------------------------------------
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The emptiness check reads at most one raw row and runs before any write.
        if batch.isEmpty():
            return
        began = time.monotonic()
        if self.spread_to and batch.rdd.getNumPartitions() < self.spread_to:
            batch = batch.repartition(self.spread_to)
        captured_at = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        texts = batch.select(decode_body("body", self.on_error).alias("decoded_body"), captured_at.alias("captured_at"))
        shared = len(self.layouts) > 1
        if shared:
            # Every layout reads the same decoded batch; decode it once.
            texts.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for i, layout in enumerate(self.layouts):
                if i and self.between_writes is not None:
                    self.between_writes(layout, batch_id)
                self._write_layout(texts, layout, batch_id)
        finally:
            if shared:
                texts.unpersist()
        self.batch_seconds[batch_id] = time.monotonic() - began

    def _write_layout(self, texts: DataFrame, layout: str, batch_id: int) -> None:
        root = self.layout_root(layout)
        if layout == "plain":
            write_batch_directory(texts, root, batch_id, self.codec)
        elif layout == "packed":
            write_batch_directory(texts.select(pack_frame("decoded_body").alias("decoded_body"), "captured_at"), root, batch_id, self.codec)
        else:
            write_json_lines(keyed_rows(texts, level=self.keyed_level), f"{root}/batch_id={int(batch_id)}", compression="gzip")

    # -- lifecycle -------------------------------------------------------------------------------------------
    def is_new(self, spark: SparkSession) -> bool:
        return not fs.exists(spark, f"{self.checkpoint}/offsets")

    def check_binding(self, spark: SparkSession) -> None:
        """Bind the archive root to this capture's checkpoint, refusing a new checkpoint on a root that already
        holds data and any checkpoint other than the one the root is bound to."""
        binding = f"{self.archive_root}/{BINDING_FILE}"
        bound_to = fs.read_text(spark, binding)
        if bound_to is not None and bound_to.strip() != self.checkpoint:
            raise CaptureRefused(f"archive {self.archive_root} is written by the capture checkpointed at {bound_to.strip()}")
        if self.is_new(spark) and any(fs.holds_data(spark, self.layout_root(l)) for l in self.layouts):
            raise CaptureRefused(
                f"archive {self.archive_root} already holds data; resume with its checkpoint or use a new root"
            )
        if bound_to is None:
            fs.write_text(spark, binding, self.checkpoint)

    def save_start_marks(self, messages_now: DataFrame) -> None:
        """Record, per (topic, partition), the highest offset already on the bus when a new capture starts."""
        marks = messages_now.groupBy("topic", "partition").agg(F.max("offset").alias("start_mark"))
        marks.write.mode("overwrite").parquet(self.marks_path)

    def _after_marks(self, spark: SparkSession, stream: DataFrame) -> DataFrame:
        # One row per topic partition: broadcast into the stream once its size is checked.
        marks = spark.read.parquet(self.marks_path)
        joined = stream.join(broadcast_if_small(marks), ["topic", "partition"], "left")
        return joined.where(F.col("start_mark").isNull() | (F.col("offset") > F.col("start_mark"))).drop("start_mark")

    def start(
        self,
        stream: DataFrame,
        backlog: DataFrame | None = None,
        trigger: dict | None = None,
        query_name: str | None = None,
    ) -> StreamingQuery:
        """Start the capture. ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: availableNow).

        With ``skip_backlog`` a new capture first saves the bus's current high-water marks from ``backlog``
        (a bounded read of the same bus) and then only archives messages above them.
        """
        spark = stream.sparkSession
        self.check_binding(spark)
        if self.skip_backlog:
            if self.is_new(spark) and not fs.exists(spark, self.marks_path):
                if backlog is None:
                    raise ValueError("skip_backlog needs the bus's current messages to save start marks")
                self.save_start_marks(backlog)
            stream = self._after_marks(spark, stream)
        writer = stream.writeStream.foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return writer.start()

    def run_available(self, stream: DataFrame, backlog: DataFrame | None = None) -> list[dict]:
        """Capture everything available now and return when it is archived; errors propagate.

        Returns the query's progress reports (one small dict per recent micro-batch).
        """
        query = self.start(stream, backlog=backlog)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        return list(query.recentProgress)

    def read_layout(self, spark: SparkSession, layout: str) -> DataFrame:
        """One layout read back as (batch_id, decoded_body) text; packed frames and keyed bodies are restored.

        A capture that has found no messages yet has written nothing, and gives no rows.
        """
        from sluice.sources.archives import restore_archive

        if not fs.exists(spark, self.layout_root(layout)):
            named = "archive_file string, md5_hash_decoded_body string" if layout == "keyed" else "batch_id bigint"
            return spark.createDataFrame([], f"{named}, decoded_body string")
        return restore_archive(spark, self.layout_root(layout), layout)
