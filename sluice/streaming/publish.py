"""Publishing: encode records as wire messages and send them in rounds at a paced rate.

* ``encode_records`` turns any typed rows into base64 JSON bodies (a one-element array per record, nulls
  written explicitly), entirely in JVM expressions.
* ``paced_messages`` lets messages through in rounds, with a pause after each. Spark's writers take rows as they
  come, so any sink behind it is fed at that rate, and one job publishes all rounds. Errors stop the job.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import encode_body

DEFAULT_EVENTS_PER_ROUND = 1_000
DEFAULT_TARGET_PER_MINUTE = 100_000
DEFAULT_MAX_BYTES = 1_048_576


def record_json(columns: list[str]):
    """JSON text of a one-element array holding the given columns as one record; nulls written as null."""
    return F.to_json(F.array(F.struct(*columns)), {"ignoreNullFields": "false"})


def encode_records(records: DataFrame, exclude: list[str], keep: list[str] | None = None) -> DataFrame:
    """Wire bodies for typed records: base64 of the UTF-8 JSON of ``[record]`` without the ``exclude`` columns."""
    fields = [c for c in records.columns if c not in exclude]
    return records.select(*(keep or []), encode_body(record_json(fields)).alias("body"))


def paced_messages(
    messages: DataFrame,
    topic: str,
    senders: int,
    round_column: str | None = None,
    order: tuple[str, ...] = (),
    events_per_round: int = DEFAULT_EVENTS_PER_ROUND,
    target_per_minute: int = DEFAULT_TARGET_PER_MINUTE,
) -> DataFrame:
    """``messages`` (body and more) as messages of ``topic``, let through round by round.

    They are dealt to ``senders`` tasks. Each fills the topic partition of its number, with offsets from 0. A round is
    ``events_per_round`` messages, or else all with one value in ``round_column``, which go to one sender in the
    ``order`` of those columns. After each round its sender pauses
    for 60 seconds x round size x senders / ``target_per_minute``; a round cut short by the end counts as full. So all
    senders together never pass the target. ``timestamp`` is the time at which a round was sent.
    """
    dealt = messages.repartition(senders, *([round_column] if round_column else []))
    if round_column:
        dealt = dealt.sortWithinPartitions(round_column, *order)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        sender, sent, held = TaskContext.get().partitionId(), 0, 0
        last = None

        def pause() -> None:
            nonlocal held
            time.sleep(60 * senders * (held if round_column else events_per_round) / target_per_minute)
            held = 0

        for batch in batches:
            if round_column:
                values = [last, *batch.column(round_column).to_pylist()]
                ends = [i for i in range(batch.num_rows) if (i or held) and values[i] != values[i + 1]]
                last = values[-1]
            else:
                ends = list(range(events_per_round - held, batch.num_rows, events_per_round))
            for begin, end in zip([0, *ends], [*ends, batch.num_rows]):
                if begin in ends and held:
                    pause()
                if part := end - begin:
                    now = pa.scalar(datetime.now(timezone.utc), pa.timestamp("us", "UTC"))
                    places = [pa.repeat(topic, part), pa.repeat(pa.scalar(sender, pa.int32()), part), pa.array(np.arange(sent, sent + part)), pa.repeat(now, part)]
                    yield pa.record_batch([*places, *batch.slice(begin, part).columns], ["topic", "partition", "offset", "timestamp", *batch.schema.names])
                    sent, held = sent + part, held + part
        if held:
            pause()

    schema = T.StructType().add("topic", T.StringType()).add("partition", T.IntegerType()).add("offset", T.LongType()).add("timestamp", T.TimestampType())
    return dealt.mapInArrow(send, T.StructType([*schema, *messages.schema]))
