"""Exact next-fit packing of ordered messages into byte-capped batches, in parallel and without retries.

Next-fit is sequential: a message opens a new batch when it does not fit in the open one. But all that a run of
messages needs to know of those before it is how full the open batch is. So rows are put in order and cut into chunks
of bounded size, and each chunk works out a transition: for every fill it may start with, the batches it opens and the
fill it leaves. Fills that lead to the same first new batch have the same outcome, so a transition is a short table.

Transitions are then chained in order, which handles a few numbers for each chunk, and every chunk numbers its own
messages from the fill it really starts with. Every message is read twice, whatever the sizes are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder

CHUNK_ROWS = 10_000
CHUNK_BYTES = 16 << 20
NUMBERS = T.ArrayType(T.IntegerType())


def transition(sizes: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(limits, batches, fills) of a run of messages, none above ``cap``.

    A start fill above ``limits[i]``, but not above the limits before it, opens ``batches[i]`` batches and leaves the
    last one at ``fills[i]``. A fill within all limits leaves room for the whole run. Limits fall.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    # Where the batch is full that begins with each message.
    following = np.searchsorted(ends, ends[:-1] + cap, "right") - 1
    batches, fills = np.ones(len(sizes), np.int64), ends[-1] - ends[:-1]
    for i in range(len(sizes) - 1, -1, -1):
        if (then := following[i]) < len(sizes):
            batches[i], fills[i] = batches[then] + 1, fills[then]
    limits = cap - ends[1:]
    # A message is the first that does not fit for some fill if its limit is below all others and one was not passed yet.
    before = np.concatenate([[cap], limits[:-1]])
    first = (limits < before) & (before >= 0)
    return limits[first], batches[first], fills[first]


def numbers_from(sizes: np.ndarray, cap: int, fill: int, batch: int) -> np.ndarray:
    """The batch of each message, where batch number ``batch`` is open and holds ``fill`` bytes."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    numbers, begin, room = np.empty(len(sizes), np.int32), 0, cap - fill
    while begin < len(sizes):
        end = int(np.searchsorted(ends, ends[begin] + room, "right")) - 1
        numbers[begin:end] = batch
        begin, room, batch = end, cap, batch + 1
    return numbers


def _chunks(rows: DataFrame, group: list[str], size: str, cap: int, chunk_rows: int) -> DataFrame:
    """Ordered ``rows`` as chunks of one group each: an array of rows, their sizes and their transition.

    Groups may be small, so all chunks of a batch are passed on together.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            # Spark's batches are bounded by rows; wide rows are cut further by what they take up.
            step = max(1, min(chunk_rows, int(batch.num_rows * CHUNK_BYTES / max(1, batch.nbytes))))
            keys = batch.select(group).to_pandas()
            new = ((keys != keys.shift()) & ~(keys.isna() & keys.shift().isna())).any(axis=1).to_numpy()
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                begins = np.flatnonzero(new[at : at + step] | (np.arange(len(part)) == 0))
                offsets = pa.array([*begins, len(part)], pa.int32())
                sizes = part.column(size).to_numpy(zero_copy_only=False).astype(np.int64)
                whole = pa.StructArray.from_arrays(part.columns, fields=list(part.schema))
                lists = [pa.ListArray.from_arrays(offsets, x) for x in (whole, pa.array(sizes))]
                numbers = [np.add.reduceat(sizes, begins), np.maximum.reduceat(sizes, begins)]
                transitions = zip(*(transition(run, cap) for run in np.split(sizes, begins[1:])))
                columns = [pa.array(chunk + np.arange(len(begins))), *lists, *map(pa.array, numbers), *(pa.array(x, pa.list_(pa.int64())) for x in transitions)]
                yield pa.record_batch(
                    [*(part.column(c).take(pa.array(begins)) for c in group), *columns],
                    [*group, "__chunk", "__rows", "__sizes", "__total", "__largest", "__limits", "__batches", "__fills"],
                )
                chunk += len(begins)

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([rows.schema[c] for c in group]).add("__chunk", T.LongType()).add("__rows", T.ArrayType(rows.schema)).add("__sizes", longs)
    schema = schema.add("__total", T.LongType()).add("__largest", T.LongType()).add("__limits", longs).add("__batches", longs).add("__fills", longs)
    return rows.mapInArrow(cut, schema)


def _starts(chunks: DataFrame, group: list[str]) -> DataFrame:
    """(chunk, fill, batch) at the start of every chunk, from the transitions of its group in order."""
    columns = ["__chunk", "__total", "__limits", "__batches", "__fills"]
    ordered = chunks.select(F.struct(*group).alias("__group"), *columns).repartition("__group").sortWithinPartitions("__group", "__chunk")

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, fill, number = None, 0, 0
        for batch in batches:
            found = []
            for of, chunk, total, limits, opened, fills in zip(*(column.to_pylist() for column in batch.columns)):
                if of != now:
                    now, fill, number = of, 0, 0
                found.append((chunk, fill, number))
                passed = next((i for i, limit in enumerate(limits) if fill > limit), None)
                fill, number = (fill + total, number) if passed is None else (fills[passed], number + opened[passed])
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["__chunk", "__fill", "__batch"])

    return ordered.mapInArrow(chain, "__chunk bigint, __fill bigint, __batch bigint")


def next_fit_batches(
    df: DataFrame,
    group: list[str],
    order: list[str],
    size: str,
    max_bytes: int,
    out: str = "send_batch",
    chunk_rows: int = CHUNK_ROWS,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Number batches from 0 within each group by next-fit packing of ``size`` under ``max_bytes``.

    A message that would push the open batch over the cap closes it and opens the next; a message larger
    than the cap fails the job. One row per input row; an empty table gives no rows.

    To find even ranges, Spark works out ``df`` once more before it deals out the rows. Costly columns, which may include
    ``size``, are better added by ``prepare``: it gets the dealt rows and gives those to number, with ``group`` and ``order``.
    """
    spark = df.sparkSession
    work = run_folder(spark, "nextfit")
    dealt = df.repartitionByRange(*group, *order)
    ordered = (prepare(dealt) if prepare else dealt).sortWithinPartitions(*group, *order)
    _chunks(ordered, group, size, max_bytes, chunk_rows).write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    if not chunks.where(F.col("__largest") > max_bytes).isEmpty():
        raise ValueError(f"a message exceeds the {max_bytes}-byte batch limit")
    _starts(chunks, group).write.parquet(f"{work}/starts")
    starts = broadcast_if_small(spark.read.parquet(f"{work}/starts"))

    @F.pandas_udf(NUMBERS)
    def numbers(sizes: pd.Series, fills: pd.Series, batches: pd.Series) -> pd.Series:
        return pd.Series([numbers_from(s, max_bytes, fill, batch) for s, fill, batch in zip(sizes, fills, batches)])

    numbered = chunks.join(starts, "__chunk").select("__rows", numbers("__sizes", "__fill", "__batch").alias("__numbers"))
    rows = numbered.select(F.explode(F.arrays_zip("__rows", "__numbers")).alias("x"))
    return rows.select("x.__rows.*", F.col("x.__numbers").alias(out))
