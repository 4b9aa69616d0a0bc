"""Packing of tokenised documents into as few sequences as possible, over the whole corpus at once.

How documents can share sequences depends only on how many pieces there are of each length. These counts are small
however large the corpus is, so one plan covers all of it. The plan first applies the dominance criterion of Martello
and Toth: where a piece with at most two others is provably no worse than any other filling around it, that sequence
is fixed for good, for as many copies as the counts allow. Only what is left is packed by best fit, longest first.
Spark counts the pieces, numbers those of each length, and gives each one its place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sluice.llm.tokens import TextEncoder
from sluice.llm.worker import small_batches
from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder

# Pieces of one length that can be numbered: 2 to the power of this.
RANK_BITS = 44
PLACE = StructType().add("sequence_id", LongType()).add("offset", LongType())

# A filling: pieces as (length, copies), and the number of sequences filled like that.
Filling = tuple[list[tuple[int, int]], int]


def dominating_set(counts: np.ndarray, longest: int) -> list[int] | None:
    """A set of at most three pieces around one of length ``longest`` that dominates all other sets around it.

    A set dominates another if the pieces of the other can be grouped so that each group fits in the place of one of
    its own. ``counts`` holds the number of pieces by length; ``longest`` need not be the longest of all.
    """
    room = len(counts) - 1 - longest
    others = counts[: room + 1].copy()
    if longest <= room:
        others[longest] -= 1
    lengths = np.flatnonzero(others)
    if not len(lengths):
        return [longest]
    second = int(lengths[-1])
    if second == room:
        return [longest, second]
    smallest = np.repeat(lengths[:3], np.minimum(others[lengths[:3]], 3))[:3]
    if len(smallest) == 3 and smallest.sum() <= room:
        return None  # four pieces may share a sequence, which no set of three need dominate
    others[second] -= 1
    third = int(np.flatnonzero(others[: room - second + 1])[-1:].sum())
    # Two pieces fit in the places of second and third unless both are longer than third and together than second.
    shorter = lengths[(lengths > third) & (2 * lengths <= room)]
    partner = lengths[np.searchsorted(lengths, room - shorter, "right") - 1]
    if (shorter + partner > second).any():
        return None
    return [longest, second, third] if third else [longest, second]


def fixed_fillings(counts: np.ndarray) -> list[Filling]:
    """Fillings fixed by dominance; their pieces are taken out of ``counts``."""
    fixed = []
    for longest in range(len(counts) - 1, 0, -1):
        while counts[longest] and (found := dominating_set(counts, longest)):
            lengths, copies = np.unique(found, return_counts=True)
            # The same set stays dominant for as long as its pieces last.
            times = int((counts[lengths] // copies).min())
            counts[lengths] -= times * copies
            fixed.append(([(int(n), int(c)) for n, c in zip(lengths, copies)], times))
    return fixed


def best_fit_fillings(counts: np.ndarray) -> list[Filling]:
    """Best fit, longest first, for all pieces of a length together.

    Sequences with the same content are one entry. Those with the least room that holds a piece are filled first,
    each with as many pieces of that length as it holds, just as if pieces came one by one.
    """
    capacity = len(counts) - 1
    by_room: dict[int, list[Filling]] = {}
    rooms = 0  # a bit for each room that some open sequence has

    def put(content: list[tuple[int, int]], times: int, room: int) -> None:
        nonlocal rooms
        if times:
            by_room.setdefault(room, []).append((content, times))
            rooms |= 1 << room

    for length in map(int, np.flatnonzero(counts)[::-1]):
        left = int(counts[length])
        while left:
            if fitting := rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
                content, times = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, content, times = capacity, [], -(-left // (capacity // length))
            most = room // length
            full = min(times, left // most)
            put([*content, (length, most)], full, room - most * length)
            left -= full * most
            rest = left if full < times else 0
            if rest:
                put([*content, (length, rest)], 1, room - rest * length)
                left = 0
            put(content, times - full - (rest > 0), room)
    return [filling for fillings in by_room.values() for filling in fillings]


def plan_places(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, numbered from 0, by ``counts`` of pieces by length up to the capacity.

    Each column is a run of pieces: length and first number in one key, pieces per sequence, first sequence, offset.
    """
    left = counts.astype(np.int64)
    fillings = fixed_fillings(left) + best_fit_fillings(left)
    numbered, sequence, runs = np.zeros(len(counts), np.int64), 0, []
    for content, times in fillings:
        offset = 0
        for length, copies in content:
            runs.append((length << RANK_BITS | int(numbered[length]), copies, sequence, offset))
            numbered[length] += times * copies
            offset += length * copies
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Every whole text of ``documents`` (doc_id, text) as token ids with ``end_id`` behind, cut only where longer than ``length``.

    ``start`` is a piece's place in its document, ``ids`` are little-endian unsigned 32-bit integers. A null or empty
    text is the end id alone; repeated rows are repeated; other columns are ignored; an empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer_file), np.uint32(end_id).tobytes()
        for batch in small_batches(batches, cache=encoder.cache):
            rows = [
                (doc_id, start // length, start, min(length, len(ids) // 4 + 1 - start), (ids + end)[4 * start : 4 * (start + length)])
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist()))
                for start in range(0, len(ids) // 4 + 1, length)
            ]
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with a ``sequence_id`` and an ``offset`` each, in as few sequences of ``capacity`` as the plan finds.

    ``length`` must lie between 1 and ``capacity``. Other columns stay as they are; ``sequence_id`` and ``offset`` are
    replaced where they exist. Offsets run without gaps from 0. An empty table gives no rows.
    """
    spark = pieces.sparkSession
    path = run_folder(spark, "packed-pieces")
    pieces = pieces.drop("sequence_id", "offset")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the pieces of each length within the task; the numbers are stored, so they hold whatever is lost."""
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False)
            if len(lengths) and not (lengths.min() >= 1 and lengths.max() <= capacity):
                raise ValueError(f"a piece is empty or longer than {capacity}")
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            firsts = np.cumsum(counts) - counts
            places = np.empty(len(lengths), np.int64)
            places[order] = np.arange(len(lengths)) - firsts[lengths[order]] + seen[lengths[order]]
            seen += counts
            yield pa.record_batch([*batch.columns, pa.array(np.full(len(lengths), task)), pa.array(places)], [*batch.schema.names, "__task", "__place"])

    schema = StructType([*pieces.schema]).add("__task", LongType()).add("__place", LongType())
    pieces.mapInArrow(number, schema).write.parquet(f"{path}/numbered")
    numbered = spark.read.parquet(f"{path}/numbered")
    numbered.groupBy("__task", "length").agg(F.count("*").alias("pieces")).write.parquet(f"{path}/counts")
    counted = spark.read.parquet(f"{path}/counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in counted.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect():  # one row per length at most
        counts[row.length] = row.pieces
    plan = spark.sparkContext.broadcast(plan_places(counts))

    @F.pandas_udf(PLACE)
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        keys, copies, sequences, offsets = plan.value
        wanted = lengths.to_numpy() << RANK_BITS | ranks.to_numpy()
        run = np.searchsorted(keys, wanted, "right") - 1
        behind = wanted - keys[run]
        return pd.DataFrame({
            "sequence_id": sequences[run] + behind // copies[run], "offset": offsets[run] + behind % copies[run] * lengths.to_numpy(),
        })

    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select("__task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("__before"))
    ranked = numbered.join(broadcast_if_small(before), ["__task", "length"])
    placed = ranked.withColumn("__at", place("length", F.col("__before") + F.col("__place")))
    return placed.select(*pieces.columns, "__at.sequence_id", "__at.offset")
