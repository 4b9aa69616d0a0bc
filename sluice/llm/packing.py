"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are first cut into full windows, each a sequence of its own. What is left of
each document is packed by best-fit decreasing: the longest piece first, into the open sequence that it fills
best. A segment tree over the remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tokens import TextEncoder
from sluice.llm.worker import small_batches

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"
)
# Tokens that are packed together: about a thousand sequences of 2048, so that open ends hardly count.
POOL_TOKENS = 2_000_000


class OpenSequences:
    """Open sequences by remaining capacity; each node of the tree counts the sequences below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room that still holds ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.by_room[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) of each length, none above ``capacity``; sequences count from 0."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened, sequences = OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if found := opened.take_tightest(lengths[i]):
            sequence, room = found
        else:
            sequence, room = sequences, capacity
            sequences += 1
        placed[i] = (sequence, capacity - room)
        if room > lengths[i]:
            opened.add(sequence, room - lengths[i])
    return placed


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """Pack every whole text of ``documents`` (doc_id, text), each followed by ``end_id``.

    One row per piece: ``start`` is its place in the document, ``sequence_id`` and ``offset`` its place in the
    training data, ``ids`` its token ids as little-endian unsigned 32-bit integers. Offsets of a sequence run
    without gaps from 0. A null or empty text is the end id alone; repeated rows are packed each time; other
    columns are ignored; an empty table gives no rows. Sequence ids are unique but not consecutive.

    Each task packs its own documents in pools of ``pool_tokens``, so nothing is shuffled and memory is bounded
    by the pool and the longest document. Recomputing a lost task gives the same sequences.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = TextEncoder(tokenizer_file), np.uint32(end_id).tobytes()
        next_sequence = TaskContext.get().partitionId() << 40
        pool: list[tuple[int | None, bytes]] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal next_sequence
            pieces = [
                (doc_id, start, min(length, len(ids) // 4 - start), len(ids) // 4, ids)
                for doc_id, ids in pool
                for start in range(0, len(ids) // 4, length)
            ]
            places = best_fit_decreasing([p[2] for p in pieces], length)
            columns = [
                [p[0] for p in pieces],
                [p[1] for p in pieces],
                [p[2] for p in pieces],
                [p[3] for p in pieces],
                [next_sequence + s for s, _ in places],
                [o for _, o in places],
                [p[4][4 * p[1] : 4 * (p[1] + p[2])] for p in pieces],
            ]
            next_sequence += max((s for s, _ in places), default=-1) + 1
            pool.clear()
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            return pa.record_batch([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)

        for batch in small_batches(batches, cache=encoder.cache):
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                pool.append((doc_id, ids + end))
                held += len(ids) // 4 + 1
                if held >= pool_tokens:
                    yield packed()
                    held = 0
        if pool:
            yield packed()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)
