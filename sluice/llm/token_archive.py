"""A compressed file format for tokenised corpora.

An archive is a folder of Parquet files. Each row is a chunk: a run of whole documents in ascending ``doc_id``
order, their token counts, and their ids as independently coded, checksummed blocks (``range_coder``). Blocks hold
each id's rank by frequency in the chunk, so that every block starts out knowing which ids are common; the chunk lists
its ids by rank. A chunk can be read alone, and a damaged block is found by its checksum. Vocabularies have any size.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm import range_coder
from sluice.llm.tokens import TextEncoder
from sluice.llm.worker import small_batches
from sluice.operators.broadcast import broadcast_if_small

BLOCK = 1024
CHUNK_TOKENS = 2_000_000
CHUNK_SCHEMA = (
    "shard int, chunk int, doc_ids array<bigint>, n_tokens array<bigint>, ranked binary, "
    "blocks array<binary>, checksums array<bigint>"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def rank_ids(ids: np.ndarray) -> np.ndarray:
    """The distinct ids, the most frequent first.

    The coder tells ranks apart by magnitude class before it codes the rest of their bits evenly, so within a class the
    order is free: ids ascend there, which lets their differences compress well.
    """
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    ranked = known[np.argsort(-counts[known], kind="stable")]
    for first, end in range_coder.magnitude_classes(len(ranked)):
        ranked[first:end].sort()
    return ranked


def encode_chunk(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """A chunk's ids by rank, the coded blocks of its ranks, and the crc32 of each block's ids."""
    ids = ids.astype("<u4")
    ranked = rank_ids(ids)
    ranks = np.zeros(int(ranked.max()) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))
    blocks = range_coder.encode_blocks(ranks[ids], BLOCK, len(ranked).bit_length())
    checksums = [zlib.crc32(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return zlib.compress(np.diff(ranked, prepend=0).astype("<i8").tobytes()), blocks, checksums


def decode_chunk(ranked: bytes, blocks: list[bytes], checksums: list[int], total: int) -> np.ndarray:
    by_rank = np.cumsum(np.frombuffer(zlib.decompress(ranked), "<i8")).astype("<u4")
    ranks = range_coder.decode_blocks(blocks, total, BLOCK, len(by_rank).bit_length())
    ids = by_rank[np.minimum(ranks, len(by_rank) - 1)]  # a damaged block may hold any rank
    for i, checksum in enumerate(checksums):
        if zlib.crc32(ids[i * BLOCK : (i + 1) * BLOCK]) != checksum:
            raise ValueError(f"block {i} of a token archive is damaged")
    return ids


def write_archive(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenise every whole text of ``documents`` (doc_id, text) and store the ids at ``path``, a new folder.

    Each document ends with ``end_id``. A null or empty text is ``end_id`` alone, a null ``doc_id`` comes first,
    repeated rows are stored each time, other columns are ignored, and an empty table makes an empty archive.
    Documents are range-partitioned by ``doc_id``, so texts are shuffled once; a task holds one chunk at a time.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, end = TextEncoder(tokenizer_file), np.uint32(end_id).tobytes()
        shard, chunk, held = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        encoded: list[bytes] = []

        def coded() -> pa.RecordBatch:
            ranked, blocks, checksums = encode_chunk(np.frombuffer(b"".join(encoded), "<u4"))
            row = {
                "shard": shard, "chunk": chunk, "doc_ids": doc_ids, "n_tokens": [len(x) // 4 for x in encoded],
                "ranked": ranked, "blocks": blocks, "checksums": checksums,
            }
            return pa.RecordBatch.from_pylist([row], schema=CHUNK_ARROW)

        for batch in small_batches(batches, cache=encoder.cache):
            for doc_id, one in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                encoded.append(one + end)
                held += len(one) // 4 + 1
                if held >= CHUNK_TOKENS:
                    yield coded()
                    doc_ids, encoded, held, chunk = [], [], 0, chunk + 1
        if encoded:
            yield coded()

    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(tasks, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.parquet(path)


CHUNK_ARROW = pa.schema(
    [
        ("shard", pa.int32()), ("chunk", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
        ("ranked", pa.binary()), ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
    ]
)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's documents in no set order: doc_id, ``start`` (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers. A damaged block raises an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                ids = decode_chunk(row["ranked"], row["blocks"], row["checksums"], int(ends[-1])).tobytes()
                spans = [ids[4 * (e - c) : 4 * e] for e, c in zip(ends.tolist(), counts.tolist())]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["chunk_start"] + ends - counts), pa.array(counts), pa.array(spans, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    stored = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    # One row per chunk of some million tokens: a short table, even for a large archive.
    totals = stored.select("shard", "chunk", F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("total"))
    before = F.sum("total").over(Window.orderBy("shard", "chunk").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("shard", "chunk", F.coalesce(before, F.lit(0)).alias("chunk_start"))
    return stored.join(broadcast_if_small(starts), ["shard", "chunk"]).mapInArrow(documents, DOCUMENT_SCHEMA)
