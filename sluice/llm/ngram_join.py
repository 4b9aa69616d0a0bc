"""Groups of near-duplicate documents: a similarity join on sets of word n-grams.

Two documents link if the Jaccard similarity of their sets reaches a threshold. All n-grams have one order, rare
ones first. Similar sets must share an n-gram among the first few of each, so only these prefixes are joined. Pairs
met there pass a length filter, a positional filter (how much can still be common behind the shared n-gram) and a
suffix filter (how much can be common given the counts of n-grams by hash range), and are then verified once.

Only sets of similar size can be similar, so n-grams are joined within classes of size; a set near the upper end of
its class also joins the next. Exact copies count once. To keep a large group of near copies from being compared pair by pair, each prefix n-gram
first compares its documents with one of them only, the one with the fewest n-grams of its own. What has been linked is a component by then, and only pairs
across components are left to be verified. No link between components is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.seen_filters import may_repeat, repeated_keys
from sluice.llm.worker import small_batches
from sluice.operators.broadcast import broadcast_if_small
from sluice.session import run_folder

COUNTERS = 1 << 22
SEGMENT = 1 << 12
HASH_RANGES = 32
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``n`` words, A-Z lower-cased, or of all words if fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(hashes))
    found = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        found = (found ^ found >> np.uint64(29)) * MULTIPLIER + hashes[i : len(hashes) - n + 1 + i]
    return np.unique(found ^ found >> np.uint64(32))


def count_ngrams(texts: DataFrame, n: int) -> np.ndarray:
    """How many texts hold an n-gram of each hash class: a sketch of fixed size over all of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in small_batches(batches):
            column = batch.column(0).to_pylist()
            for begin in range(0, len(column), 256):
                found = np.concatenate([ngram_set(text, n) for text in column[begin : begin + 256]])
                np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), np.uint32(1))
        parts = total.reshape(-1, SEGMENT)
        for begin in range(0, len(parts), 128):
            used = begin + np.flatnonzero(parts[begin : begin + 128].any(axis=1))
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["segment", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint32).astype(np.uint64) for x in rows["counts"])
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "counts": [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]})

    tasks = 2 * texts.sparkSession.sparkContext.defaultParallelism
    parts = texts.coalesce(tasks).mapInArrow(count, "segment int, counts binary")
    result = np.zeros(COUNTERS, np.uint32)
    for row in parts.groupBy("segment").applyInPandas(add, "segment int, counts binary").toLocalIterator():
        result[row.segment * SEGMENT : (row.segment + 1) * SEGMENT] = np.frombuffer(row.counts, np.uint32)
    return result


def near_duplicate_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Documents link if the sets of their ``n``-word runs have ``100 * common >= percent * union``;
    ``component_id`` is the smallest ``doc_id`` reachable by links. A text of fewer words is one run; a null or empty
    one has none and links with nothing. Rows without a ``doc_id`` come back without a component. Repeated rows are
    exact copies. Other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    path = run_folder(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    counts = spark.sparkContext.broadcast(count_ngrams(texts.select("text"), n))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            digests, sizes, prefixes, spreads, oddness = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                found = ngram_set(text, n)
                size = len(found)
                # Rare first: by the order of magnitude of the count, then by hash.
                common = counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)].astype(np.float64)
                first = np.lexsort((found, np.frexp(common)[1]))[: size - -(-size * percent // 100) + 1]
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if size else None)
                sizes.append(size)
                prefixes.append(found[first].tobytes())
                spreads.append(np.bincount((found >> np.uint64(59)).astype(np.int64), minlength=HASH_RANGES).tolist())
                oddness.append(float((1 / common).sum()))
            yield pa.record_batch(
                [batch.column(0), pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.array(prefixes, pa.binary()), pa.array(spreads, pa.list_(pa.int32())), pa.array(oddness, pa.float32())],
                ["doc_id", "digest", "size", "prefix", "spread", "oddness"],
            )

    kept = "doc_id bigint, digest binary, size int, prefix binary, spread array<int>, oddness float"
    texts.mapInArrow(features, kept).write.parquet(f"{path}/features")
    sets = spark.read.parquet(f"{path}/features")
    copies = (
        sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    members = sets.join(broadcast_if_small(copies), "digest", "left").withColumn("first", F.coalesce("first", "doc_id"))
    # One row per distinct set; a repeated row of the same document would pair with itself only.
    distinct = members.where("digest IS NOT NULL AND doc_id = first")
    _postings(distinct, percent).write.parquet(f"{path}/postings")
    postings = spark.read.parquet(f"{path}/postings")
    spreads = sets.where("digest IS NOT NULL").select("doc_id", "size", "spread")
    links = _links(postings, spreads, texts, n, percent, path)
    components = connected_components(links).withColumnRenamed("node", "first")
    return members.join(broadcast_if_small(components), "first", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )


def _join_keys(prefix: bytes, size: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a prefix combined with the set's classes of size, and the place of each in the prefix."""
    grams = np.frombuffer(prefix, np.uint64)
    slack = math.log(100 / percent) + 1e-9
    classes = sorted({int(math.log(size) / (4 * slack)), int((math.log(size) + slack) / (4 * slack))})
    keys = [(grams ^ grams >> np.uint64(31)) * MULTIPLIER + np.uint64(c) for c in classes]
    return np.concatenate(keys), np.tile(np.arange(len(grams), dtype=np.int32), len(classes))


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """A row for each prefix n-gram that more than one set may have, with its place there and the set's size.

    These rows are many and are shuffled, so they hold numbers only.
    """

    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for prefix, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield _join_keys(prefix, size, percent)[0]

    repeated = sets.sparkSession.sparkContext.broadcast(repeated_keys(sets.select("prefix", "size"), keys_of))

    def spread_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            if not batch.num_rows:
                continue
            found = [_join_keys(p, s, percent) for p, s in zip(batch.column("prefix").to_pylist(), batch.column("size").to_pylist())]
            keys, places = (np.concatenate(x) for x in zip(*found))
            row = np.repeat(np.arange(len(found)), [len(k) for k, _ in found])
            kept = np.flatnonzero(may_repeat(repeated.value, keys))
            for begin in range(0, len(kept), 50_000):
                part = kept[begin : begin + 50_000]
                rows = batch.take(pa.array(row[part]))
                columns = [pa.array(keys[part].view(np.int64)), pa.array(places[part]), *(rows.column(c) for c in ("doc_id", "size", "oddness"))]
                yield pa.record_batch(columns, ["gram", "place", "doc", "size", "oddness"])

    return sets.select("doc_id", "size", "prefix", "oddness").mapInArrow(
        spread_out, "gram bigint, place int, doc bigint, size int, oddness float"
    )


def _enough(common: Column, total: Column, percent: int) -> Column:
    """Whether sets of ``total`` n-grams in all, ``common`` of them in both, are similar enough."""
    return F.lit(100 + percent).cast("bigint") * common >= F.lit(percent).cast("bigint") * total


def _filtered(pairs: DataFrame, spreads: DataFrame, percent: int) -> DataFrame:
    """Pairs (x, y: rows of postings with the same n-gram) that can still reach the threshold, each once."""
    total = F.col("x.size") + F.col("y.size")
    behind = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    met = (
        pairs.where("x.doc != y.doc").where(_enough(F.least("x.size", "y.size"), total, percent)).where(_enough(behind, total, percent))
        .select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
    )
    one = spreads.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("spread").alias("spread_a"))
    other = spreads.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("spread").alias("spread_b"))
    common = F.aggregate(F.zip_with("spread_a", "spread_b", lambda a, b: F.least(a, b)), F.lit(0), lambda a, b: a + b)
    near = _enough(common, F.col("size_a") + F.col("size_b"), percent)
    return met.join(one, "a").join(other, "b").where(near).select("a", "b").distinct()


def _links(postings: DataFrame, spreads: DataFrame, texts: DataFrame, n: int, percent: int, path: str) -> DataFrame:
    """Verified links that connect every two linked documents, though not all links within a component."""
    spark = postings.sparkSession
    posting = F.struct("doc", "size", "place")
    # The first n-gram that two linked sets share lies early in the smaller one: at least what it must have in common
    # with a set of its own size still follows. Texts made from one template share only n-grams behind that.
    early = _enough(F.col("size") - F.col("place"), 2 * F.col("size"), percent)
    rows = postings.select("gram", posting.alias("x"), early.alias("early"))
    # Compare all documents of an n-gram with one; within a group of copies mostly the same for all n-grams.
    lead = postings.groupBy("gram").agg(
        F.min_by(posting, F.struct("oddness", "doc")).alias("y"), F.count("*").alias("n"), F.max(early).alias("any_early")
    ).where("n > 1 AND any_early").select("gram", "y")
    rows.join(lead, "gram").write.parquet(f"{path}/shared")
    rows = spark.read.parquet(f"{path}/shared")
    _filtered(rows, spreads, percent).write.parquet(f"{path}/pairs")
    tried = spark.read.parquet(f"{path}/pairs")
    _verified(tried, texts, n, percent).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    # Then every pair that is not yet in one component, found from an early n-gram of the smaller set.
    component = connected_components(links)
    placed = rows.join(broadcast_if_small(component), F.col("x.doc") == component["node"], "left").select(
        "gram", "x", "early", F.coalesce("component", "x.doc").alias("component")
    )
    open_grams = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    left = placed.join(open_grams, "gram", "left_semi")
    right = left.where("early").select("gram", F.col("x").alias("y"), F.col("component").alias("other"))
    across = left.join(right, "gram").where("component != other AND x.size >= y.size")
    _filtered(across, spreads, percent).join(tried, ["a", "b"], "left_anti").write.parquet(f"{path}/more-pairs")
    _verified(spark.read.parquet(f"{path}/more-pairs"), texts, n, percent).write.parquet(f"{path}/more-links")
    return links.union(spark.read.parquet(f"{path}/more-links"))


def _verified(pairs: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, counted exactly."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in small_batches(batches):
            kept = []
            for i, (a, one, other) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("a", "one", "other")))):
                if a != last:
                    last, known = a, ngram_set(one, n)
                found = ngram_set(other, n)
                common = len(np.intersect1d(known, found, assume_unique=True))
                if 100 * common >= percent * (len(known) + len(found) - common):
                    kept.append(i)
            rows = batch.take(pa.array(kept, pa.int64()))
            yield pa.record_batch([rows.column("a"), rows.column("b")], ["a", "b"])

    # Only texts of these pairs are shuffled.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(broadcast_if_small(needed, 1_000_000), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.join(other, "b").join(one, "a").select("a", "b", "one", "other").mapInArrow(similar, "a bigint, b bigint")
