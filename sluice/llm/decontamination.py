"""Benchmark decontamination: documents that contain an item of a test set.

The items form an inverted index with BM25 weights. Every passage of every document is a query against it; with
block-max WAND, which skips items whose best possible score is too low, all items above a threshold are found.
Each hit is then verified: the document must hold enough of the word sequences of the item's question, and of its
answer.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.worker import small_batches

WORDS = re.compile(r"\w+")
SEQUENCE = 5
BLOCK = 32
COLUMNS = 256
ITEMS_AT_ONCE = 20_000
K1, B = 1.2, 0.75


def sequences(words: list[str], length: int = SEQUENCE) -> set[tuple[str, ...]]:
    """All runs of ``length`` words, or all words as one run if there are fewer."""
    return {tuple(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


@dataclass
class ItemStatistics:
    """What the scores depend on besides an item's own words: counts over all items, however they are indexed."""

    items: int
    words: int
    longest: int
    found_in: dict[str, int]


def count_items(lengths: list[int], word_sets: Iterable[Iterable[str]]) -> ItemStatistics:
    return ItemStatistics(len(lengths), sum(lengths), max(lengths, default=0), Counter(word for words in word_sets for word in words))


class ItemIndex:
    """BM25 postings of test items. Weights are shares of the score that an item has as its own query.

    ``statistics`` are those of all items, if ``items`` are only some of them.
    """

    def __init__(self, items: list[tuple[int, str, str | None]], statistics: ItemStatistics | None = None):
        split = [(key, WORDS.findall(question.lower()), WORDS.findall((answer or "").lower())) for key, question, answer in items]
        split = sorted(x for x in split if len(x[1]) + len(x[2]) >= SEQUENCE)
        self.keys = [key for key, _, _ in split]
        self.parts = [[s for s in (sequences(question), sequences(answer)) if s] for _, question, answer in split]
        counts = [Counter(question + answer) for _, question, answer in split]
        lengths = [c.total() for c in counts]
        known = statistics or count_items(lengths, counts)
        self.longest = known.longest
        rarity = {w: math.log(1 + (known.items - n + 0.5) / (n + 0.5)) for w, n in known.found_in.items()}
        usual = known.words / max(1, known.items)
        postings: dict[str, list[tuple[int, float]]] = {}
        for i, (count, length) in enumerate(zip(counts, lengths)):
            weights = {w: rarity[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * length / usual)) for w, n in count.items()}
            whole = sum(weights.values())
            for word, weight in weights.items():
                postings.setdefault(word, []).append((i, weight / whole))
        self.items = {w: [i for i, _ in p] for w, p in postings.items()}
        self.weights = {w: [x for _, x in p] for w, p in postings.items()}
        self.block_best = {w: [max(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)] for w, x in self.weights.items()}
        self.best = {w: max(b) for w, b in self.block_best.items()}

    def bounds(self, threshold: float) -> tuple[dict[str, int], np.ndarray, float]:
        """For a first look at passages: the row of each rarer word, its best weight in each of ``COLUMNS`` runs of
        items, and how much of such weights a passage must have in some run to reach ``threshold``.

        The other words, the most frequent ones, make up at most half of the threshold in any item.
        """
        common = np.zeros(len(self.keys))
        rare = sorted(self.best, key=lambda w: -len(self.items[w]))
        while rare:
            more = common.copy()
            more[self.items[rare[0]]] += self.weights[rare[0]]
            if more.max() > threshold / 2:
                break
            common = more
            rare.pop(0)
        best = np.zeros((len(rare) + 1, min(COLUMNS, max(1, len(self.keys)))), np.float32)
        for row, word in enumerate(rare, 1):
            np.maximum.at(best[row], np.array(self.items[word]) * best.shape[1] // len(self.keys), self.weights[word])
        return {word: row for row, word in enumerate(rare, 1)}, best, threshold - common.max(initial=0.0)

    def search(self, words: set[str], threshold: float) -> dict[int, float]:
        """All items with at least ``threshold`` of their own score for the query, with that share."""
        found: dict[int, float] = {}
        lists = [[self.items[w][0], 0, w] for w in words & self.best.keys()]  # current item, place in the list, word
        while lists:
            lists.sort(key=lambda x: x[0])
            bound, pivot = 0.0, None
            for at, (item, _, word) in enumerate(lists):
                bound += self.best[word]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while at + 1 < len(lists) and lists[at + 1][0] == pivot:
                at += 1
            # The best that the blocks around the pivot allow, and the first item after any of these blocks.
            near, beyond = 0.0, lists[at + 1][0] if at + 1 < len(lists) else len(self.keys)
            for _, place, word in lists[: at + 1]:
                items = self.items[word]
                block = bisect_left(items, pivot, place) // BLOCK
                if block * BLOCK < len(items):
                    near += self.block_best[word][min(block, len(self.block_best[word]) - 1)]
                    beyond = min(beyond, items[min(block * BLOCK + BLOCK, len(items)) - 1] + 1)
            if near < threshold:
                target = max(beyond, pivot + 1)
            else:
                score = 0.0
                for _, place, word in lists[: at + 1]:
                    i = bisect_left(self.items[word], pivot, place)
                    if i < len(self.items[word]) and self.items[word][i] == pivot:
                        score += self.weights[word][i]
                if score >= threshold:
                    found[pivot] = score
                target = pivot + 1
            for one in lists[: at + 1]:
                items = self.items[one[2]]
                one[1] = bisect_left(items, target, one[1])
                one[0] = items[one[1]] if one[1] < len(items) else -1
            lists = [x for x in lists if x[0] >= 0]
        return found

    def leaks(
        self, text: str | None, threshold: float, overlap: float, bounds: tuple[dict[str, int], np.ndarray, float]
    ) -> list[tuple[int, float, float]]:
        """(item, score, overlap) of each item that the text contains; ``bounds`` as for this threshold."""
        words = WORDS.findall((text or "").lower())
        if not words or not self.keys:
            return []
        # Passages are twice as long as the longest item and begin at every such length, so one holds each item.
        step, window = self.longest, 2 * self.longest
        rows, best, least = bounds
        at = np.fromiter(map(rows.get, words, repeat(0)), np.int64, len(words))
        stretch = step * max(1, 20_000 // step)
        sums = np.concatenate(
            [np.add.reduceat(best[part], np.arange(0, len(part), step)) for part in (at[i : i + stretch] for i in range(0, len(at), stretch))]
        )
        if len(sums) > 1:
            sums = sums[:-1] + sums[1:]
        possible = step * np.flatnonzero(sums.max(axis=1) >= least - 1e-4)
        hits: dict[int, float] = {}
        for start in possible.tolist():
            once = np.unique(at[start : start + window])  # the sums above count repeated words again
            if best[once].sum(axis=0).max() < least - 1e-4:
                continue
            for item, score in self.search(set(words[start : start + window]), threshold).items():
                hits[item] = max(score, hits.get(item, 0.0))
        if not hits:
            return []
        # A question or answer of fewer than SEQUENCE words is one run, looked for among runs of its own length.
        lengths = {len(run) for item in hits for part in self.parts[item] for run in part}
        held = set().union(*(sequences(words, length) for length in lengths))
        shares = {item: min(len(part & held) / len(part) for part in self.parts[item]) for item in hits}
        return [(self.keys[item], hits[item], share) for item, share in sorted(shares.items()) if share >= overlap]


def _item_words(items: DataFrame) -> DataFrame:
    """(item_id, length, words) of the items that are long enough, with their distinct words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, WORDS.findall(q.lower()) + WORDS.findall((a or "").lower())) for key, q, a in zip(*(c.to_pylist() for c in batch.columns))]
            rows = [row for row in rows if len(row[1]) >= SEQUENCE]
            columns = [[key for key, _ in rows], [len(words) for _, words in rows], [sorted(set(words)) for _, words in rows]]
            types = (pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "length", "words"])

    return items.select(F.col("item_id").cast("bigint"), "question", "answer").mapInArrow(split, "item_id bigint, length bigint, words array<string>")


def find_leaks(
    documents: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.5, items_at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """The items (item_id, question, answer) that each whole text of ``documents`` (doc_id, text) contains.

    One row per document and item: ``score`` is the best passage's BM25 score as a share of the item's own, at
    least ``threshold``; ``share`` is how much of the question's runs of five words, and of the answer's where there
    is one, the document holds, the smaller of both, at least ``overlap``. A question or answer of fewer than five words
    counts as one run. Letter case and punctuation don't count.

    Null and empty texts contain nothing. Items without a question, or of fewer than five words with their answer, are
    too short to tell and match nothing. Repeated rows give repeated results. Items are indexed ``items_at_once`` at a time, and
    a block of bounded size is sent to all tasks; documents are not shuffled. Scores rest on counts over all items and
    do not depend on how they are divided.
    """
    spark = documents.sparkSession
    known = items.where("question IS NOT NULL AND item_id IS NOT NULL")
    blocks = -(-known.count() // items_at_once) or 1
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")

    def scan(sent):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value)
            bounds = index.bounds(threshold)
            for batch in small_batches(batches):
                rows = [
                    (doc_id, *leak)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for leak in index.leaks(text, threshold, overlap, bounds)
                ]
                columns = [*zip(*rows)] or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "share"])

        return texts.mapInArrow(leaks, "doc_id bigint, item_id bigint, score double, share double")

    block_of = F.pmod(F.xxhash64(F.col("item_id").cast("bigint")), F.lit(blocks))
    split = _item_words(known)
    total = split.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.max("length"), F.lit(0))).first() if blocks > 1 else None
    words = split.select(block_of.alias("block"), F.explode("words").alias("word"))
    found_in = words.groupBy("word").agg(F.count("*").alias("n"))
    result = None
    for block in range(blocks):
        rows = [tuple(row) for row in known.where(block_of == block).select("item_id", "question", "answer").collect()]
        # A single block knows all items; of several, each is sent the counts of its own words.
        counts = found_in.join(words.where(F.col("block") == block), "word", "left_semi").collect() if blocks > 1 else []
        statistics = ItemStatistics(*total, {row.word: row.n for row in counts}) if blocks > 1 else None
        found = scan(spark.sparkContext.broadcast((rows, statistics)))
        result = found if result is None else result.union(found)
    return result
