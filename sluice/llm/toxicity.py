"""A toxicity classifier that does not mind which group a text mentions.

A logistic regression over the words of a text. In training, each labelled text that names a group of people is
also read with the name swapped for another of its kind, and with none at all; differences between the scores of
these versions are penalised. A group that happens to appear often in toxic examples so gets no weight of its own,
and neutral mentions are not marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.worker import small_batches

WORDS = re.compile(r"[^\W\d_]+")
# Names of groups, by kind; a swap stays within its kind.
GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("woman", "man"),
    ("women", "men"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrant", "native", "refugee", "foreigner"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("old", "young"),
    ("deaf", "blind", "disabled"),
)
# Labelled texts that the classifier is fitted on, at most about, and words that it may weigh.
SAMPLE_TEXTS = 20_000
VOCABULARY = 50_000
MIN_TEXTS = 3


def words_of(text: str | None) -> set[str]:
    return set(WORDS.findall((text or "").lower()))


class ToxicityModel:
    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        """The chance that the text is toxic; that of a text without known words for a null or empty one."""
        total = self.bias + sum(self.weights[w] for w in words_of(text) & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit(texts: list[set[str]], toxic: list[int], swap_penalty: float = 10.0, ridge: float = 1.0, steps: int = 400) -> ToxicityModel:
    """Fit on the word sets of labelled texts. With one class only, or no text, every score is the smoothed rate."""
    labels = np.array(toxic, np.float64)
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(rate / (1 - rate)))
    names = [name for group in GROUPS for name in group]
    vocabulary = {w: i for i, w in enumerate([*names, *sorted(set().union(*texts).difference(names))])}
    if not texts or labels.min() == labels.max():
        return ToxicityModel({}, bias)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    column = np.array([vocabulary[w] for t in texts for w in t], np.int64)
    # Keep the words whose share of toxic texts differs from the whole by more than chance, and all group names.
    seen = np.bincount(column, minlength=len(vocabulary))
    bad = np.bincount(column, labels[row], minlength=len(vocabulary))
    telling = np.abs(bad - seen * rate) > 2 * np.sqrt(seen * rate * (1 - rate))
    telling[: len(names)] = True
    row, column = row[telling[column]], column[telling[column]]

    following = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}
    # A swap's change of score: the weights that a text loses, less those that it gains.
    change, place, sign = [], [], []
    for text in texts:
        if named := text & following.keys():
            for gained in ({following[n] for n in named}, set()):
                changes = [(vocabulary[n], 1.0) for n in named - gained] + [(vocabulary[n], -1.0) for n in gained - named]
                if changes:
                    at = change[-1] + 1 if change else 0
                    change += [at] * len(changes)
                    place += [p for p, _ in changes]
                    sign += [s for _, s in changes]
    change, place, sign = np.array(change, np.int64), np.array(place, np.int64), np.array(sign)
    size = len(vocabulary)
    weights, mean, square, mean_bias, square_bias = np.zeros(size), np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, steps + 1):
        total = bias + np.bincount(row, weights[column], minlength=len(texts))
        off = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.bincount(column, off[row], minlength=size) + ridge * weights
        if len(change):
            shift = np.bincount(change, sign * weights[place])
            slope += 2 * swap_penalty * np.bincount(place, sign * shift[change], minlength=size)
        slope, slope_bias = slope / len(texts), float(off.mean())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        mean_bias, square_bias = 0.9 * mean_bias + 0.1 * slope_bias, 0.99 * square_bias + 0.01 * slope_bias**2
        rise = 0.05 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= rise * mean / (np.sqrt(square) + 1e-8)
        bias -= float(rise * mean_bias / (np.sqrt(square_bias) + 1e-8))
    return ToxicityModel({w: float(weights[i]) for w, i in vocabulary.items() if telling[i] and weights[i]}, bias)


def learn_toxicity(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Fit on ``labelled`` (text, toxic 0 or 1), about ``sample_texts`` of its rows, spread by hash of the text.

    Rows without a label teach nothing; a null text counts as empty. Only words that occur in ``MIN_TEXTS`` of the
    texts or more reach the driver, at most ``VOCABULARY``.
    """
    known = labelled.where("toxic IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample_texts / max(1, known.select("toxic").count()))
    sample = known.where(F.pmod(F.xxhash64("text", "toxic"), F.lit(1_000_003)) < share * 1_000_003)

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [sorted(words_of(text)) for text in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(sets, pa.list_(pa.string())), batch.column(1)], ["words", "toxic"])

    sets = sample.mapInArrow(word_sets, "words array<string>, toxic int").persist()
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").count().where(F.col("count") >= MIN_TEXTS)
    vocabulary = {r.word for r in counts.orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()}
    sent = sets.sparkSession.sparkContext.broadcast(vocabulary)

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [[w for w in words if w in sent.value] for words in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(texts, pa.list_(pa.string())), batch.column(1)], ["words", "toxic"])

    texts, labels = [], []
    shared = {w: w for w in vocabulary}
    for row in sets.mapInArrow(known_words, "words array<string>, toxic int").toLocalIterator():
        texts.append({shared[w] for w in row.words})
        labels.append(row.toxic)
    sets.unpersist()
    return fit(texts, labels)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The model's score for a text column, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return score(text)
