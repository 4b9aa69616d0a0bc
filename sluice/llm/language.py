"""Language identification with hyperdimensional profiles.

Each letter has a random vector of plus and minus ones. The vectors of three letters in a row, shifted by their
place, multiply into the vector of that trigram; the trigram vectors of a text add up to its profile. The profile
of a language is the sum over its documents. A text gets the language whose profile makes the smallest angle with
its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.worker import give_back_memory, small_batches, worker_cache

DIMENSIONS = 1024
# Documents that profiles are learned from, about; a profile hardly changes beyond some thousands.
SAMPLE_DOCUMENTS = 20_000
UNKNOWN = "und"
GROUP = 128
TRIGRAMS_AT_ONCE = 4096


def letter_vector(code: int) -> np.ndarray:
    bits = np.frombuffer(hashlib.shake_128(str(code).encode()).digest(DIMENSIONS // 8), np.uint8)
    return (2 * np.unpackbits(bits).astype(np.int8) - 1).astype(np.int8)


def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    cache = worker_cache("letters")
    if not cache:
        cache["is"] = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return cache["is"]


def profiles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The profile of each text, and how many letters each has; the profile of a text without any is zero."""
    lowered = [f" {text.lower()} " if text else "" for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    row = np.repeat(np.arange(len(texts)), [len(text) for text in lowered])
    letter = _letters()[codes]
    kept = letter.copy()  # letters, with one blank between words and on either side of the text
    kept[:-1] |= letter[1:]
    if len(codes):
        last = np.cumsum([len(text) for text in lowered]) - 1
        kept[last[last >= 0]] = True
    codes, row = np.where(letter, codes, 32)[kept], row[kept]
    result = np.zeros((len(texts), DIMENSIONS), np.float32)
    count = np.bincount(row[codes != 32], minlength=len(texts))
    if len(codes) < 3:
        return result, count
    same = row[2:] == row[:-2]
    alphabet, place = np.unique(codes, return_inverse=True)
    size = len(alphabet)
    trigram = ((place[:-2] * size + place[1:-1]) * size + place[2:])[same]
    owner = row[2:][same]
    present, index = np.unique(trigram, return_inverse=True)
    letters = np.stack([letter_vector(int(c)) for c in alphabet])
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    for begin in range(0, len(present), TRIGRAMS_AT_ONCE):
        part = present[begin : begin + TRIGRAMS_AT_ONCE]
        vectors = first[part // size // size] * second[part // size % size] * letters[part % size]
        here = (index >= begin) & (index < begin + len(part))
        counts = np.bincount(owner[here] * len(part) + index[here] - begin, minlength=len(texts) * len(part))
        result += counts.reshape(len(texts), len(part)).astype(np.float32) @ vectors.astype(np.float32)
    return result, count


def learn_languages(documents: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> dict[str, np.ndarray]:
    """A unit profile for each language of ``documents`` (doc_id, text, lang), from a sample spread by ``doc_id``.

    Rows without a language or without letters teach nothing. With nothing to learn from the result is empty.
    """
    labelled = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string"))
    share = min(1.0, sample_documents / max(1, labelled.select("doc_id").count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in small_batches(batches):
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for begin in range(0, len(texts), GROUP):
                found, _ = profiles(texts[begin : begin + GROUP])
                for lang, one in zip(langs[begin : begin + GROUP], found):
                    length = np.linalg.norm(one)
                    if length:
                        total[lang] = total.get(lang, 0) + one.astype(np.float64) / length
        for lang, one in total.items():
            yield pa.record_batch(
                [pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(one)], ["lang", "place", "value"]
            )

    sums = sample.select("text", "lang").mapInArrow(add_up, "lang string, place int, value double")
    learned: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang", "place").agg(F.sum("value").alias("value")).toLocalIterator():
        learned.setdefault(row.lang, np.zeros(DIMENSIONS))[row.place] = row.value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(learned.items())}


@F.pandas_udf(T.BooleanType())
def has_letters(texts: pd.Series) -> pd.Series:
    """Whether a text has any letter; null has none."""
    return texts.map(lambda text: bool(text) and any(map(str.isalpha, text))).astype(bool)


def identify_language(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score`` for a text column: the nearest language and the cosine to it, 0 at least.

    A text that is null or has no letter, or any text if no language was learned, gives "und" and 0.
    """
    names = [*languages]
    matrix = np.array([languages[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found: list[tuple[str, float]] = []
        values = texts.tolist()
        for begin in range(0, len(values), GROUP):
            profile, letters = profiles(values[begin : begin + GROUP])
            if not names:
                found += [(UNKNOWN, 0.0)] * len(profile)
                continue
            length = np.maximum(np.linalg.norm(profile, axis=1), 1e-9)
            cosine = profile @ matrix.T / length[:, None]
            best = cosine.argmax(axis=1)
            found += [
                (names[b], float(min(1.0, max(0.0, c[b])))) if n else (UNKNOWN, 0.0) for b, c, n in zip(best, cosine, letters)
            ]
        give_back_memory()
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return nearest(text)
