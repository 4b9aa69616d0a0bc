"""Shared compression dictionaries for small payloads.

Small JSON payloads compress poorly one at a time because each row starts with an empty window. A preset
dictionary holding the substrings that recur across payloads (key names, separators, common values) fixes
that. Training runs on Spark: every distinct payload is cut into fixed-length shingles, shingle frequencies
are counted with a partial aggregate, and the most frequent ones fill the dictionary up to its size budget
(most frequent last, nearest to the data). Evaluation compresses each payload with and without the dictionary
(zlib preset dictionaries, in an Arrow-batched UDF) and sums the sizes per packing header class.
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import header_class, utf8_length

ZLIB_WINDOW = 32_768


def frequent_shingles(texts: DataFrame, column: str = "decoded_body", length: int = 16, stride: int = 4, top: int = 4_096) -> DataFrame:
    """The ``top`` most frequent ``length``-character shingles (taken every ``stride`` characters) of the
    distinct texts, with their counts."""
    distinct = texts.where(F.col(column).isNotNull()).select(column).distinct()
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(column) - length + 1), F.lit(stride))
    shingles = distinct.select(F.explode(F.transform(starts, lambda p: F.substring(F.col(column), p, length))).alias("s"))
    shingles = shingles.where(F.length("s") == length)
    return shingles.groupBy("s").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).orderBy(F.desc("n"), "s").limit(top)


def build_dictionary(shingles: DataFrame, max_bytes: int = 16_384) -> bytes:
    """Concatenate frequent shingles (at most ``top`` rows, already bounded) into a dictionary of at most
    ``max_bytes``, the most frequent at the end."""
    rows = shingles.collect()
    pieces, size = [], 0
    for row in rows:
        piece = row["s"].encode("utf-8")
        if size + len(piece) > max_bytes:
            break
        pieces.append(piece)
        size += len(piece)
    return b"".join(reversed(pieces))


def deflate_with(dictionary: bytes, text: str | Column) -> Column:
    """The text compressed with a preset dictionary; an empty dictionary gives plain zlib data."""

    @F.pandas_udf(T.BinaryType())
    def deflated(texts: pd.Series) -> pd.Series:
        def one(t):
            if t is None:
                return None
            c = zlib.compressobj(9, zlib.DEFLATED, 15, 9, zlib.Z_DEFAULT_STRATEGY, dictionary) if dictionary else zlib.compressobj(9)
            return c.compress(t.encode("utf-8")) + c.flush()

        return texts.map(one)

    return deflated(text)


def inflate_with(dictionary: bytes, data: str | Column) -> Column:
    """The text that ``deflate_with`` compressed with the same dictionary; data that it did not make raises an error."""

    @F.pandas_udf(T.StringType())
    def inflated(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else zlib.decompressobj(15, dictionary).decompress(v).decode("utf-8"))

    return inflated(data)


def evaluate_dictionary(texts: DataFrame, dictionary: bytes, column: str = "decoded_body") -> DataFrame:
    """Per header class: payloads, text bytes, deflated bytes without and with the dictionary, and savings."""
    if len(dictionary) > ZLIB_WINDOW:
        raise ValueError("a zlib preset dictionary holds at most 32 KiB")
    sized = texts.where(F.col(column).isNotNull()).select(
        utf8_length(column).alias("n"),
        F.length(deflate_with(b"", column)).alias("plain"),
        F.length(deflate_with(dictionary, column)).alias("with_dict"),
    )
    per_class = sized.groupBy(header_class("n").alias("header_class")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("n").cast("bigint").alias("text_bytes"),
        F.sum("plain").cast("bigint").alias("deflate_bytes"),
        F.sum("with_dict").cast("bigint").alias("dictionary_deflate_bytes"),
    )
    return per_class.select(
        "*",
        F.lit(len(dictionary)).cast("bigint").alias("dictionary_bytes"),
        F.round(F.lit(100.0) * (F.col("deflate_bytes") - F.col("dictionary_deflate_bytes")) / F.col("deflate_bytes"), 2).alias("percent_saved_by_dictionary"),
    )
