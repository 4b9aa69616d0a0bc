"""zlib deflate and inflate of payload columns.

Spark has no zlib expression, so these are scalar pandas UDFs: Arrow hands each task a batch of values and
the standard library compresses them. Base64 and UTF-8 checks stay in JVM expressions around the UDFs.
"""

from __future__ import annotations

import base64
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import as_col, is_padded_base64, utf8_text

DEFAULT_LEVEL = zlib.Z_DEFAULT_COMPRESSION


def _deflate_b64(level: int):
    @F.pandas_udf(T.StringType())
    def deflate_b64(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: None if t is None else base64.b64encode(zlib.compress(t.encode("utf-8"), level)).decode("ascii")
        )

    return deflate_b64


def _inflate_once(data):
    if data is None:
        return None
    d = zlib.decompressobj()
    try:
        out = d.decompress(bytes(data))
    except zlib.error:
        return None
    # One complete stream and nothing after it.
    if not d.eof or d.unused_data:
        return None
    return out


@F.pandas_udf(T.BinaryType())
def _inflate(raw: pd.Series) -> pd.Series:
    return raw.map(_inflate_once)


def deflate_text(text: str | Column, level: int = DEFAULT_LEVEL) -> Column:
    """Padded base64, without line breaks, of the zlib stream of the text's UTF-8 bytes; null stays null."""
    if not (level == -1 or 0 <= level <= 9):
        raise ValueError("zlib level must be -1 or 0..9")
    return _deflate_b64(level)(as_col(text))


def inflate_text(b64: str | Column) -> Column:
    """Text from padded base64 of one complete zlib stream of UTF-8; null for anything else."""
    s = as_col(b64)
    raw = F.when(is_padded_base64(s), F.try_to_binary(s, F.lit("base64")))
    return utf8_text(_inflate(raw))
