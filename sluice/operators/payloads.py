"""Payload projections: decode, select, pack, unpack, key, deflate, inflate and parse.

Each works on batch and streaming DataFrames alike, keeps every row (duplicates included) and leaves the other
columns untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import content_key, decode_body, deflate_text, inflate_text, pack_frame, unpack_frame


def decode_events(messages: DataFrame, body_column: str = "body", out: str = "decoded_body", on_error: str = "raise") -> DataFrame:
    """Add the payload text carried by each message's base64 body.

    In the default mode an undecodable body stops the job; ``on_error="null"`` gives null instead, so one bad
    message cannot block a stream.
    """
    return messages.withColumn(out, decode_body(body_column, on_error))


def select_payload(decoded: DataFrame, column: str = "decoded_body") -> DataFrame:
    """Drop transport metadata, keeping only the payload column and every row."""
    return decoded.select(column)


def pack_payloads(df: DataFrame, column: str = "decoded_body", out: str | None = None) -> DataFrame:
    """Rewrite a text column into packed frames, in place or under a new name (the text column is dropped)."""
    target = out or column
    packed = df.withColumn(target, pack_frame(column))
    return packed.drop(column) if target != column else packed


def unpack_payloads(df: DataFrame, column: str = "decoded_body", out: str | None = None, on_error: str = "raise") -> DataFrame:
    """Restore packed frames to text, in place or under a new name (the packed column is dropped)."""
    target = out or column
    restored = df.withColumn(target, unpack_frame(column, on_error))
    return restored.drop(column) if target != column else restored


def key_payloads(df: DataFrame, column: str = "decoded_body", out: str = "md5_key") -> DataFrame:
    """Add the content key (hex MD5 of the UTF-8 text) without removing duplicates."""
    return df.withColumn(out, content_key(column))


def deflate_payloads(df: DataFrame, column: str = "decoded_body", out: str = "compressed_decoded_body", level: int = -1) -> DataFrame:
    """Add zlib-compressed, base64-encoded payloads (text-safe for JSON and CSV)."""
    return df.withColumn(out, deflate_text(column, level))


def inflate_payloads(df: DataFrame, column: str = "compressed_decoded_body", out: str = "decompressed_decoded_body") -> DataFrame:
    """Add the text restored from base64 zlib payloads; null where a value does not restore."""
    return df.withColumn(out, inflate_text(column))


def parse_payloads(df: DataFrame, ddl: str, column: str = "decoded_body", out: str = "parsed") -> DataFrame:
    """Add a typed column parsed from JSON text with the caller's schema; missing or mistyped fields are null."""
    return df.withColumn(out, F.from_json(column, ddl))
