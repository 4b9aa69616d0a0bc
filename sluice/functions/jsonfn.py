"""Strict JSON checks and JSON type names.

``try_parse_json`` accepts trailing content after the first value and rejects repeated keys, so it cannot
tell whether a text is one RFC 8259 JSON value. ``is_json`` does, with the standard library parser in a
scalar pandas UDF (non-finite number words and a leading byte-order mark are refused). Structure is read
with Spark's variant functions once a text is known to be valid (``json_value``).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import as_col


def _reject_constant(name):
    raise ValueError(f"{name} is not JSON")


def _valid(text):
    if text is None:
        return None
    try:
        json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(T.BooleanType())
def _is_json(texts: pd.Series) -> pd.Series:
    return texts.map(_valid)


def is_json(text: str | Column) -> Column:
    """True when the text, surrounding JSON whitespace allowed, is exactly one JSON value; null for null."""
    return _is_json(as_col(text))


def _read(text):
    """Whether the text is one JSON value, and its text with the last value of each key if keys are repeated."""
    if text is None:
        return None, None
    repeated = []

    def last_of_each(pairs):
        found = dict(pairs)
        if len(found) < len(pairs):
            repeated.append(True)
        return found

    try:
        value = json.loads(text, parse_constant=_reject_constant, object_pairs_hook=last_of_each)
        return True, json.dumps(value) if repeated else None
    except (ValueError, RecursionError):
        return False, None


@F.pandas_udf(T.StructType().add("valid", "boolean").add("unique_keys", "string"))
def _read_json(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_read(text) for text in texts], columns=["valid", "unique_keys"], dtype=object)


def json_value(text: str | Column) -> Column:
    """The text's JSON value as a variant, null if it is not exactly one. Of a repeated key the last value counts."""
    c = as_col(text)
    found = _read_json(c)
    return F.when(found["valid"], F.try_parse_json(F.coalesce(found["unique_keys"], c)))


def json_type(variant: str | Column) -> Column:
    """JSON type name of a variant value: array, boolean, number, object, string, or null for JSON null."""
    s = F.schema_of_variant(as_col(variant))
    return (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit(None).cast("string"))
        .otherwise(F.lit("number"))
    )
