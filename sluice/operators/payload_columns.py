"""JSON payloads as typed columns, from which the original text is rebuilt byte for byte.

The top-level fields of a payload, a JSON object or a one-element array of one, go to columns of their own, so that
they are queried without parsing and compress by column. What is left of the text, its keys, spacing and brackets, is
the ``layout``; it holds a reference in the place of each value. Payloads of one producer share a few layouts, which
the file's dictionary stores once.

A value is taken out of the layout only if the column's value, spelled in one of a few usual ways, gives the same
text again. Any other spelling stays in the layout beside the typed column. A payload of another shape is kept whole
in ``whole_text``.
"""

from __future__ import annotations

import json
import math
import re
from json.encoder import encode_basestring, encode_basestring_ascii

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fields of customer and sensor events. ``json`` columns hold nested values as JSON text.
EVENT_FIELDS = {
    "id": "bigint", "name": "string", "email": "string", "phone": "string", "address": "json", "preferences": "json",
    "purchase_history": "json", "order_tracking": "json", "nested_data": "json",
    "sensor_id": "bigint", "temperature": "double", "humidity": "double", "timestamp": "double", "status": "string", "battery": "double",
}
TYPES = {"bigint": T.LongType(), "double": T.DoubleType(), "string": T.StringType(), "json": T.StringType()}
OTHER_FIELDS, LAYOUT, WHOLE_TEXT = "other_fields", "layout", "whole_text"

# Around references. Valid JSON text never holds this character unescaped.
MARK = "\x00"
SPACE = re.compile(r"[ \t\n\r]*")
# Ways to spell a value; a reference names the one that its text follows.
SPELLINGS = {
    "bigint": {"n": str},
    "double": {"n": repr, "w": lambda value: str(int(value)) if value.is_integer() else ""},
    "string": {"u": encode_basestring, "a": encode_basestring_ascii},
    "json": {"t": str},
}


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


def top_level_fields(text: str) -> list[tuple[str, object, int, int]] | None:
    """(key, value, begin, end) of each field of an object, also as the only element of an array; None for any other text."""

    def expect(characters: str, at: int) -> int:
        at = SPACE.match(text, at).end()
        if text[at : at + 1] not in characters or at == len(text):
            raise ValueError(f"no {characters} at {at}")
        return at

    reader = json.JSONDecoder(parse_constant=_refuse)
    try:
        begin = expect("[{", 0)
        wrapped = text[begin] == "["
        at = expect("{", begin + 1) if wrapped else begin
        fields = []
        while text[at] != "}":
            key_at = expect('"}' if not fields else '"', at + 1)
            if text[key_at] == "}":
                at = key_at
                break
            key, end = reader.raw_decode(text, key_at)
            begin = SPACE.match(text, expect(":", end) + 1).end()
            value, end = reader.raw_decode(text, begin)
            fields.append((key, value, begin, end))
            at = expect(",}", end)
        end = expect("]", at + 1) + 1 if wrapped else at + 1
        return fields if SPACE.match(text, end).end() == len(text) else None
    except (ValueError, RecursionError):
        return None


def typed(value: object, text: str, kind: str) -> object:
    """A JSON value in a column of ``kind``, None if it is null or of another type."""
    if kind == "json":
        return None if value is None else text
    if kind == "string":
        return value if isinstance(value, str) and not any("\ud800" <= c <= "\udfff" for c in value) else None
    if isinstance(value, bool) or not isinstance(value, int | float):
        return None
    if kind == "bigint":
        return value if isinstance(value, int) and -(2**63) <= value < 2**63 else None
    try:
        return float(value) if math.isfinite(value) else None
    except OverflowError:
        return None


def split_text(text: str, fields: dict[str, str]) -> dict:
    """Column values of one payload. Of a repeated key the last value counts."""
    if MARK in text or (found := top_level_fields(text)) is None:
        return {WHOLE_TEXT: text}
    last = {key: i for i, (key, *_) in enumerate(found)}
    row, other, layout, done = {}, {}, [], 0
    for i, (key, value, begin, end) in enumerate(found):
        if last[key] != i or MARK in key:
            continue
        spelled = text[begin:end]
        kind = fields.get(key, "json")
        column = typed(value, spelled, kind)
        if key in fields:
            row[key] = column
        elif column is not None:
            other[key] = column
        way = None if column is None else next((w for w, spell in SPELLINGS[kind].items() if spell(column) == spelled), None)
        if way:
            layout += [text[done:begin], way + key]
            done = end
    return row | {OTHER_FIELDS: other or None, LAYOUT: MARK.join([*layout, text[done:]])}


def join_text(row: dict, fields: dict[str, str]) -> str | None:
    """The payload's text from its column values."""
    if row[LAYOUT] is None:
        return row[WHOLE_TEXT]
    parts = row[LAYOUT].split(MARK)
    other = dict(row[OTHER_FIELDS] or {})
    for i in range(1, len(parts), 2):
        way, key = parts[i][0], parts[i][1:]
        parts[i] = SPELLINGS[fields[key]][way](row[key]) if key in fields else other[key]
    return "".join(parts)


def payload_schema(fields: dict[str, str] = EVENT_FIELDS) -> T.StructType:
    columns = [T.StructField(name, TYPES[kind]) for name, kind in fields.items()]
    return T.StructType([*columns, T.StructField(OTHER_FIELDS, T.MapType(T.StringType(), T.StringType())), T.StructField(LAYOUT, T.StringType()), T.StructField(WHOLE_TEXT, T.StringType())])


def payloads_to_columns(archive: DataFrame, fields: dict[str, str] = EVENT_FIELDS, text_column: str = "decoded_body") -> DataFrame:
    """``archive`` with its payload texts replaced by typed columns.

    ``fields`` maps top-level fields to ``bigint``, ``double``, ``string`` or ``json``; others go to the map
    ``other_fields`` as JSON text. A field is null where the payload lacks it or holds null or another type.
    """
    schema = payload_schema(fields)

    @F.pandas_udf(schema)
    def split(texts: pd.Series) -> pd.DataFrame:
        rows = [{} if text is None else split_text(text, fields) for text in texts]
        # Built column by column as objects, so that whole numbers beside nulls stay exact.
        return pd.DataFrame({name: pd.Series([row.get(name) for row in rows], dtype=object) for name in schema.names})

    kept = [c for c in archive.columns if c != text_column]
    return archive.select(*kept, split(text_column).alias("__payload")).select(*kept, "__payload.*")


def columns_to_payloads(stored: DataFrame, fields: dict[str, str] = EVENT_FIELDS, text_column: str = "decoded_body") -> DataFrame:
    """``stored`` with the original payload texts in ``text_column``; the typed columns stay."""

    @F.pandas_udf(T.StringType())
    def join(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([join_text(row, fields) for row in rows.to_dict("records")], dtype=object)

    # Whole numbers travel as text, as pandas would turn them into floats beside nulls.
    columns = [F.col(name).cast("string").alias(name) if fields.get(name) == "bigint" else F.col(name) for name in payload_schema(fields).names]
    return stored.withColumn(text_column, join(F.struct(*columns)))
