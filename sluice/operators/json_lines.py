"""JSON-lines parsing with exact JSON semantics, and type inference for typed Parquet output.

A line counts as an object only when it is exactly one RFC 8259 JSON value and that value is an object;
blank lines are skipped and every other line is rejected with its position. Field values are taken with
their JSON types (see ``sluice.operators.payload_json``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions import json_value
from sluice.operators.payload_json import as_bigint, as_double, as_string, field

# Characters JSON treats as whitespace.
JSON_BLANK = r"\A[ \t\r\n]*\z"


def classify_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Add ``kind`` ('object', 'blank' or 'rejected') and ``v`` (the parsed object, as a variant)."""
    c = F.col(column)
    v = json_value(c)
    kind = (
        F.when(c.rlike(JSON_BLANK), F.lit("blank"))
        .when(F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False)), F.lit("object"))
        .otherwise(F.lit("rejected"))
    )
    return lines.withColumn("v", v).withColumn("kind", kind)


def object_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "object")


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "rejected").drop("v", "kind")


# Value kinds of a field -> Spark column type: integers bigint, any other number double.
def _column_type(kinds: set[str]) -> str:
    kinds = {k for k in kinds if k != "VOID"}
    if not kinds:
        return "string"
    if kinds == {"INTEGER"}:
        return "bigint"
    if kinds <= {"INTEGER", "FRACTION"}:
        return "double"
    if kinds == {"BOOLEAN"}:
        return "boolean"
    return "string"


def value_kind(val, raw):
    """Kind of a JSON value: INTEGER or FRACTION for numbers, judged by the number's spelling in the text
    (the variant parser turns 5.0 into an integer), else the variant type name."""
    s = F.schema_of_variant(val)
    number = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | s.startswith("DECIMAL")
    return F.when(number & raw.rlike("[.eE]"), F.lit("FRACTION")).when(number, F.lit("INTEGER")).otherwise(s)


def infer_fields(objects: DataFrame, column: str = "line") -> dict[str, str]:
    """Top-level keys over all object lines with the column type of their non-null values.

    Number tokens are read verbatim from a string-valued map parse of the line. One aggregation returns one
    small row per distinct key, so only the key list reaches the driver.
    """
    pairs = objects.select(
        F.explode(F.variant_get("v", "$", "map<string,variant>")).alias("k", "val"),
        F.from_json(F.col(column), "map<string,string>").alias("raw"),
    )
    kinds = pairs.select("k", value_kind(F.col("val"), F.element_at("raw", F.col("k"))).alias("kind"))
    per_key = kinds.groupBy("k").agg(F.collect_set("kind").alias("kinds"))
    return {r["k"]: _column_type(set(r["kinds"])) for r in per_key.collect()}


def typed_value(v, name: str, dtype: str):
    sub = field(v, name)
    if dtype == "bigint":
        return as_bigint(sub)
    if dtype == "double":
        return as_double(sub)
    if dtype == "boolean":
        return F.when(F.schema_of_variant(sub) == "BOOLEAN", F.variant_get(sub, "$", "boolean"))
    # Strings stay strings; every other value of a field of mixed types keeps its JSON text.
    s = F.schema_of_variant(sub)
    return F.when(s == "STRING", as_string(sub)).when(s != "VOID", F.to_json(sub))


def typed_rows(objects: DataFrame, fields: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """One column per field (sorted by name), typed by ``fields``; ``keep`` columns are carried along."""
    cols = [typed_value(F.col("v"), name, dtype).cast(dtype).alias(name) for name, dtype in sorted(fields.items())]
    return objects.select(*(keep or []), *cols)
