"""Removal of all archived payloads about one subject, such as a customer or a device, on a deletion request."""

from __future__ import annotations

import json
import re
import uuid
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice import fs
from sluice.functions import inflate_text, unpack_frame
from sluice.operators.broadcast import broadcast_if_small
from sluice.sources.archives import KEYED_SCHEMA, compacted_folders

# The directories of each layout, the column with its stored values, and the text in them.
LAYOUTS = {
    "plain": ("batch_id", "decoded_body", F.col),
    "packed": ("batch_id", "decoded_body", unpack_frame),
    "keyed": ("archive_file", "compressed_decoded_body", inflate_text),
}


def names_subject(text: str | None, key: str, value: Decimal) -> bool:
    """Whether ``text`` is JSON in which any object, at any depth, has ``key`` with a number equal to ``value``."""
    found = []

    def look(pairs):
        found.extend(v for k, v in pairs if k == key and isinstance(v, Decimal) and v == value)

    def refuse(word):
        raise ValueError(f"{word} is not JSON")

    try:
        json.loads(text or "", object_pairs_hook=look, parse_int=Decimal, parse_float=Decimal, parse_constant=refuse)
    except (ValueError, ArithmeticError, RecursionError):
        return False
    return bool(found)


def may_name_subject(text: Column, key: str, value: int | Decimal) -> Column:
    """A cheap check that no payload about the subject fails: the key stands in it, or an escape that can spell it, and
    the digits of the value, which any notation of a number keeps in order."""
    digits = "".join(map(str, Decimal(value).as_tuple().digits)).strip("0") or "0"
    escape = "\\" if re.search(r'[\x00-\x1f"\\/]', key) else "\\u"
    return (text.contains(f'"{key}"') | text.contains(escape)) & text.rlike(r"\.?".join(digits))


def about_subject(text: Column, key: str, value: int | Decimal) -> Column:
    wanted = Decimal(value)

    @F.pandas_udf(T.BooleanType())
    def about(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: names_subject(text, key, wanted)).astype(bool)

    # Parsing is dear: so marked, the check stays behind the join that leaves only the directories to rewrite.
    # Only payloads that may name the subject are parsed; the others reach Python as null.
    return about.asNondeterministic()(F.when(may_name_subject(text, key, value), text))


def stored_rows(spark: SparkSession, folder: str, layout: str) -> DataFrame:
    """All columns of an archive folder, with the directory's value in ``batch_id`` or ``archive_file``."""
    if layout != "keyed":
        return spark.read.option("basePath", folder).parquet(folder)
    return spark.read.schema(T.StructType([*KEYED_SCHEMA, T.StructField("archive_file", T.StringType())])).json(folder)


def write_rows(rows: DataFrame, folder: str, layout: str, directories: str | None) -> None:
    writer = rows.write.mode("overwrite")
    if directories:
        writer = writer.partitionBy(directories).option("partitionOverwriteMode", "dynamic")
    if layout == "keyed":
        writer.option("compression", "gzip").option("ignoreNullFields", "false").json(folder)
    else:
        writer.option("compression", "zstd").parquet(folder)


def erase_subject(spark: SparkSession, root: str, layout: str, key: str, value: int | Decimal) -> int:
    """Remove every payload about the subject from an archive, its compacted files included.

    Only directories that hold such a payload are rewritten; their other rows keep all columns. Null, unreadable and
    non-JSON values stay (``unreadable_values`` lists them). Returns the number of rewritten directories, so 0 when
    called again. The archive must not be written to meanwhile. Should a rewrite fail half-way, the rows that stay are
    still in ``<folder>.erasing-<id>``.
    """
    return sum(_erase(spark, folder, layout, key, value) for folder in [root.rstrip("/"), *compacted_folders(spark, root)])


def _erase(spark: SparkSession, folder: str, layout: str, key: str, value: int | Decimal) -> int:
    if not fs.holds_data(spark, folder):
        return 0
    directories, column, text = LAYOUTS[layout]
    rows = stored_rows(spark, folder, layout)
    parent, name = folder.rsplit("/", 1)
    staged = f"{parent}/{name}.erasing-{uuid.uuid4().hex[:8]}"
    # The directories to rewrite and the rows that stay are stored first, as the rewrite changes what they come from.
    place = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("path")
    rows.select(directories, place, about_subject(text(column), key, value).alias("about")).where("about").select(
        directories, "path"
    ).distinct().write.parquet(f"{staged}/directories")
    affected = spark.read.parquet(f"{staged}/directories")
    count = affected.count()
    if count:
        held = rows.join(broadcast_if_small(affected.select(directories)), directories, "left_semi")
        kept = held.withColumn("__about", about_subject(text(column), key, value)).where("NOT __about").drop("__about")
        # Kept in few files, whatever the number of directories.
        kept.write.option("compression", "zstd").parquet(f"{staged}/rows")
        remaining = spark.read.parquet(f"{staged}/rows")
        if not remaining.isEmpty():
            write_rows(remaining, folder, layout, directories)
            affected = affected.join(remaining.select(directories).distinct(), directories, "left_anti")
        # A directory of which nothing stays gets one file without rows.
        nothing = rows.drop(directories).limit(0)
        for emptied in affected.select("path").toLocalIterator():
            write_rows(nothing, fs.path_of_uri(spark, emptied.path), layout, None)
    fs.delete(spark, staged)
    return count


def unreadable_values(rows: DataFrame, layout: str) -> DataFrame:
    """Stored values from which no text can be read, so that nobody can tell whom they are about."""
    _, column, text = LAYOUTS[layout]
    return rows.where(F.col(column).isNotNull() & text(column).isNull())
