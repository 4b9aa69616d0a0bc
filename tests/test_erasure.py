"""Erasure of one subject's payloads. All payloads are made up for the test."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.plans import format_jobs
from sluice.functions import content_key, deflate_text, pack_frame
from sluice.sinks import archives as sk
from sluice.sinks import maintenance as mt
from sluice.sinks.erasure import erase_subject, may_name_subject, names_subject, stored_rows, unreadable_values
from sluice.sources import archives as src

ABOUT = ['{"id": 7, "a": "é"}', '[{"x": [{"i\\u0064": 7.0}]}]', '{"id": 7, "id": 8}', ' {"id":70e-1} ']
OTHER = ['{"id": "7"}', '{"ID": 7}', '{"id": 77}', '{"id": true}', '{"id": 7} {}', '{"id": [7]}', "", None, "id 7", '{"id": NaN, "b": {"id": 7}}']


def test_which_payloads_name_the_subject():
    assert all(names_subject(text, "id", Decimal(7)) for text in ABOUT)
    assert not any(names_subject(text, "id", Decimal(7)) for text in OTHER)
    assert not names_subject('{"id": true}', "id", Decimal(1))


def test_only_payloads_that_may_name_the_subject_are_parsed(spark):
    cases = [(t, "id", 7) for t in ABOUT] + [('{"a/b\\n": 42.07E+2}', "a/b\n", 4207), ('{"a\\/b": 0.420700e4}', "a/b", 4207), ('{"z": -0.0}', "z", 0), ('{"z": 1e2}', "z", 100)]
    for text, key, value in cases:
        assert names_subject(text, key, Decimal(value))
        assert spark.range(1).select(may_name_subject(F.lit(text), key, value)).first()[0]
    for text in ('{"id": 8, "name": "a\\nb"}', '{"ID": 7}'):
        assert not spark.range(1).select(may_name_subject(F.lit(text), "id", 7)).first()[0]


def files(root):
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


@pytest.mark.parametrize("layout", ["plain", "packed", "keyed"])
def test_only_directories_of_the_subject_are_rewritten(spark, tmp, layout):
    root = f"{tmp}/{layout}"
    batches = {0: OTHER, 1: ABOUT + OTHER + OTHER, 2: ABOUT[:1], 3: []}  # batch 2 holds nothing else
    rows = spark.createDataFrame([(b, t, f"extra {b}") for b, texts in batches.items() for t in texts], "batch_id bigint, text string, note string")
    if layout == "keyed":
        place = F.format_string("file %d+é.json", "batch_id").alias("archive_file")
        stored = rows.select(place, deflate_text("text").alias("compressed_decoded_body"), content_key("text").alias("md5_hash_decoded_body"))
        format_jobs.store_keyed_archive(stored, root)
    else:
        stored = rows.select("batch_id", (pack_frame("text") if layout == "packed" else F.col("text")).alias("decoded_body"), "note")
        sk.write_batch_directories(stored, root)
    before = files(root)
    assert erase_subject(spark, root, layout, "id", 7) == 2
    back = stored_rows(spark, root, layout).select(stored.columns)
    assert back.count() == rows.count() - 5 and back.exceptAll(stored).count() == 0
    untouched = {f: t for f, t in before.items() if "batch_id=0" in f or "file 0" in f}
    assert untouched and untouched.items() <= files(root).items()
    assert not (before.keys() - untouched.keys()) & files(root).keys() and os.listdir(tmp) == [layout]
    assert erase_subject(spark, root, layout, "id", 7) == 0
    assert unreadable_values(back, layout).count() == 0


def test_compacted_copies_are_erased_too(spark, tmp):
    rows = spark.createDataFrame([(0, ABOUT[0]), (0, OTHER[0]), (1, OTHER[1])], "batch_id bigint, decoded_body string")
    sk.write_batch_directories(rows, f"{tmp}/plain")
    mt.compact_batch_directories(spark, f"{tmp}/plain", src.PLAIN_SCHEMA)
    assert erase_subject(spark, f"{tmp}/plain", "plain", "id", 7) == 2
    for scan in (src.scan_parquet_archive(spark, f"{tmp}/plain"), stored_rows(spark, f"{tmp}/plain", "plain")):
        assert sorted(r.decoded_body for r in scan.collect()) == sorted(OTHER[:2])
