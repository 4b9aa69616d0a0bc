import glob
import hashlib
import json
import os
from collections import Counter

import pyref
import pytest

from sluice.functions import pack_frame
from sluice.operators.masking import mask_personal_data, masked_text
from sluice.plans import format_jobs
from sluice.sinks import maintenance as mt
from sluice.sinks.archives import write_batch_directories


def frame_text(frame):
    """The text of a well-formed frame, else None."""
    width = {0xC4: 1, 0xC5: 2, 0xC6: 4}.get(frame[0] if frame else None)
    if not width or len(frame) <= width or int.from_bytes(frame[1 : 1 + width]) != len(frame) - 1 - width:
        return None
    try:
        return frame[1 + width :].decode()
    except UnicodeDecodeError:
        return None


def test_repaired_archives(spark, small_dir):
    plain, packed = {}, {}
    for name, batches in (("plain", plain), ("packed", packed)):
        for r in spark.read.parquet(f"{small_dir}/{name}_archive.parquet").collect():
            batches.setdefault(r.batch_id, []).append(r.decoded_body)
    expected = Counter()
    for batch in plain.keys() | packed.keys():
        texts = [None if f is None else frame_text(bytes(f)) for f in packed.get(batch, [])]
        damaged = any(f is not None and t is None for f, t in zip(packed.get(batch, []), texts))
        expected.update(("plain", batch, t) for t in plain.get(batch, texts))
        expected.update(("packed", batch, t) for t in (plain[batch] if batch in plain and (damaged or batch not in packed) else texts))
    assert Counter(map(tuple, format_jobs.repair_archive_layouts(spark, small_dir).collect())) == expected


def test_a_second_repair_touches_nothing(spark, tmp):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, None), (3, "c")], "batch_id bigint, decoded_body string")
    write_batch_directories(rows.where("batch_id < 3"), f"{tmp}/plain")
    packed = rows.withColumn("decoded_body", pack_frame("decoded_body"))
    write_batch_directories(packed.where("batch_id != 2"), f"{tmp}/packed")
    sound = glob.glob(f"{tmp}/p*/batch_id=1/*.parquet")
    assert {tuple(r) for r in mt.repair_layouts(spark, f"{tmp}/plain", f"{tmp}/packed").collect()} == {(2, "packed"), (3, "plain")}
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp}/p*/batch_id=*/*.parquet")}
    assert set(sound) <= set(files)
    assert mt.repair_layouts(spark, f"{tmp}/plain", f"{tmp}/packed").count() == 0
    assert files == {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{tmp}/p*/batch_id=*/*.parquet")}


def pseudonym(said):
    return hashlib.sha256(("s" + said).encode("utf-8", "surrogatepass")).hexdigest()


@pytest.mark.parametrize(
    "text, expected",
    [
        # Made-up people.
        ('{"name" : "J\\u00e9", "item_name": "x"}\n', f'{{"name" : "{pseudonym("Jé")}", "item_name": "x"}}\n'),
        ('[{"a":{"n\\u0061me":"Jé"}}]', f'[{{"a":{{"n\\u0061me":"{pseudonym("Jé")}"}}}}]'),
        ('{"name":["name",{"email":"\\\\\\""}],"phone":null}', f'{{"name":["name",{{"email":"{pseudonym(chr(92) + chr(34))}"}}],"phone":null}}'),
        ('{"x":"\\"name\\":\\"y\\"","street":""}', f'{{"x":"\\"name\\":\\"y\\"","street":"{pseudonym("")}"}}'),
        ('"name"', '"name"'),
    ],
)
def test_only_personal_values_change(text, expected):
    assert masked_text(text, "s", frozenset(["name", "email", "phone", "street"])) == expected


def test_masked_archive(spark, small_dir):
    def mask(value, key=None):
        if isinstance(value, dict):
            return {k: mask(v, k) for k, v in value.items()}
        if isinstance(value, list):
            return [mask(v) for v in value]
        return hashlib.sha256(f"local-secret{value}".encode()).hexdigest() if isinstance(value, str) and key in ("name", "email", "phone", "street") else value

    def readable(text, change=lambda value: value):
        value = pyref.INVALID if text is None else pyref.loads(text)
        return None if value is pyref.INVALID else json.dumps(change(value))

    before = spark.read.parquet(f"{small_dir}/plain_archive.parquet").collect()
    after = format_jobs.mask_personal_data(spark, small_dir).collect()
    expected = Counter((r.batch_id, r.captured_at, readable(r.decoded_body, mask)) for r in before)
    assert Counter((r.batch_id, r.captured_at, readable(r.decoded_body)) for r in after) == expected


def test_text_that_is_not_json_is_withheld(spark):
    table = spark.createDataFrame([('{"name":"a"',), (None,), ("1",)], "t string")
    assert [r[0] for r in table.select(mask_personal_data("t", "s")).collect()] == [None, None, "1"]
