import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.operators.payload_columns import EVENT_FIELDS, columns_to_payloads, join_text, payload_schema, payloads_to_columns, split_text

# Made-up payloads in unusual spellings.
ODD = [
    None, "", " ", "null", "[]", "{}", "[{}]", "[ { } ]\n", "[{},{}]", '{"id":1}x', '{"id":NaN}', '﻿{"id":1}', '{"id":1,}', '{,"id":1}', '{"id" 1}',
    '{"id": 9223372036854775807, "sensor_id": 9223372036854775808}', '{"id":-0}', '{"id":1.0,"temperature":1e3}', '{"id":true}',
    '{"id":1,"id":"2","id":3}', '{"\\u0069d":7}', '{"email":"\\u00e9\\/a","status":"\\u00E9"}', '{"email":"é","name":"\\u00e9"}', '{"temperature":21,"humidity":1e999}',
    '{"email":"\\ud83d\\ude00 \\ud83d"}', '{"a\\u0000b":1,"x":{"y":[1, 2]},"z":null}', '\n[\t{"email" : "a\\"b" , "address":{"street": "x"}}\r]\n', "x\x00y", '{"id":1}\x00', "[" * 100_000,
]


def restored(text, fields=EVENT_FIELDS):
    return join_text(dict.fromkeys(payload_schema(fields).names) | split_text(text, fields), fields)


def test_odd_texts_come_back(spark):
    table = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "n int, decoded_body string")
    found = {r.n: r for r in columns_to_payloads(payloads_to_columns(table)).collect()}
    assert [found[i].decoded_body for i in range(len(ODD))] == ODD
    by_text = {text: found[i] for i, text in enumerate(ODD)}
    big = by_text['{"id": 9223372036854775807, "sensor_id": 9223372036854775808}']
    assert (big.id, big.sensor_id, big.whole_text) == (2**63 - 1, None, None)
    assert by_text['{"id":1,"id":"2","id":3}'].id == 3 and by_text['{"\\u0069d":7}'].id == 7
    assert by_text['{"email":"\\u00e9\\/a","status":"\\u00E9"}'].email == "é/a"
    assert by_text['{"id":1.0,"temperature":1e3}'].temperature == 1000


values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(), lambda x: st.lists(x) | st.dictionaries(st.text(), x), max_leaves=5)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.sampled_from([*EVENT_FIELDS, "other", ""]), values), st.booleans(), st.sampled_from([None, 1]), st.sampled_from(["", "\n"]))
def test_any_object_comes_back_and_needs_no_whole_text(payload, ascii_only, indent, ending):
    text = json.dumps([payload], ensure_ascii=ascii_only, indent=indent) + ending
    assert restored(text) == text
    assert "whole_text" not in split_text(text, EVENT_FIELDS)


def test_usual_payloads_share_layouts(spark, small_dir):
    archive = spark.read.parquet(f"{small_dir}/plain_archive.parquet").select("batch_id", "decoded_body")
    stored = payloads_to_columns(archive)
    assert columns_to_payloads(stored).select("batch_id", "decoded_body").exceptAll(archive).count() == 0
    layouts = stored.where("layout IS NOT NULL").selectExpr("count(*) AS n", "count(DISTINCT layout) AS different").first()
    assert layouts.different * 5 < layouts.n


@pytest.mark.parametrize("text", ['{"id":5,"email":"a@b.c","x":[1]}'])
def test_values_leave_the_layout(text):
    assert split_text(text, EVENT_FIELDS)["layout"].replace("\x00", "|") == '{"id":|nid|,"email":|uemail|,"x":|tx|}'
