import base64
import zlib

import pytest
from pyspark.sql import functions as F

from sluice import functions as sf


def one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, b64, packed, md5",
    [
        ("", "", "C400", "d41d8cd98f00b204e9800998ecf8427e"),
        ("é", "w6k=", "C402C3A9", "66ddcd97cfdeabb2f6fb8a999b4bc76f"),
        ('{"k": 69}', "eyJrIjogNjl9", "C4097B226B223A2036397D", "c2fb2dbe959a9927d81d191de1475e40"),
    ],
)
def test_vectors(spark, text, b64, packed, md5):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(
        sf.encode_body("t").cast("string").alias("b64"),
        F.hex(sf.pack_frame("t")).alias("packed"),
        sf.content_key("t").alias("md5"),
        sf.unpack_frame(sf.pack_frame("t")).alias("back"),
        sf.decode_body(sf.encode_body("t")).alias("decoded"),
    ).first()
    assert row["b64"] == b64
    assert row["packed"] == packed
    assert row["md5"] == md5
    assert row["back"] == text
    assert row["decoded"] == text


@pytest.mark.parametrize("n, header", [(255, "C4FF"), (256, "C50100"), (65535, "C5FFFF"), (65536, "C600010000")])
def test_header_boundaries(spark, n, header):
    df = spark.createDataFrame([("a" * n,)], "t string")
    row = df.select(F.hex(F.substring(sf.pack_frame("t"), 1, len(header) // 2)).alias("h"), sf.unpack_frame(sf.pack_frame("t")).alias("b")).first()
    assert row["h"] == header
    assert row["b"] == "a" * n


def test_long_body_has_no_line_breaks(spark):
    text = "x" * 500
    body = one(spark, sf.encode_body("t"), text, "t string")
    assert b"\r" not in body and b"\n" not in body
    assert base64.b64decode(body).decode() == text


@pytest.mark.parametrize(
    "body, expected",
    [
        (None, None),
        (b"", ""),
        (b"!!!!", None),
        (b"a", None),
        (b"/w==", None),
        (b"w6k=", "é"),
        (base64.encodebytes(("y" * 200).encode()), "y" * 200),  # CRLF-free MIME lines are LF separated
        (b"\r\n".join(base64.b64encode(("z" * 100).encode())[i:i + 76] for i in range(0, 136, 76)), "z" * 100),
        (b"\r\n", ""),
    ],
)
def test_decode_body_null_mode(spark, body, expected):
    assert one(spark, sf.decode_body("b"), body, "b binary") == expected


def test_decode_body_raise_mode(spark):
    df = spark.createDataFrame([(b"!!!!",)], "b binary")
    with pytest.raises(Exception):
        df.select(sf.decode_body("b", on_error="raise")).collect()
    ok = spark.createDataFrame([(None,), (b"w6k=",)], "b binary").select(sf.decode_body("b", on_error="raise").alias("t"))
    assert sorted([r.t for r in ok.collect()], key=str) == ["None", "é"] or [r.t for r in ok.collect()] == [None, "é"]


@pytest.mark.parametrize(
    "frame, problem",
    [("C40561", "length_mismatch"), ("C4016161", "length_mismatch"), ("7B7D", "bad_tag"), ("C5", "bad_tag"), ("C401FF", "not_utf8"), ("C400", None)],
)
def test_malformed_frames(spark, frame, problem):
    df = spark.createDataFrame([(bytes.fromhex(frame),)], "f binary")
    row = df.select(sf.frame_problem("f").alias("p"), sf.unpack_frame("f").alias("t")).first()
    assert row["p"] == problem
    assert (row["t"] is None) == (problem is not None)
    if problem:
        with pytest.raises(Exception):
            df.select(sf.unpack_frame("f", on_error="raise")).collect()


def test_null_in_null_out(spark):
    df = spark.createDataFrame([(None, None)], "t string, b binary")
    row = df.select(
        sf.pack_frame("t").alias("p"), sf.unpack_frame("b").alias("u"), sf.content_key("t").alias("k"),
        sf.deflate_text("t").alias("d"), sf.inflate_text("t").alias("i"), sf.decode_body("b").alias("x"),
    ).first()
    assert all(v is None for v in row)


def test_spacing_changes_key(spark):
    df = spark.createDataFrame([('{"a":1}',), ('{"a": 1}',)], "t string")
    keys = {r.k for r in df.select(sf.content_key("t").alias("k")).collect()}
    assert len(keys) == 2


def test_deflate_inflate_round_trip(spark):
    texts = ["", "été", '{"a": [1, 2, "x\\n"]}', "long " * 5000]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", sf.deflate_text("t", level=9).alias("d")).select("t", "d", sf.inflate_text("d").alias("back")).collect()
    for r in rows:
        assert r.back == r.t
        assert zlib.decompress(base64.b64decode(r.d)).decode() == r.t
        assert "\n" not in r.d


@pytest.mark.parametrize(
    "value",
    [
        "not base64!",
        base64.b64encode(b"plain bytes").decode(),  # base64 but not zlib
        base64.b64encode(zlib.compress(b"abc")[:-2]).decode(),  # truncated stream
        base64.b64encode(zlib.compress(b"\xff\xfe")).decode(),  # inflates to invalid UTF-8
        base64.b64encode(zlib.compress(b"abc") + b"junk").decode(),  # trailing bytes
    ],
)
def test_inflate_rejects(spark, value):
    assert one(spark, sf.inflate_text("s"), value, "s string") is None


@pytest.mark.parametrize(
    "text, ok",
    [("1", True), (" {} ", True), ("1 2", False), ('{"a":1}x', False), ("NaN", False), ("﻿{}", False),
     ('{"a":1,"a":2}', True), ("[1,]", False), ("", False), ("\t[]\n", True), ('"a\x01"', False)],
)
def test_is_json(spark, text, ok):
    assert one(spark, sf.is_json("t"), text, "t string") is ok
