"""Volume forecast, compression dictionary, codec comparison, and JSON objects with repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from sluice.functions import encode_body
from sluice.operators import dictionary as dc
from sluice.operators.forecast import forecast_next_day
from sluice.operators.json_lines import classify_lines, infer_fields, object_lines, typed_rows
from sluice.plans import format_jobs


def test_forecast_continues_steady_traffic_from_a_history_cut_within_days(spark):
    # Three messages an hour, from the evening of one day to the morning of another.
    start = int(dt.datetime(2026, 3, 1, 20, tzinfo=dt.timezone.utc).timestamp())
    hours = spark.range(3 * 80).select(F.timestamp_seconds(start + F.floor(F.col("id") / 3) * 3600).alias("enqueued_time"))
    messages = hours.select(F.lit("t").alias("topic"), "enqueued_time", encode_body(F.lit("12345")).alias("body"))
    found = forecast_next_day(messages).orderBy("hour_start").collect()
    assert len(found) == 24
    assert {(r.forecast_messages, r.forecast_payload_bytes) for r in found} == {(3.0, 15.0)}
    assert found[0].hour_start.day == 6


def test_dictionary_shrinks_similar_payloads_and_restores_them(spark):
    texts = spark.range(300).select(F.format_string('{"device_name": "sensor-%d", "temperature_celsius": %d}', "id", F.col("id") * 7).alias("decoded_body"))
    learned = dc.build_dictionary(dc.frequent_shingles(texts), 2_000)
    assert 0 < len(learned) <= 2_000
    report = dc.evaluate_dictionary(texts, learned).collect()
    assert sum(r.payloads for r in report) == 300
    assert all(r.dictionary_deflate_bytes < 0.7 * r.deflate_bytes for r in report)
    packed = texts.select("decoded_body", dc.deflate_with(learned, "decoded_body").alias("packed"))
    assert packed.where(dc.inflate_with(learned, "packed") != F.col("decoded_body")).count() == 0


def test_codecs_are_compared_with_the_uncompressed_copy(spark, small_dir):
    found = {r.codec: r for r in format_jobs.codec_comparison(spark, small_dir, ("none", "zstd")).collect()}
    assert found["none"].percent_saved == 0
    assert found["zstd"].bytes < found["none"].bytes
    assert abs(found["zstd"].percent_saved - 100 * (1 - found["zstd"].bytes / found["none"].bytes)) < 0.01


def test_last_value_of_a_repeated_key_counts(spark):
    lines = spark.createDataFrame([('{"a": 1, "a": 2, "b": "\\ud83d\\ude00"}',), ('{"a": 5}',), ('{"a": 1, "a": }',)], "line string")
    classified = classify_lines(lines)
    assert [r.kind for r in classified.collect()] == ["object", "object", "rejected"]
    objects = object_lines(classified)
    assert sorted(map(tuple, typed_rows(objects, infer_fields(objects)).collect()), key=str) == [(2, "\U0001f600"), (5, None)]
