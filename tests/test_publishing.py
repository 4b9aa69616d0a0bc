"""Publishing jobs on small rows built here (all values are made up for the tests)."""

import base64
import datetime as dt
from collections import Counter

import pytest

from pyspark.sql import functions as F

from sluice.functions import encode_body
from sluice.operators import next_fit
from sluice.plans import publish_jobs

CAPTURED = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_archived_texts_are_dealt_as_stored_and_encoded_by_their_sender(spark, tmp, monkeypatch):
    texts = ['{"a": 1}', '{"a": 1}', "", "é" * 100, None, "x" * 500]
    spark.createDataFrame([(0, CAPTURED, t) for t in texts], "batch_id bigint, captured_at timestamp, decoded_body string").write.parquet(f"{tmp}/plain_archive.parquet")
    plans, publish = [], publish_jobs.publish_to_bus

    def planned(messages, topic):
        plans.append(messages._jdf.queryExecution().optimizedPlan().toString())
        publish(messages, topic)

    monkeypatch.setattr(publish_jobs, "publish_to_bus", planned)
    sent = publish_jobs.publish_events(spark, tmp, target_events_per_minute=10**9).collect()
    assert Counter(bytes(r.body) for r in sent) == Counter(base64.b64encode(t.encode()) for t in texts if t is not None)
    sending, dealing = plans[0].split("Repartition", 1)
    assert "Base64" in sending and "Base64" not in dealing


@pytest.mark.parametrize("broken", ["true", "false"])
def test_bodies_are_unbroken_whatever_the_session_does_to_base64(spark, broken):
    setting = "spark.sql.chunkBase64String.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, broken)
    try:
        rows = spark.createDataFrame([("x" * n,) for n in (0, 57, 58, 500)] + [(None,)], "t string").select("t", encode_body("t").alias("body")).collect()
    finally:
        spark.conf.set(setting, before)
    assert [r.body for r in rows] == [None if r.t is None else base64.b64encode(r.t.encode()) for r in rows]


def test_records_are_encoded_once(spark, data_dir, monkeypatch):
    records, encoded, encode = f"{data_dir}/sf0.001", spark.sparkContext.accumulator(0), publish_jobs.pb.encode_records

    def counted(rows, **options):
        def count(batches):
            for batch in batches:
                encoded.add(batch.num_rows)
                yield batch

        return encode(rows, **options).mapInArrow(count, encode(rows, **options).schema)

    monkeypatch.setattr(publish_jobs.pb, "encode_records", counted)
    sent = publish_jobs.publish_customer_events(spark, records, target_events_per_minute=10**9).count()
    assert sent == encoded.value == spark.read.parquet(f"{records}/customer_records.parquet").count()


@pytest.mark.parametrize("chunk_rows", [2, 1000])
def test_next_fit_with_null_groups_repeated_rows_and_no_rows(spark, chunk_rows):
    rows = [(None, 0, 6), (None, 1, 6), (None, 1, 6), ("", 0, 4), ("", 0, 4), ("", 0, 4), ("a", None, 10), ("a", 3, 1), ("a", 4, 0)]
    df = spark.createDataFrame(rows, "g string, i int, s bigint")
    found = next_fit.next_fit_batches(df, ["g"], ["i"], "s", 10, chunk_rows=chunk_rows)
    want = [(*r, b) for r, b in zip(rows, [0, 1, 2, 0, 0, 1, 0, 1, 1])]
    assert Counter(map(tuple, found.collect())) == Counter(want)
    assert next_fit.next_fit_batches(df.where(F.col("s") < 0), ["g"], ["i"], "s", 10).count() == 0
