"""Jobs over tables stored as folders of part files, and over inputs large or odd enough to lose rows."""

import base64
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators import json_lines as jl
from sluice.operators.bus_reports import heavy_hitter_payloads
from sluice.plans import capture_jobs, format_jobs, publish_jobs, stream_jobs
from sluice.sinks.archives import write_plain_archive
from sluice.sources.archives import read_gzip_lines, restore_archive

TABLES = ["bus_messages", "customer_records", "landed_json_lines", "keyed_archive"]


@pytest.fixture(scope="module")
def parts(spark, data_dir, tmp_path_factory):
    """The smallest tables, each stored as a folder of five part files in mixed order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").orderBy(F.rand(7)).repartition(5).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize(
    "job",
    [stream_jobs.stream_ingest, stream_jobs.publish_rate_per_minute, stream_jobs.dedup_messages_by_position, stream_jobs.quarantine_bad_messages, capture_jobs.payload_arrival_counts, stream_jobs.capture_unique_payloads],
)
def test_streams_read_all_part_files(spark, data_dir, parts, job):
    expected = rows(job(spark, f"{data_dir}/sf0.001"))
    assert expected and rows(job(spark, parts)) == expected


def test_capture_throughput_counts_every_message(spark, parts):
    total = spark.read.parquet(f"{parts}/bus_messages.parquet").count()
    assert sum(r.messages for r in capture_jobs.capture_throughput(spark, parts).collect()) == total


def test_a_large_round_is_published_whole(spark, data_dir, tmp):
    records = spark.read.parquet(f"{data_dir}/sf0.001/customer_records.parquet").limit(30)
    many = records.drop("seq_in_round", "round_no").crossJoin(spark.range(300).select(F.col("id").cast("int").alias("n")))
    many = many.withColumn("round_no", F.lit(1).cast("bigint")).withColumn("seq_in_round", F.row_number().over(Window.orderBy("n"))).drop("n")
    many.write.parquet(f"{tmp}/customer_records.parquet")
    sent = publish_jobs.publish_customer_events(spark, tmp, target_events_per_minute=10**9)
    assert sorted(r.seq_in_round for r in sent.select("seq_in_round").collect()) == sorted(r.seq_in_round for r in many.select("seq_in_round").collect())


def test_heavy_hitters_are_all_found_beside_undecodable_rows(spark):
    frequent = [(base64.b64encode(f"text {i}".encode()),) for i in range(20) for _ in range(20)]
    messages = spark.createDataFrame(frequent + [(b"!!!!",)] * 600, "body binary")
    assert heavy_hitter_payloads(messages).count() == 20


def test_gzip_copies_keep_the_order_of_lines(spark, parts, tmp):
    format_jobs._write_landed_as_gzip(spark, parts, f"{tmp}/gz", 9, per_file=True)
    copies = {}
    for path in sorted(glob.glob(f"{tmp}/gz/*/*.gz")):
        lines = read_gzip_lines(spark, path).orderBy("line_no").collect()
        copies.setdefault(os.path.basename(os.path.dirname(path)), []).extend(r.line for r in lines)
    landed = spark.read.parquet(f"{parts}/landed_json_lines.parquet").select(F.md5("file_path").alias("key"), "line_no", "line").orderBy("line_no")
    originals = {}
    for r in landed.collect():
        originals.setdefault(f"file_key={r.key}", []).append(r.line)
    assert originals and copies == originals


def test_one_gzip_file_per_keyed_archive_file(spark, parts, tmp):
    keyed = spark.read.parquet(f"{parts}/keyed_archive.parquet")
    format_jobs.store_keyed_archive(keyed, f"{tmp}/keyed")
    assert len(glob.glob(f"{tmp}/keyed/*/*.gz")) == keyed.select("archive_file").distinct().count()


def test_only_string_payloads_are_scanned_and_mixed_fields_keep_their_text(spark, tmp):
    lines = ['{"decoded_body": {"a": 1}, "x": 5}', '{"decoded_body": "text", "x": "five"}', '{"decoded_body": 3, "x": [1]}']
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_path string, line_no bigint, line string")
    table.write.parquet(f"{tmp}/landed_json_lines.parquet")
    found = format_jobs.scan_json_lines(spark, tmp).orderBy("line_no").collect()
    assert [r.decoded_body for r in found] == [None, "text", None]
    objects = jl.object_lines(jl.classify_lines(table))
    assert sorted(r.x for r in jl.typed_rows(objects, jl.infer_fields(objects)).collect()) == ["5", "[1]", "five"]


def test_identical_payloads_spread_and_patterns_restore_matching_batches(spark, tmp):
    same = spark.range(0, 200_000, numPartitions=4).select(F.lit(1).cast("bigint").alias("batch_id"), F.lit("same").alias("decoded_body"))
    other = spark.createDataFrame([(12, "b"), (2, "c")], "batch_id bigint, decoded_body string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so small an input would end in one task
    try:
        write_plain_archive(same.union(other), f"{tmp}/plain")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{tmp}/plain/batch_id=1/*.parquet")) > 1
    assert {r.batch_id for r in restore_archive(spark, f"{tmp}/plain/batch_id=1*", "plain").select("batch_id").distinct().collect()} == {1, 12}


def test_quarantine_of_a_clean_bus_is_empty(spark, data_dir, tmp):
    clean = spark.read.parquet(f"{data_dir}/sf0.001/bus_messages.parquet").limit(5).withColumn("body", F.lit(base64.b64encode(b"{}")))
    clean.write.parquet(f"{tmp}/bus_messages.parquet")
    assert stream_jobs.quarantine_bad_messages(spark, tmp).count() == 0
