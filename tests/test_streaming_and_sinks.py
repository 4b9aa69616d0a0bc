"""Capture, streaming and sink behaviour on small rows built here (all values are made up for the tests)."""

import base64
import datetime as dt
import gzip
import os
import shutil

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sluice import fs
from sluice.operators.counts import count_by_payload
from sluice.sinks import archives as sk
from sluice.sinks import maintenance as mt
from sluice.sources import archives as src
from sluice.sources.bus import BUS_SCHEMA, publish_to_bus, read_bus, read_bus_stream
from sluice.sources.tables import read_result_table
from sluice.operators.next_fit import next_fit_batches
from sluice.streaming import publish as pb
from sluice.streaming.capture import ArchiveCapture, CaptureRefused

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def msg(offset, text, partition=0, topic="t", body=None, minutes=0):
    raw = body if body is not None else (None if text is None else base64.b64encode(text.encode("utf-8")))
    return (topic, partition, offset, T0 + dt.timedelta(minutes=minutes), None, raw)


def land(spark, bus, rows):
    publish_to_bus(spark.createDataFrame(rows, BUS_SCHEMA).coalesce(1), bus)


def stream(spark, bus):
    return read_bus_stream(spark, "parquet", bus, {"maxFilesPerTrigger": 1})


def layout_rows(spark, capture, layout):
    return sorted(((r.batch_id, r.decoded_body) for r in capture.read_layout(spark, layout).collect()), key=str)


def test_capture_batches_layouts_and_skips_empty(spark, tmp):
    bus = f"{tmp}/bus"
    land(spark, bus, [msg(0, '{"a":1}'), msg(1, "é"), msg(2, None, body=b"!!!!")])
    land(spark, bus, [])
    land(spark, bus, [msg(3, '{"a": 1}'), msg(3, '{"a": 1}')])
    cap = ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck")
    cap.run_available(stream(spark, bus))
    assert sorted(os.listdir(f"{tmp}/archive/plain")) == ["batch_id=0", "batch_id=2"]
    expected = sorted([(0, '{"a":1}'), (0, "é"), (0, None), (2, '{"a": 1}'), (2, '{"a": 1}')], key=str)
    assert layout_rows(spark, cap, "plain") == expected
    assert layout_rows(spark, cap, "packed") == expected


def test_replayed_batch_adds_no_rows(spark, tmp):
    cap = ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck")
    batch = spark.createDataFrame([msg(0, "x"), msg(1, "y")], BUS_SCHEMA)
    cap.write_batch(batch, 7)
    cap.write_batch(batch, 7)
    assert layout_rows(spark, cap, "plain") == [(7, "x"), (7, "y")]


def test_new_checkpoint_on_used_archive_is_refused(spark, tmp):
    bus = f"{tmp}/bus"
    land(spark, bus, [msg(0, "x")])
    ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck1").run_available(stream(spark, bus))
    before = sorted(os.listdir(f"{tmp}/archive/plain"))
    with pytest.raises(CaptureRefused):
        ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck2").run_available(stream(spark, bus))
    assert sorted(os.listdir(f"{tmp}/archive/plain")) == before


def test_resume_after_stop_between_layout_writes(spark, tmp):
    bus = f"{tmp}/bus"
    for i in range(3):
        land(spark, bus, [msg(2 * i, f"p{i}"), msg(2 * i + 1, f"q{i}")])
    fired = []

    def stop(layout, batch_id):
        if batch_id == 1 and not fired:
            fired.append(batch_id)
            raise RuntimeError("stopped for the test")

    cap = ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck", between_writes=stop)
    with pytest.raises(Exception):
        cap.run_available(stream(spark, bus))
    assert not os.path.exists(f"{tmp}/archive/packed/batch_id=1")
    cap.run_available(stream(spark, bus))
    want = sorted([(i, t) for i in range(3) for t in (f"p{i}", f"q{i}")], key=str)
    assert layout_rows(spark, cap, "plain") == want
    assert layout_rows(spark, cap, "packed") == want


def test_skip_backlog_keeps_only_new_messages(spark, tmp):
    bus = f"{tmp}/bus"
    land(spark, bus, [msg(0, "old"), msg(1, "old"), msg(0, "other-old", partition=1)])
    cap = ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck", layouts=("plain",), skip_backlog=True)
    cap.run_available(stream(spark, bus), backlog=read_bus(spark, bus))
    land(spark, bus, [msg(2, "new"), msg(1, "old"), msg(0, "fresh", partition=2)])
    cap.run_available(stream(spark, bus))
    assert sorted(t for _, t in layout_rows(spark, cap, "plain")) == ["fresh", "new"]


@pytest.mark.parametrize("sizes, cap, want", [([6, 6, 6], 10, [0, 1, 2]), ([5, 5, 1], 10, [0, 0, 1]), ([10, 1, 9], 10, [0, 1, 1])])
def test_next_fit(spark, sizes, cap, want):
    df = spark.createDataFrame([("r", i, s) for i, s in enumerate(sizes)], "g string, i int, s bigint")
    got = [r.send_batch for r in next_fit_batches(df, ["g"], ["i"], "s", cap).orderBy("i").collect()]
    assert got == want


@pytest.mark.parametrize("senders", [1, 3])
def test_messages_are_paced_and_all_sent(spark, tmp, senders):
    bodies = spark.range(26).selectExpr("CAST(NULL AS string) AS partition_key", "encode(string(id), 'UTF-8') AS body")
    publish_to_bus(pb.paced_messages(bodies, "t", senders, events_per_round=4, target_per_minute=1200), f"{tmp}/topic")
    sent = read_bus(spark, f"{tmp}/topic").collect()
    assert sorted(int(r.body) for r in sent) == list(range(26))
    assert len({r.partition for r in sent}) == senders
    for sender in range(senders):
        own = sorted((r.offset, r.timestamp) for r in sent if r.partition == sender)
        assert [offset for offset, _ in own] == list(range(len(own)))
        rounds = [time for _, time in own[::4]]
        assert all(time == rounds[i // 4] for i, (_, time) in enumerate(own))
        assert all((b - a).total_seconds() >= 0.2 * senders for a, b in zip(rounds, rounds[1:]))


def test_named_rounds_are_paced_by_their_size(spark, tmp):
    rows = spark.createDataFrame([(r, i) for r, n in enumerate([5, 1, 10, 2]) for i in range(n)], "round int, i int")
    bodies = rows.selectExpr("round", "CAST(NULL AS string) AS partition_key", "encode(string(i), 'UTF-8') AS body")
    publish_to_bus(pb.paced_messages(bodies, "t", 1, "round", ("body",), target_per_minute=1200), f"{tmp}/topic", extra_columns=("round",))
    times = {r["round"]: r["timestamp"] for r in spark.read.parquet(f"{tmp}/topic").collect()}
    for size, before in [(5, 0), (1, 1), (10, 2)]:
        assert (times[before + 1] - times[before]).total_seconds() >= 60 * size / 1200


def test_compaction_keeps_rows_and_reduces_files(spark, tmp):
    root = f"{tmp}/plain"
    df = spark.createDataFrame([(b, f"text {i}") for b in (0, 1) for i in range(50)], "batch_id bigint, decoded_body string")
    df.repartition(5).write.partitionBy("batch_id").parquet(root)
    before = {b: len([f for f in os.listdir(f"{root}/batch_id={b}") if f.endswith(".parquet")]) for b in (0, 1)}
    assert mt.compact_batch_directories(spark, root, src.PLAIN_SCHEMA) == 1
    (compacted,) = src.compacted_folders(spark, root)
    after = {b: len([f for f in os.listdir(f"{compacted}/batch_id={b}") if f.endswith(".parquet")]) for b in (0, 1)}
    assert all(after[b] <= before[b] for b in after) and sum(after.values()) < sum(before.values())
    back = sorted((r.batch_id, r.decoded_body) for r in src.scan_parquet_archive(spark, root).collect())
    assert back == sorted((r.batch_id, r.decoded_body) for r in df.collect())


def test_compaction_takes_new_batches_and_readers_see_each_row_once(spark, tmp):
    def seen():
        return sorted((r.batch_id, r.decoded_body) for r in src.scan_parquet_archive(spark, root).collect())

    root = f"{tmp}/plain"
    rows = [(b, f"text {b} {i}") for b in range(5) for i in range(4)]
    archive = spark.createDataFrame(rows, "batch_id bigint, decoded_body string")
    sk.write_batch_directories(archive.where("batch_id < 3"), root)
    open_scan = src.scan_parquet_archive(spark, root)
    assert mt.compact_batch_directories(spark, root, src.PLAIN_SCHEMA, through=1) == 1
    assert open_scan.count() == 12 and seen() == rows[:12]
    sk.write_batch_directories(archive.where("batch_id >= 3"), root)
    assert seen() == rows
    os.makedirs(f"{root}/_compacted/9-failed/batch_id=9")  # what a failed compaction leaves
    assert mt.compact_batch_directories(spark, root, src.PLAIN_SCHEMA) == 4
    assert seen() == rows and [f.rsplit("/")[-1][0] for f in src.compacted_folders(spark, root)] == ["1", "4"]
    assert mt.compact_batch_directories(spark, root, src.PLAIN_SCHEMA) == 4 and len(src.compacted_folders(spark, root)) == 2
    with pytest.raises(ValueError, match="compacted"):
        sk.write_batch_directories(archive.where("batch_id = 2"), root)
    for b in range(5):
        shutil.rmtree(f"{root}/batch_id={b}")
    assert seen() == rows


def test_readers_keep_a_whole_table_while_it_is_replaced(spark, tmp):
    path = f"{tmp}/counts"
    first, second = (spark.range(n).withColumn("count", F.lit(n)) for n in (3, 5))
    sk.replace_table(first, path)
    open_scan = read_result_table(spark, path)
    failing = second.withColumn("count", F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(1))
    with pytest.raises(Exception, match="stopped"):
        sk.replace_table(failing, path)
    assert read_result_table(spark, path).count() == 3
    sk.replace_table(second, path)
    assert open_scan.count() == 3 and read_result_table(spark, path).count() == 5
    sk.append_table(first, path)
    assert read_result_table(spark, path).count() == 8


def test_merged_counts_leave_existing_files_untouched(spark, tmp):
    path = f"{tmp}/counts"
    first = spark.createDataFrame([(t,) for t in ["a", "a", "b", None]], "decoded_body string")
    mt.merge_counts(count_by_payload(first), path)
    before = {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path) if f.startswith("part-")}
    second = spark.createDataFrame([("a",), ("c",), (None,)], "decoded_body string")
    mt.merge_counts(count_by_payload(second), path)
    assert before and before.items() <= {f: os.stat(f"{path}/{f}").st_mtime_ns for f in os.listdir(path) if f.startswith("part-")}.items()
    want = {"a": 3, "b": 1, "c": 1, None: 2}
    assert {r.decoded_body: r["count"] for r in mt.read_counts(spark, path).collect()} == want
    mt.fold_counts(spark, path, f"{tmp}/folded")
    assert sorted(map(str, spark.read.parquet(f"{tmp}/folded").collect())) == sorted(map(str, mt.read_counts(spark, path).collect()))


def test_compacted_files_keep_near_their_target(spark, tmp):
    root, target = f"{tmp}/plain", 40_000
    texts = spark.range(12_000).select((F.col("id") % 3).alias("batch_id"), F.sha2(F.col("id").cast("string"), 256).alias("decoded_body"))
    texts.repartition(12).write.partitionBy("batch_id").parquet(root)
    mt.compact_batch_directories(spark, root, src.PLAIN_SCHEMA, target_file_bytes=target)
    (compacted,) = src.compacted_folders(spark, root)
    sizes = [os.path.getsize(f"{d}/{f}") for d, _, files in os.walk(compacted) for f in files if f.endswith(".parquet")]
    assert len(sizes) > 6 and max(sizes) < 1.25 * target
    assert spark.read.parquet(compacted).select("batch_id", "decoded_body").exceptAll(texts).count() == 0


def test_gzip_lines_are_unpacked_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(src, "UNPACKED_BYTES", 10)
    content = gzip.compress("\ufeffone\r\n\nthree three\nfour".encode())
    files = pa.record_batch([["a", "empty"], pa.array([content, gzip.compress(b"")])], ["path", "content"])
    batches = list(src.unpacked_lines([files]))
    assert len(batches) > 1
    lines = [(r["line_no"], r["line"]) for b in batches for r in b.to_pylist()]
    assert lines == [(1, "\ufeffone\r"), (2, ""), (3, "three three"), (4, "four")]


def test_text_formats_round_trip(spark, tmp):
    # Awkward texts made up for the test: quotes, commas, line breaks, outer spaces, a byte-order mark.
    texts = [None, "", ' a,"b"\r\nc ', "é\\n", "﻿{}", "  "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "batch_id bigint, decoded_body string")
    sk.write_compressed_csv(df, f"{tmp}/csv")
    back = src.scan_compressed_csv(spark, f"{tmp}/csv", {"decoded_body": "string", "batch_id": "bigint"})
    assert sorted(map(tuple, back.select("batch_id", "decoded_body").collect())) == sorted(map(tuple, df.collect()))
    sk.write_json_lines(df, f"{tmp}/jsonl")
    assert sorted(map(tuple, src.scan_json_lines(spark, f"{tmp}/jsonl", "batch_id bigint, decoded_body string").collect())) == sorted(map(tuple, df.collect()))
    lines = df.where(F.col("decoded_body").isNotNull() & ~F.col("decoded_body").contains("\n")).select(F.col("decoded_body").alias("line"))
    sk.write_gzip_text(lines.coalesce(1), f"{tmp}/gz", level=1)
    assert sorted(r.line for r in src.read_gzip_lines(spark, f"{tmp}/gz").collect()) == sorted(r.line for r in lines.collect())


def test_guards(spark, tmp):
    with pytest.raises(ValueError):
        src.restore_archive(spark, None, "plain")
    with pytest.raises(ValueError):
        src.restore_archive(spark, tmp, "zip")
    with pytest.raises(ValueError):
        sk.write_table(spark.range(1), f"{tmp}/t", fmt="nonsense")
    assert not fs.exists(spark, f"{tmp}/t")


def test_missing_connector_raises(spark):
    with pytest.raises(Exception):
        read_bus_stream(spark, "kafka", options={"subscribe": "t", "kafka.bootstrap.servers": "localhost:1"})


@pytest.mark.parametrize("seed, cap", [(1, 10), (2, 50), (3, 1000)])
def test_next_fit_across_chunks_matches_sequential(spark, seed, cap):
    import random

    from pyref import next_fit

    rng = random.Random(seed)
    rows = [("hot", i, rng.randint(1, cap)) for i in range(400)]
    rows += [(f"g{g}", i, rng.randint(1, cap)) for g in range(12) for i in range(rng.randint(1, 15))]
    df = spark.createDataFrame(rows, "g string, i int, s bigint")
    got = {(r.g, r.i): r.send_batch for r in next_fit_batches(df, ["g"], ["i"], "s", cap, chunk_rows=7).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        items = sorted((i, s) for gg, i, s in rows if gg == g)
        for (i, _), b in zip(items, next_fit([s for _, s in items], cap)):
            want[(g, i)] = b
    assert got == want


def test_next_fit_runs_the_same_jobs_for_messages_of_equal_size(spark):
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for name, size in [("varied", "1 + id * 7919 % 97"), ("equal", "33")]:
        spark.sparkContext.setJobGroup(name, name)
        rows = spark.range(600).selectExpr("0 AS g", "id AS i", f"CAST({size} AS bigint) AS s")
        found = next_fit_batches(rows, ["g"], ["i"], "s", 100, chunk_rows=10).orderBy("i").collect()
        jobs.append(len(tracker.getJobIdsForGroup(name)))
    assert [r.send_batch for r in found] == [i // 3 for i in range(600)]
    assert jobs[0] == jobs[1] > 0


def test_generated_records_follow_the_event_schema(spark):
    from sluice.operators.generate import customer_records
    from sluice.operators.validation import validate_customer_records

    df = customer_records(spark, 300, items_per_record=2, nested_per_record=3, seed=7)
    assert df.count() == 300
    assert validate_customer_records(df).count() == 0
    r = df.first()
    assert len(r.purchase_history) == 2 and len(r.nested_data) == 3 and len(r.order_tracking) in (2, 3)
    # The same seed gives the same rows whatever the partitioning; another seed gives other rows.
    a = sorted(map(str, customer_records(spark, 50, seed=7).repartition(5).collect()))
    b = sorted(map(str, customer_records(spark, 50, seed=7).coalesce(1).collect()))
    c = sorted(map(str, customer_records(spark, 50, seed=8).collect()))
    assert a == b and a != c
    empty = customer_records(spark, 5, items_per_record=0, nested_per_record=0).collect()
    assert all(len(x.purchase_history) == 0 and len(x.nested_data) == 0 for x in empty)


def test_parse_payloads_with_declared_schema(spark):
    from sluice.operators.payloads import parse_payloads

    df = spark.createDataFrame([('{"k": 69}',), ('{"k": "x"}',), ("nope",), (None,)], "decoded_body string")
    got = [r.parsed.k if r.parsed else None for r in parse_payloads(df, "k bigint").collect()]
    assert got[0] == 69 and got[2] is None and got[3] is None


def test_zstd_csv_is_read_by_header(spark, tmp):
    import zstandard

    from sluice.sources.archives import CSV_NULL

    # A zstd CSV file in the writer's conventions (all values quoted, null as the marker), columns swapped.
    text = f'"batch_id","decoded_body"\n"1","a,""b"""\n"2",""\n"3",{CSV_NULL}\n'
    os.makedirs(f"{tmp}/zst")
    with open(f"{tmp}/zst/part-0.csv.zst", "wb") as f:
        f.write(zstandard.ZstdCompressor().compress(text.encode("utf-8")))
    back = src.scan_compressed_csv(spark, f"{tmp}/zst", {"batch_id": "bigint", "decoded_body": "string"})
    assert sorted(map(tuple, back.collect())) == [(1, 'a,"b"'), (2, ""), (3, None)]


def test_rewriting_some_batches_leaves_the_others(spark, tmp):
    root = f"{tmp}/plain"
    first = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "batch_id bigint, decoded_body string")
    sk.write_batch_directories(first, root)
    stamp = os.path.getmtime(f"{root}/batch_id=0")
    files0 = sorted(os.listdir(f"{root}/batch_id=0"))
    sk.write_batch_directories(spark.createDataFrame([(1, "B"), (2, "C"), (2, "C2")], "batch_id bigint, decoded_body string"), root)
    back = sorted((r.batch_id, r.decoded_body) for r in src.scan_parquet_archive(spark, root).collect())
    assert back == [(0, "a"), (1, "B"), (2, "C"), (2, "C2")]
    assert sorted(os.listdir(f"{root}/batch_id=0")) == files0 and os.path.getmtime(f"{root}/batch_id=0") == stamp


def test_archive_footprint_matches_the_file_system(spark, tmp):
    from sluice.operators.storage import archive_footprint

    root = f"{tmp}/archive"
    df = spark.createDataFrame([(b % 3, f"payload {i}" * (i % 7)) for b in range(3) for i in range(40)], "batch_id bigint, decoded_body string")
    sk.write_plain_archive(df, f"{root}/plain")
    sk.write_packed_archive(df, f"{root}/packed")
    want = {}
    for layout in ("plain", "packed"):
        sizes = [os.path.getsize(os.path.join(d, f)) for d, _, fs_ in os.walk(f"{root}/{layout}") for f in fs_ if not f.startswith((".", "_"))]
        want[layout] = (len([s for s in sizes if s > 0]), sum(sizes))
    got = {r.layout: (r.files, r.bytes) for r in archive_footprint(spark, root).collect()}
    assert got == want


def test_archive_is_bound_to_one_checkpoint(spark, tmp):
    bus = f"{tmp}/bus"
    land(spark, bus, [msg(0, "x")])
    ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck1").run_available(stream(spark, bus))
    land(spark, bus, [msg(1, "y")])
    # Another existing checkpoint (it has offsets of its own) may not write into this archive either.
    other = ArchiveCapture(f"{tmp}/other", f"{tmp}/ck2")
    other.run_available(stream(spark, bus))
    with pytest.raises(CaptureRefused):
        ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck2").run_available(stream(spark, bus))
    # The bound checkpoint resumes and takes the new message.
    cap = ArchiveCapture(f"{tmp}/archive", f"{tmp}/ck1")
    cap.run_available(stream(spark, bus))
    assert sorted(t for _, t in layout_rows(spark, cap, "plain")) == ["x", "y"]
