import base64
import datetime as dt
import hashlib
import zlib
from collections import Counter, defaultdict

import pyref
import pytest
from pyspark.sql import functions as F

from sluice.operators.counts import payload_catalog
from sluice.plans.archive_jobs import migrate_keyed_archive
from sluice.plans.capture_jobs import capture_payload_catalog
from sluice.session import shared_root
from sluice.sources.bus import landed_messages, publish_to_bus, read_bus_stream
from sluice.streaming.capture import ArchiveCapture


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_catalog_of_captured_payloads(spark, small_dir):
    began = dt.datetime.now()
    found = capture_payload_catalog(spark, small_dir).collect()
    texts = Counter(pyref.decode(r.body) for r in spark.read.parquet(f"{small_dir}/bus_messages.parquet").collect())
    del texts[None]
    assert {(r.md5_key, r.decoded_body): r.copies for r in found} == {(md5(t), t): n for t, n in texts.items()}
    assert all(began <= r.first_captured_at <= dt.datetime.now() and r.first_batch_id >= 0 for r in found)


def test_restarts_change_neither_texts_nor_copies(spark, small_dir, tmp):
    messages = landed_messages(spark.read.parquet(f"{small_dir}/bus_messages.parquet"))
    publish_to_bus(messages, f"{tmp}/bus", max_records_per_file=900)
    stops = [1]

    def stop(layout, batch_id):
        if batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("stopped")

    capture = ArchiveCapture(f"{tmp}/archive", f"{tmp}/checkpoint", between_writes=stop)
    stream = {"maxFilesPerTrigger": 1}
    with pytest.raises(Exception, match="stopped"):
        capture.run_available(read_bus_stream(spark, "parquet", f"{tmp}/bus", stream))
    capture.run_available(read_bus_stream(spark, "parquet", f"{tmp}/bus", stream))
    archives = [spark.read.parquet(f"{tmp}/archive/{layout}") for layout in ("plain", "packed")]
    stamps = [{tuple(r) for r in a.select("batch_id", "captured_at").distinct().collect()} for a in archives]
    assert stamps[0] == stamps[1] and len(stamps[0]) == len(dict(stamps[0])) > 1
    copies = payload_catalog(archives[0]).agg(F.sum("copies")).first()[0]
    assert copies == sum(pyref.decode(r.body) is not None for r in messages.select("body").collect())


def test_migrated_keyed_archive(spark, small_dir):
    def text_of(body):
        try:
            raw = base64.b64decode(body or "", validate=True)
            stream = zlib.decompressobj()
            text = stream.decompress(raw)
            return text.decode() if stream.eof and not stream.unused_data else None
        except (ValueError, zlib.error):
            return None

    rows = spark.read.parquet(f"{small_dir}/keyed_archive.parquet").collect()
    files = defaultdict(list)
    for r in rows:
        text = text_of(r.compressed_decoded_body)
        if text is not None and r.md5_hash_decoded_body.lower() == md5(text):
            files[text].append(r.archive_file)
    found = migrate_keyed_archive(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted((md5(t), t, len(f), min(f)) for t, f in files.items())
    quarantine = max((p for p in _folders(spark, "migrate-")), key=lambda p: p.stat().st_mtime) / "quarantine"
    rejected = spark.read.parquet(str(quarantine))
    assert rejected.count() + sum(r.copies for r in found) == len(rows)
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"unreadable", "key_mismatch"}


def _folders(spark, prefix):
    from pathlib import Path

    return [p for p in Path(shared_root(spark).removeprefix("file:")).iterdir() if p.name.startswith(prefix)]
