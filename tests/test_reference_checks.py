"""Jobs checked against plain-Python statements of their results on the sf0.01 tables."""

import datetime as dt
import os
import math
from collections import Counter, defaultdict

import pyref
import pytest
from oracle import norm

from sluice.plans import archive_jobs as aj
from sluice.plans import bus_jobs as bj
from sluice.plans import format_jobs as fj
from sluice.plans import publish_jobs as pj
from sluice.plans import stream_jobs as sj


@pytest.fixture(scope="module", params=os.environ.get("CHECK_TABLES", "sf0.01,odd").split(","))
def small_dir(request, data_dir):
    """Each check runs on the sf0.01 tables and on the small copy with nulls, repeated rows and repeated keys."""
    import os

    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(small_dir):
    from oracle import duck

    return duck(small_dir)


@pytest.fixture(scope="module")
def bus(con):
    return con.sql('SELECT topic, "partition", "offset", enqueued_time, partition_key, body FROM bus_messages').fetchall()


@pytest.fixture(scope="module")
def positions(bus):
    seen = {}
    for row in bus:
        seen.setdefault((row[0], row[1], row[2]), row)
    return list(seen.values())


def multiset(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def test_message_error_summary(spark, small_dir, bus):
    want = defaultdict(lambda: [0, set()])
    for topic, part, off, _, _, body in bus:
        w = want[(topic, pyref.status(body))]
        w[0] += 1
        w[1].add((part, off))
    got = {(r.topic, r.status): (r.deliveries, r.positions) for r in bj.message_error_summary(spark, small_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in want.items()}


def test_quarantine_bad_messages(spark, small_dir, bus):
    want = Counter()
    for topic, part, off, ts, key, body in bus:
        s = pyref.status(body)
        if s != "ok":
            want[(topic, part, off, s)] += 1
    got = Counter((r.topic, r.partition, r.offset, r.reason) for r in sj.quarantine_bad_messages(spark, small_dir).collect())
    assert got == want


def test_explode_purchase_history(spark, small_dir, positions):
    want = []
    for topic, part, off, _, _, body in positions:
        if topic != "customer-events":
            continue
        t = pyref.decode(body)
        v = pyref.loads(t) if t is not None else pyref.INVALID
        if v is pyref.INVALID:
            continue
        for ri, rec in enumerate(pyref.records(v)):
            if not isinstance(rec, dict) or not isinstance(rec.get("purchase_history"), list):
                continue
            cid = rec.get("id") if pyref.is_int(rec.get("id")) else None
            for ii, item in enumerate(rec["purchase_history"]):
                item = item if isinstance(item, dict) else {}
                g = item.get
                want.append((
                    part, off, ri, ii, cid,
                    g("item_id") if pyref.is_int(g("item_id")) else None,
                    g("item_name") if isinstance(g("item_name"), str) else None,
                    float(g("price")) if pyref.is_num(g("price")) else None,
                    g("quantity") if pyref.is_int(g("quantity")) else None,
                    g("purchase_date") if isinstance(g("purchase_date"), str) else None,
                ))
    got = [tuple(r) for r in bj.explode_purchase_history(spark, small_dir).collect()]
    assert multiset(got) == multiset(want)


def test_order_status_counts(spark, small_dir, positions):
    entries, payloads = Counter(), defaultdict(set)
    for topic, part, off, _, _, body in positions:
        if topic != "customer-events":
            continue
        t = pyref.decode(body)
        v = pyref.loads(t) if t is not None else pyref.INVALID
        if v is pyref.INVALID:
            continue
        for rec in pyref.records(v):
            if isinstance(rec, dict) and isinstance(rec.get("order_tracking"), list):
                for e in rec["order_tracking"]:
                    s = e.get("status") if isinstance(e, dict) else None
                    s = s if isinstance(s, str) else None
                    entries[s] += 1
                    payloads[s].add((part, off))
    got = {r.status: (r.entries, r.payloads) for r in bj.order_status_counts(spark, small_dir).collect()}
    assert got == {k: (entries[k], len(payloads[k])) for k in entries}


def _readings(positions):
    out = {}
    for topic, part, off, enq, key, body in positions:
        if topic != "sensor-readings":
            continue
        t = pyref.decode(body)
        v = pyref.loads(t) if t is not None else pyref.INVALID
        if not isinstance(v, dict) or not pyref.is_num(v.get("timestamp")):
            continue
        micros = round(v["timestamp"] * 1_000_000.0)
        event = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
        num = lambda x: float(x) if pyref.is_num(x) else None
        out[(part, off)] = (key, v.get("sensor_id") if pyref.is_int(v.get("sensor_id")) else None, num(v.get("temperature")), num(v.get("humidity")), event, norm(enq))
    return out


def test_sensor_readings(spark, small_dir, positions):
    want = _readings(positions)
    got = {(r.partition, r.offset): (r.partition_key, r.sensor_id, r.temperature, r.humidity, r.event_time, r.enqueued_time) for r in bj.sensor_readings_from_payloads(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert norm(got[k]) == norm(w), k


def test_late_and_minute_averages(spark, small_dir, positions):
    readings = _readings(positions)
    late = {k for k, r in readings.items() if (r[5] - r[4]).total_seconds() > 3600}
    assert {(r.partition, r.offset) for r in bj.late_sensor_readings(spark, small_dir).collect()} == late
    groups = defaultdict(list)
    for r in readings.values():
        groups[(r[1], r[4].replace(second=0, microsecond=0))].append(r)
    got = {(r.sensor_id, r.window_start): r for r in bj.sensor_minute_averages(spark, small_dir).collect()}
    assert got.keys() == groups.keys()
    for k, rs in groups.items():
        temps = [r[2] for r in rs if r[2] is not None]
        assert got[k].readings == len(rs)
        assert (got[k].avg_temperature is None) == (not temps)
        if temps:
            assert math.isclose(got[k].avg_temperature, sum(temps) / len(temps), rel_tol=1e-9)


def test_payload_field_profile(spark, small_dir, positions):
    want = defaultdict(lambda: [0, 0, set()])
    names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}
    for topic, part, off, _, _, body in positions:
        t = pyref.decode(body)
        v = pyref.loads(t) if t is not None else pyref.INVALID
        if v is pyref.INVALID:
            continue
        for rec in pyref.records(v):
            if not isinstance(rec, dict):
                continue
            for k, val in rec.items():
                w = want[(topic, k)]
                w[0] += 1
                if val is None:
                    w[1] += 1
                else:
                    w[2].add(names[type(val)])
    got = {(r.topic, r.field): (r.records, r.null_values, list(r.json_types)) for r in bj.payload_field_profile(spark, small_dir).collect()}
    assert got == {k: (v[0], v[1], sorted(v[2])) for k, v in want.items()}


def test_approximate_reports(spark, small_dir, bus):
    texts = defaultdict(list)
    for topic, _, _, enq, _, body in bus:
        t = pyref.decode(body)
        if t is not None:
            texts[topic].append((enq, t))
    for r in bj.payload_size_percentiles(spark, small_dir).collect():
        sizes = sorted(len(t.encode()) for _, t in texts[r.topic])
        n = len(sizes)
        for q, v in ((0.5, r.p50_bytes), (0.9, r.p90_bytes), (0.99, r.p99_bytes)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n
    exact = defaultdict(set)
    for topic, rows in texts.items():
        for enq, t in rows:
            exact[(topic, enq.astimezone(dt.timezone.utc).date())].add(t)
    got = {(r.topic, r.day): r.distinct_payloads for r in bj.approx_distinct_payloads(spark, small_dir).collect()}
    assert got.keys() == exact.keys()
    for k, s in exact.items():
        if len(s) < 100:
            assert got[k] == len(s)
        else:
            assert abs(got[k] - len(s)) <= 0.05 * len(s)
    n = len(bus)
    freq = Counter(pyref.decode(b) for *_, b in bus)
    freq.pop(None, None)
    hh = {r.decoded_body: r.estimated_count for r in bj.heavy_hitter_payloads(spark, small_dir).collect()}
    assert len(hh) <= 20
    for t, c in freq.items():
        if c > 0.01 * n:
            assert t in hh
        if c < 0.005 * n:
            assert t not in hh
    for t, c in hh.items():
        assert abs(c - freq[t]) <= 0.001 * n


def test_packed_frames(spark, small_dir, con):
    rows = con.sql("SELECT batch_id, captured_at, decoded_body FROM packed_archive").fetchall()
    want = [(b, p, bytes(v).hex().upper()) for b, _, v in rows for _, p in [pyref.unpack(v)] if v is not None and p]
    got = [tuple(r) for r in aj.validate_packed_frames(spark, small_dir).collect()]
    assert multiset(got) == multiset(want)
    unpacked = [(b, c, pyref.unpack(v)[0]) for b, c, v in rows]
    assert multiset(aj.unpack_payloads(spark, small_dir).collect()) == multiset(unpacked)


def test_keyed_archive(spark, small_dir, con):
    rows = con.sql("SELECT archive_file, compressed_decoded_body, md5_hash_decoded_body FROM keyed_archive").fetchall()
    restored = [(f, k, pyref.inflate(c)) for f, c, k in rows]
    assert multiset(aj.restore_keyed_archive(spark, small_dir).collect()) == multiset(restored)
    problems = []
    for f, c, k in rows:
        t = pyref.inflate(c)
        if t is None:
            problems.append((f, k, "unreadable"))
        elif k.lower() != pyref.md5(t):
            problems.append((f, k, "key_mismatch"))
    assert multiset(aj.verify_keyed_archive(spark, small_dir).collect()) == multiset(problems)
    inflated = [(f, c, k, pyref.inflate(c)) for f, c, k in rows]
    assert multiset(aj.inflate_payloads(spark, small_dir).collect()) == multiset(inflated)


def test_layout_reports(spark, small_dir, con):
    plain = con.sql("SELECT batch_id, decoded_body FROM plain_archive").fetchall()
    packed = [(b, pyref.unpack(v)[0]) for b, v in con.sql("SELECT batch_id, decoded_body FROM packed_archive").fetchall()]
    by_p, by_k = defaultdict(Counter), defaultdict(Counter)
    for b, t in plain:
        by_p[b][t] += 1
    for b, t in packed:
        by_k[b][t] += 1
    want = {}
    for b in set(by_p) | set(by_k):
        pr, kr = sum(by_p[b].values()), sum(by_k[b].values())
        st = "missing_plain" if not pr else "missing_packed" if not kr else "match" if by_p[b] == by_k[b] else "mismatch"
        want[b] = (pr, kr, st)
    got = {r.batch_id: (r.plain_rows, r.packed_rows, r.status) for r in aj.reconcile_archive_layouts(spark, small_dir).collect()}
    assert got == want
    files = con.sql("SELECT path, length FROM stored_files").fetchall()
    cmp = {r.layout: r for r in aj.compare_layouts(spark, small_dir).collect()}
    for layout, rows in (("plain", plain), ("packed", packed)):
        r = cmp[layout]
        assert r.rows == len(rows)
        assert r.batches == len({b for b, _ in rows})
        assert r.distinct_payloads == len({t for _, t in rows if t is not None})
        assert r.unreadable_rows == sum(t is None for _, t in rows)
        assert r.stored_bytes == sum(n for p, n in files if p.startswith(f"/archive/{layout}/") and not p.rsplit("/", 1)[1].startswith((".", "_")))


def test_customer_rules(spark, small_dir, con):
    rows = spark.read.parquet(f"{small_dir}/customer_records.parquet").collect()
    import re

    an = lambda n: re.compile(rf"[A-Za-z0-9]{{{n}}}")
    out = set()
    for r in rows:
        rules = set()
        rng = lambda v, lo, hi: v is not None and lo <= v <= hi
        if not rng(r.id, 1, 1_000_000):
            rules.add("id_range")
        if r.name is None or not an(10).fullmatch(r.name):
            rules.add("name")
        if r.email is None or not re.fullmatch(r"[A-Za-z0-9]{5}@example\.com", r.email):
            rules.add("email")
        if r.phone is None or not an(10).fullmatch(r.phone):
            rules.add("phone")
        p = r.preferences
        if p is None or p.newsletter is None or p.notifications is None or p.dark_mode is None:
            rules.add("preferences")
        if r.address is None or not rng(r.address.zipcode, 1, 1_000_000):
            rules.add("address")
        ph = r.purchase_history or []
        if len(ph) == 0:
            rules.add("purchases")
        if any(not rng(x.price, 5.99, 100.99) for x in ph):
            rules.add("price")
        if any(not rng(x.quantity, 1, 5) for x in ph):
            rules.add("quantity")
        ot = r.order_tracking or []
        if len(ot) not in (2, 3) or any(x.status not in ("shipped", "in transit", "delivered", "cancelled") for x in ot):
            rules.add("tracking")
        if any(n.level_1 is None or n.level_1.level_2 is None or n.level_1.level_2.level_3 is None
               or n.level_1.level_2.level_3.random_data is None or not an(50).fullmatch(n.level_1.level_2.level_3.random_data)
               for n in r.nested_data or []):
            rules.add("nested")
        out |= {(r.round_no, r.seq_in_round, x) for x in rules}
    got = {tuple(x) for x in aj.validate_customer_records(spark, small_dir).collect()}
    assert got == out


def test_assign_send_batches(spark, small_dir, con):
    lines = con.sql("SELECT file_path, line_no, line FROM landed_json_lines ORDER BY file_path, line_no").fetchall()
    biggest = max(4 * math.ceil(len(line.encode()) / 3) for *_, line in lines)
    for cap in (1_048_576, biggest, 2 * biggest):
        per_file = defaultdict(list)
        for f, n, line in lines:
            per_file[f].append((n, 4 * math.ceil(len(line.encode()) / 3)))
        want = {}
        for f, items in per_file.items():
            for (n, size), b in zip(items, pyref.next_fit([s for _, s in items], cap)):
                want[(f, n)] = (size, b)
        got = {(r.file_path, r.line_no): (r.message_bytes, r.send_batch) for r in pj.assign_send_batches(spark, small_dir, cap).collect()}
        assert got == want


def test_assign_send_batches_rejects_oversized(spark, small_dir):
    with pytest.raises(ValueError):
        pj.assign_send_batches(spark, small_dir, 10)


def test_json_lines_jobs(spark, small_dir, con):
    lines = con.sql("SELECT file_path, line_no, line FROM landed_json_lines").fetchall()
    objects = {}
    for f, n, line in lines:
        if line.strip(" \t\r\n") == "":
            continue
        v = pyref.loads(line)
        if isinstance(v, dict) and v is not pyref.INVALID:
            objects[(f, n)] = v
    got = {(r.file_path, r.line_no): r.decoded_body for r in fj.scan_json_lines(spark, small_dir).collect()}
    assert got == {k: (v.get("decoded_body") if isinstance(v.get("decoded_body"), str) else None) for k, v in objects.items()}
    typed = fj.transcode_json_to_parquet(spark, small_dir)
    assert sorted(typed.columns) == ["decoded_body", "humidity", "sensor_id", "temperature", "timestamp"]
    assert typed.count() == len(objects)
    assert dict(typed.dtypes)["sensor_id"] == "bigint" and dict(typed.dtypes)["timestamp"] == "double"


def test_gzip_json_savings(spark, small_dir, con):
    lines = con.sql("SELECT file_path, line_no, line FROM landed_json_lines ORDER BY file_path, line_no").fetchall()
    content = defaultdict(str)
    for f, _, line in lines:
        content[f] += line + "\n"
    got = {r.file_path: r for r in fj.gzip_json_savings(spark, small_dir).collect()}
    assert got.keys() == content.keys()
    for f, text in content.items():
        r = got[f]
        assert r.original_bytes == len(text.encode())
        assert r.gzip_bytes > 0
        assert r.percent_saved == round(100 * (r.original_bytes - r.gzip_bytes) / r.original_bytes, 2)


def test_encoded_records_parse_back(spark, small_dir):
    import base64
    import json

    recs = {(r.round_no, r.seq_in_round): r.asDict(recursive=True) for r in spark.read.parquet(f"{small_dir}/customer_records.parquet").collect()}
    for job in (pj.encode_events, pj.publish_customer_events):
        out = job(spark, small_dir).collect()
        assert len(out) == len(recs)
        for r in out:
            body = bytes(r.body)
            assert b"\n" not in body and b"\r" not in body
            parsed = json.loads(base64.b64decode(body).decode("utf-8"))
            want = dict(recs[(r.round_no, r.seq_in_round)])
            want.pop("round_no")
            want.pop("seq_in_round")
            assert parsed == [want]


def test_publish_customer_send_batches(spark, small_dir):
    biggest = max(len(r.body) for r in pj.encode_events(spark, small_dir).collect())
    cap = 2 * biggest
    out = pj.publish_customer_events(spark, small_dir, max_bytes=cap).collect()
    by_round = defaultdict(list)
    for r in out:
        by_round[r.round_no].append((r.seq_in_round, len(r.body), r.send_batch))
    for items in by_round.values():
        items.sort()
        assert [b for *_, b in items] == pyref.next_fit([s for _, s, _ in items], cap)


def test_capture_keyed_archive(spark, small_dir, bus):
    texts = [pyref.decode(b) for *_, b in bus]
    want = [(pyref.md5(t), t) for t in texts if t is not None]
    got = [(r.md5_hash_decoded_body, r.decompressed_decoded_body) for r in sj.capture_keyed_archive(spark, small_dir).collect()]
    assert Counter(got) == Counter(want)


def test_merge_new_payloads_by_key(spark, small_dir, con):
    keyed = con.sql("SELECT compressed_decoded_body, md5_hash_decoded_body FROM keyed_archive").fetchall()
    plain = {t for (t,) in con.sql("SELECT DISTINCT decoded_body FROM plain_archive WHERE decoded_body IS NOT NULL").fetchall()}
    existing = {k.lower() for _, k in keyed}
    want = [(k, pyref.inflate(c), False) for c, k in keyed] + [(pyref.md5(t), t, True) for t in plain if pyref.md5(t) not in existing]
    got = [tuple(r) for r in fj.merge_new_payloads_by_key(spark, small_dir).collect()]
    assert Counter(got) == Counter(want)


def test_restore_jobs(spark, small_dir, con):
    plain = [t for (t,) in con.sql("SELECT decoded_body FROM plain_archive").fetchall()]
    packed = [pyref.unpack(v) for (v,) in con.sql("SELECT decoded_body FROM packed_archive").fetchall()]
    keyed = [pyref.inflate(c) for (c,) in con.sql("SELECT compressed_decoded_body FROM keyed_archive").fetchall()]
    want = Counter([("plain", t) for t in plain] + [("packed", t) for t, _ in packed] + [("keyed", t) for t in keyed])
    assert Counter(tuple(r) for r in fj.restore_archive(spark, small_dir).collect()) == want
    counts = Counter(t for t, p in packed if p is None)
    got = {r.decoded_body: r["count"] for r in fj.restore_and_group_count(spark, small_dir).collect()}
    assert got == dict(counts)
    union = aj.union_archives(spark, small_dir)
    assert union.count() == len(plain) + len(packed) + len(keyed)


def test_preview_rows(spark, small_dir, con):
    plain = Counter(tuple(norm(v) for v in r) for r in con.sql("SELECT batch_id, captured_at, decoded_body FROM plain_archive").fetchall())
    for n in (5, 10):
        rows = Counter(tuple(norm(v) for v in r) for r in aj.preview_rows(spark, small_dir, n).collect())
        assert sum(rows.values()) == n and all(plain[k] >= c for k, c in rows.items())
    first = aj.preview_rows(spark, small_dir, 3, order_by=["batch_id", "decoded_body"]).collect()
    assert [r.batch_id for r in first] == sorted(r[0] for r in plain.elements())[:3]


def test_deflate_payloads(spark, small_dir, con):
    rows = aj.deflate_payloads(spark, small_dir).collect()
    assert len(rows) == con.sql("SELECT count(*) FROM plain_archive").fetchall()[0][0]
    for r in rows:
        assert pyref.inflate(r.compressed_decoded_body) == r.decoded_body


def test_payload_schema_drift(spark, small_dir, positions):
    per_day = defaultdict(Counter)
    totals = Counter()
    for topic, part, off, enq, _, body in positions:
        t = pyref.decode(body)
        v = pyref.loads(t) if t is not None else pyref.INVALID
        if v is pyref.INVALID:
            continue
        day = enq.astimezone(dt.timezone.utc).date()
        for rec in pyref.records(v):
            if isinstance(rec, dict):
                totals[(topic, day)] += 1
                for k in rec:
                    per_day[(topic, day)][k] += 1
    want = set()
    for topic in {t for t, _ in totals}:
        days = sorted(d for t, d in totals if t == topic)
        for i, day in enumerate(days):
            prev = per_day[(topic, days[i - 1])] if i else None
            for field, n in per_day[(topic, day)].items():
                change = "steady" if prev is not None and field in prev else "new"
                want.add((topic, day, field, n, round(n / totals[(topic, day)], 9), change))
            if prev is not None:
                for field in set(prev) - set(per_day[(topic, day)]):
                    want.add((topic, day, field, 0, 0.0, "gone"))
    got = {(r.topic, r.day, r.field, r.records, round(r.share, 9), r.change) for r in bj.payload_schema_drift(spark, small_dir).collect()}
    assert got == want


def test_write_keyed_archive_contents(spark, small_dir, con):
    texts = [t for (t,) in con.sql("SELECT decoded_body FROM plain_archive WHERE decoded_body IS NOT NULL").fetchall()]
    rows = fj.write_keyed_archive(spark, small_dir).collect()
    assert Counter((r.md5_hash_decoded_body, r.decompressed_decoded_body) for r in rows) == Counter((pyref.md5(t), t) for t in texts)
    assert all(pyref.inflate(r.compressed_decoded_body) == r.decompressed_decoded_body for r in rows)


def test_union_archives_contents(spark, small_dir, con):
    plain = con.sql("SELECT batch_id, captured_at, decoded_body FROM plain_archive").fetchall()
    packed = con.sql("SELECT batch_id, captured_at, decoded_body FROM packed_archive").fetchall()
    keyed = con.sql("SELECT archive_file, compressed_decoded_body, md5_hash_decoded_body FROM keyed_archive").fetchall()
    want = [(b, c, t, None, None) for b, c, t in plain]
    want += [(b, c, pyref.unpack(v)[0], None, None) for b, c, v in packed]
    want += [(None, None, pyref.inflate(z), f, k) for f, z, k in keyed]
    assert multiset(aj.union_archives(spark, small_dir).collect()) == multiset(want)


def test_capture_unique_payloads(spark, small_dir, bus):
    texts = {pyref.decode(b) for *_, b in bus} - {None}
    rows = [(r.md5_hash_decoded_body, r.decompressed_decoded_body) for r in sj.capture_unique_payloads(spark, small_dir).collect()]
    assert sorted(rows) == sorted((pyref.md5(t), t) for t in texts)
