import io

import pyarrow as pa
import pyarrow.parquet as pq

from sluice.operators.stored_files import read_stored_payloads
from sluice.plans.format_jobs import restore_archive_by_pattern


def parquet_bytes(values, kind):
    out = io.BytesIO()
    pq.write_table(pa.table({"decoded_body": pa.array(values, kind)}), out, compression="zstd")
    return out.getvalue()


def test_only_sound_files_of_matching_directories(spark):
    # Made-up files, some deliberately damaged.
    plain = parquet_bytes(["a", None, "a", "é"], pa.string())
    flipped = bytearray(parquet_bytes([str(i) * 50 for i in range(2000)], pa.string()))
    flipped[40:60] = bytes(20)
    files = [
        ("plain/batch_id=1/part-0.parquet", plain), ("plain/batch_id=12/part-0.parquet", plain), ("plain/batch_id=2/part-0.parquet", plain),
        ("packed/batch_id=1/part-0.parquet", parquet_bytes([b"\xc4\x01b", b"\xc4\x05b", None], pa.binary())),
        ("plain/batch_id=1/part-1.parquet", plain[:-9]), ("plain/batch_id=1/part-2.parquet", bytes(flipped)), ("plain/batch_id=1/part-3.parquet", b""),
        ("plain/batch_id=1/_SUCCESS", b"x"), ("plain/batch_id=1/.part-4.tmp", plain), ("plain/_temporary/0/batch_id=1/part-0.parquet", plain),
        ("keyed/1.json.gz", b"x"),
    ]
    table = spark.createDataFrame(files, "path string, content binary")
    found = read_stored_payloads(table, "*/batch_id=1*").collect()
    rows = sorted((r.layout, r.batch_id, r.decoded_body or "") for r in found if not r.problem)
    assert rows == sorted([("plain", b, t) for b in (1, 12) for t in ("a", "", "a", "é")] + [("packed", 1, t) for t in ("b", "", "")])
    assert sorted(r.path for r in found if r.problem) == ["plain/batch_id=1/part-1.parquet", "plain/batch_id=1/part-2.parquet"]
    assert {r.batch_id for r in read_stored_payloads(table, "plain/batch_id=2").collect()} == {2}


def test_stored_archive_matches_its_files(spark, small_dir):
    expected = []
    for path, content in zip(*pq.read_table(f"{small_dir}/archive_files.parquet").select(["path", "content"]).to_pydict().values()):
        layout, *below = path.split("/")
        if len(below) == 2 and below[0].startswith("batch_id=") and below[1][0] not in "._" and content:
            try:
                values = pq.read_table(io.BytesIO(content))["decoded_body"].to_pylist()
            except (pa.ArrowException, OSError):
                continue
            expected += [(layout, int(below[0][9:]), layout == "plain" and v or None) for v in values]
    found = restore_archive_by_pattern(spark, small_dir, "*/batch_id=*").collect()
    assert sorted((r.layout, r.batch_id, r.layout == "plain" and r.decoded_body or "") for r in found) == sorted((a, b, c or "") for a, b, c in expected)
    assert any(r.layout == "packed" and r.decoded_body for r in found)
