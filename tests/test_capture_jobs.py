from oracle import assert_same

from sluice.plans import capture_jobs as cj


def test_payload_arrival_counts(spark, small_dir, con):
    assert_same(cj.payload_arrival_counts(spark, small_dir), con, cj.PAYLOAD_ARRIVAL_COUNTS_SQL)


def test_capture_stream_to_archives(spark, small_dir, con):
    df = cj.capture_stream_to_archives(spark, small_dir)
    assert_same(df, con, cj.CAPTURED_DELIVERIES_SQL, ["layout", "decoded_body"])
    # A delivery lands in the same batch in both layouts.
    per_batch = df.groupBy("batch_id").pivot("layout").count().collect()
    assert all(r["plain"] == r["packed"] for r in per_batch)


def test_capture_throughput_covers_every_message(spark, small_dir, con):
    rows = cj.capture_throughput(spark, small_dir).collect()
    assert sum(r.messages for r in rows) == con.sql("SELECT count(*) FROM bus_messages").fetchall()[0][0]
    assert all(r.duration_ms > 0 and r.messages_per_second > 0 for r in rows)
