"""Each job whose result DuckDB can state is compared with its reference SQL on the sf0.01 tables."""

import pytest
from oracle import assert_same

from sluice.plans import archive_jobs as aj
from sluice.plans import bus_jobs as bj
from sluice.plans import capture_jobs as cj
from sluice.plans import format_jobs as fj
from sluice.plans import publish_jobs as pj
from sluice.plans import stream_jobs as sj

CASES = [
    (bj.decode_events, bj.DECODE_EVENTS_SQL),
    (bj.select_payload, bj.SELECT_PAYLOAD_SQL),
    (bj.hot_partition_keys, bj.HOT_PARTITION_KEYS_SQL),
    (bj.payload_size_stats, bj.PAYLOAD_SIZE_STATS_SQL),
    (bj.largest_payloads, bj.LARGEST_PAYLOADS_SQL),
    (bj.redelivered_messages, bj.REDELIVERED_MESSAGES_SQL),
    (aj.count_records, aj.COUNT_RECORDS_SQL),
    (aj.count_by_payload, aj.COUNT_BY_PAYLOAD_SQL),
    (aj.key_payloads, aj.KEY_PAYLOADS_SQL),
    (aj.pack_payloads, aj.PACK_PAYLOADS_SQL),
    (aj.packing_overhead, aj.PACKING_OVERHEAD_SQL),
    (aj.dedup_payloads_by_key, aj.DEDUP_PAYLOADS_BY_KEY_SQL),
    (aj.storage_footprint, aj.STORAGE_FOOTPRINT_SQL),
    (aj.storage_by_layout_and_day, aj.STORAGE_BY_LAYOUT_AND_DAY_SQL),
    (aj.small_file_report, aj.SMALL_FILE_REPORT_SQL),
    (aj.compression_savings, aj.COMPRESSION_SAVINGS_SQL),
    (aj.pending_after_checkpoint, aj.PENDING_AFTER_CHECKPOINT_SQL),
    (aj.consumer_lag_by_partition, aj.CONSUMER_LAG_BY_PARTITION_SQL),
    (aj.capture_latency_report, aj.CAPTURE_LATENCY_SQL),
    (aj.batch_of_message, aj.BATCH_OF_MESSAGE_SQL),
    (cj.rebuild_archive_from_batch, cj.REBUILD_ARCHIVE_FROM_BATCH_SQL),
    (fj.write_plain_archive, fj.PLAIN_ROWS_SQL),
    (fj.scan_parquet_archive, fj.PLAIN_ROWS_SQL),
    (fj.write_json_lines, fj.PLAIN_ROWS_SQL),
    (fj.scan_compressed_csv, fj.PLAIN_ROWS_SQL),
    (fj.append_table, fj.PLAIN_ROWS_SQL),
    (fj.write_packed_archive, fj.PACKED_FRAMES_SQL),
    (fj.scan_gzip_json, fj.KEYED_ROWS_SQL),
    (fj.gzip_text_dataset, fj.LANDED_LINES_SQL),
    (fj.compact_archive, fj.ARCHIVE_VALUES_HEX_SQL),
    (pj.publish_events, pj.PUBLISHED_BODIES_SQL),
    (sj.stream_ingest, sj.STREAM_INGEST_SQL),
    (sj.publish_rate_per_minute, sj.PUBLISH_RATE_PER_MINUTE_SQL),
    (sj.dedup_messages_by_position, sj.DEDUP_MESSAGES_BY_POSITION_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, con, job, sql):
    assert_same(job(spark, small_dir), con, sql)


def test_odd_tables(spark, data_dir):
    """The small table copy with nulls and repeated keys goes through the decoding jobs unchanged in count."""
    from oracle import duck

    odd = f"{data_dir}/odd"
    c = duck(odd)
    for job, sql in [(bj.decode_events, bj.DECODE_EVENTS_SQL), (aj.count_by_payload, aj.COUNT_BY_PAYLOAD_SQL), (aj.pack_payloads, aj.PACK_PAYLOADS_SQL)]:
        assert_same(job(spark, odd), c, sql)
