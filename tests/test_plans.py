"""Physical-plan checks: JVM-only jobs stay free of Python evaluation, and scans get filters and pruning."""

import pytest

from sluice.plans import archive_jobs as aj
from sluice.plans import bus_jobs as bj


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [bj.decode_events, bj.select_payload, bj.payload_size_stats, bj.largest_payloads, aj.count_by_payload,
     aj.key_payloads, aj.pack_payloads, aj.unpack_payloads, aj.validate_packed_frames, aj.reconcile_archive_layouts,
     aj.batch_of_message, aj.storage_footprint],
    ids=lambda f: f.__name__,
)
def test_no_python_in_byte_level_jobs(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_python_only_where_needed(spark, small_dir):
    assert "ArrowEvalPython" in plan_of(aj.inflate_payloads(spark, small_dir))


def test_topic_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = plan_of(bj.explode_purchase_history(spark, small_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,customer-events)]" in plan
    assert "enqueued_time" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_count_reads_one_column(spark, small_dir):
    plan = plan_of(aj.count_by_payload(spark, small_dir))
    assert "ReadSchema: struct<decoded_body:string>" in plan
