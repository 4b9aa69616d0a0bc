"""Reading input tables: small inputs are spread over the cores after projection and filtering."""

from pyspark.sql import functions as F

from sluice.sources.tables import read_table


def test_small_table_is_spread_after_projection(spark, small_dir):
    df = read_table(spark, small_dir, "bus_messages", columns=["topic", "body"], where=F.col("topic") == "sensor-readings")
    assert df.columns == ["topic", "body"]
    assert df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<topic:string,body:binary>" in plan
    assert "EqualTo(topic,sensor-readings)" in plan
    assert df.where(F.col("topic") != "sensor-readings").count() == 0


def test_spread_can_be_turned_off(spark, small_dir):
    df = read_table(spark, small_dir, "stored_files", spread=False)
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert df.count() == spark.read.parquet(f"{small_dir}/stored_files.parquet").count()
