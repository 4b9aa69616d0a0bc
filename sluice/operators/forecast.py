"""Forecast of hourly bus volume per topic for the next day.

The model is deliberately simple and fully aggregate-based, so it runs as a few small Spark aggregations
whatever the history size:

1. hourly messages and decoded payload bytes per topic, with empty hours filled as zero;
2. a least-squares linear trend of the totals of whole days per topic (sums of x, y, xy and x² aggregated once);
3. an hour-of-day profile: each hour's average share of its day's total.

The forecast for hour h of the next day is the trend's next-day total times the profile share of h, never
below zero. Hours with no history share get an even split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions import decode_body, utf8_length

HOUR_MICROS = 3_600_000_000
DAY_HOURS = 24


def hourly_volume(messages: DataFrame) -> DataFrame:
    """(topic, hour_index, messages, payload_bytes) with hour_index counted in whole UTC hours since epoch."""
    hour = F.floor(F.unix_micros("enqueued_time") / F.lit(HOUR_MICROS)).cast("bigint")
    sized = messages.select("topic", hour.alias("hour_index"), utf8_length(decode_body("body", "null")).alias("n"))
    observed = sized.groupBy("topic", "hour_index").agg(
        F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("payload_bytes")
    )
    # One row per topic: the span of hours to fill; the number of hours in the history is small.
    span = observed.groupBy("topic").agg(F.min("hour_index").alias("lo"), F.max("hour_index").alias("hi"))
    grid = span.select("topic", F.explode(F.sequence("lo", "hi")).alias("hour_index"))
    return grid.join(observed, ["topic", "hour_index"], "left").fillna(0, ["messages", "payload_bytes"])


def forecast_next_day(messages: DataFrame) -> DataFrame:
    """Per topic and hour of the day after the history: forecast messages and payload bytes."""
    hourly = hourly_volume(messages).withColumn("day", F.floor(F.col("hour_index") / DAY_HOURS).cast("bigint"))
    hourly = hourly.withColumn("hod", (F.col("hour_index") % DAY_HOURS).cast("int"))
    daily = hourly.groupBy("topic", "day").agg(
        F.sum("messages").alias("dm"), F.sum("payload_bytes").alias("db"), (F.count("*") == DAY_HOURS).alias("whole")
    )
    # History begins and ends within a day. Such days would bend the trend, so they count only if there are no others.
    topic = Window.partitionBy("topic")
    daily = daily.withColumn("last_day", F.max("day").over(topic)).withColumn("any_whole", F.max("whole").over(topic))
    daily = daily.where("whole OR NOT any_whole").drop("whole", "any_whole")

    def trend(y: str) -> list:
        return [F.sum(F.col("day") * F.col(y)).alias(f"sxy_{y}"), F.sum(y).alias(f"sy_{y}")]

    fit = daily.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("day").alias("sx"), F.sum(F.col("day") * F.col("day")).alias("sxx"),
        F.max("last_day").alias("last_day"), *trend("dm"), *trend("db"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")

    def next_total(y: str):
        slope = F.when(denom != 0, (F.col("n") * F.col(f"sxy_{y}") - F.col("sx") * F.col(f"sy_{y}")) / denom).otherwise(F.lit(0.0))
        intercept = (F.col(f"sy_{y}") - slope * F.col("sx")) / F.col("n")
        return F.greatest(F.lit(0.0), intercept + slope * (F.col("last_day") + 1))

    totals = fit.select("topic", (F.col("last_day") + 1).alias("day"), next_total("dm").alias("tm"), next_total("db").alias("tb"))
    shares = hourly.join(daily, ["topic", "day"]).select(
        "topic", "hod",
        F.when(F.col("dm") > 0, F.col("messages") / F.col("dm")).alias("sm"),
        F.when(F.col("db") > 0, F.col("payload_bytes") / F.col("db")).alias("sb"),
    )
    profile = shares.groupBy("topic", "hod").agg(F.avg("sm").alias("sm"), F.avg("sb").alias("sb"))
    norm = Window.partitionBy("topic")
    profile = profile.select(
        "topic", "hod",
        (F.col("sm") / F.sum("sm").over(norm)).alias("sm"),
        (F.col("sb") / F.sum("sb").over(norm)).alias("sb"),
    )
    hours = totals.select("topic", "day", "tm", "tb", F.explode(F.sequence(F.lit(0), F.lit(DAY_HOURS - 1))).alias("hod"))
    out = hours.join(profile, ["topic", "hod"], "left").select(
        "topic",
        F.timestamp_micros((F.col("day") * DAY_HOURS + F.col("hod")) * F.lit(HOUR_MICROS)).alias("hour_start"),
        F.round(F.col("tm") * F.coalesce("sm", F.lit(1.0 / DAY_HOURS)), 3).alias("forecast_messages"),
        F.round(F.col("tb") * F.coalesce("sb", F.lit(1.0 / DAY_HOURS)), 3).alias("forecast_payload_bytes"),
    )
    return out
