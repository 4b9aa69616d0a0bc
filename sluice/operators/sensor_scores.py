"""Scores of sensor readings against the same sensor's preceding day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds
SCORE_SCHEMA = (
    "partition int, offset bigint, sensor_id bigint, event_time timestamp, temperature double, "
    "baseline_readings bigint, baseline_mean double, score double"
)


def _merge(a: tuple, b: tuple) -> tuple:
    """Count, mean and sum of squared deviations of two sets of values taken together."""
    count = a[0] + b[0]
    step, share = b[1] - a[1], b[0] / np.maximum(count, 1)
    return count, a[1] + step * share, a[2] + b[2] + step * step * a[0] * share


def range_moments(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count, mean and sum of squared deviations of ``values[first:end]`` for many ranges at once.

    Each range is put together from a few aligned blocks of doubling size. Unlike differences of running sums, this keeps
    its precision after an extreme value, such as a faulty sensor sends.
    """
    blocks = (np.ones(len(values)), values.astype(float), np.zeros(len(values)))
    found = tuple(np.zeros(len(first)) for _ in range(3))
    first, end = first.copy(), end.copy()
    while (first < end).any():
        for edge, step in ((first, 0), (end, -1)):
            odd = np.flatnonzero((first < end) & (edge & 1 == 1))
            block = tuple(part[edge[odd] + step] for part in blocks)
            for part, merged in zip(found, _merge(tuple(part[odd] for part in found), block)):
                part[odd] = merged
            edge[odd] += 1 + 2 * step
        first, end = first >> 1, end >> 1
        if len(blocks[0]) % 2:
            blocks = tuple(np.append(part, 0.0) for part in blocks)
        blocks = _merge(tuple(part[::2] for part in blocks), tuple(part[1::2] for part in blocks))
    return found


def score_readings(readings: DataFrame, min_readings: int = 10, sensor_groups: int | None = None) -> DataFrame:
    """Each temperature in standard deviations from the mean of the sensor's readings of the 24 hours before it.

    ``readings`` (partition, offset, sensor_id, event_time, temperature) count by event time, so late uploads fall into
    place; simultaneous ones are not each other's baseline. ``score`` is null with fewer than ``min_readings`` (two at
    least) or where all of them are equal. Readings without sensor, time or temperature are left out.

    Every reading goes to its own day and, as baseline only, to the next. Sensors are dealt over ``sensor_groups``
    (default: the session's number of shuffle partitions), and each group's two days are scored together, however long
    the history is.
    """

    def scored(days: pd.DataFrame) -> pd.DataFrame:
        # Sensors follow each other on one time line, each with its two days and a free day before them.
        sensor, start = pd.factorize(days["sensor_id"])[0], days["day"].iloc[0] * DAY
        days = days.assign(at=days["at"] - start + sensor * (3 * DAY)).sort_values("at", kind="stable")
        at, own = days["at"].to_numpy(), days["own"].to_numpy()
        first, end = np.searchsorted(at, at[own] - DAY), np.searchsorted(at, at[own])
        count, mean, squares = range_moments(days["temperature"].to_numpy(), first, end)
        out = days[own].drop(columns=["at", "own", "day", "sensors"])
        known = (count >= max(min_readings, 2)) & (squares > 0)
        deviation = np.sqrt(squares / np.maximum(count - 1, 1), where=known, out=np.ones(len(count)))
        score = pd.Series((out["temperature"].to_numpy() - mean) / deviation, out.index, dtype="Float64")
        return out.assign(
            baseline_readings=count.astype(np.int64),
            baseline_mean=pd.Series(mean, out.index, dtype="Float64").mask(count == 0),
            score=score.mask(~known),
        )

    sensor_groups = sensor_groups or int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at = F.unix_micros("event_time")
    day = F.floor(at / F.lit(DAY))
    placed = readings.where("sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL").select(
        "partition", "offset", "sensor_id", "event_time", "temperature", at.alias("at"),
        F.inline(F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct((day + 1).alias("day"), F.lit(False).alias("own")))),
    )
    dealt = placed.withColumn("sensors", F.pmod(F.xxhash64("sensor_id"), F.lit(sensor_groups)))
    return dealt.groupBy("sensors", "day").applyInPandas(scored, SCORE_SCHEMA)
