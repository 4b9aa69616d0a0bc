"""Sensor scores, against a plain computation for each reading. All readings are made up for the test."""

import random
import statistics
from datetime import datetime, timedelta

import numpy as np

from sluice.operators.sensor_scores import range_moments, score_readings

START = datetime(2026, 3, 1)
SCHEMA = "partition int, offset bigint, sensor_id bigint, event_time timestamp, temperature double"


def test_scores_match_a_plain_computation(spark):
    draw = random.Random(3)
    rows = [(0, i, draw.choice([1, 1, 1, 2]), START + timedelta(minutes=30 * draw.randrange(200)), draw.gauss(20, 3)) for i in range(300)]
    rows[40] = rows[40][:4] + (1e9,)  # a faulty reading
    rows += [(1, i, 5, START + timedelta(hours=i), 21.1) for i in range(30)]  # always the same; some exactly a day apart
    odd = [(2, 0, None, START, 1.0), (2, 1, 1, None, 1.0), (2, 2, 1, START, None)]
    found = {(r["partition"], r["offset"]): r for r in score_readings(spark.createDataFrame(rows + odd, SCHEMA), min_readings=5).collect()}
    assert len(found) == len(rows)
    scores = 0
    for partition, offset, sensor, time, temperature in rows:
        before = [r[4] for r in rows if r[2] == sensor and time - timedelta(days=1) <= r[3] < time]
        row = found[partition, offset]
        assert (row.sensor_id, row.event_time, row.temperature, row.baseline_readings) == (sensor, time, temperature, len(before))
        assert (row.baseline_mean is None) == (not before)
        if before:
            assert np.isclose(row.baseline_mean, statistics.fmean(before), rtol=1e-12)
        if len(before) < 5 or len(set(before)) == 1:
            assert row.score is None
        else:
            scores += 1
            assert np.isclose(row.score, (temperature - statistics.fmean(before)) / statistics.stdev(before), rtol=1e-9, atol=1e-9)
    assert scores > 100
    assert score_readings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_moments_of_ranges():
    values = np.random.default_rng(1).normal(size=37)
    ranges = [(a, b) for a in range(38) for b in range(a, 38)]
    count, mean, squares = range_moments(values, *np.array(ranges).T)
    for i, (a, b) in enumerate(ranges):
        part = values[a:b]
        assert count[i] == b - a
        if b > a:
            assert np.isclose(mean[i], part.mean()) and np.isclose(squares[i], ((part - part.mean()) ** 2).sum())
