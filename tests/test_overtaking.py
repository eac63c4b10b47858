"""Overtakes and race-day factors against comparing all pairs and solving all equations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from chronosplit.operators.overtaking import earlier_greater, overtakes
from tests.conftest import assert_same_rows, duck_for

DAY = dt.datetime(2025, 3, 1, 9)


def test_earlier_greater_equals_comparing_all():
    draw = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 7, 64, 100):
        values = draw.permutation(size)
        assert earlier_greater(values).tolist() == [int((values[:k] > v).sum()) for k, v in enumerate(values)]


@pytest.mark.parametrize("least_block", [1, 5, 4096])
def test_overtakes_equal_comparing_all_pairs(spark, least_block):
    # Made-up runners of a crowded, a small and a lone section, with many equal times.
    draw = np.random.default_rng(3)
    rows = [(f"{k}", "r", event, 1, "Salida", "Meta", int(a), int(a + b))
            for event, n in (("big", 150), ("small", 12), ("lone", 1))
            for k, (a, b) in enumerate(zip(draw.integers(0, 200, n), draw.integers(0, 300, n), strict=True))]
    passes = spark.createDataFrame(
        [(*r[:6], DAY + dt.timedelta(seconds=r[6]), DAY + dt.timedelta(seconds=r[7])) for r in rows],
        "athlete_id string, race_id string, event_id string, section int, from_split string, to_split string, "
        "entered timestamp, left timestamp")
    want = {(a[0], a[2]): (sum(b[2] == a[2] and b[6] < a[6] and b[7] > a[7] for b in rows),
                           sum(b[2] == a[2] and b[6] > a[6] and b[7] < a[7] for b in rows)) for a in rows}
    got = overtakes(passes, least_block).collect()
    assert len(got) == len(rows)
    assert {(r.athlete_id, r.event_id): (r.overtook, r.overtaken_by) for r in got} == want
    assert overtakes(passes.limit(0)).count() == 0
