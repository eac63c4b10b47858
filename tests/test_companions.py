"""Constant companions against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from chronosplit.operators.companions import constant_companions

POINTS = ["Salida", "5K", "10K", "Meta"]
DAY = dt.datetime(2025, 3, 1, 9)


def test_companions_equal_comparing_all_pairs(spark):
    # Made-up runners: groups that stay together to within some seconds, some without a reading or an instant.
    draw = np.random.default_rng(2)
    passes, rows = {}, []
    for group in range(60):
        pace = draw.integers(1000, 1060)
        for member in range(draw.integers(1, 5)):
            name, event = f"{group}-{member}", f"e{group % 2}"
            at = [0, *(pace * k + (draw.choice([0, 1, 2.5, 5, 5.000001]) if group % 3 else 0) for k in (1, 2, 3))]
            if draw.random() < 0.1:
                at[2] = None
            passes[event, name] = at
            for k, (split, sec) in enumerate(zip(POINTS, at, strict=True)):
                when = None if sec is None else DAY + dt.timedelta(seconds=float(sec))
                rows.append((len(rows), name, "r", event, split, DAY + dt.timedelta(hours=1), when))
                if k == 1:  # an earlier version of the reading, which no longer counts
                    rows.append((len(rows), name, "r", event, split, DAY, DAY))
    readings = spark.createDataFrame(rows, "reading_id long, athlete_id string, race_id string, event_id string, "
                                     "split string, ingested_at timestamp, rawTime timestamp")
    course = spark.createDataFrame([(e, s, k) for e in ("e0", "e1", "e2") for k, s in enumerate(POINTS)],
                                   "event_id string, split string, position int")
    for max_gap, least in ((5.0, 20), (0.0, 1)):
        want = set()
        for (event, a), (other, b) in combinations(sorted(passes), 2):
            one, two = passes[event, a][1:], passes[other, b][1:]
            if event == other and None not in one + two:
                gap = max(round(abs(x - y), 6) for x, y in zip(one, two, strict=True))
                if gap <= max_gap:
                    want.add(("r", event, min(a, b), max(a, b), gap))
        got = constant_companions(readings, course, max_gap).collect()
        assert len(got) == len(want) >= least
        assert {(*r[:4], round(r[4], 6)) for r in got} == want
    assert constant_companions(readings.limit(0), course).count() == 0
