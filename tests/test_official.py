"""Official results and race rules on small made-up races, and the tables that their jobs write."""

from __future__ import annotations

import datetime as dt
from chronosplit.operators.issues import (issue_split_corrections,
                                          unmatched_athletes)
from chronosplit.sources.documents import issue_items

GUN = dt.datetime(2025, 3, 1, 9)
KEY = "athlete_id string, race_id string, event_id string, "


def test_retyped_athlete_ids_are_suggested(spark):
    # Made-up ids: typed with zeros, spaces or other case, alike to several, to none, and in an unknown race.
    ids = [("k", "045"), ("k", " 45 "), ("k", "AB-1"), ("k", "7"), ("k", "x"), ("k", "45"), ("other", "45"), ("k", None)]
    issues = spark.createDataFrame([(key, "f", 0, n, athlete) for n, (key, athlete) in enumerate(ids)],
                                   "race_key string, file_name string, element_no int, item_no int, athlete_id string")
    people = spark.createDataFrame([("r", "45"), ("r", "45"), ("r", "ab-1"), ("r", "07"), ("r", "007"), ("q", "x")],
                                   "race_id string, athlete_id string")
    races = spark.createDataFrame([("r", "k.2025")], "race_id string, slug string")
    got = {r["item_no"]: tuple(r)[3:] for r in unmatched_athletes(issues, people, races).collect()}
    assert got == {0: ("r", "045", 1, "45"), 1: ("r", " 45 ", 1, "45"), 2: ("r", "AB-1", 1, "ab-1"), 3: ("r", "7", 2, None),
                   4: ("r", "x", 0, None), 6: (None, "45", 0, None)}
