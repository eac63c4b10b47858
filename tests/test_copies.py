"""Pseudonymous copies and simulated race feeds."""

from __future__ import annotations

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronosplit.operators.pseudonyms import document_rules, pseudonymous_documents, replace_values
from chronosplit.plans import copies, timing
from chronosplit.session import lake_path
from chronosplit.sources.tables import Tables
from chronosplit.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck_for


def _hidden(runner: str) -> str:
    return hashlib.sha256(f"k|{runner}".encode()).hexdigest()


# The people and documents here are made up for the test.
@pytest.mark.parametrize("kind,given,expected", [
    ("athlete", '{"id": 45, "name": {"first": ["A"]}, "x": {"name": "stays"}, "n": 1.50, "events": [{"chip": [1, 2], "k": "v"}, 7]}',
     '{"id": "%s", "name": null, "x": {"name": "stays"}, "n": 1.50, "events": [{"chip": null, "k": "v"}, 7]}' % _hidden("45")),
    ("athlete", r'{"id": "á\"{", "surname": "B", "birthdate": "1990-02-28"}',
     r'{"id": "%s", "surname": null, "birthdate": "1990"}' % _hidden('á"{')),
    ("athlete", '{"id": null, "birthdate": "1990-02-30", "events": {"chip": 1}}',
     '{"id": null, "birthdate": null, "events": {"chip": 1}}'),
    ("athlete", '[{"id": "a", "name": "b"}]', '[{"id": "a", "name": "b"}]'),
    ("athlete", '"id"', '"id"'),
    ("issue", '[{"athlete_id": "045", "id": 1, "data": {"name": "C", "birthdate": 1990, "events": [{"chip": "x"}]}}, [], 3]',
     '[{"athlete_id": "%s", "id": 1, "data": {"name": null, "birthdate": null, "events": [{"chip": null}]}}, [], 3]' % _hidden("045")),
    ("issue", '{"athlete_id": 45.0, "name": "an issue", "data": [{"name": "stays"}]}',
     '{"athlete_id": "%s", "name": "an issue", "data": [{"name": "stays"}]}' % _hidden("45")),
])
def test_only_private_values_change(kind, given, expected):
    assert replace_values(given, document_rules(kind, "k")) == expected


def test_odd_bodies(spark):
    deep = '{"id": "a", "x": ' + "[" * 20_000 + "]" * 20_000 + "}"
    docs = spark.createDataFrame([(None,), ("",), ('{"id": "a", ',), (deep,)], "body string")
    got = [r.body for r in pseudonymous_documents(docs, "athlete", "k").collect()]
    assert got == [None, "", '{"id": "a", ', deep.replace('"a"', f'"{_hidden("a")}"')]


def test_copy_keeps_runners_together_and_names_out(spark):
    given = Tables(spark, data_dir("odd"))
    docs = copies.run_pseudonymous_race_copy(spark, data_dir("odd"), "k").collect()
    assert len(docs) == given.athlete_docs.count() + given.issue_docs.count()
    out = lake_path(spark, copies.PSEUDONYMOUS)
    for name in ("athletes", "participations", "checkpoint_times"):
        table = spark.read.parquet(f"{out}/{name}.parquet")
        assert not {"name", "surname", "bib", "chip"} & set(table.columns)
        plain = F.sha2(F.concat(F.lit("k|"), "athlete_id"), 256)
        assert_same_rows(table.groupBy("athlete_id").count().toPandas(),
                         given[name].groupBy(plain.alias("athlete_id")).count().toPandas())
    assert {len(r[0]) for r in spark.read.parquet(f"{out}/athletes.parquet").select("birthdate").collect() if r[0]} == {4}
    records = [json.loads(d.body) for d in docs if d.kind == "athlete"]
    assert records and all(r.get("name") is None and r.get("surname") is None for r in records if isinstance(r, dict))
    # Jobs run on the copy and find the same segments under the new ids.
    assert (timing.run_negative_segments(spark, out).count() == timing.run_negative_segments(spark, data_dir("odd")).count())


RECORDED = """
WITH cur AS (SELECT * FROM checkpoint_times QUALIFY row_number() OVER (
               PARTITION BY athlete_id, race_id, event_id, split ORDER BY ingested_at DESC, reading_id DESC) = 1),
onc AS (SELECT DISTINCT c.athlete_id, c.race_id, c.event_id, c.split, p.position, c.netTime
        FROM cur c JOIN course_points p USING (event_id, split) WHERE c.netTime IS NOT NULL),
steps AS (SELECT *, netTime < lag(netTime) OVER (PARTITION BY athlete_id, race_id, event_id ORDER BY position) AS falls FROM onc)
SELECT event_id, position, split, athlete_id, race_id, netTime FROM steps
WHERE (athlete_id, race_id, event_id) NOT IN (SELECT (athlete_id, race_id, event_id) FROM steps WHERE falls)"""


def test_feed_is_distributed_as_recorded(spark):
    folder = data_dir("sf0.01")
    recorded = duck_for(folder).execute(RECORDED).df()
    feed = copies.run_race_feed_simulation(spark, folder, factor=3).toPandas()
    assert len(feed) == 3 * len(recorded) and feed["athlete_id"].str.startswith("sim-").all()
    assert not feed.duplicated(["athlete_id", "event_id", "split"]).any()
    for key, times in recorded.groupby(["event_id", "split"]):
        own = feed[(feed["event_id"] == key[0]) & (feed["split"] == key[1])]
        assert np.array_equal(np.sort(own["netTime"]), np.sort(np.repeat(times["netTime"], 3)))
    gun = spark.read.parquet(f"{folder}/race_events.parquet").select("event_id", "gun_time").toPandas()
    both = feed.merge(gun, on="event_id")
    delay = (both["rawTime"] - both["gun_time"]).dt.total_seconds() * 1000 - both["netTime"]
    assert delay.min() >= 0 and delay.round().groupby([both["athlete_id"], both["event_id"]]).nunique().max() == 1
    again = copies.run_race_feed_simulation(spark, folder, factor=3).toPandas()
    assert_same_rows(again, feed)


def test_live_jobs_read_the_feed(spark):
    copies.run_race_feed_simulation(spark, data_dir("odd"))
    out = lake_path(spark, copies.RACE_FEED)
    files = sorted(f for f in spark.read.parquet(f"{out}/checkpoint_times.parquet").inputFiles())
    last = None
    for file in files:
        times = spark.read.parquet(file).select("rawTime").toPandas()["rawTime"]
        assert times.is_monotonic_increasing and (last is None or times.iloc[0] >= last)
        last = times.iloc[-1]
    live = jobs.run_live_segment_times(spark, out).toPandas()
    assert_same_rows(live, timing.run_checkpoint_segment_times(spark, out).toPandas())
