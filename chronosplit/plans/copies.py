"""Jobs that write altered copies of the race tables: for analysts, and for rehearsals of race days.

Both copies are folders of tables that every other job can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronosplit.operators.pseudonyms import pseudonymous_documents, pseudonymous_table
from chronosplit.operators.race_feed import in_time_order, invented_readings, recorded_runs
from chronosplit.session import lake_path
from chronosplit.sources.sinks import publish
from chronosplit.sources.tables import Tables, table_path

RACE_FEED, PSEUDONYMOUS = "race_feed", "pseudonymous"


def run_pseudonymous_race_copy(spark: SparkSession, tables_dir: str, key: str = "test") -> DataFrame:
    """Writes all race data with one pseudonym for each runner, and returns its documents.

    Names, bibs and chips are left out, and birthdates cut to the year.  The key is written nowhere.
    """
    t, out = Tables(spark, tables_dir), lake_path(spark, PSEUDONYMOUS)
    for name in ("races", "race_events", "course_points"):
        publish(t[name], table_path(out, name))
    for name in ("athletes", "participations", "checkpoint_times"):
        publish(pseudonymous_table(t[name], key), table_path(out, name))
    athletes, issues = (
        publish(pseudonymous_documents(t[f"{kind}_docs"], kind, key), table_path(out, f"{kind}_docs"))
        .select(F.lit(kind).alias("kind"), "file_name", "element_no", "body") for kind in ("athlete", "issue"))
    return athletes.unionByName(issues)


def run_race_feed_simulation(spark: SparkSession, tables_dir: str, factor: int = 2, seed: int = 42) -> DataFrame:
    """Writes the checkpoint messages of ``factor`` invented runners for each recorded one, and returns them.

    Events and courses are written beside them, so that the live jobs can run on the folder.
    """
    t, out = Tables(spark, tables_dir), lake_path(spark, RACE_FEED)
    for name in ("races", "race_events", "course_points"):
        publish(t[name], table_path(out, name))
    rows = invented_readings(recorded_runs(t.checkpoint_times, t.course_points), t.race_events, factor, seed)
    feed = publish(in_time_order(rows), table_path(out, "checkpoint_times"))
    return feed.select("athlete_id", "race_id", "event_id", "split", "netTime", "rawTime")
