"""Joins that enrich checkpoint rows, in their plainest forms.

``join_splits_by_event`` matches on (athlete_id, event_id) only and
``attach_birthdate`` on athlete_id only, so an event id shared by two races or an
athlete with several versions multiplies rows, and the split matrix then refuses
the duplicates.  They suit data known to be clean; the jobs join on the full
participation key and on the current athlete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION


def join_splits_by_event(times: DataFrame, events: DataFrame) -> DataFrame:
    """Readings with the two missing-checkpoint counters of their (athlete, event)."""
    counters = events.select("athlete_id", "event_id", "splits_missing", "max_consecutive_missing")
    return times.join(counters, ["athlete_id", "event_id"], "inner")


def join_splits_by_participation(times: DataFrame, participations: DataFrame) -> DataFrame:
    """Readings of the given participations (inner join on the full key)."""
    return times.join(participations.select(*PARTICIPATION).dropDuplicates(), list(PARTICIPATION))


def attach_race_instant(rows: DataFrame, instants: DataFrame) -> DataFrame:
    """Left join of each row with its race's start instant."""
    return rows.join(instants.select("race_id", "race_instant"), "race_id", "left")


def attach_birthdate(rows: DataFrame, athletes: DataFrame) -> DataFrame:
    """Left join on athlete_id alone, every athlete version kept."""
    return rows.join(athletes.select("athlete_id", "birthdate"), "athlete_id", "left")


def filter_race(rows: DataFrame, race_id: str | None = None) -> tuple[DataFrame, Observation]:
    """Optional race filter; the observation reports the rows left once an action has run."""
    kept = rows if race_id is None else rows.where(F.col("race_id") == race_id)
    obs = Observation("race_filter")
    return kept.observe(obs, F.count(F.lit(1)).alias("rows")), obs
