"""Athletes who pass every checkpoint of a course together: one runner may carry two chips.

This is a similarity join over time.  Comparing all athletes of an event would grow with
the square of its size, so pairs are sought where an event's runners are spread most.  For
every checkpoint the runners that share a time slot are counted, which tells how many
comparisons it would take; the two checkpoints with the fewest are the event's sieve.
Only athletes in the same or neighbouring slots at both are compared, at all checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.per_key import saved_per_key
from chronosplit.operators.readings import current_readings
from chronosplit.session import cut_lineage


def whole_courses(readings: DataFrame, course_points: DataFrame) -> DataFrame:
    """Participations with a pass instant at every checkpoint after the start line.

    ``passes`` holds the instants in microseconds, in the order of the checkpoints' names.
    """
    course = course_points.where("position <> 0").select("event_id", "split").distinct()
    current = current_readings(
        readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "rawTime"), ["rawTime"])
    passes = (current.where("rawTime is not null").join(course, ["event_id", "split"])
              .groupBy(*PARTICIPATION).agg(F.array_sort(F.collect_list(
                  F.struct("split", F.unix_micros("rawTime").alias("at")))).alias("passes")))
    length = course.groupBy("event_id").agg(F.count(F.lit(1)).alias("points"))
    return (passes.join(length, "event_id").where(F.size("passes") == F.col("points"))
            .select(*PARTICIPATION, F.transform("passes", lambda p: p["at"]).alias("passes")))


def _sieves(rows: DataFrame, slot) -> DataFrame:
    """The places in ``passes`` of the two checkpoints where fewest runners of an event share a slot."""
    crowds = (rows.select("event_id", F.posexplode("passes").alias("point", "at"))
              .groupBy("event_id", "point", slot(F.col("at")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("event_id", "point").agg(F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs")))
    rank = F.row_number().over(Window.partitionBy("event_id").orderBy("pairs", "point"))
    return (crowds.withColumn("rank", rank).where("rank <= 2").groupBy("event_id")
            .agg(F.min_by("point", "rank").alias("first"), F.max_by("point", "rank").alias("second")))


def constant_companions(readings: DataFrame, course_points: DataFrame, max_gap: float = 5.0) -> DataFrame:
    """Pairs of athletes of one event who pass every checkpoint within ``max_gap`` seconds.

    Returns race_id, event_id, athlete_a, athlete_b (the smaller id first) and
    ``largest_gap_sec``, one row per pair and event.  The start line does not count, as
    whole waves cross it together.  Current readings count; an athlete without an instant
    at some checkpoint is in no pair.
    """
    gap = round(max_gap * 1_000_000)

    def slot(at):
        return F.floor(at / F.lit(max(gap, 1)))

    rows = cut_lineage(whole_courses(readings, course_points), "whole_courses")
    placed = rows.join(saved_per_key(_sieves(rows, slot)), "event_id").select(
        "race_id", "event_id", "athlete_id", "passes",
        slot(F.get("passes", F.col("first"))).alias("slot1"), slot(F.get("passes", F.col("second"))).alias("slot2"))
    one = placed.withColumnsRenamed({"athlete_id": "athlete_a", "passes": "passes_a"})
    other = (placed.withColumnsRenamed({"athlete_id": "athlete_b", "passes": "passes_b"})
             .withColumn("slot1", F.explode(F.expr("sequence(slot1 - 1, slot1 + 1)")))
             .withColumn("slot2", F.explode(F.expr("sequence(slot2 - 1, slot2 + 1)"))))
    largest = F.array_max(F.zip_with("passes_a", "passes_b", lambda a, b: F.abs(a - b)))
    return (one.join(other, ["race_id", "event_id", "slot1", "slot2"]).where("athlete_a < athlete_b")
            .withColumn("largest", largest).where(F.col("largest") <= gap)
            .select("race_id", "event_id", "athlete_a", "athlete_b",
                    (F.col("largest") / 1_000_000).alias("largest_gap_sec")))
