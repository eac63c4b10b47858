"""How full the sections of a course are over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.ranking import bucketed_running_sum
from chronosplit.operators.readings import current_readings

SECTION = ["race_id", "event_id", "split"]


def runners_on_sections(readings: DataFrame, course_points: DataFrame) -> DataFrame:
    """``runners`` on each course section from every instant ``at`` on which their number changes.

    A section is named by the checkpoint where it begins.  A runner is on it from passing
    that checkpoint until the next reading in time, and nowhere after the last reading, so
    that who misses a checkpoint stays on the section before.  Of readings at one instant
    the furthest along the course counts.
    """
    course = course_points.select("event_id", "split", "position").distinct()
    last = course.groupBy("event_id").agg(F.max("position").alias("last"))
    current = current_readings(
        readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "rawTime"), ["rawTime"])
    passes = (current.where("rawTime is not null").join(course, ["event_id", "split"])
              .groupBy(*PARTICIPATION, F.col("rawTime").alias("entered"))
              .agg(F.max(F.struct("position", "split")).alias("at")))
    order = Window.partitionBy(*PARTICIPATION).orderBy("entered")
    stays = (passes.withColumn("left", F.lead("entered").over(order)).where("left is not null")
             .join(last, "event_id").where("at.position < last"))
    moves = stays.select("race_id", "event_id", F.col("at.split").alias("split"), F.inline(F.array(
        F.struct(F.col("entered").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("left").alias("at"), F.lit(-1).alias("change")))))
    changes = moves.groupBy(*SECTION, "at").agg(F.sum("change").alias("change")).where("change <> 0")
    return bucketed_running_sum(changes, SECTION, "at", "change", F.date_trunc("minute", "at"), "runners").select(
        *SECTION, "at", "runners")


def section_peaks(runners: DataFrame) -> DataFrame:
    """The most runners on each section at once, and the first instant with that many."""
    return (runners.groupBy(*SECTION).agg(F.max("runners").alias("peak_runners"),
                                          F.max(F.struct("runners", -F.unix_micros("at"))).alias("top"))
            .select(*SECTION, "peak_runners", F.timestamp_micros(-F.col("top.col2")).alias("peak_at")))
