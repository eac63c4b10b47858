"""Segment times from cumulative checkpoint readings.

Within a participation the current readings are ordered by net time (nulls
last, ties by split text).  The segment of a reading is its net time minus the
previous reading's; the start line reports 0 but still serves as the previous
reading of the next checkpoint, and the first reading of a participation
without a start row reports its own net time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION, START_SPLIT
from chronosplit.functions.timefns import ms_to_sec
from chronosplit.operators.readings import current_readings

def segment_times(readings: DataFrame, start_split: str = START_SPLIT) -> DataFrame:
    """One row per current reading with ``net_sec``, ``prev_split`` and ``time_split_sec``.

    The input is hash-partitioned by participation once; the per-checkpoint
    deduplication and the ordered window then reuse that partitioning, so the
    whole operator costs a single shuffle.
    """
    current = current_readings(
        readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "netTime")
        .repartition(*PARTICIPATION), ["netTime"])
    return segments_of_current(current, start_split)


def with_segments(current: DataFrame, start_split: str = START_SPLIT) -> DataFrame:
    """``current``, one reading per checkpoint, with ``net_sec``, ``prev_split`` and ``time_split_sec``."""
    w = Window.partitionBy(*PARTICIPATION).orderBy(F.col("netTime").asc_nulls_last(),
                                                   F.col("split"))
    net = ms_to_sec("netTime")
    prev_net = F.lag(net, 1).over(w)
    first = F.row_number().over(w) == 1
    seg = (F.when(F.col("split") == start_split, F.lit(0.0))
           .when(first, net)
           .otherwise(net - prev_net))
    return current.select("*", net.alias("net_sec"), F.lag("split", 1).over(w).alias("prev_split"),
                          seg.alias("time_split_sec"))


def segments_of_current(current: DataFrame, start_split: str = START_SPLIT) -> DataFrame:
    """Segment times from readings that are already one per checkpoint."""
    return with_segments(current, start_split).select("reading_id", *PARTICIPATION, "split", "net_sec",
                                                      "prev_split", "time_split_sec")


def negative_segments(segments: DataFrame) -> DataFrame:
    """Segments below zero.  With net-time ordering only a negative first reading shows up."""
    return (segments.where(F.col("time_split_sec") < 0)
            .select("reading_id", *PARTICIPATION, "prev_split", "split", "net_sec",
                    "time_split_sec"))


def inverted_readings(readings: DataFrame, course_points: DataFrame) -> DataFrame:
    """Readings whose net time is lower than at the previous checkpoint along the course.

    Only current readings with a net time and a split of the event's course are
    considered; "previous" is the nearest lower course position present.
    """
    return inversions_of_current(current_readings(
        readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "netTime")
        .repartition(*PARTICIPATION), ["netTime"]), course_points)


def inversions_of_current(current: DataFrame, course_points: DataFrame) -> DataFrame:
    """``inverted_readings`` for readings that are already one per checkpoint."""
    course = (course_points.select("event_id", "split", "position")
              .dropDuplicates(["event_id", "split"]))
    on_course = current.where(F.col("netTime").isNotNull()).join(course, ["event_id", "split"])
    w = Window.partitionBy(*PARTICIPATION).orderBy("position")
    seg = (F.col("netTime") - F.lag("netTime", 1).over(w)).cast("double") / F.lit(1000.0)
    return (on_course.select(*PARTICIPATION, F.lag("split", 1).over(w).alias("prev_split"),
                             "split", seg.alias("segment_sec"))
            .where(F.col("segment_sec") < 0))
