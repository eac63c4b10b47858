"""Timing incidents: what a timekeeper has to look at in a participation's readings.

* ``skipped``: a checkpoint without a reading, although a later one has one;
* ``inverted``: a net time lower than at the previous checkpoint;
* ``no_time``: a reading without a net time;
* ``unknown_split``: a reading at a checkpoint that the event's course does not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.cohort import course_arrays
from chronosplit.operators.segments import inversions_of_current


def timing_incidents(current: DataFrame, course_points: DataFrame) -> DataFrame:
    """(athlete_id, race_id, event_id, split, kind) of every incident.

    ``current`` has one reading per checkpoint (``netTime`` may be null) and all readings
    of each participation in it.  A checkpoint may have several kinds.
    """
    reached = (current.join(course_points.select("event_id", "split", "position").distinct(), ["event_id", "split"])
               .groupBy(*PARTICIPATION).agg(F.max("position").alias("furthest"), F.collect_set("split").alias("seen")))
    missed = F.filter("course", lambda c: (c["position"] < F.col("furthest"))
                      & ~F.array_contains("seen", c["split"]))
    skipped = (reached.join(course_arrays(course_points), "event_id")
               .select(*PARTICIPATION, F.explode(F.array_distinct(F.transform(missed, lambda c: c["split"]))).alias("split"),
                       F.lit("skipped").alias("kind")))
    inverted = inversions_of_current(current, course_points).select(*PARTICIPATION, "split", F.lit("inverted").alias("kind"))
    known = course_points.select("event_id", "split", F.lit(True).alias("known")).distinct()
    faults = F.array_compact(F.array(F.when(F.col("netTime").isNull(), F.lit("no_time")),
                                     F.when(F.col("known").isNull(), F.lit("unknown_split"))))
    of_reading = current.join(known, ["event_id", "split"], "left").select(*PARTICIPATION, "split", F.explode(faults).alias("kind"))
    return skipped.unionByName(inverted).unionByName(of_reading)
