"""Pacing anomalies that suggest cheating or timing faults.

Along each participation's course (current readings with a net time, on
checkpoints of the event's course, in course order) the operator measures
every segment between consecutive recorded checkpoints and flags:

* ``impossible_speed``: a segment faster than ``max_kmh`` (default 25 km/h,
  above any road-running record pace);
* ``time_inversion``: a net time lower than at the previous recorded checkpoint;
* ``skipped_section``: a course checkpoint before the furthest one reached
  has no reading (a possible short cut);
* ``erratic_pace``: a segment pace more than ``pace_factor`` times faster or
  slower than the participation's median segment pace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.readings import current_readings


def pace_anomalies(readings: DataFrame, course_points: DataFrame, participations: DataFrame,
                   max_kmh: float = 25.0, pace_factor: float = 2.5) -> DataFrame:
    course = (course_points.select("event_id", "split", "position", "distance")
              .dropDuplicates(["event_id", "split"]))
    cur = current_readings(readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at",
                                           "netTime").repartition(*PARTICIPATION), ["netTime"])
    on = cur.join(course, ["event_id", "split"])
    before = (Window.partitionBy(*PARTICIPATION).orderBy("position")
              .rowsBetween(Window.unboundedPreceding, -1))
    timed = F.when(F.col("netTime").isNotNull(), F.struct("distance", "netTime"))
    last = F.last(timed, ignorenulls=True).over(before)
    seg = on.select(
        *PARTICIPATION, "split", "position",
        ((F.col("distance") - last["distance"]) / 1000.0).alias("km"),
        ((F.col("netTime") - last["netTime"]) / 3_600_000.0).alias("hours"))
    seg = seg.withColumn("kmh", F.when((F.col("hours") > 0) & (F.col("km") > 0),
                                       F.col("km") / F.col("hours")))
    seg = seg.withColumn("pace", F.when(F.col("km") > 0, F.col("hours") / F.col("km")))
    per = (seg.groupBy(*PARTICIPATION)
           .agg(F.max("kmh").alias("max_segment_kmh"),
                F.count_if(F.col("hours") < 0).alias("inverted_segments"),
                F.max("position").alias("_furthest"),
                F.count(F.lit(1)).alias("_recorded"),
                F.percentile_approx("pace", 0.5).alias("_median_pace"),
                F.collect_list("pace").alias("_paces")))
    parts = participations.select(*PARTICIPATION).dropDuplicates()
    per = per.join(parts, list(PARTICIPATION), "left_semi")
    missing = (F.col("_furthest") + 1 - F.col("_recorded")).cast("int")
    erratic = F.exists(F.col("_paces"), lambda p: (p > F.col("_median_pace") * pace_factor)
                       | (p * pace_factor < F.col("_median_pace")))
    flags = F.array_compact(F.array(
        F.when(F.col("max_segment_kmh") > max_kmh, F.lit("impossible_speed")),
        F.when(F.col("inverted_segments") > 0, F.lit("time_inversion")),
        F.when(missing > 0, F.lit("skipped_section")),
        F.when(erratic, F.lit("erratic_pace"))))
    return (per.select(*PARTICIPATION, flags.alias("flags"), "max_segment_kmh",
                       missing.alias("missing_before_furthest"),
                       F.col("inverted_segments").cast("int"))
            .where(F.size("flags") > 0))
