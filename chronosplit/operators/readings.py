"""Checkpoint readings: current versions, repeats, lateness, audits and validation.

A reading is identified by (athlete_id, race_id, event_id, split).  Repeats of
one ``reading_id`` are identical copies; re-sent corrections carry a new
``reading_id`` and a later ``ingested_at``.  The *current* reading of a key is
the one with the latest ``ingested_at``, ties to the larger ``reading_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION, READING_KEY
from chronosplit.functions.timefns import instant_diff_sec


def current_readings(readings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per reading key: the latest ``ingested_at``, ties to the larger ``reading_id``.

    Written as a grouped ``max`` over a struct led by the ordering fields, so
    repeats collapse in the map-side partial aggregate before the shuffle and a
    hot race never funnels into one task (the group is one checkpoint of one
    participation).
    """
    keep = [c for c in (columns or readings.columns) if c not in READING_KEY
            and c not in ("ingested_at", "reading_id")]
    latest = F.max(F.struct("ingested_at", "reading_id", *keep)).alias("_cur")
    return (readings.groupBy(*READING_KEY).agg(latest)
            .select(*READING_KEY, "_cur.reading_id", "_cur.ingested_at",
                    *[f"_cur.{c}" for c in keep]))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Current reading per key plus ``versions`` (distinct ``reading_id`` of the key)."""
    per_id = (readings.groupBy(*READING_KEY, "reading_id")
              .agg(F.max("ingested_at").alias("ingested_at"), F.first("netTime").alias("netTime")))
    return (per_id.groupBy(*READING_KEY)
            .agg(F.max(F.struct("ingested_at", "reading_id", "netTime")).alias("_cur"),
                 F.count(F.lit(1)).alias("versions"))
            .select(*READING_KEY, "_cur.reading_id", "_cur.netTime", "_cur.ingested_at",
                    "versions"))


def late_readings(readings: DataFrame, late_after_sec: float = 3600.0) -> DataFrame:
    """Per race: distinct readings, how many arrived more than ``late_after_sec`` after the pass,
    and the largest delay in seconds."""
    delay = instant_diff_sec(F.col("ingested_at"), F.col("rawTime"))
    per_id = (readings.select("race_id", "reading_id", delay.alias("delay"))
              .groupBy("race_id", "reading_id").agg(F.max("delay").alias("delay")))
    return (per_id.groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("delay") > late_after_sec).alias("late_readings"),
                 F.max("delay").alias("max_delay_sec")))


# Column pairs that the timing system stores twice.  Numbers are milliseconds.
NUMERIC_PAIRS = (("netTime", "time"), ("originalTime", "raw_times_official"),
                 ("originalTime", "raw_times_real"), ("raw_backupOffset", "offset"),
                 ("raw_times_official", "raw_times_real"))
DATETIME_PAIRS = (("rawTime", "raw_rawTime"), ("raw_originalTime", "raw_times_rawTime"),
                  ("raw_times_rawTime", "raw_rawTime"))


def audit_pairs(readings: DataFrame, numeric_pairs=NUMERIC_PAIRS,
                datetime_pairs=DATETIME_PAIRS) -> DataFrame:
    """Agreement of duplicated columns, all pairs in one scan and one aggregate.

    Per pair, over rows where both sides are non-null: rows compared, whether
    all are equal (true when none is compared) and the mean absolute difference
    (milliseconds for numeric pairs, seconds for instants).
    """
    aggs, rows = [], []
    for i, (a, b, kind) in enumerate([(a, b, "numeric") for a, b in numeric_pairs]
                                     + [(a, b, "datetime") for a, b in datetime_pairs]):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        if kind == "numeric":
            diff = F.abs(F.col(a).cast("double") - F.col(b).cast("double"))
        else:
            diff = F.abs(instant_diff_sec(F.col(a), F.col(b)))
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.bool_and(F.when(both, F.col(a) == F.col(b))).alias(f"eq{i}"),
                 F.avg(F.when(both, diff)).alias(f"mad{i}")]
        rows.append(F.struct(F.lit(a).alias("left_col"), F.lit(b).alias("right_col"),
                             F.lit(kind).alias("kind"), F.col(f"n{i}").alias("rows_compared"),
                             F.coalesce(F.col(f"eq{i}"), F.lit(True)).alias("all_equal"),
                             F.col(f"mad{i}").alias("mean_abs_diff")))
    return readings.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def reading_violations(readings: DataFrame, course_points: DataFrame,
                       participations: DataFrame) -> DataFrame:
    """Every (reading_id, reason) for distinct readings that break a validation rule.

    Rules: ``unknown_split`` (split not exactly a checkpoint of the event's
    course), ``null_net_time``, ``negative_net_time`` and ``no_participation``
    (no participation row with the same athlete, race and event).
    """
    course = (course_points.select("event_id", "split").dropDuplicates()
              .withColumn("_on_course", F.lit(True)))
    parts = (participations.select(*PARTICIPATION).dropDuplicates()
             .withColumn("_registered", F.lit(True)))
    distinct = readings.select("reading_id", *PARTICIPATION, "split", "netTime") \
        .dropDuplicates(["reading_id"])
    flagged = (distinct.join(course, ["event_id", "split"], "left")
               .join(parts, list(PARTICIPATION), "left"))
    reasons = F.array(
        F.when(F.col("_on_course").isNull(), F.lit("unknown_split")),
        F.when(F.col("netTime").isNull(), F.lit("null_net_time")),
        F.when(F.col("netTime") < 0, F.lit("negative_net_time")),
        F.when(F.col("_registered").isNull(), F.lit("no_participation")))
    return (flagged.select("reading_id", F.explode(F.array_compact(reasons)).alias("reason")))
