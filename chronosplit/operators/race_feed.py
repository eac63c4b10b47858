"""Checkpoint messages of invented runners, modelled on recorded races.

Every recorded runner lends its checkpoint times to the same number of invented ones, so
that at any size the checkpoints fill up as they did on the recorded day.  Who they are and
how long after the gun they start is drawn anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators.readings import current_readings
from chronosplit.sources.tables import SCHEMAS

START_WINDOW_MS = 600_000
"""Invented runners cross the start line within ten minutes of the gun."""


def recorded_runs(readings: DataFrame, course_points: DataFrame) -> DataFrame:
    """``passes`` (position, split, distance, netTime) of every participation whose times never fall along the course."""
    course = (course_points.groupBy("event_id", "split")
              .agg(F.min(F.struct("position", "distance")).alias("point")).select("event_id", "split", "point.*"))
    current = current_readings(readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at", "netTime"), ["netTime"])
    on_course = current.where("netTime is not null").join(course, ["event_id", "split"])
    before = F.lag("netTime").over(Window.partitionBy(*PARTICIPATION).orderBy("position"))
    return (on_course.withColumn("falls", F.coalesce(F.col("netTime") < before, F.lit(False)))
            .groupBy(*PARTICIPATION)
            .agg(F.bool_or("falls").alias("falls"),
                 F.collect_list(F.struct("position", "split", "distance", "netTime")).alias("passes"))
            .where("not falls").drop("falls"))


def invented_readings(runs: DataFrame, events: DataFrame, factor: int, seed: int) -> DataFrame:
    """Rows of ``checkpoint_times``, but for ``reading_id``, of ``factor`` invented runners for each of ``runs``."""
    who = F.struct(F.lit(seed).alias("seed"), *PARTICIPATION, "copy")
    runners = (runs.join(events.select("event_id", "gun_time"), "event_id")
               .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(factor))))
               .select("race_id", "event_id", "gun_time", "passes",
                       F.concat(F.lit("sim-"), F.md5(F.to_json(who))).alias("athlete_id"),
                       F.pmod(F.xxhash64(who), F.lit(START_WINDOW_MS)).alias("offset")))
    rows = (runners.select("*", F.inline("passes")).drop("passes", "position")
            .withColumn("time", F.col("netTime") + F.col("offset"))
            .withColumn("rawTime", F.timestamp_micros(F.unix_micros("gun_time") + 1000 * F.col("time"))))
    # The timing system stores times several times over and sends a reading some seconds after the pass.
    same = {"time": ("originalTime", "raw_times_official", "raw_times_real"), "offset": ("raw_backupOffset",),
            "rawTime": ("raw_originalTime", "raw_times_rawTime", "raw_rawTime")}
    delay = F.pmod(F.xxhash64("athlete_id", "split"), F.lit(60_000_000))
    return (rows.withColumns({copy: F.col(name) for name, copies in same.items() for copy in copies})
            .withColumn("ingested_at", F.timestamp_micros(F.unix_micros("rawTime") + delay)).drop("gun_time"))


def in_time_order(rows: DataFrame) -> DataFrame:
    """``rows`` as checkpoint messages numbered by ``rawTime``; written, earlier files hold earlier messages."""
    ordered = rows.repartitionByRange("rawTime", "athlete_id", "split").sortWithinPartitions("rawTime", "athlete_id", "split")
    return ordered.withColumn("reading_id", F.monotonically_increasing_id()).select(*SCHEMAS["checkpoint_times"].names)
