"""From readings to the imputation cohort and its split matrix.

* ``standardize_event``: organiser event names to a standard type.
* ``split_completeness``: course checkpoints without a reading per participation.
* ``complete_participations``: the cohort, participations with no gap.
* ``cohort_segment_rows`` and ``split_matrix``: their segment times, long and wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronosplit.config import DEFAULT_EVENT_TYPES, MODEL_SPLITS, PARTICIPATION, START_SPLIT
from chronosplit.functions.text import event_std


def standardize_event(race_events: DataFrame) -> DataFrame:
    return race_events.select("event_id", "race_id", "event_name",
                              event_std(F.col("event_name")).alias("event_std"))


def course_arrays(course_points: DataFrame) -> DataFrame:
    """One row per event with its course as an array of (position, split) in course order."""
    course = course_points.select("event_id", "position", "split").dropDuplicates(
        ["event_id", "position"])
    return course.groupBy("event_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "split"))).alias("course"))


def split_completeness(participations: DataFrame, readings: DataFrame,
                       course_points: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Course length, absent checkpoints and longest run of consecutive absent ones.

    The splits seen per participation are gathered once (bounded by the course
    length; ``seen`` may be given precomputed), joined to the participation
    keys on the same hash partitioning,
    and the course table (one row per event) is broadcast by the planner
    whenever its measured size is under the broadcast threshold.  The
    run length is a fold over the course array, so no per-checkpoint rows are
    materialised.
    """
    parts = participations.select(*PARTICIPATION).dropDuplicates()
    if seen is None:
        seen = seen_splits(readings)
    course = course_arrays(course_points)
    rows = parts.join(seen, list(PARTICIPATION), "left").join(course, "event_id", "left")
    seen_arr = F.coalesce(F.col("seen"), F.array().cast("array<string>"))
    flags = F.transform(F.coalesce(F.col("course"), F.array().cast(
        "array<struct<position:int,split:string>>")),
        lambda c: F.struct(c["position"].alias("pos"),
                           (~F.array_contains(seen_arr, c["split"])).alias("miss")))
    init = F.struct(F.lit(0).alias("best"), F.lit(0).alias("cur"), F.lit(-2).alias("prev"))

    def step(acc, f):
        cur = F.when(f["miss"] & (f["pos"] == acc["prev"] + 1) & (acc["cur"] > 0),
                     acc["cur"] + 1).when(f["miss"], F.lit(1)).otherwise(F.lit(0))
        return F.struct(F.greatest(acc["best"], cur).alias("best"), cur.alias("cur"),
                        f["pos"].alias("prev"))

    run = F.aggregate(flags, init, step)["best"]
    return rows.select(*PARTICIPATION,
                       F.size(flags).cast("int").alias("course_points"),
                       F.size(F.filter(flags, lambda f: f["miss"])).cast("int").alias("splits_missing"),
                       run.cast("int").alias("max_consecutive_missing"))


def seen_splits(readings: DataFrame) -> DataFrame:
    """Per participation, the set of split texts it has readings for.

    Any table with one row per reading or per current reading gives the same
    sets; passing the segment table reuses its partitioning by participation.
    """
    return readings.groupBy(*PARTICIPATION).agg(F.collect_set("split").alias("seen"))


def complete_participations(completeness: DataFrame, race_events: DataFrame,
                            event_types=DEFAULT_EVENT_TYPES) -> DataFrame:
    events = standardize_event(race_events).select("event_id", "event_std")
    return (completeness.where((F.col("splits_missing") == 0)
                               & (F.col("max_consecutive_missing") == 0)
                               & (F.col("course_points") > 0))
            .join(events, "event_id")
            .where(F.col("event_std").isin(*event_types))
            .select(*PARTICIPATION, "event_std"))


def cohort_segment_rows(segments: DataFrame, complete: DataFrame,
                        start_split: str = START_SPLIT) -> DataFrame:
    """Segments of cohort participations, without start rows or null segments."""
    return (segments.where((F.col("split") != start_split) & F.col("time_split_sec").isNotNull())
            .join(complete, list(PARTICIPATION))
            .select(*PARTICIPATION, "event_std", "split", "time_split_sec"))


def split_matrix(rows: DataFrame, splits=MODEL_SPLITS, value: str = "time_split_sec",
                 require_model_split: bool = False) -> DataFrame:
    """Long rows to one row per participation and one column per checkpoint.

    A conditional aggregate per checkpoint (what ``pivot`` expands to) with a
    guard: two rows of one participation for one checkpoint raise an error.
    Every participation with a row appears; with ``require_model_split`` only
    those with a row at one of ``splits``.
    """
    model = rows.where(F.col("split").isin(*splits)) if require_model_split else rows
    aggs, counts = [], []
    for i, s in enumerate(splits):
        aggs.append(F.max(F.when(F.col("split") == s, F.col(value))).alias(s))
        counts.append(F.count_if(F.col("split") == s).alias(f"_n{i}"))
    wide = model.groupBy(*PARTICIPATION).agg(*aggs, *counts)
    dup = F.greatest(*[F.col(f"_n{i}") for i in range(len(splits))], F.lit(0))
    guard = F.when(dup > 1, F.raise_error(
        F.lit("split matrix: a participation has two rows for one checkpoint")))
    return wide.where(guard.isNull()).select(*PARTICIPATION, *[F.col(f"`{s}`") for s in splits])


def matrix_missing_summary(rows: DataFrame) -> DataFrame:
    """Per race: participations, distinct splits seen and participations lacking any of them."""
    per_part = rows.groupBy("race_id", *[c for c in PARTICIPATION if c != "race_id"]).agg(
        F.count_distinct("split").alias("_k"))
    per_race_cols = rows.groupBy("race_id").agg(F.count_distinct("split").alias("n_columns"))
    return (per_part.join(per_race_cols, "race_id")
            .groupBy("race_id", "n_columns")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_k") < F.col("n_columns")).alias("rows_with_null"))
            .select("race_id", "n_rows", F.col("n_columns").cast("int"), "rows_with_null"))
