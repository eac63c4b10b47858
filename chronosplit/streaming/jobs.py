"""Streaming jobs: each runs until the available input is processed and returns its result.

Run again with the same lake, a job resumes from its checkpoint and only
processes files that arrived since; the returned result covers everything
processed so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.operators import athlete_docs as ad
from chronosplit.operators.incidents import timing_incidents
from chronosplit.operators.issues import issue_split_corrections, race_of_key
from chronosplit.operators.people import current_athletes
from chronosplit.operators.ranking import bucketed_rank
from chronosplit.operators.readings import current_readings
from chronosplit.operators.segments import segments_of_current
from chronosplit.sources import documents as docs
from chronosplit.sources.sinks import publish
from chronosplit.sources.tables import SCHEMAS, read_table
from chronosplit.streaming.common import (batch_writer, read_log, read_stream, process_available,
                                          stream_home)

READING_OUT = ["reading_id", "athlete_id", "race_id", "event_id", "split", "netTime", "rawTime",
               "ingested_at"]


def run_stream_checkpoint_ingest(spark: SparkSession, tables_dir: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends each distinct valid reading once to the lake and quarantines readings whose
    split is not on the event's course.

    Repeats are dropped by a streaming deduplication on ``reading_id`` whose
    state lives in the checkpoint, so a repeat arriving in any later batch, or
    after a restart, is still recognised.
    """
    home = stream_home(spark, "checkpoint_ingest", tables_dir)
    course = (read_table(spark, tables_dir, "course_points")
              .select("event_id", "split").dropDuplicates()
              .withColumn("_valid", F.lit(True)))
    readings = (read_stream(spark, tables_dir, "checkpoint_times", max_files_per_trigger)
                .dropDuplicates(["reading_id"])
                .join(course, ["event_id", "split"], "left"))
    writer = batch_writer(home, {
        "readings": lambda b: b.where(F.col("_valid").isNotNull()).drop("_valid"),
        "quarantine": lambda b: b.where(F.col("_valid").isNull()).select(
            "reading_id", F.lit("unknown_split").alias("reason"), *READING_OUT[1:]),
    })
    process_available(readings.writeStream.foreachBatch(writer), f"{home}/_checkpoint")
    return read_log(spark, f"{home}/readings", SCHEMAS["checkpoint_times"]).select(*READING_OUT)


def run_stream_issue_ingest(spark: SparkSession, tables_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Unwraps arriving issue documents into one row per issue through the exactly-once
    Parquet file sink."""
    home = stream_home(spark, "issue_ingest", tables_dir)
    issues = docs.scan_issues(read_stream(spark, tables_dir, "issue_docs", max_files_per_trigger))
    process_available(issues.writeStream.format("parquet").option("path", f"{home}/issues"),
                        f"{home}/_checkpoint")
    return spark.read.parquet(f"{home}/issues").select(*docs.ISSUE_COLUMNS)


def reading_state(readings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Streamed readings as keyed state: every version of each reading seen so far.

    ``seen`` is a set, so repeats change nothing.  It holds the few readings of one
    participation (or of one athlete in a race) and lives in Spark's state store; in
    update mode a batch gets the whole sets of exactly the keys that it changed.
    """
    version = F.struct(*[c for c in CURRENT if c not in keys])
    return readings.groupBy(*keys).agg(F.collect_set(version).alias("seen"))


CURRENT = [*PARTICIPATION, "split", "reading_id", "ingested_at", "netTime"]


def current_of_state(batch: DataFrame) -> DataFrame:
    """The current reading per checkpoint of the keys in a batch of ``reading_state``."""
    keys = [c for c in PARTICIPATION if c in batch.columns]
    return current_readings(batch.select(*keys, F.inline("seen")).select(*CURRENT), ["netTime"])


def latest_versions(log: DataFrame, keys: tuple[str, ...] = PARTICIPATION) -> DataFrame:
    """Rows of the latest batch that wrote each key in a log."""
    top = log.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return log.join(top, [*keys, "batch_id"])


SEGMENT_LOG_SCHEMA = ("reading_id long, athlete_id string, race_id string, event_id string, split string, "
                      "net_sec double, prev_split string, time_split_sec double")


def run_live_segment_times(spark: SparkSession, tables_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Segment times kept up to date per participation as readings arrive.

    Every batch recomputes the segments of the participations it touched, late
    readings and re-sent corrections included; the live table is the latest
    computation of each participation.
    """
    home = stream_home(spark, "live_segments", tables_dir)
    state = reading_state(read_stream(spark, tables_dir, "checkpoint_times", max_files_per_trigger), PARTICIPATION)
    process_available(state.writeStream.outputMode("update").foreachBatch(batch_writer(home, {
        "segments": lambda b: segments_of_current(current_of_state(b))})), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/segments", SEGMENT_LOG_SCHEMA)
    return latest_versions(log).select("reading_id", *PARTICIPATION, "split", "net_sec", "prev_split",
                                       "time_split_sec")


def standings(furthest: DataFrame) -> DataFrame:
    """Place in the event: furthest position first, then net time, then athlete id.

    Ranked with ``bucketed_rank`` over (position, whole minutes of net time)
    so a large event is ranked by many tasks.
    """
    rows = furthest.where(F.col("last_position").isNotNull())
    ranked = bucketed_rank(rows, ["event_id"],
                           [F.col("last_position").desc(), F.col("net_sec"), F.col("athlete_id")],
                           F.struct((-F.col("last_position")).alias("p"),
                                    F.floor(F.col("net_sec") / 60.0).alias("m")),
                           name="place", method="row_number")
    return ranked.select("race_id", "event_id", "athlete_id", "last_split", "last_position",
                         "net_sec", "place")


FURTHEST_LOG_SCHEMA = ("athlete_id string, race_id string, event_id string, last_split string, "
                       "last_position int, net_sec double")
STANDINGS_SCHEMA = ("race_id string, event_id string, athlete_id string, last_split string, "
                    "last_position int, net_sec double, place int")


def run_live_race_positions(spark: SparkSession, tables_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Live standings: each batch updates the furthest checkpoint of the participations it
    touched, then ranks the events they belong to anew and writes their standings."""
    home = stream_home(spark, "live_positions", tables_dir)
    course = (read_table(spark, tables_dir, "course_points")
              .select("event_id", "split", "position").dropDuplicates(["event_id", "split"]))

    def furthest(batch: DataFrame) -> DataFrame:
        on = current_of_state(batch).where(F.col("netTime").isNotNull()).join(course, ["event_id", "split"])
        far = (on.groupBy(*PARTICIPATION)
               .agg(F.max(F.struct("position", "split", "netTime")).alias("_f"))
               .select(*PARTICIPATION, F.col("_f.split").alias("last_split"),
                       F.col("_f.position").alias("last_position"),
                       (F.col("_f.netTime") / 1000.0).alias("net_sec")))
        return batch.select(*PARTICIPATION).join(far, list(PARTICIPATION), "left")

    def ranked(batch: DataFrame) -> DataFrame:
        log = latest_versions(read_log(spark, f"{home}/furthest", FURTHEST_LOG_SCHEMA))
        return standings(log.join(batch.select("event_id").distinct(), "event_id", "left_semi"))

    state = reading_state(read_stream(spark, tables_dir, "checkpoint_times", max_files_per_trigger), PARTICIPATION)
    process_available(state.writeStream.outputMode("update").foreachBatch(
        batch_writer(home, {"furthest": furthest, "standings": ranked})), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/standings", STANDINGS_SCHEMA)
    return latest_versions(log, ("event_id",)).select("race_id", "event_id", "athlete_id", "last_split",
                                                      "last_position", "net_sec", "place")


INCIDENTS_SCHEMA = ("athlete_id string, race_id string, "
                    "incidents array<struct<event_id: string, split: string, kind: string, handled: boolean>>")


def run_live_incident_detection(spark: SparkSession, tables_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Timing incidents while readings and timekeeper issues arrive, in any order.

    Both streams meet in one keyed state per athlete and race: the readings seen and the
    checkpoints with a time correction.  Each batch writes the whole list of incidents of
    every athlete it touched, so that an incident which a later reading resolves is gone
    from the newest list, and one whose correction has arrived is marked as handled.
    """
    home = stream_home(spark, "live_incidents", tables_dir)
    course = read_table(spark, tables_dir, "course_points")
    races = race_of_key(read_table(spark, tables_dir, "races"))
    key = ("athlete_id", "race_id")
    issues = read_stream(spark, tables_dir, "issue_docs", max_files_per_trigger)
    corrected = (issue_split_corrections(issues).where("split_time is not null").join(races, "race_key")
                 .select(*key, F.col("split_name").alias("corrected")))
    readings = read_stream(spark, tables_dir, "checkpoint_times", max_files_per_trigger).select(
        *key, F.struct(*[c for c in CURRENT if c not in key]).alias("reading"))
    state = (readings.unionByName(corrected, allowMissingColumns=True).groupBy(*key)
             .agg(F.collect_set("reading").alias("seen"), F.collect_set("corrected").alias("corrected")))

    def incidents(batch: DataFrame) -> DataFrame:
        found = timing_incidents(current_of_state(batch), course).join(batch.select(*key, "corrected"), list(key))
        handled = F.array_contains("corrected", F.col("split")).alias("handled")
        listed = found.groupBy(*key).agg(F.collect_list(F.struct("event_id", "split", "kind", handled)).alias("incidents"))
        return batch.select(*key).join(listed, list(key), "left")

    process_available(state.writeStream.outputMode("update").foreachBatch(
        batch_writer(home, {"incidents": incidents})), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/incidents", INCIDENTS_SCHEMA)
    newest = log.groupBy(*key).agg(F.max(F.struct("batch_id", "incidents")).alias("newest"))
    return publish(newest.select(*key, F.inline("newest.incidents")).select(*PARTICIPATION, "split", "kind", "handled"),
                   f"{home}/open_incidents")


COUNTS_SCHEMA = "race_id string, split string, window_start timestamp, passes long"


def run_live_checkpoint_counts(spark: SparkSession, tables_dir: str,
                               max_delay_sec: int = 3600, window: str = "5 minutes",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Passes per race, checkpoint and five-minute window of pass time.

    A reading counts when it arrived at most ``max_delay_sec`` after its pass;
    later ones are dropped by that rule, reading by reading.  Repeats are
    removed by a streaming deduplication on ``reading_id`` and the window
    counts live in the state store; neither uses an event-time watermark,
    because files of different races and days may arrive in any order and a
    watermark would discard valid readings of an earlier race.  Each batch
    writes the counts it changed; the result is the latest count per window.
    """
    home = stream_home(spark, "live_counts", tables_dir)
    delay_ok = ((F.unix_micros("ingested_at") - F.unix_micros("rawTime"))
                <= F.lit(max_delay_sec * 1_000_000))
    counted = (read_stream(spark, tables_dir, "checkpoint_times", max_files_per_trigger)
               .where(F.col("rawTime").isNotNull() & delay_ok)
               .dropDuplicates(["reading_id"])
               .groupBy("race_id", "split", F.window("rawTime", window).alias("w"))
               .agg(F.count(F.lit(1)).alias("passes"))
               .select("race_id", "split", F.col("w.start").alias("window_start"), "passes"))
    process_available(counted.writeStream.outputMode("update").foreachBatch(
        batch_writer(home, {"counts": lambda b: b})), f"{home}/_checkpoint")
    log = read_log(spark, f"{home}/counts", COUNTS_SCHEMA)
    return (log.groupBy("race_id", "split", "window_start")
            .agg(F.max_by("passes", "batch_id").alias("passes")))


DOC_CHECKPOINTS_SCHEMA = ("file_name string, element_no int, athlete_id string, race_id string, event_id string, "
                          "split string, distance double, time long, netTime long, net_sec double, rawTime timestamp")
DOC_ATHLETES_SCHEMA = "file_name string, element_no int, athlete_id string, " + ", ".join(f"{f} string" for f in ad.PROFILE_FIELDS)


def run_stream_athlete_docs_upsert(spark: SparkSession, tables_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Merges athlete documents into the checkpoint and athlete lake tables as they arrive.

    The checkpoint table is partitioned by race and starts as the recorded readings.  A
    batch adds its documents to a log and then rewrites the races they belong to, document
    rows replacing the readings of their participations.  It also writes the newest profile
    of every athlete it has a record of.  Records without an id go to quarantine.  A
    replayed batch writes the same rows to the same places.
    """
    home = stream_home(spark, "athlete_docs_upsert", tables_dir)
    events = read_table(spark, tables_dir, "race_events")
    readings = read_table(spark, tables_dir, "checkpoint_times")
    lake = f"{home}/checkpoints"

    def documented(batch: DataFrame) -> DataFrame:
        return ad.doc_participations(ad.athlete_rows(batch), events)

    def quarantined(batch: DataFrame) -> DataFrame:
        return (ad.athlete_rows(batch).where(F.col("athlete_id").isNull())
                .select("file_name", "element_no", "body", F.lit("null_athlete_id").alias("reason")))

    def doc_log() -> tuple[DataFrame, DataFrame]:
        return (read_log(spark, f"{home}/doc_checkpoints", DOC_CHECKPOINTS_SCHEMA),
                read_log(spark, f"{home}/doc_participations", "athlete_id string, race_id string, event_id string"))

    def write_races(checkpoints: DataFrame) -> None:
        (checkpoints.repartition("race_id", F.pmod(F.xxhash64("athlete_id"), F.lit(16)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("race_id").parquet(lake))

    def newest_profiles(batch: DataFrame) -> DataFrame:
        log = read_log(spark, f"{home}/doc_athletes", DOC_ATHLETES_SCHEMA)
        return ad.latest_profiles(log.join(ad.athlete_rows(batch).select("athlete_id").distinct(), "athlete_id", "left_semi"))

    write_logs = batch_writer(home, {
        "doc_checkpoints": lambda b: ad.doc_checkpoints(documented(b)),
        "doc_participations": lambda b: documented(b).select(*PARTICIPATION).distinct(),
        "doc_athletes": lambda b: ad.doc_athletes(ad.athlete_rows(b)),
        "profiles": newest_profiles, "quarantine": quarantined})

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_logs(batch, batch_id)
        touched = (spark.read.parquet(f"{home}/doc_participations/batch_id={batch_id}")
                   .select(F.col("race_id").alias("touched")).distinct())

        def here(df: DataFrame) -> DataFrame:
            return df.join(touched, F.col("race_id").eqNullSafe(F.col("touched")), "left_semi")

        rows, keys = doc_log()
        write_races(ad.upsert_checkpoints(here(rows), here(keys), here(readings)))

    if read_log(spark, lake, SCHEMAS["checkpoint_times"]).isEmpty():
        rows, keys = doc_log()
        write_races(ad.upsert_checkpoints(rows, keys, readings))
    stream = read_stream(spark, tables_dir, "athlete_docs", max_files_per_trigger)
    process_available(stream.writeStream.foreachBatch(merge), f"{home}/_checkpoint")
    profiles = latest_versions(read_log(spark, f"{home}/profiles", DOC_ATHLETES_SCHEMA), ("athlete_id",))
    publish(ad.replace_profiles(profiles, current_athletes(read_table(spark, tables_dir, "athletes"))), f"{home}/athletes")
    types = {f.name: f.dataType for f in SCHEMAS["checkpoint_times"]}
    return spark.read.parquet(lake).select(*[F.col(c).cast(types.get(c, "string")) for c in ad.UPSERT_COLUMNS])
