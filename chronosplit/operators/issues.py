"""Timekeeper issues: corrections, patches and workload reports.

An issue's race is the race whose slug, up to its first dot, equals the
issue file's race key.  Among several patches of one target the latest wins:
greatest ``issue_time`` (nulls lowest), then greatest
(file_name, element_no, item_no).  All "latest" choices are grouped ``max``
aggregates over an ordering struct, partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronosplit.config import PARTICIPATION
from chronosplit.functions.text import race_key as race_key_of
from chronosplit.operators.readings import current_readings
from chronosplit.sources.documents import (integer_member, issue_columns, issue_items,
                                           string_member, text_member)

LATEST = ["issue_time", "file_name", "element_no", "item_no"]


def latest_order() -> Column:
    return F.struct(*[F.col(c) for c in LATEST])


def split_corrections(items: DataFrame) -> DataFrame:
    """One row per member of ``data.events[].times`` of every issue object."""
    hdr = issue_columns(items, keep_item=True).drop("body")
    cols = [c for c in hdr.columns if c != "item"]
    events = F.try_variant_get(F.col("item"), "$.data.events", "array<variant>")
    per_event = hdr.select(*cols, F.explode(events).alias("_ev"))
    per_time = per_event.select(
        *cols,
        F.explode(F.try_variant_get(F.col("_ev"), "$.times", "map<string,variant>"))
        .alias("split_name", "_t"))
    return per_time.select("race_key", "file_name", "element_no", "item_no", "split_name",
                           integer_member(F.col("_t"), "$.time").alias("split_time"),
                           "issue_id", "issue_time", "athlete_id", "type", "event")


def issue_split_corrections(issue_docs: DataFrame) -> DataFrame:
    return split_corrections(issue_items(issue_docs)).select(
        "race_key", "file_name", "element_no", "item_no", "split_name", "split_time", "issue_id",
        "issue_time", "athlete_id")


def race_of_key(races: DataFrame) -> DataFrame:
    """race_key -> race_id through the slug up to its first dot."""
    return races.select(race_key_of("slug").alias("race_key"), "race_id")


def latest_corrections(corrections: DataFrame, races: DataFrame) -> DataFrame:
    """Latest non-null correction per (athlete, race, checkpoint)."""
    c = corrections.where(F.col("split_time").isNotNull()).join(race_of_key(races), "race_key")
    return (c.groupBy("athlete_id", "race_id", "split_name")
            .agg(F.max(F.struct(latest_order().alias("o"), F.col("split_time"), F.col("issue_id")))
                 .alias("_l"))
            .select("athlete_id", "race_id", F.col("split_name").alias("split"),
                    F.col("_l.split_time").alias("time_after"), F.col("_l.issue_id").alias("issue_id")))


def corrected_readings(corrections: DataFrame, readings: DataFrame, races: DataFrame) -> DataFrame:
    """Current readings that a latest correction changes: time before and after."""
    cur = current_readings(readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at",
                                           "time"), ["time"])
    return (cur.join(latest_corrections(corrections, races), ["athlete_id", "race_id", "split"])
            .select("reading_id", *PARTICIPATION, "split", F.col("time").alias("time_before"),
                    "time_after", "issue_id"))


def corrections_vs_readings(corrections: DataFrame, readings: DataFrame, races: DataFrame) -> DataFrame:
    """Every correction matched to the current readings it concerns (or one unmatched row)."""
    cur = current_readings(readings.select(*PARTICIPATION, "split", "reading_id", "ingested_at",
                                           "time"), ["time"])
    c = (corrections.where(F.col("split_time").isNotNull())
         .join(race_of_key(races), "race_key", "left"))
    matched = c.join(cur.select(F.col("athlete_id").alias("_a"), F.col("race_id").alias("_r"),
                                F.col("split").alias("_s"), "reading_id", "time"),
                     (F.col("athlete_id") == F.col("_a")) & (F.col("race_id") == F.col("_r"))
                     & (F.col("split_name") == F.col("_s")), "left")
    return matched.select("file_name", "element_no", "item_no", "split_name", "athlete_id",
                          "reading_id", F.col("time").alias("recorded_time"),
                          F.col("split_time").alias("corrected_time"),
                          (F.col("split_time") - F.col("time")).alias("diff_ms"))


def repeated_corrections(corrections: DataFrame) -> DataFrame:
    """Checkpoints corrected at least twice for one athlete, with the value that holds."""
    return (corrections.groupBy("race_key", "athlete_id", "split_name")
            .agg(F.count(F.lit(1)).alias("n_corrections"),
                 F.count_distinct("split_time").alias("n_values"),
                 F.max(F.struct(latest_order().alias("o"), F.col("split_time"), F.col("issue_id")))
                 .alias("_l"))
            .where(F.col("n_corrections") >= 2)
            .select("race_key", "athlete_id", "split_name", "n_corrections", "n_values",
                    F.col("_l.split_time").alias("latest_time"),
                    F.col("_l.issue_id").alias("latest_issue_id")))


def activity_by_type(issues: DataFrame) -> DataFrame:
    return (issues.groupBy("race_key", "type")
            .agg(F.count(F.lit(1)).alias("n_issues"),
                 F.count_distinct("issue_id").alias("n_issue_ids"),
                 F.count_distinct("athlete_id").alias("n_athletes")))


def latest_event_patches(items: DataFrame, races: DataFrame, issue_type: str, field: str) -> DataFrame:
    """Latest string ``field`` of the first event patch per (athlete, race), as ``<field>_after``."""
    hdr = issue_columns(items, keep_item=True).drop("body")
    after = f"{field}_after"
    p = (hdr.where(F.col("type") == issue_type)
         .withColumn(after, string_member(F.col("item"), f"$.data.events[0].{field}"))
         .where(F.col(after).isNotNull())
         .join(race_of_key(races), "race_key"))
    return (p.groupBy("athlete_id", "race_id")
            .agg(F.max(F.struct(latest_order().alias("o"), F.col(after), F.col("issue_id")))
                 .alias("_l"))
            .select("athlete_id", "race_id", f"_l.{after}", "_l.issue_id"))


def status_patches(items: DataFrame, races: DataFrame) -> DataFrame:
    """Latest changeStatus patch with a string status per (athlete, race)."""
    return latest_event_patches(items, races, "changeStatus", "status")


def category_patches(items: DataFrame, races: DataFrame) -> DataFrame:
    """Latest changeRanking patch with a string category per (athlete, race)."""
    return latest_event_patches(items, races, "changeRanking", "category")


def issue_tables(issue_docs: DataFrame) -> dict[str, DataFrame]:
    """Issue documents as four tables: header, athlete_patch, event_patch and time_patch."""
    hdr = issue_columns(issue_items(issue_docs), keep_item=True)
    it, e = F.col("item"), F.col("_e")
    place = ["file_name", "element_no", "item_no"]
    profile = ("name", "surname", "birthdate", "gender", "nationality", "club")
    people = hdr.select(*place, "issue_id", "athlete_id", *[text_member(it, f"$.data.{f}").alias(f) for f in profile])
    events = hdr.select(*place, "issue_id", F.posexplode(F.try_variant_get(it, "$.data.events", "array<variant>"))
                        .alias("event_pos", "_e"))
    return {
        "header": hdr.drop("item"),
        "athlete_patch": people.where(F.coalesce(*profile).isNotNull()),
        "event_patch": events.select(*place, F.col("event_pos").cast("int"), "issue_id",
                                     *[text_member(e, f"$.{f}").alias(f) for f in ("status", "category", "team")],
                                     F.try_variant_get(e, "$.chip", "array<string>").alias("chip")),
        "time_patch": issue_split_corrections(issue_docs)}


PATCH_FIELDS = ("name", "surname", "birthdate")


def athlete_patches(items: DataFrame, fields=PATCH_FIELDS) -> DataFrame:
    """Per athlete: the latest string value of every patched field and the number of patches."""
    hdr = issue_columns(items, keep_item=True).drop("body")
    p = hdr.where(F.col("collection") == "athlete").withColumns(
        {f"_p_{f}": string_member(F.col("item"), f"$.data.{f}") for f in fields})
    aggs = [F.max(F.when(F.col(f"_p_{f}").isNotNull(),
                         F.struct(latest_order().alias("o"), F.col(f"_p_{f}").alias("v"))))
            .alias(f"_l_{f}") for f in fields]
    return (p.groupBy("athlete_id").agg(*aggs, F.count(F.lit(1)).alias("patches"),
                                        F.max("issue_time").alias("last_patch_time"))
            .select("athlete_id", *[F.col(f"_l_{f}.v").alias(f"patch_{f}") for f in fields],
                    "patches", "last_patch_time"))


def apply_athlete_patches(current: DataFrame, patches: DataFrame, fields=PATCH_FIELDS) -> DataFrame:
    """Current athletes with at least one patch, patched fields replacing current values."""
    j = current.join(patches, "athlete_id")
    return j.select("athlete_id", *[F.coalesce(F.col(f"patch_{f}"), F.col(f)).alias(f) for f in fields],
                    "patches", *[c for c in current.columns if c not in ("athlete_id", *fields)],
                    "last_patch_time")


def athlete_issue_list(issues: DataFrame, athlete_ids: DataFrame) -> DataFrame:
    """Issues whose athlete_id text equals one of ``athlete_ids`` exactly, in file order."""
    ids = athlete_ids.select(F.col(athlete_ids.columns[0]).alias("athlete_id")).distinct()
    return (issues.join(ids, "athlete_id", "left_semi")
            .select("race_key", "file_name", "element_no", "item_no", "issue_id", "type",
                    "athlete_id", "body")
            .orderBy("file_name", "element_no", "item_no"))


def _id_core(athlete_id: Column) -> Column:
    """What stays equal when an id is retyped: no outer white space, no case, no leading zeros of a number."""
    core = F.lower(F.regexp_replace(athlete_id, r"^\s+|\s+$", ""))
    return F.when(core.rlike("^[0-9]+$"), F.regexp_replace(core, "^0+", "")).otherwise(core)


def unmatched_athletes(issues: DataFrame, participants: DataFrame, races: DataFrame) -> DataFrame:
    """Issues whose athlete_id is not exactly that of a participant (race_id, athlete_id) of their race.

    ``candidates`` counts the race's participants with an id alike (see ``_id_core``);
    a single one is suggested.
    """
    people = participants.distinct()
    alike = people.groupBy("race_id", _id_core(F.col("athlete_id")).alias("core")).agg(
        F.count(F.lit(1)).cast("int").alias("candidates"), F.min("athlete_id").alias("only"))
    lost = (issues.where("athlete_id is not null").join(race_of_key(races), "race_key", "left")
            .join(people, ["race_id", "athlete_id"], "left_anti").withColumn("core", _id_core(F.col("athlete_id"))))
    return lost.join(alike, ["race_id", "core"], "left").select(
        "file_name", "element_no", "item_no", "race_id", "athlete_id", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only")).alias("suggested_id"))
