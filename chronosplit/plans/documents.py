"""Jobs over raw athlete and issue documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronosplit.config import PARTICIPATION
from chronosplit.operators import athlete_docs as ad
from chronosplit.operators import issues as iss
from chronosplit.operators import profile as pf
from chronosplit.operators.people import current_athletes, current_participations
from chronosplit.session import lake_path
from chronosplit.sources import documents as docs
from chronosplit.sources.sinks import publish, read_csv, write_csv
from chronosplit.sources.tables import Tables


def run_scan_athlete_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return docs.scan_athletes(docs.require_rows(t.athlete_docs, "athlete_docs"))


def run_scan_issue_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return docs.scan_issues(docs.require_rows(t.issue_docs, "issue_docs"))


def run_issue_split_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iss.issue_split_corrections(Tables(spark, tables_dir).issue_docs)


CORRECTIONS_CSV_SCHEMA = T.StructType([
    T.StructField("split.time", T.LongType()), T.StructField("issue_id", T.StringType()),
    T.StructField("athlete_id", T.StringType()), T.StructField("event", T.StringType()),
    T.StructField("split_name", T.StringType())])


def run_issue_corrections_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes one headed CSV dataset per race key in the correction-file layout and checks
    that reading it back with string identifiers returns the same rows."""
    t = Tables(spark, tables_dir)
    rows = iss.split_corrections(docs.issue_items(t.issue_docs)).select(
        "race_key", "split_time", "issue_id", "athlete_id", "event", "split_name")
    path = lake_path(spark, "issue_corrections_csv")
    write_csv(rows.select("race_key", F.col("split_time").alias("split.time"), "issue_id",
                          "athlete_id", "event", "split_name"), path, partition_by=["race_key"])
    back = read_csv(spark, path, T.StructType(CORRECTIONS_CSV_SCHEMA.fields + [
        T.StructField("race_key", T.StringType())]))
    back = back.select("race_key", F.col("`split.time`").alias("split_time"), "issue_id",
                       "athlete_id", "event", "split_name")
    if rows.exceptAll(back).limit(1).count() or back.exceptAll(rows).limit(1).count():
        raise RuntimeError("correction CSV copy does not read back to the same rows")
    return back


def run_normalize_issue_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes header, athlete-patch, event-patch and time-patch tables; returns event patches."""
    tables = iss.issue_tables(Tables(spark, tables_dir).issue_docs)
    return {name: publish(table, lake_path(spark, "issues", name)) for name, table in tables.items()}["event_patch"]


def run_normalize_athlete_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes athlete, participation and checkpoint tables from the documents and quarantines
    records without an id; returns the checkpoint rows."""
    t = Tables(spark, tables_dir)
    records = ad.athlete_rows(t.athlete_docs)
    publish(records.where(F.col("athlete_id").isNull()).select("file_name", "element_no", "body",
                                                               F.lit("null_athlete_id").alias("reason")),
            lake_path(spark, "quarantine", "athlete_docs"))
    publish(ad.doc_athletes(records), lake_path(spark, "docs", "athletes"))
    parts = ad.doc_participations(records, t.race_events)
    publish(parts.drop("_e"), lake_path(spark, "docs", "participations"))
    cps = publish(ad.doc_checkpoints(parts), lake_path(spark, "docs", "checkpoints"))
    return cps.select(*PARTICIPATION, "split", "distance", "netTime", "net_sec", "rawTime")


def run_upsert_athlete_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges document participations into the checkpoint and athlete lake tables.

    Both tables are rewritten from their inputs, so running the merge again
    gives the same lake.
    """
    t = Tables(spark, tables_dir)
    records = ad.athlete_rows(t.athlete_docs)
    parts = ad.doc_participations(records, t.race_events)
    merged = publish(ad.upsert_checkpoints(ad.doc_checkpoints(parts), parts, t.checkpoint_times),
                     lake_path(spark, "upsert", "checkpoints"))
    people = ad.doc_athletes(records)
    publish(ad.upsert_athletes(people, current_athletes(t.athletes)),
            lake_path(spark, "upsert", "athletes"))
    return merged.select(*ad.UPSERT_COLUMNS)


def run_apply_issue_time_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrected readings; writes the checkpoint lake table with corrected ``time``
    (``originalTime`` unchanged)."""
    t = Tables(spark, tables_dir)
    corr = iss.issue_split_corrections(t.issue_docs)
    changed = publish(iss.corrected_readings(corr, t.checkpoint_times, t.races),
                      lake_path(spark, "corrections", "applied"))
    lake = (t.checkpoint_times.join(changed.select("reading_id", "time_after"), "reading_id", "left")
            .withColumn("time", F.coalesce("time_after", "time")).drop("time_after"))
    lake.write.mode("overwrite").parquet(lake_path(spark, "corrections", "checkpoint_times"))
    return changed


def run_apply_issue_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Participations whose status a timekeeper changed; writes the merged participations."""
    t = Tables(spark, tables_dir)
    patches = iss.status_patches(docs.issue_items(t.issue_docs), t.races)
    cur = current_participations(t.participations, ["bib", "category", "team", "wave", "chip"]).drop("rows")
    changed = publish(cur.join(patches, ["athlete_id", "race_id"])
                      .select(*PARTICIPATION, F.col("status").alias("status_before"),
                              "status_after", "issue_id"),
                      lake_path(spark, "status_changes", "applied"))
    merged = (cur.join(changed.select(*PARTICIPATION, "status_after"), list(PARTICIPATION), "left")
              .withColumn("status", F.coalesce("status_after", "status")).drop("status_after"))
    merged.write.mode("overwrite").parquet(lake_path(spark, "status_changes", "participations"))
    return changed


def run_apply_issue_athlete_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patched athletes; writes a new athlete version per patched athlete."""
    t = Tables(spark, tables_dir)
    patches = iss.athlete_patches(docs.issue_items(t.issue_docs))
    patched = publish(iss.apply_athlete_patches(current_athletes(t.athletes), patches),
                      lake_path(spark, "athlete_patches", "applied"))
    new_versions = patched.select(
        "athlete_id", "name", "surname", "birthdate", "gender", "nationality", "club",
        F.greatest("updated_at", F.coalesce("last_patch_time", "updated_at")).alias("updated_at"))
    new_versions.write.mode("overwrite").parquet(lake_path(spark, "athlete_patches", "new_versions"))
    return patched.select("athlete_id", "name", "surname", "birthdate", "patches")


def run_corrected_vs_recorded_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return iss.corrections_vs_readings(iss.issue_split_corrections(t.issue_docs),
                                       t.checkpoint_times, t.races)


def run_repeated_corrections_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iss.repeated_corrections(iss.issue_split_corrections(Tables(spark, tables_dir).issue_docs))


def run_issue_activity_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iss.activity_by_type(docs.scan_issues(Tables(spark, tables_dir).issue_docs))


def run_athlete_issue_list(spark: SparkSession, tables_dir: str,
                           athlete_ids: list[str] | None = None) -> DataFrame:
    """Issues of the given athletes; by default of every athlete in the athletes table."""
    t = Tables(spark, tables_dir)
    ids = (spark.createDataFrame([(a,) for a in athlete_ids], "athlete_id string")
           if athlete_ids is not None else t.athletes.select("athlete_id"))
    return iss.athlete_issue_list(docs.scan_issues(t.issue_docs), ids)


def run_pair_race_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ad.pair_files(t.athlete_docs, t.issue_docs)


def run_preview_races(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ad.preview(docs.scan_athletes(t.athlete_docs), t.athlete_docs, n)


def default_lookup_athlete(t: Tables) -> str:
    """An athlete worth looking up: the documented athlete with the most issues
    (ties to the smaller id, and the smallest id when nobody has issues)."""
    scanned = docs.scan_athletes(t.athlete_docs).where(F.col("athlete_id").isNotNull())
    issue_counts = docs.scan_issues(t.issue_docs).groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n"))
    row = (scanned.select("athlete_id").distinct().join(issue_counts, "athlete_id", "left")
           .agg(F.min(F.struct((-F.coalesce("n", F.lit(0))).alias("o"), F.col("athlete_id")))
                .alias("b")).first())
    if row is None or row["b"] is None:
        raise ValueError("athlete_docs holds no record with an id")
    return row["b"]["athlete_id"]


def run_find_athlete_record(spark: SparkSession, tables_dir: str, athlete_id: str | None = None,
                            race_key: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    athlete_id = athlete_id if athlete_id is not None else default_lookup_athlete(t)
    found = ad.first_record(docs.scan_athletes(t.athlete_docs), t.athlete_docs, athlete_id, race_key)
    if found.limit(1).count() == 0:
        raise ValueError(f"athlete {athlete_id!r} has no record")
    return found


def run_athlete_record_extract(spark: SparkSession, tables_dir: str, athlete_id: str | None = None,
                               race_key: str | None = None) -> DataFrame:
    """The athlete's first record and all their issues, each written as JSON Lines."""
    t = Tables(spark, tables_dir)
    athlete_id = athlete_id if athlete_id is not None else default_lookup_athlete(t)
    record = ad.first_record(docs.scan_athletes(t.athlete_docs), t.athlete_docs, athlete_id, race_key)
    if record.limit(1).count() == 0:
        raise ValueError(f"athlete {athlete_id!r} has no record")
    issues = docs.scan_issues(t.issue_docs).where(F.col("athlete_id") == athlete_id)
    out = lake_path(spark, "athlete_extract")
    order = ["file_name", "element_no", "item_no"]
    line = F.to_json(F.parse_json("body")).alias("value")
    record.select(line).write.mode("overwrite").text(out + "/record")
    issues.orderBy(*order).select(line).write.mode("overwrite").text(out + "/issues")
    rec = record.select(F.lit("athlete").alias("kind"), "file_name", "element_no",
                        F.lit(0).alias("item_no"), "body")
    iss_rows = issues.select(F.lit("issue").alias("kind"), "file_name", "element_no", "item_no", "body")
    return rec.unionByName(iss_rows).orderBy("kind", *order)


def all_docs(t: Tables) -> DataFrame:
    return t.athlete_docs.select("file_name", "body").unionByName(t.issue_docs.select("file_name", "body"))


def run_structure_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.structure_paths(all_docs(Tables(spark, tables_dir)))


def run_structure_profile(spark: SparkSession, tables_dir: str, max_unique: int = 0) -> DataFrame:
    return pf.structure_profile(pf.structure_paths(all_docs(Tables(spark, tables_dir))), ["kind"],
                                max_unique)


def run_race_structure_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles per race key and document kind, written as JSON partitioned by both;
    also writes the race keys that lack an issue file."""
    t = Tables(spark, tables_dir)
    from chronosplit.functions.text import race_key
    with_athletes = t.athlete_docs.select(race_key("file_name").alias("race_key")).distinct()
    paths = pf.structure_paths(all_docs(t)).join(with_athletes, "race_key", "left_semi")
    prof = pf.structure_profile(paths, ["race_key", "kind"], 0)
    # A few writers per (race, kind) instead of every task writing every folder.
    (prof.repartition("race_key", "kind", F.pmod(F.xxhash64("path"), F.lit(4)))
     .write.mode("overwrite").partitionBy("race_key", "kind").json(lake_path(spark, "structure_profiles")))
    publish(ad.pair_files(t.athlete_docs, t.issue_docs).where(~F.col("has_issues")),
            lake_path(spark, "structure_profiles_missing_issues"))
    return prof
