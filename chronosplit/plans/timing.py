"""Jobs over checkpoint readings: current readings, segments, audits and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chronosplit.operators import readings as rd
from chronosplit.operators.companions import constant_companions
from chronosplit.operators.crowding import runners_on_sections, section_peaks
from chronosplit.operators import segments as sg
from chronosplit.session import lake_path
from chronosplit.sources.sinks import publish
from chronosplit.sources.tables import Tables


def run_checkpoint_segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment table of every current reading; also writes the negative-segment report."""
    t = Tables(spark, tables_dir)
    segments = publish(sg.segment_times(t.checkpoint_times), lake_path(spark, "segments"))
    publish(sg.negative_segments(segments), lake_path(spark, "negative_segments"))
    return segments


def run_negative_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sg.negative_segments(sg.segment_times(t.checkpoint_times))


def run_inverted_checkpoint_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sg.inverted_readings(t.checkpoint_times, t.course_points)


def run_dedupe_checkpoint_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reading per athlete, event and checkpoint; written as the current-readings table."""
    t = Tables(spark, tables_dir)
    return publish(rd.dedupe_readings(t.checkpoint_times), lake_path(spark, "current_readings"))


def run_late_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rd.late_readings(t.checkpoint_times)


def run_audit_redundant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rd.audit_pairs(t.checkpoint_times)


def run_quarantine_checkpoint_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes failing readings with their reasons and the clean readings, returns the reasons."""
    t = Tables(spark, tables_dir)
    violations = publish(rd.reading_violations(t.checkpoint_times, t.course_points,
                                               t.participations),
                         lake_path(spark, "quarantine", "checkpoint_times"))
    clean = t.checkpoint_times.join(violations.select("reading_id").distinct(), "reading_id",
                                    "left_anti")
    clean.write.mode("overwrite").parquet(lake_path(spark, "validated", "checkpoint_times"))
    return violations


def run_shared_chip_suspects(spark: SparkSession, tables_dir: str, max_gap: float = 5.0) -> DataFrame:
    """Pairs of athletes who pass every checkpoint of a course together."""
    t = Tables(spark, tables_dir)
    return constant_companions(t.checkpoint_times, t.course_points, max_gap)


def run_course_section_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each course section was fullest; also writes the runners on it at every change."""
    t = Tables(spark, tables_dir)
    runners = publish(runners_on_sections(t.checkpoint_times, t.course_points), lake_path(spark, "runners_on_sections"))
    return section_peaks(runners)
