"""Jobs see the tables as they are when they run, and written outputs read back."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from chronosplit.operators.anomalies import pace_anomalies
from chronosplit.plans import imputation, lake
from tests.conftest import assert_same_rows, copy_tables, data_dir


@pytest.mark.parametrize("job", [imputation.run_split_scaler_stats, imputation.run_standardize_splits,
                                 imputation.run_mask_split_cells])
def test_replaced_tables_are_read_again(spark, tmp_path, job):
    here = str(tmp_path / "tables")
    copy_tables("sf0.001", here)
    job(spark, here).toPandas()
    for name in ("checkpoint_times", "participations", "athletes"):
        shutil.copyfile(f"{data_dir('sf0.01')}/{name}.parquet", f"{here}/{name}.parquet")
    spark.catalog.refreshByPath(here)
    assert_same_rows(job(spark, here).toPandas(), job(spark, data_dir("sf0.01")).toPandas())


def test_reading_without_net_time_is_no_skipped_section(spark):
    times = [("Salida", 0), ("5K", 1_500_000), ("10K", None), ("15K", 4_500_000)]
    readings = spark.createDataFrame(
        [("a", "r", "e", s, k, None, t) for k, (s, t) in enumerate(times)],
        "athlete_id string, race_id string, event_id string, split string, reading_id long, "
        "ingested_at timestamp, netTime long")
    course = spark.createDataFrame([("e", s, k, 5000.0 * k) for k, (s, _) in enumerate(times)],
                                   "event_id string, split string, position int, distance double")
    people = readings.select("athlete_id", "race_id", "event_id")
    assert pace_anomalies(readings, course, people).count() == 0
    gone = readings.where(F.col("split") != "10K")
    assert pace_anomalies(gone, course, people).first()["flags"] == ["skipped_section"]


def test_ingest_counts_an_empty_table(spark, tmp_path):
    here = str(tmp_path / "tables")
    copy_tables("sf0.001", here, leave_out=("participations.parquet",))
    full = spark.read.parquet(f"{data_dir('sf0.001')}/participations.parquet")
    full.limit(0).write.parquet(f"{here}/participations.parquet")
    counts = {r["table_name"]: r["rows_read"] for r in lake.run_race_tables_ingest(spark, here).collect()}
    assert set(counts) == set(lake.RACE_TABLES)
    assert counts["participations"] == 0 and counts["checkpoint_times"] > 0


def test_row_checksum_is_wide_enough_for_very_many_rows(spark):
    kind = dict(lake.row_checksum(spark.range(3)).dtypes)["h"]
    assert kind == "decimal(38,0)"
