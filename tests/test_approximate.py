"""Queries whose answer is approximate or learned, checked against exact results and bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronosplit.operators import knn
from chronosplit.plans import imputation, models
from chronosplit.plans.imputation import build_model_data, evaluate, hide_cells
from chronosplit.session import lake_path
from tests.conftest import data_dir


def test_approximate_neighbours_stay_close_to_exact(spark):
    d = data_dir("sf0.01")
    md = build_model_data(spark, d)
    m = hide_cells(md)
    exact = evaluate(md, m, [(5, "distance")])
    # Bands of 40 rows make the search really approximate on this data.
    approx_nb = knn.approximate_donors(m.masked, m.cells, 5, band_rows=40)
    approx = evaluate(md, m, [(5, "distance")], approx_nb)
    e = {r.race_id: r.mae for r in exact.groupBy("race_id").agg(F.avg("abs_error_sec").alias("mae")).collect()}
    a = {r.race_id: r.mae for r in approx.groupBy("race_id").agg(F.avg("abs_error_sec").alias("mae")).collect()}
    assert e.keys() == a.keys()
    total_e, total_a = sum(e.values()), sum(a.values())
    assert total_a <= total_e * 1.05
    # Every imputed value lies within the range of its checkpoint among the race's donors.
    ranges = (md.matrix.selectExpr("race_id", "stack(5, '5K', `5K`, '10K', `10K`, '15K', `15K`, "
                                   "'20K', `20K`, 'Meta', Meta) as (split, x)")
              .groupBy("race_id", "split").agg(F.min("x").alias("lo"), F.max("x").alias("hi")))
    bad = approx.join(ranges, ["race_id", "split"]).where(
        (F.col("imputed_sec") < F.col("lo") - 1e-6) | (F.col("imputed_sec") > F.col("hi") + 1e-6))
    assert bad.count() == 0


def test_registered_approximate_query_within_margin(spark):
    # sf0.1: races of about a thousand complete rows span several pace bands.
    d = data_dir("sf0.1")
    approx = {r.race_id: r for r in imputation.run_approx_knn_impute(spark, d).collect()}
    exact = imputation.masked_evaluation(spark, d).groupBy("race_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error_sec").alias("mae")).collect()
    assert approx.keys() == {r.race_id for r in exact}
    for r in exact:
        assert approx[r.race_id].n_masked == r.n
        assert approx[r.race_id].mae_seconds <= r.mae * 1.05 + 1e-9


def test_finish_prediction_beats_even_pace(spark):
    d = data_dir("sf0.01")
    preds = models.run_finish_time_prediction(spark, d)
    err = spark.read.parquet(lake_path(spark, "finish_prediction", "held_out_error")).first()
    assert preds.count() == err.n_held_out > 0
    assert err.model_mae_sec < err.even_pace_mae_sec


def test_segments_do_not_depend_on_partitioning(spark):
    from chronosplit.operators.segments import segment_times
    from chronosplit.sources.tables import Tables
    rd = Tables(spark, data_dir("odd")).checkpoint_times
    a = sorted(segment_times(rd).collect())
    b = sorted(segment_times(rd.repartition(13, "reading_id")).collect())
    assert a == b


def test_filling_never_changes_observed_cells(spark):
    d = data_dir("odd")
    filled = imputation.run_filled_segment_times(spark, d)
    md = imputation.gap_model_data(spark, d)
    observed = md.matrix.selectExpr("athlete_id", "race_id", "event_id", "stack(5, '5K', `5K`, '10K', `10K`, "
                                    "'15K', `15K`, '20K', `20K`, 'Meta', Meta) as (split, seconds)").where(
        "seconds is not null")
    kept = filled.where(~F.col("imputed")).select("athlete_id", "race_id", "event_id", "split", "seconds")
    assert sorted(kept.collect()) == sorted(observed.collect())
    assert filled.where("imputed").join(observed, ["athlete_id", "race_id", "event_id", "split"]).count() == 0
