"""Physical-plan properties that keep the jobs scalable."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from chronosplit.config import MODEL_SPLITS
from chronosplit.operators import knn
from chronosplit.operators.segments import segment_times
from chronosplit.plans import imputation
from chronosplit.session import cut_lineage
from chronosplit.sources.tables import Tables
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The physical plan as text, without attribute ids."""
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


def test_segments_shuffle_once_and_prune_columns(spark):
    plan = _plan(segment_times(Tables(spark, data_dir("sf0.01")).checkpoint_times))
    assert plan.count("Exchange") == 1
    assert "FileScan parquet [reading_id,athlete_id,race_id,event_id,split,netTime,ingested_at]" in plan
    assert not any(n in plan for n in PYTHON_NODES)


def test_neighbour_search_is_an_equi_join_with_a_group_limit(spark):
    md = imputation.build_model_data(spark, data_dir("sf0.01"))
    m = imputation.hide_cells(md)
    for one_block in (2000, 0):
        plan = _plan(knn.nearest_donors(m.masked, m.cells, 15, one_block_rows=one_block))
        assert "WindowGroupLimit" in plan
        assert not any(n in plan for n in CROSS_NODES + PYTHON_NODES)


def test_evaluation_has_no_python_or_cartesian_nodes(spark):
    plan = _plan(imputation.masked_evaluation(spark, data_dir("sf0.01")))
    assert not any(n in plan for n in CROSS_NODES + PYTHON_NODES)


def test_race_filter_reaches_the_scan(spark):
    rows = imputation.cohort_rows(Tables(spark, data_dir("sf0.01")), race_id="R-none")
    assert "EqualTo(race_id,R-none)" in _plan(rows)


def test_neighbour_search_skips_most_donors(spark):
    """Correlated made-up times: few blocks of donors can hold one of the 15 nearest."""
    values = [f"0.95 * pace + 0.3 * randn({k}) `{s}`" for k, s in enumerate(MODEL_SPLITS, 2)]
    rows = (spark.range(30_000).selectExpr("id", "randn(1) pace")
            .selectExpr("string(id) athlete_id", "'r' race_id", "'e' event_id", *values))
    rows = cut_lineage(rows, "rows")
    cells = rows.where("athlete_id % 100 = 0").selectExpr("athlete_id", "race_id", "event_id", "'10K' split")
    receivers = knn._receivers(rows, cells, "race_id", MODEL_SPLITS)
    donors = knn.donor_blocks(rows)
    blocks = knn.candidate_blocks(donors, receivers, 15)
    compared = blocks.join(donors.groupBy("block").count(), "block").agg({"count": "sum"}).first()[0]
    assert 0 < compared < 0.25 * 30_000 * 300


def test_neighbour_search_keeps_few_pairs_of_those_compared(spark):
    """Made-up times: donors beyond the reach of a cell leave the join, also where one checkpoint is all it has."""
    values = [f"0.95 * pace + 0.3 * randn({k}) `{s}`" for k, s in enumerate(MODEL_SPLITS, 2)]
    rows = cut_lineage(spark.range(20_000).selectExpr("id", "randn(1) pace").selectExpr(
        "string(id) athlete_id", "'r' race_id", "'e' event_id", "id % 100 = 0 stopped", *values), "rows")
    for s in MODEL_SPLITS[1:]:
        rows = rows.withColumn(s, F.when(~F.col("stopped"), F.col(s)))
    cells = rows.where("stopped").selectExpr("athlete_id", "race_id", "event_id", "'Meta' split")
    receivers, donors = knn._receivers(rows, cells, "race_id", MODEL_SPLITS), knn.donor_blocks(rows)
    near = knn.candidate_blocks(donors, receivers, 15)
    kept = knn._donors_in_reach(donors, near, "race_id", MODEL_SPLITS).groupBy("cell").count()
    assert kept.count() == 200 and kept.agg({"count": "min"}).first()[0] >= 15
    assert kept.agg({"count": "avg"}).first()[0] < 40


def test_neighbour_search_compares_rows_that_stopped_early_with_few_donors(spark):
    """Made-up times: rows with one value meet blocks of donors that are alike at that checkpoint."""
    values = [f"0.95 * pace + 0.3 * randn({k}) `{s}`" for k, s in enumerate(MODEL_SPLITS, 2)]
    rows = cut_lineage(spark.range(60_000).selectExpr("id", "randn(1) pace").selectExpr(
        "string(id) athlete_id", "'r' race_id", "'e' event_id", "id % 100 = 0 stopped", *values), "rows")
    for s in MODEL_SPLITS[1:]:
        rows = rows.withColumn(s, F.when(~F.col("stopped"), F.col(s)))
    cells = rows.where("stopped").selectExpr("athlete_id", "race_id", "event_id", "'Meta' split")
    receivers = knn._receivers(rows, cells, "race_id", MODEL_SPLITS)
    assert knn.short_views(receivers) == (1,)
    donors = knn.donor_blocks(rows, views=knn.short_views(receivers))
    blocks = knn.candidate_blocks(donors, receivers, 15)
    compared = blocks.join(donors.groupBy("block").count(), "block").agg({"count": "sum"}).first()[0]
    assert 600 * 15 < compared < 0.02 * 60_000 * 600


def test_loop_over_pairs_is_short_enough_to_be_compiled(spark):
    """Java leaves methods of 8,000 bytes or more uncompiled, which makes each pair many times slower."""
    rows = cut_lineage(spark.range(2000).selectExpr(
        "string(id) athlete_id", "'r' race_id", "'e' event_id", *[f"randn({k}) `{s}`" for k, s in enumerate(MODEL_SPLITS)]), "rows")
    cells = rows.where("athlete_id % 100 = 0").selectExpr("athlete_id", "race_id", "event_id", "'10K' split")
    receivers, donors = knn._receivers(rows, cells, "race_id", MODEL_SPLITS), cut_lineage(knn.donor_blocks(rows), "donors")
    near = cut_lineage(knn.candidate_blocks(donors, receivers, 15), "near")
    pairs = knn._others(knn._donors_in_reach(donors, near, "race_id", MODEL_SPLITS)).hint("merge")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(pairs._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize: ?(\d+)", code)]
    assert sizes and max(sizes) < 8000, sizes
