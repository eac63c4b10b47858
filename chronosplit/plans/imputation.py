"""Imputation jobs: from readings to the split matrix, hidden cells, KNN fills and reports.

Everything is computed per race: the scaler, the mask and the donor pools are
race-local, so a race's results do not depend on which other races are loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronosplit.config import (DEFAULT_EVENT_TYPES, GRID_K, GRID_WEIGHTS, MASK_FRACTION,
                                MASK_SEED, MODEL_SPLITS, PARTICIPATION, keyed)
from chronosplit.operators import cohort as ch
from chronosplit.operators.per_key import saved_per_key
from chronosplit.operators import evaluation as ev
from chronosplit.operators import knn
from chronosplit.operators import masking as mk
from chronosplit.operators import scaling as sc
from chronosplit.operators.segments import segment_times
from chronosplit.session import cut_lineage, lake_path
from chronosplit.sources.sinks import publish
from chronosplit.sources.tables import Tables

GRID = [(k, w) for k in GRID_K for w in GRID_WEIGHTS]


@dataclass
class ModelData:
    """The cohort's split matrix in seconds, its scaler and its standardised form.

    ``scope`` is the column whose rows are standardised, masked and matched together.
    """
    matrix: DataFrame
    stats_wide: DataFrame
    stats: DataFrame
    z: DataFrame
    scope: str = "race_id"


def cohort_rows(t: Tables, event_types=DEFAULT_EVENT_TYPES, race_id: str | None = None) -> DataFrame:
    readings, parts = t.checkpoint_times, t.participations
    if race_id is not None:
        readings = readings.where(F.col("race_id") == race_id)
        parts = parts.where(F.col("race_id") == race_id)
    segments = segment_times(readings)
    completeness = ch.split_completeness(parts, readings, t.course_points,
                                         seen=ch.seen_splits(segments))
    complete = ch.complete_participations(completeness, t.race_events, event_types)
    return ch.cohort_segment_rows(segments, complete)


def model_data(matrix: DataFrame, splits=MODEL_SPLITS, scope: str = "race_id") -> ModelData:
    """Scaler and standardised matrix.  Matrix and scaler are saved first, as several stages read them."""
    matrix = cut_lineage(matrix, "split_matrix")
    stats_wide = saved_per_key(sc.scaler_stats_wide(matrix, splits, scope))
    return ModelData(matrix, stats_wide, sc.scaler_stats(stats_wide, splits, scope),
                     sc.standardize(matrix, stats_wide, splits, scope), scope)


def cohort_matrix(spark: SparkSession, tables_dir: str, event_types=DEFAULT_EVENT_TYPES,
                  race_id: str | None = None, splits=MODEL_SPLITS) -> DataFrame:
    return ch.split_matrix(cohort_rows(Tables(spark, tables_dir), event_types, race_id), splits)


def build_model_data(spark: SparkSession, tables_dir: str, event_types=DEFAULT_EVENT_TYPES,
                     race_id: str | None = None, splits=MODEL_SPLITS) -> ModelData:
    return model_data(cohort_matrix(spark, tables_dir, event_types, race_id, splits), splits)


@dataclass
class Masked:
    candidates: DataFrame
    cells: DataFrame
    masked: DataFrame


def hide_cells(md: ModelData, fraction=MASK_FRACTION, seed=MASK_SEED, min_rows=1,
               splits=MODEL_SPLITS) -> Masked:
    cand = mk.complete_rows(md.z, splits)
    cells = mk.mask_cells(cand, fraction, seed, min_rows, splits, md.scope)
    # One saved copy of the masked matrix feeds the donors, the receivers and
    # the fallback means, so the mask is drawn once.
    with_hidden = cut_lineage(mk.apply_mask(cand, cells, splits, md.scope), "masked_matrix")
    cells = with_hidden.where(F.col("_hidden").isNotNull()).select(
        *keyed(md.scope), F.col("_hidden").alias("split"))
    return Masked(cand, cells, with_hidden.drop("_hidden"))


def evaluate(md: ModelData, m: Masked, settings, neighbours: DataFrame | None = None) -> DataFrame:
    imputed = knn.impute_cells(m.masked, m.cells, settings, neighbours, scope=md.scope)
    return ev.attach_truth(imputed, md.matrix, md.z, md.stats, scope=md.scope)


# ---- jobs -----------------------------------------------------------------

def run_split_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ch.split_completeness(t.participations, t.checkpoint_times, t.course_points)


def run_standardize_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.standardize_event(Tables(spark, tables_dir).race_events)


def run_complete_participations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    comp = ch.split_completeness(t.participations, t.checkpoint_times, t.course_points)
    return ch.complete_participations(comp, t.race_events)


def run_cohort_segment_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_rows(Tables(spark, tables_dir))


def run_split_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_matrix(spark, tables_dir)


def run_split_matrix_missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.matrix_missing_summary(cohort_rows(Tables(spark, tables_dir)))


def run_split_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.scaler_stats(sc.scaler_stats_wide(cohort_matrix(spark, tables_dir)))


def run_standardize_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_model_data(spark, tables_dir).z


def run_mask_split_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    # A standardised value is missing exactly where the time is, so the times tell the complete rows.
    return mk.mask_cells(mk.complete_rows(cut_lineage(cohort_matrix(spark, tables_dir), "split_matrix")))


def run_split_nearest_donors(spark: SparkSession, tables_dir: str, k: int = 15) -> DataFrame:
    m = hide_cells(build_model_data(spark, tables_dir))
    return knn.nearest_donors(m.masked, m.cells, k).select(
        *PARTICIPATION, "split", "rank", "donor_athlete_id", "donor_event_id", "distance")


def _impute_job(spark, tables_dir, k, weights) -> DataFrame:
    md = build_model_data(spark, tables_dir)
    m = hide_cells(md)
    imputed = knn.impute_cells(m.masked, m.cells, [(k, weights)])
    return (imputed.join(saved_per_key(md.stats.select("race_id", "split", "mean", "scale")), ["race_id", "split"])
            .select(*PARTICIPATION, "split", "imputed_z",
                    (F.col("imputed_z") * F.col("scale") + F.col("mean")).alias("imputed_sec")))


def run_knn_impute_uniform(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return _impute_job(spark, tables_dir, k, "uniform")


def run_knn_impute_distance(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return _impute_job(spark, tables_dir, k, "distance")


def masked_evaluation(spark: SparkSession, tables_dir: str, k: int = 5,
                      weights: str = "distance", min_rows: int = 1) -> DataFrame:
    md = build_model_data(spark, tables_dir)
    return evaluate(md, hide_cells(md, min_rows=min_rows), [(k, weights)])


EVAL_COLUMNS = [*PARTICIPATION, "split", "true_sec", "imputed_sec", "abs_error_sec",
                "abs_error_scaled"]


def run_knn_masked_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return masked_evaluation(spark, tables_dir).select(*EVAL_COLUMNS)


def run_imputation_error_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.errors_by_split(masked_evaluation(spark, tables_dir)).drop("mae_scaled")


def run_worst_imputation_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.worst_errors(masked_evaluation(spark, tables_dir))


def run_imputation_examples_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.example_cells(masked_evaluation(spark, tables_dir))


def run_imputation_error_plot_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.plot_points(masked_evaluation(spark, tables_dir))


def grid_evaluation(md: ModelData, m: Masked, settings=GRID) -> DataFrame:
    """Evaluations of every setting from one neighbour search at the largest k."""
    kmax = max(k for k, _ in settings)
    neighbours = cut_lineage(knn.nearest_donors(m.masked, m.cells, kmax, scope=md.scope), "neighbours")
    return evaluate(md, m, settings, neighbours)


def run_knn_grid_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    md = build_model_data(spark, tables_dir)
    return ev.grid_scores(grid_evaluation(md, hide_cells(md)))


def run_knn_impute_fixed_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five distance-weighted neighbours on 5% of complete rows per race (no minimum).

    Also writes the sampled examples and the plot points of the run.
    """
    md = build_model_data(spark, tables_dir)
    evals = cut_lineage(evaluate(md, hide_cells(md, min_rows=0), [(5, "distance")]), "evaluation")
    publish(ev.example_cells(evals), lake_path(spark, "fixed_run", "examples"))
    publish(ev.plot_points(evals), lake_path(spark, "fixed_run", "plot_points"))
    return ev.errors_by_split(evals, with_all=True)


def restrict(md: ModelData, race_id: str) -> ModelData:
    """The model data of one race (every part of it is computed per race)."""
    only = F.col("race_id") == race_id
    return ModelData(md.matrix.where(only), md.stats_wide.where(only), md.stats.where(only),
                     md.z.where(only))


def tuned_run(spark: SparkSession, tables_dir: str, race_id: str | None = None,
              event_types=DEFAULT_EVENT_TYPES, fraction=MASK_FRACTION, seed=MASK_SEED,
              out_name: str = "tuned_run", md: ModelData | None = None
              ) -> tuple[DataFrame, DataFrame, ModelData, Masked]:
    """Grid search on one shared mask, then the best setting's evaluation.

    The best setting is refitted on the same mask; its neighbours are those of
    the grid search, so the refit costs no second search.  Returns the per-cell
    evaluations of the best setting and the grid scores.  ``md`` may carry
    model data already built; otherwise it is built, for ``race_id`` only when
    given (the race filter reaches the scans).
    """
    md = md or build_model_data(spark, tables_dir, event_types, race_id)
    m = hide_cells(md, fraction, seed, min_rows=1)
    evals = cut_lineage(grid_evaluation(md, m), "grid_evaluation")
    scores = ev.grid_scores(evals)
    best = ev.best_settings(scores)
    final = evals.join(best, "race_id").where(
        (F.col("k") == F.col("best_k")) & (F.col("weights") == F.col("best_weights")))
    publish(scores, lake_path(spark, out_name, "grid_scores"))
    publish(ev.worst_errors(final), lake_path(spark, out_name, "worst_cells"))
    return final, scores, md, m


def default_tuned_race(md: ModelData) -> str:
    """The race with the most complete cohort rows (ties to the smaller race_id)."""
    row = (mk.complete_rows(md.matrix).groupBy("race_id").count()
           .orderBy(F.col("count").desc(), F.col("race_id")).first())
    if row is None:
        raise ValueError("no race has a complete split-matrix row")
    return row["race_id"]


def run_knn_impute_tuned_run(spark: SparkSession, tables_dir: str,
                             race_id: str | None = None) -> DataFrame:
    """Tuned run for one race (by default the race with the most complete rows).

    Writes the grid scores, the worst cells and the velocity table of the race.
    """
    from chronosplit.plans.features import velocity_table
    md = None
    if race_id is None:
        everything = build_model_data(spark, tables_dir)
        race_id = default_tuned_race(everything)
        md = restrict(everything, race_id)
    final, scores, md, m = tuned_run(spark, tables_dir, race_id, md=md)
    if m.cells.limit(1).count() == 0:
        raise ValueError(f"race {race_id}: no complete split-matrix row to evaluate")
    publish(velocity_table(spark, tables_dir, race_id), lake_path(spark, "tuned_run", "velocity"))
    summary = ev.errors_by_split(final, with_all=True, extra_keys=("best_k", "best_weights"))
    return summary.select("race_id", "split", F.col("best_k").cast("int"), "best_weights",
                          "n_masked", "mae_seconds")


def run_knn_impute_tuned_all_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned run for every race with complete rows, each with its own scaler, mask and grid."""
    final, scores, md, m = tuned_run(spark, tables_dir, None, out_name="tuned_all_races")
    n_rows = mk.complete_rows(md.matrix).groupBy("race_id").agg(F.count(F.lit(1)).alias("n_rows"))
    per_race = final.groupBy("race_id", "best_k", "best_weights").agg(
        F.count(F.lit(1)).alias("n_masked"), F.avg("abs_error_sec").alias("mae_seconds"))
    return (n_rows.join(per_race, "race_id")
            .select("race_id", "n_rows", "n_masked", F.col("best_k").cast("int"), "best_weights",
                    "mae_seconds"))


def run_knn_impute_pooled_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tuned run over all races as one scope: one scaler, one mask and one donor pool.

    Races with few runners get donors from other races.  Writes the grid scores, the five
    largest errors per checkpoint and the true and imputed seconds of every hidden cell;
    the smallest and largest true values are the ends of a chart's identity line.
    """
    pooled = cohort_matrix(spark, tables_dir).withColumn("scope", F.lit("all races"))
    md = model_data(pooled, scope="scope")
    m = hide_cells(md)
    if m.cells.limit(1).count() == 0:
        raise ValueError("no complete split-matrix row to evaluate")
    evals = cut_lineage(grid_evaluation(md, m), "grid_evaluation")
    scores = publish(ev.grid_scores(evals, "scope"), lake_path(spark, "pooled_run", "grid_scores"))
    best = ev.best_settings(scores, "scope").withColumnsRenamed({"best_k": "k", "best_weights": "weights"})
    final = cut_lineage(evals.join(best, ["scope", "k", "weights"]), "best_evaluation")
    publish(ev.worst_errors(final, scope="scope"), lake_path(spark, "pooled_run", "worst_cells"))
    publish(final.select(*PARTICIPATION, "split", "true_sec", "imputed_sec"), lake_path(spark, "pooled_run", "plot_points"))
    found = final.rollup("split").agg(
        F.count(F.lit(1)).alias("n_masked"), F.avg("abs_error_sec").alias("mae_seconds"),
        F.min("true_sec").alias("min_true_sec"), F.max("true_sec").alias("max_true_sec")).fillna({"split": "ALL"})
    splits = best.select("k", "weights", F.explode(F.lit([*MODEL_SPLITS, "ALL"])).alias("split"))
    return splits.join(found, "split", "left").select(
        "split", F.col("k").cast("int").alias("best_k"), F.col("weights").alias("best_weights"),
        F.coalesce("n_masked", F.lit(0)).cast("long").alias("n_masked"), "mae_seconds", "min_true_sec", "max_true_sec")


# ---- filling genuine gaps ---------------------------------------------------

def gap_model_data(spark: SparkSession, tables_dir: str, event_types=DEFAULT_EVENT_TYPES,
                   splits=MODEL_SPLITS) -> ModelData:
    """Split matrix of every participation of the event types, complete or not."""
    t = Tables(spark, tables_dir)
    events = ch.standardize_event(t.race_events).where(F.col("event_std").isin(*event_types))
    parts = (t.participations.select(*PARTICIPATION).dropDuplicates()
             .join(events.select("event_id", "event_std"), "event_id"))
    rows = ch.cohort_segment_rows(segment_times(t.checkpoint_times), parts)
    return model_data(ch.split_matrix(rows, splits, require_model_split=True), splits)


def gap_cells(md: ModelData, splits=MODEL_SPLITS) -> DataFrame:
    """Every null cell whose checkpoint has at least one value in the race."""
    present = md.stats.where(F.col("n") > 0).select("race_id", "split")
    cells = md.z.select(*PARTICIPATION, F.explode(F.array_compact(F.array(*[
        F.when(F.col(f"`{s}`").isNull(), F.lit(s)) for s in splits]))).alias("split"))
    return cells.join(saved_per_key(present), ["race_id", "split"])


def all_gaps(spark: SparkSession, tables_dir: str, k: int = 5) -> tuple[DataFrame, ModelData]:
    md = gap_model_data(spark, tables_dir)
    cells = gap_cells(md)
    imputed = knn.impute_cells(md.z, cells, [(k, "distance")])
    out = (imputed.join(saved_per_key(md.stats.select("race_id", "split", "mean", "scale")), ["race_id", "split"])
           .select(*PARTICIPATION, "split",
                   (F.col("imputed_z") * F.col("scale") + F.col("mean")).alias("imputed_sec")))
    return out, md


def filled_long(md: ModelData, imputed: DataFrame, splits=MODEL_SPLITS) -> DataFrame:
    observed = md.matrix.select(*PARTICIPATION, F.inline(F.array(*[
        F.struct(F.lit(s).alias("split"), F.col(f"`{s}`").alias("seconds")) for s in splits])))
    observed = observed.where(F.col("seconds").isNotNull()).withColumn("imputed", F.lit(False))
    filled = imputed.select(*PARTICIPATION, "split", F.col("imputed_sec").alias("seconds"),
                            F.lit(True).alias("imputed"))
    return observed.unionByName(filled)


def run_knn_impute_all_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fills every missing model segment time; writes the filled matrix with a flag per cell."""
    imputed, md = all_gaps(spark, tables_dir)
    imputed = publish(imputed, lake_path(spark, "gap_fill", "imputed_cells"))
    wide = filled_long(md, imputed).groupBy(*PARTICIPATION).agg(
        *[F.max(F.when(F.col("split") == s, F.col("seconds"))).alias(s) for s in MODEL_SPLITS],
        *[F.max(F.when(F.col("split") == s, F.col("imputed"))).alias(f"{s}_imputed")
          for s in MODEL_SPLITS])
    publish(wide, lake_path(spark, "gap_fill", "filled_matrix"))
    return imputed


def run_filled_segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long filled segment table, written partitioned by race."""
    imputed, md = all_gaps(spark, tables_dir)
    long = filled_long(md, imputed)
    # Spread each race over several writers so a dominant race is not one task.
    spread = long.repartition(F.col("race_id"), F.pmod(F.xxhash64("athlete_id"), F.lit(16)))
    return publish(spread, lake_path(spark, "filled_segment_times"), partition_by=["race_id"])


def run_approx_knn_impute(spark: SparkSession, tables_dir: str, k: int = 5,
                          band_rows: int = 200) -> DataFrame:
    """Masked-cell evaluation with neighbours searched only within nearby pace bands.

    Same mask, scaler and setting (k = 5, distance weights) as the exact
    evaluation; the candidate donors of a cell are the rows in its own and the
    adjacent pace bands, which bounds the work per cell for races too large for
    an exhaustive search.
    """
    md = build_model_data(spark, tables_dir)
    m = hide_cells(md)
    neighbours = knn.approximate_donors(m.masked, m.cells, k, band_rows)
    evals = evaluate(md, m, [(k, "distance")], neighbours)
    return evals.groupBy("race_id").agg(F.count(F.lit(1)).alias("n_masked"),
                                        F.avg("abs_error_sec").alias("mae_seconds"))
