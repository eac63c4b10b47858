"""Every job with a reference statement returns exactly the statement's rows."""

from __future__ import annotations

import pytest

from chronosplit.plans import documents, imputation, timing
from chronosplit.plans import reference_sql as ref
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (timing.run_checkpoint_segment_times, ref.SEGMENT_TIMES),
    (timing.run_negative_segments, ref.NEGATIVE_SEGMENTS),
    (timing.run_inverted_checkpoint_readings, ref.INVERTED_READINGS),
    (timing.run_dedupe_checkpoint_readings, ref.DEDUPE_READINGS),
    (timing.run_late_readings_report, ref.LATE_READINGS),
    (timing.run_audit_redundant_columns, ref.AUDIT_REDUNDANT_COLUMNS),
    (timing.run_quarantine_checkpoint_readings, ref.QUARANTINE_READINGS),
    (timing.run_shared_chip_suspects, ref.SHARED_CHIP_SUSPECTS),
    (imputation.run_standardize_event, ref.STANDARDIZE_EVENT),
    (imputation.run_split_completeness, ref.SPLIT_COMPLETENESS),
    (imputation.run_complete_participations, ref.COMPLETE_PARTICIPATIONS),
    (imputation.run_cohort_segment_rows, ref.COHORT_SEGMENT_ROWS),
    (imputation.run_split_matrix, ref.SPLIT_MATRIX),
    (imputation.run_split_matrix_missing_summary, ref.MATRIX_MISSING_SUMMARY),
    (imputation.run_split_scaler_stats, ref.SCALER_STATS),
    (imputation.run_standardize_splits, ref.STANDARDIZE_SPLITS),
    (imputation.run_mask_split_cells, ref.MASK_SPLIT_CELLS),
    (imputation.run_split_nearest_donors, ref.NEAREST_DONORS),
    (imputation.run_knn_impute_uniform, ref.KNN_IMPUTE_UNIFORM),
    (imputation.run_knn_impute_distance, ref.KNN_IMPUTE_DISTANCE),
    (imputation.run_knn_masked_evaluation, ref.KNN_MASKED_EVALUATION),
    (imputation.run_imputation_error_by_split, ref.IMPUTATION_ERROR_BY_SPLIT),
    (imputation.run_worst_imputation_errors, ref.WORST_IMPUTATION_ERRORS),
    (imputation.run_imputation_examples_sample, ref.IMPUTATION_EXAMPLES),
    (imputation.run_imputation_error_plot_points, ref.IMPUTATION_PLOT_POINTS),
    (imputation.run_knn_grid_tuning, ref.KNN_GRID_TUNING),
    (imputation.run_knn_impute_fixed_run, ref.KNN_IMPUTE_FIXED_RUN),
    (imputation.run_knn_impute_tuned_all_races, ref.KNN_IMPUTE_TUNED_ALL_RACES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    expected = duck_for(d).execute(sql).df()
    actual = job(spark, d).toPandas()
    assert_same_rows(actual, expected)


DOCS = [
    (documents.run_issue_split_corrections, ref.ISSUE_SPLIT_CORRECTIONS),
    (documents.run_repeated_corrections_report, ref.REPEATED_CORRECTIONS),
    (documents.run_issue_activity_by_type, ref.ISSUE_ACTIVITY_BY_TYPE),
    (documents.run_pair_race_files, ref.PAIR_RACE_FILES),
    (documents.run_scan_athlete_docs, ref.SCAN_ATHLETE_DOCS),
    (documents.run_corrected_vs_recorded_times, ref.CORRECTED_VS_RECORDED),
    (documents.run_apply_issue_time_corrections, ref.APPLY_TIME_CORRECTIONS),
    (documents.run_apply_issue_status_changes, ref.APPLY_STATUS_CHANGES),
    (documents.run_apply_issue_athlete_patches, ref.APPLY_ATHLETE_PATCHES),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", DOCS, ids=[c[0].__name__[4:] for c in DOCS])
def test_document_jobs_match_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    expected = duck_for(d).execute(sql).df()
    actual = job(spark, d).toPandas()
    assert_same_rows(actual, expected)


GAPS = [
    (imputation.run_knn_impute_all_gaps, ref.KNN_IMPUTE_ALL_GAPS),
    (imputation.run_filled_segment_times, ref.FILLED_SEGMENT_TIMES),
    (imputation.run_knn_impute_tuned_run, ref.KNN_IMPUTE_TUNED_RUN),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", GAPS, ids=[c[0].__name__[4:] for c in GAPS])
def test_gap_and_tuned_jobs_match_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    expected = duck_for(d).execute(sql).df()
    actual = job(spark, d).toPandas()
    assert_same_rows(actual, expected)
