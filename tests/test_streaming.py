"""Streaming jobs end in the same state as their batch definitions, also when run again."""

from __future__ import annotations

import pytest

from chronosplit.plans import reference_sql as ref
from chronosplit.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck_for

CASES = [
    (jobs.run_stream_checkpoint_ingest, ref.STREAM_CHECKPOINT_INGEST),
    (jobs.run_live_segment_times, ref.SEGMENT_TIMES),
    (jobs.run_live_checkpoint_counts, ref.LIVE_CHECKPOINT_COUNTS),
    (jobs.run_live_race_positions, ref.LIVE_RACE_POSITIONS),
    (jobs.run_live_incident_detection, ref.LIVE_INCIDENTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_stream_final_state_matches_batch_definition(spark, job, sql):
    d = data_dir("odd")
    expected = duck_for(d).execute(sql).df()
    assert_same_rows(job(spark, d).toPandas(), expected)
    # A second run resumes from the saved progress: nothing is processed twice.
    assert_same_rows(job(spark, d).toPandas(), expected)


def test_issue_stream_equals_batch_scan(spark):
    from chronosplit.plans.documents import run_scan_issue_docs

    d = data_dir("sf0.01")
    batch = run_scan_issue_docs(spark, d).toPandas()
    streamed = jobs.run_stream_issue_ingest(spark, d).toPandas()
    assert_same_rows(streamed, batch)
    assert_same_rows(jobs.run_stream_issue_ingest(spark, d).toPandas(), batch)


def test_docs_stream_upsert_equals_batch_upsert(spark):
    from chronosplit.plans.documents import run_upsert_athlete_docs

    d = data_dir("odd")
    batch = run_upsert_athlete_docs(spark, d).toPandas()
    assert_same_rows(jobs.run_stream_athlete_docs_upsert(spark, d).toPandas(), batch)


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The odd tables with readings and documents split into several files each, in a
    shuffled order, so that a stream sees them over many batches and late readings
    and corrections arrive before or after the readings they replace."""
    from pyspark.sql import functions as F

    from chronosplit.sources.tables import SCHEMAS, read_table

    src = data_dir("odd")
    out = str(tmp_path_factory.mktemp("split-tables"))
    for name in SCHEMAS:
        df = read_table(spark, src, name)
        parts = 6 if name in ("checkpoint_times", "athlete_docs", "issue_docs") else 1
        (df.repartition(parts, F.xxhash64(*df.columns)).write.mode("overwrite")
         .parquet(f"{out}/{name}.parquet"))
    return out


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_stream_over_many_batches(spark, split_tables, job, sql):
    expected = duck_for(data_dir("odd")).execute(sql).df()
    assert_same_rows(job(spark, split_tables, max_files_per_trigger=1).toPandas(), expected)


def test_docs_stream_over_many_batches(spark, split_tables):
    from chronosplit.plans.documents import run_scan_issue_docs, run_upsert_athlete_docs

    d = data_dir("odd")
    assert_same_rows(jobs.run_stream_issue_ingest(spark, split_tables, max_files_per_trigger=1).toPandas(),
                     run_scan_issue_docs(spark, d).toPandas())
    assert_same_rows(jobs.run_stream_athlete_docs_upsert(spark, split_tables, max_files_per_trigger=1).toPandas(),
                     run_upsert_athlete_docs(spark, d).toPandas())


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_stream_resumes_when_more_files_arrive(spark, split_tables, tmp_path, job, sql):
    """Half of the reading files, a run, the other half, a second run: the second
    run resumes from the saved progress and ends in the full result."""
    import glob
    import os
    import shutil

    src = str(tmp_path / "tables")
    for table in glob.glob(f"{split_tables}/*.parquet"):
        if not table.endswith("checkpoint_times.parquet"):
            shutil.copytree(table, os.path.join(src, os.path.basename(table)))
    files = sorted(glob.glob(f"{split_tables}/checkpoint_times.parquet/part-*"))
    target = os.path.join(src, "checkpoint_times.parquet")
    os.makedirs(target)
    for f in files[: len(files) // 2]:
        shutil.copy(f, target)
    job(spark, src, max_files_per_trigger=1).collect()
    for f in files[len(files) // 2:]:
        shutil.copy(f, target)
    expected = duck_for(data_dir("odd")).execute(sql).df()
    assert_same_rows(job(spark, src, max_files_per_trigger=1).toPandas(), expected)
