"""Tables that jobs write hold every row and column, and read back exactly."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from chronosplit.plans import documents
from chronosplit.session import lake_path
from chronosplit.sources.sinks import csv_read_schema, flatten_for_csv, read_csv, write_csv
from chronosplit.sources.tables import SCHEMAS, read_table
from chronosplit.streaming.common import stream_home
from tests.conftest import data_dir

# Invented texts that CSV writers commonly damage.
AWKWARD = [None, "", " ", "\\N", "null", "a\nb", "a\r\nb", "\r", "\n", "say \"hi\"", "\"", "back\\", "\\\"", ",",
           " padded ", "#note", "045", "Ñandú", "\t"]


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_csv_reads_back_every_text(spark, tmp_path, compression):
    rows = [(k, text, [text, "x"], AWKWARD[-1 - k]) for k, text in enumerate(AWKWARD)] + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "n long, name string, chip array<string>, club string")
    write_csv(df, str(tmp_path / "copy"), compression=compression)
    back = read_csv(spark, str(tmp_path / "copy"), csv_read_schema(df.schema))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, flatten_for_csv(df).collect()))


def test_status_changes_keep_every_column(spark):
    folder = data_dir("sf0.01")
    changed = documents.run_apply_issue_status_changes(spark, folder)
    written = spark.read.parquet(lake_path(spark, "status_changes", "participations"))
    assert set(written.columns) == set(SCHEMAS["participations"].names)
    keys = ["athlete_id", "race_id", "event_id"]
    assert written.count() == read_table(spark, folder, "participations").select(*keys).distinct().count()
    assert written.where("bib is not null and chip is not null").count() > 0
    both = written.join(changed, keys)
    assert both.count() == changed.count() > 0
    assert both.where(~F.col("status").eqNullSafe(F.col("status_after"))).count() == 0


def test_stream_progress_of_a_uri_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    before = stream_home(spark, "job", "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert stream_home(spark, "job", "s3a://bucket/tables/") == before


def test_race_profiles_count_every_value(spark):
    folder = data_dir("sf0.001")

    def walk(value, path=""):
        yield path
        if isinstance(value, dict):
            for key, member in value.items():
                yield from walk(member, f"{path}.{key}" if path else key)
        elif isinstance(value, list):
            for member in value:
                yield from walk(member, f"{path}.[]" if path else "[]")

    got = documents.run_race_structure_profiles(spark, folder)
    want = Counter()
    for row in read_table(spark, folder, "athlete_docs").collect():
        want.update((row.file_name.split(".")[0], path) for path in walk(json.loads(row.body)))
    found = {(r.race_key, r.path): r.n_obs for r in got.where("kind = 'athletes'").collect()}
    assert found == dict(want)
    written = spark.read.json(lake_path(spark, "structure_profiles"))
    assert written.count() == got.count()
