"""Document jobs whose outputs carry JSON bodies, compared as parsed JSON values."""

from __future__ import annotations

import json

import duckdb
import pytest

from chronosplit.operators.profile import structure_paths
from chronosplit.plans import documents
from chronosplit.plans import reference_sql as ref
from tests.conftest import data_dir, duck_for


def _issue_items(folder: str):
    sql = "WITH" + ref._ISSUES + """
    SELECT race_key, file_name, element_no, item_no, issue_id, type, athlete_id, collection, item::VARCHAR AS body
    FROM issues"""
    return duck_for(data_dir(folder)).execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scanned_issues_match_json_reading(spark, folder):
    got = {(r.file_name, r.element_no, r.item_no): r
           for r in documents.run_scan_issue_docs(spark, data_dir(folder)).collect()}
    want = _issue_items(folder)
    assert len(got) == len(want)
    for race_key, f, e, i, issue_id, typ, athlete, coll, body in want:
        r = got[(f, e, i)]
        assert (r.race_key, r.issue_id, r.type, r.athlete_id, r.collection) == (race_key, issue_id, typ, athlete, coll)
        assert json.loads(r.body) == json.loads(body)
        ev = json.loads(body).get("event")
        assert r.event == (ev if isinstance(ev, str) or ev is None else r.event)
        if isinstance(ev, dict):
            assert json.loads(r.event) == ev


def test_issue_list_keeps_file_order_and_repeats(spark):
    d = data_dir("odd")
    ids = [r.athlete_id for r in documents.run_scan_issue_docs(spark, d).select("athlete_id").distinct().limit(5).collect()]
    out = documents.run_athlete_issue_list(spark, d, ids).collect()
    keys = [(r.file_name, r.element_no, r.item_no) for r in out]
    assert keys == sorted(keys)
    want = [x for x in _issue_items("odd") if x[6] in ids]
    assert len(out) == len(want)


def test_record_lookup_and_extract(spark):
    d = data_dir("sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"""
        SELECT file_name, element_no, body FROM read_parquet('{d}/athlete_docs.parquet')
        ORDER BY file_name, element_no""").fetchall()
    first = {}
    for f, e, b in rows:
        doc = json.loads(b)
        if isinstance(doc, dict) and doc.get("id") is not None:
            first.setdefault(str(doc["id"]), (f, e, doc))
    athlete = sorted(first)[0]
    rec = documents.run_find_athlete_record(spark, d, athlete).collect()
    assert [(r.file_name, r.element_no) for r in rec] == [first[athlete][:2]]
    assert json.loads(rec[0].body) == first[athlete][2]
    out = documents.run_athlete_record_extract(spark, d, athlete).collect()
    assert [r.kind for r in out].count("athlete") == 1
    issues = [x for x in _issue_items("sf0.01") if x[6] == athlete]
    assert sum(r.kind == "issue" for r in out) == len(issues)
    with pytest.raises(ValueError):
        documents.run_find_athlete_record(spark, d, "no-such-athlete")


def test_structure_paths_of_a_very_deep_document(spark):
    # A made-up document 5,000 levels deep.
    deep = spark.createDataFrame([("r.1.issues.json", '{"a":[' * 2500 + "1" + "]}" * 2500)], "file_name string, body string")
    found = structure_paths(deep).selectExpr("value_type", "length(path) n", "value").toPandas()
    assert found["value_type"].value_counts().to_dict() == {"object": 2500, "array": 2500, "number": 1}
    assert found.loc[found["n"].idxmax(), ["n", "value"]].tolist() == [5 * 2500 - 1, "1"]
