"""Periodic runs, phrases and exact duplicates against plain versions, on odd rows too."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from chronosplit.llm import phrases
from chronosplit.llm.exact_duplicates import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates
from chronosplit.llm.periodic_runs import find_runs, periodic_runs
from chronosplit.llm.phrases import COLLOCATIONS_SQL, collocations, phrase_counts
from chronosplit.llm.queries import run_collocations, run_exact_duplicates
from tests.conftest import data_dir


@pytest.fixture(scope="module", autouse=True)
def import_path():
    os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def runs_by_trying_all_periods(words, least=6, repeats=4):
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = q
        while i < len(words):
            begin = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            run = words[begin - q:i]
            smaller = any(run[p:] == run[:-p] for p in range(1, q))
            if i > begin and len(run) >= max(least, repeats * q) and not smaller:
                found.append((begin - q, len(run), q))
            i += i == begin
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_all_periods():
    draw = np.random.default_rng(3)
    for _ in range(1500):
        words = draw.integers(0, draw.integers(2, 5), draw.integers(0, 40))
        block = draw.integers(0, 3, draw.integers(1, 12))
        words = np.concatenate([words, np.tile(block, draw.integers(1, 7)), words[:5]])
        assert [tuple(r) for r in find_runs(words).tolist()] == runs_by_trying_all_periods(words.tolist())


def test_runs_of_odd_documents(spark):
    # Made-up texts: repeated rows, a null id, two equal neighbours, a run over a whole long text.
    texts = [(1, "a b  a\tb a b a b c"), (1, "a b  a\tb a b a b c"), (2, None), (3, " \n"), (None, "x x x x x x"),
             (4, "x x x x x"), (5, "x x x x x"), (6, "é " * 30000), (7, "one two three")]
    rows = spark.createDataFrame([(k, t, 5) for k, t in texts], "doc_id int, text string, runs int")
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed_text"], r["n_words"]) for r in periodic_runs(rows).collect()}
    assert got == {1: ([(0, 8, 2)], "a b c", 9), 2: ([], "", 0), 3: ([], "", 0), None: ([(0, 6, 1)], "x", 6),
                   4: ([], "x x x x x", 5), 5: ([], "x x x x x", 5), 6: ([(0, 30000, 1)], "é", 30000),
                   7: ([], "one two three", 3)}
    assert periodic_runs(rows).count() == len(texts) and periodic_runs(rows.limit(0)).count() == 0


@pytest.mark.parametrize(("job", "statement"), [(run_collocations, COLLOCATIONS_SQL),
                                                (run_exact_duplicates, EXACT_DUPLICATES_SQL)])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_equal_their_sql(spark, job, statement, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir(folder)}/documents.parquet'")
    got = job(spark, data_dir(folder))
    wanted = con.execute(statement)
    assert got.columns == [c[0] for c in wanted.description]
    assert sorted(map(tuple, got.collect())) == sorted(wanted.fetchall())


def test_phrases_of_odd_documents(spark):
    # Made-up texts: a null language, a null text, repeated rows, capitals, pieces and a text that is one long run.
    texts = [("en", "New York, new york! NEW  York\tnew"), ("en", "New York, new york! NEW  York\tnew"), (None, "a b"),
             (None, "a b"), ("de", None), ("de", " .;"), ("fr", "o " * 50000)]
    rows = spark.createDataFrame([(t, lang, 1) for lang, t in texts], "text string, lang string, phrase int")
    got = {(r["lang"], r["phrase"]): r["n"] for r in phrase_counts(rows, longest=3, least=2).collect()}
    assert got == {("en", ""): 14, ("en", "new"): 8, ("en", "york"): 6, ("en", "new york"): 6, ("en", "york new"): 2,
                   ("en", "new york new"): 2, ("und", ""): 4, ("und", "a"): 2, ("und", "b"): 2, ("und", "a b"): 2,
                   ("fr", ""): 50000, ("fr", "o"): 50000, ("fr", "o o"): 49999, ("fr", "o o o"): 49998}
    best = collocations(rows, longest=3, least=2, top=1).orderBy("lang").collect()
    assert [tuple(r) for r in best] == [
        ("en", 1, "new york", 6, 8, 6, 14, 1750), ("fr", 1, "o o", 49999, 50000, 50000, 50000, 999),
        ("und", 1, "a b", 2, 2, 2, 4, 2000)]
    assert collocations(rows.limit(0)).count() == 0


def test_copies_of_odd_documents(spark):
    # Made-up rows: one text in most rows, null ids, rows that repeat in text and id, extra columns of clashing names.
    texts = [*[(k, "often") for k in range(300)], (299, "often"), (1000, None), (1001, ""), (None, "b"), (None, "b"),
             (None, "c"), (7, "c"), (8, "B"), (9, "b "), *[(k, f"own {k}") for k in range(2000, 2400)]]
    rows = spark.createDataFrame([(k, t, n, "x") for n, (k, t) in enumerate(texts)],
                                 "doc_id long, text string, line int, digest string").repartition(6)
    for counters in (2, 1000):
        table = exact_duplicates(rows, counters).toPandas()
        assert len(table) == len(texts)
        groups = table.groupby("text_sha256").agg({"kept": "sum", "group_size": ["min", "max", "size"]})
        assert (groups["kept"]["sum"] == 1).all()
        assert (groups["group_size"]["min"] == groups["group_size"]["size"]).all()
        left = drop_exact_duplicates(rows, counters)
        assert left.columns == rows.columns
        kept = sorted((r["doc_id"] or 0, r["text"] or "") for r in left.where("doc_id < 2000 or doc_id is null").collect())
        assert kept == [(0, "b"), (7, "c"), (8, "B"), (9, "b "), (299, "often"), (1001, "")]
    assert exact_duplicates(rows.limit(0)).count() == 0 and drop_exact_duplicates(rows.limit(0)).count() == 0


def test_a_task_hands_on_each_phrase_once(monkeypatch):
    """However many chunks its texts are cut into, as long as the phrases are few enough to hold."""
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 4)
    batch = pd.DataFrame({"lang": ["en", "de", "en", "en"], "text": ["a b", "a", "a b", "b. a b"]})
    expected = {("en", "", 0): 7, ("en", "a", 1): 3, ("en", "b", 1): 4, ("en", "a b", 2): 3, ("de", "", 0): 1, ("de", "a", 1): 1}
    for held, repeats in ((2**18, False), (1, True)):
        monkeypatch.setattr(phrases, "HELD_PHRASES", held)
        rows = pd.concat(phrases._count_phrases(2, [])(iter([batch])))
        assert rows.duplicated(["lang", "phrase"]).any() == repeats
        assert rows.groupby(["lang", "phrase", "words"])["n"].sum().to_dict() == expected
