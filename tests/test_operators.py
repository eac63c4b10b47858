"""Hand-sized cases for the operators, including odd rows (nulls, repeats, ties)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chronosplit.operators import cohort, knn, profile, readings, scaling, segments

T0 = dt.datetime(2025, 2, 16, 8, 0, 0)


def _readings(spark, rows):
    """rows: (athlete, split, net_ms) or (athlete, split, net_ms, reading_id, ingested_offset_s)."""
    data = []
    for i, r in enumerate(rows):
        athlete, split, net = r[:3]
        rid = r[3] if len(r) > 3 else i + 1
        off = r[4] if len(r) > 4 else 0
        data.append((rid, athlete, "R", "E", split, net, T0 + dt.timedelta(seconds=off)))
    return spark.createDataFrame(
        data, "reading_id long, athlete_id string, race_id string, event_id string, split string, "
              "netTime long, ingested_at timestamp")


def _segs(spark, rows):
    out = segments.segment_times(_readings(spark, rows)).collect()
    return {(r.athlete_id, r.split): r.time_split_sec for r in out}


@pytest.mark.parametrize("case,expected", [
    ([("Salida", 0), ("5K", 1500_000), ("10K", 3050_000)], [0, 1500, 1550]),
    ([("Salida", 30_000), ("5K", 1500_000)], [0, 1470]),
    ([("5K", 1500_000), ("10K", 3050_000)], [1500, 1550]),
    ([("Salida", 0), ("5K", 1500_000), ("15K", 4600_000)], [0, 1500, 3100]),
    ([("Salida", 0), ("5K", None), ("10K", 3050_000)], [0, None, 3050]),
    ([("Salida", 0), ("5K", 3200_000), ("10K", 3050_000)], [0, 150, 3050]),
    ([("5K", -4000), ("10K", 3050_000)], [-4, 3054]),
])
def test_segment_cases(spark, case, expected):
    got = _segs(spark, [("a", s, n) for s, n in case])
    for (split, _), want in zip(case, expected):
        value = got[("a", split)]
        assert (value is None and want is None) or math.isclose(value, want), (split, value, want)


def test_negative_segment_only_for_negative_first_reading(spark):
    rd = _readings(spark, [("a", "5K", -4000), ("a", "10K", 3050_000),
                           ("b", "Salida", 0), ("b", "5K", 3200_000), ("b", "10K", 3050_000)])
    neg = segments.negative_segments(segments.segment_times(rd)).collect()
    assert [(r.athlete_id, r.split) for r in neg] == [("a", "5K")]


def test_current_reading_prefers_latest_then_larger_id(spark):
    rd = _readings(spark, [("a", "5K", 1000, 1, 0), ("a", "5K", 2000, 2, 60),
                           ("a", "5K", 3000, 3, 60), ("a", "5K", 3000, 3, 60)])  # repeat of id 3
    cur = readings.current_readings(rd).collect()
    assert [(r.reading_id, r.netTime) for r in cur] == [(3, 3000)]
    ded = readings.dedupe_readings(rd).collect()
    assert ded[0].versions == 3


def test_inverted_readings_follow_course_order(spark):
    rd = _readings(spark, [("a", "Salida", 0), ("a", "5K", 3200_000), ("a", "10K", 3050_000)])
    course = spark.createDataFrame([("R", "E", "Salida", 0, 0.0), ("R", "E", "5K", 1, 5000.0),
                                    ("R", "E", "10K", 2, 10000.0)],
                                   "race_id string, event_id string, split string, position int, distance double")
    inv = segments.inverted_readings(rd, course).collect()
    assert [(r.split, r.prev_split, round(r.segment_sec, 3)) for r in inv] == [("10K", "5K", -150.0)]


def test_completeness_counts_runs(spark):
    course = spark.createDataFrame(
        [("R", "E", s, i, 0.0) for i, s in enumerate(["Salida", "5K", "10K", "15K", "20K", "Meta"])]
        + [("R", "F", "Salida", 0, 0.0)],
        "race_id string, event_id string, split string, position int, distance double")
    parts = spark.createDataFrame([("a", "R", "E"), ("a", "R", "E"), ("b", "R", "G")],
                                  "athlete_id string, race_id string, event_id string")
    rd = _readings(spark, [("a", "Salida", 0), ("a", "5K", 1), ("a", "20K", 2)])
    out = {r.athlete_id: r for r in cohort.split_completeness(parts, rd, course).collect()}
    assert (out["a"].course_points, out["a"].splits_missing, out["a"].max_consecutive_missing) == (6, 3, 2)
    assert (out["b"].course_points, out["b"].splits_missing, out["b"].max_consecutive_missing) == (0, 0, 0)


def test_event_names_are_normalised(spark):
    ev = spark.createDataFrame(
        [(str(i), "R", n) for i, n in enumerate(
            ["MEDIA MARATON", " media maratón ", "Mitja  Marató", "21K", "Half Marathon", "Maratón",
             "42k", "Stage 3", "10 km", None])],
        "event_id string, race_id string, event_name string")
    got = [r.event_std for r in cohort.standardize_event(ev).orderBy(F.col("event_id").cast("int")).collect()]
    assert got == ["media"] * 5 + ["maraton"] * 2 + [None] * 3


def test_split_matrix_rejects_duplicate_cells(spark):
    rows = spark.createDataFrame([("a", "R", "E", "5K", 1.0), ("a", "R", "E", "5K", 2.0)],
                                 "athlete_id string, race_id string, event_id string, split string, "
                                 "time_split_sec double")
    with pytest.raises(Exception):
        cohort.split_matrix(rows).collect()


def test_scaler_and_inverse(spark):
    m = spark.createDataFrame([("a", "R", "E", 1.0, 5.0), ("b", "R", "E", 3.0, 5.0), ("c", "R", "E", None, None)],
                              "athlete_id string, race_id string, event_id string, x double, y double")
    stats = scaling.scaler_stats_wide(m, ("x", "y"))
    z = {r.athlete_id: (r.x, r.y) for r in scaling.standardize(m, stats, ("x", "y")).collect()}
    assert z["a"] == (-1.0, 0.0) and z["b"] == (1.0, 0.0) and z["c"] == (None, None)
    back = scaling.standardize(m, stats, ("x", "y")).join(stats, "race_id").select(
        "athlete_id", scaling.unstandardize(F.col("x"), F.col("mean_x"), F.col("scale_x")).alias("x"))
    assert {r.athlete_id: r.x for r in back.collect()} == {"a": 1.0, "b": 3.0, "c": None}


ABC = ("a", "b", "c")


def _matrix(spark, rows):
    return spark.createDataFrame([(k, "R", "E", *v) for k, v in rows],
                                 "athlete_id string, race_id string, event_id string, a double, b double, c double")


def _impute(spark, rows, settings):
    m = _matrix(spark, rows)
    cells = spark.createDataFrame([("q", "R", "E", "c")], "athlete_id string, race_id string, event_id string, split string")
    out = knn.impute_cells(m, cells, settings, splits=ABC).collect()
    return {(r.k, r.weights): r.imputed_z for r in out}


QROWS = [("q", (0.0, 0.0, None)), ("a", (1.0, 0.0, 10.0)), ("b", (0.0, 2.0, 20.0)),
         ("c", (3.0, None, 40.0)), ("d", (None, None, 90.0))]


def test_knn_example_uniform_and_distance(spark):
    got = _impute(spark, QROWS, [(k, w) for k in (1, 2, 3, 4) for w in ("uniform", "distance")])
    assert got[(1, "uniform")] == pytest.approx(10) and got[(2, "uniform")] == pytest.approx(15)
    assert got[(3, "uniform")] == pytest.approx(23.333333, abs=1e-6)
    assert got[(4, "uniform")] == pytest.approx(23.333333, abs=1e-6)
    assert got[(1, "distance")] == pytest.approx(10) and got[(2, "distance")] == pytest.approx(13.333333, abs=1e-6)
    assert got[(3, "distance")] == pytest.approx(16.954573, abs=1e-6)


def test_knn_zero_distance_donor_takes_all_weight(spark):
    got = _impute(spark, QROWS + [("e", (0.0, 0.0, 7.0))], [(k, "distance") for k in (1, 2, 3, 5)])
    assert all(v == pytest.approx(7.0) for v in got.values())


def test_knn_no_donor_gives_checkpoint_mean(spark):
    rows = [("q", (None, None, None)), ("a", (1.0, 0.0, 10.0)), ("b", (1.0, 2.0, 70.0))]
    got = _impute(spark, rows, [(3, "distance")])
    assert got[(3, "distance")] == pytest.approx(40.0)


def test_nearest_donor_distances(spark):
    m = _matrix(spark, QROWS)
    cells = spark.createDataFrame([("q", "R", "E", "c")], "athlete_id string, race_id string, event_id string, split string")
    nb = knn.nearest_donors(m, cells, 5, ABC).orderBy("rank").collect()
    assert [r.donor_athlete_id for r in nb] == ["a", "b", "c"]
    assert [round(r.distance ** 2, 9) for r in nb] == [1.5, 6.0, 27.0]


def _brute_force(mat, keys, cells, k, weights):
    """Straight NumPy reading of the definition, for checking the distributed version."""
    out = {}
    p = mat.shape[1]
    for (ri, s) in cells:
        cands = []
        for j in range(len(mat)):
            if j == ri or np.isnan(mat[j, s]):
                continue
            both = ~np.isnan(mat[ri]) & ~np.isnan(mat[j])
            if not both.any():
                continue
            d2 = p / both.sum() * np.sum((mat[ri, both] - mat[j, both]) ** 2)
            cands.append((round(d2, 9), keys[j], math.sqrt(d2), mat[j, s]))
        cands.sort()
        chosen = cands[:k]
        if not chosen:
            out[(keys[ri], s)] = np.nanmean(mat[:, s])
        elif weights == "uniform":
            out[(keys[ri], s)] = np.mean([c[3] for c in chosen])
        elif any(c[2] == 0 for c in chosen):
            out[(keys[ri], s)] = np.mean([c[3] for c in chosen if c[2] == 0])
        else:
            out[(keys[ri], s)] = sum(c[3] / c[2] for c in chosen) / sum(1 / c[2] for c in chosen)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_knn_matches_brute_force_on_random_gaps(spark, seed):
    rng = np.random.default_rng(seed)
    n = 60
    mat = rng.normal(size=(n, 3)).round(3)
    mat[rng.random(size=mat.shape) < 0.2] = np.nan
    mat[5] = np.nan  # a row with nothing observed
    mat[7] = mat[8]  # an exact twin: zero distance
    keys = [f"p{i:03d}" for i in range(n)]
    cells = [(i, s) for i in range(n) for s in range(3) if np.isnan(mat[i, s]) and not np.isnan(mat[:, s]).all()]
    df = spark.createDataFrame([(keys[i], "R", "E", *[None if np.isnan(x) else float(x) for x in mat[i]])
                                for i in range(n)],
                               "athlete_id string, race_id string, event_id string, a double, b double, c double")
    cdf = spark.createDataFrame([(keys[i], "R", "E", ABC[s]) for i, s in cells],
                                "athlete_id string, race_id string, event_id string, split string")
    got = {(r.athlete_id, ABC.index(r.split), r.k, r.weights): r.imputed_z
           for r in knn.impute_cells(df, cdf, [(3, "uniform"), (4, "distance")], splits=ABC,
                                     ).collect()}
    for k, w in [(3, "uniform"), (4, "distance")]:
        want = _brute_force(mat, keys, cells, k, w)
        for (key, s), v in want.items():
            assert got[(key, s, k, w)] == pytest.approx(v, rel=1e-9, abs=1e-9)


def test_many_donor_blocks_give_the_same_neighbours_as_one(spark):
    # Made-up correlated times with gaps and many equal rows, so that distances tie.
    draw = np.random.default_rng(4)
    mat = (draw.normal(size=(4000, 1)) + 0.3 * draw.normal(size=(4000, 3))).round(1)
    rows = [(f"p{i % 900}", f"R{i % 2}", f"E{i // 900}", *[None if draw.random() < 0.1 else float(x) for x in row])
            for i, row in enumerate(mat)]
    df = spark.createDataFrame(rows, "athlete_id string, race_id string, event_id string, a double, b double, c double")
    cells = df.where("b is null").selectExpr("athlete_id", "race_id", "event_id", "'b' split")
    for scope in ("race_id", "pool"):
        one, many = (knn.nearest_donors(df.withColumn("pool", F.lit(1)), cells.withColumn("pool", F.lit(1)), 7, ABC,
                                        scope=scope, one_block_rows=n).drop("distance", "pool") for n in (10_000, 10))
        assert one.count() > 2000 and sorted(one.collect()) == sorted(many.collect())


def test_age_example(spark):
    from chronosplit.functions.timefns import age_years, iso_date
    df = spark.createDataFrame([(dt.datetime(2025, 2, 16, 7, 30), "1990-02-16"), (T0, "16/02/1990"),
                                (T0, "1990-02-30"), (T0, "")], "t timestamp, b string")
    got = [r.age for r in df.select(age_years(F.col("t"), iso_date(F.col("b"))).alias("age")).collect()]
    assert got[0] == pytest.approx(35.001540, abs=1e-6) and got[1:] == [None, None, None]


def test_audit_pairs(spark):
    df = spark.createDataFrame([(1, 1, None, None), (2, 5, None, None), (None, 9, None, None)],
                               "a long, b long, c long, d long")
    out = {r.left_col: r for r in readings.audit_pairs(df, (("a", "b"), ("c", "d")), ()).collect()}
    assert (out["a"].rows_compared, out["a"].all_equal, out["a"].mean_abs_diff) == (2, False, 1.5)
    assert (out["c"].rows_compared, out["c"].all_equal, out["c"].mean_abs_diff) == (0, True, None)


def test_walked_values_leave_the_task_in_small_parts():
    docs = pd.DataFrame({"race_key": "r", "kind": "athletes", "body": ["[1, 2, 3, 4]"] * 10_000})
    parts = [len(part) for part in profile.path_walker()(iter([docs]))]
    assert sum(parts) == 50_000 and max(parts) < 25_000


def _profile(spark, bodies, max_unique=0):
    docs = spark.createDataFrame([("r.b0.athletes.json", b) for b in bodies], "file_name string, body string")
    prof = profile.structure_profile(profile.structure_paths(docs), ["kind"], max_unique)
    return {r.path: r for r in prof.collect()}


def test_structure_profile_cases(spark):
    assert _profile(spark, ['{"x": 1}'])["x"].values == ["1"]
    assert _profile(spark, ['{"x": 1}', '{"x": 1}'])["x"].status == "many"
    two = _profile(spark, ['{"x": 1}', '{"x": "1"}', '{"x": 1}'], 2)["x"]
    assert two.status == "values" and sorted(two.values) == ['"1"', "1"]
    assert _profile(spark, ['{"x": null}', '{"x": {"y": 2}}'])["x"].status == "conflict"
    lists = _profile(spark, ['{"x": []}', '{"x": ["a"]}'])
    assert lists["x"].status == "container" and lists["x.[]"].values == ['"a"']


def test_structure_paths_walk_every_depth(spark):
    # Made-up nested document for the test.
    docs = spark.createDataFrame([("k.b.issues.json", '[{"a": {"b": [1, {"c": true}]}}, null, "s"]')],
                                 "file_name string, body string")
    got = sorted((r.path, r.value_type, r.value) for r in profile.structure_paths(docs).collect())
    assert got == sorted([("", "array", None), ("[]", "object", None), ("[].a", "object", None),
                          ("[].a.b", "array", None), ("[].a.b.[]", "number", "1"),
                          ("[].a.b.[]", "object", None), ("[].a.b.[].c", "boolean", "true"),
                          ("[]", "null", "null"), ("[]", "string", '"s"')])


def test_event_key_join_multiplies_rows_the_full_key_does_not(spark):
    from chronosplit.operators import enrich
    times = spark.createDataFrame([("a", "R1", "E", "5K"), ("a", "R2", "E", "5K")],
                                  "athlete_id string, race_id string, event_id string, split string")
    ev = spark.createDataFrame([("a", "R1", "E", 0, 0), ("a", "R2", "E", 0, 0)],
                               "athlete_id string, race_id string, event_id string, "
                               "splits_missing int, max_consecutive_missing int")
    assert enrich.join_splits_by_event(times, ev).count() == 4
    assert enrich.join_splits_by_participation(times, ev).count() == 2


def test_birthdate_join_keeps_versions_and_race_filter_reports_rows(spark):
    from chronosplit.operators import enrich
    rows = spark.createDataFrame([("a", "R1"), ("b", "R2")], "athlete_id string, race_id string")
    ath = spark.createDataFrame([("a", "1990-01-01"), ("a", "1991-01-01")], "athlete_id string, birthdate string")
    assert enrich.attach_birthdate(rows, ath).count() == 3
    inst = spark.createDataFrame([("R1", T0)], "race_id string, race_instant timestamp")
    got = {r.athlete_id: r.race_instant for r in enrich.attach_race_instant(rows, inst).collect()}
    assert got == {"a": T0, "b": None}
    kept, obs = enrich.filter_race(rows, "R1")
    assert kept.count() == 1 and obs.get["rows"] == 1


def test_duration_round_trip(spark):
    from chronosplit.functions.timefns import duration_to_sec, sec_to_duration
    df = spark.createDataFrame([(1234.567891,), (0.000001,)], "s double")
    back = [r.s for r in df.select(duration_to_sec(sec_to_duration(F.col("s"))).alias("s")).collect()]
    assert back == [1234.567891, 0.000001]


def test_row_checksum_ignores_order_but_not_values(spark):
    from chronosplit.plans.lake import row_checksum
    a = spark.createDataFrame([(1, "x", ["p"]), (2, "y", None), (2, "y", None)], "i int, s string, c array<string>")
    b = spark.createDataFrame([(2, "y", None), (1, "x", ["p"]), (2, "y", None)], a.schema)
    c = spark.createDataFrame([(1, "x", ["q"]), (2, "y", None), (2, "y", None)], a.schema)
    assert row_checksum(a).first() == row_checksum(b).first()
    assert row_checksum(a).first() != row_checksum(c).first()
