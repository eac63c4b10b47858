"""The tuned imputation over all races at once, against comparing every pair of rows."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pytest

from chronosplit.config import GRID_K, MODEL_SPLITS
from chronosplit.plans import reference_sql as ref
from chronosplit.plans.imputation import run_knn_impute_pooled_run
from chronosplit.session import lake_path
from tests.conftest import data_dir, duck_for


def pooled_by_all_pairs(folder: str) -> tuple[tuple[int, str], dict]:
    rows = duck_for(folder).execute(ref.SPLIT_MATRIX).df()
    seconds = rows[list(MODEL_SPLITS)].to_numpy(float)
    mean, scale = np.nanmean(seconds, axis=0), np.nanstd(seconds, axis=0)
    whole = ~np.isnan(seconds).any(axis=1)
    seconds, keys = seconds[whole], [tuple(k) for k in rows.loc[whole, ["athlete_id", "race_id", "event_id"]].to_numpy()]
    z = (seconds - mean) / scale
    drawn = sorted(range(len(keys)), key=lambda i: md5("|".join(("42", *keys[i])).encode()).hexdigest())
    cells = {i: int(md5("|".join(("42|c", *keys[i])).encode()).hexdigest()[:8], 16) % 5
             for i in drawn[:max(1, int(0.05 * len(keys)))]}
    masked = z.copy()
    for i, s in cells.items():
        masked[i, s] = np.nan
    errors = {(k, w): {} for k in GRID_K for w in ("uniform", "distance")}
    for i, s in cells.items():
        both = ~np.isnan(masked) & ~np.isnan(masked[i])
        squares = 5 / np.maximum(both.sum(1), 1) * np.where(both, (masked - masked[i]) ** 2, 0).sum(1)
        donors = [j for j in range(len(keys)) if j != i and not np.isnan(masked[j, s]) and both[j].any()]
        donors.sort(key=lambda j: (round(squares[j], 9), keys[j]))
        for k, weights in errors:
            near = donors[:k]
            far, values = np.sqrt(squares[near]), masked[near, s]
            if weights == "uniform":
                value = values.mean()
            elif (far == 0).any():
                value = values[far == 0].mean()
            else:
                value = (values / far).sum() / (1 / far).sum()
            errors[k, weights][i] = abs(value * scale[s] + mean[s] - seconds[i, s])
    best = min(errors, key=lambda x: (round(np.mean(list(errors[x].values())), 6), x[0], x[1] != "uniform"))
    table = {}
    for split in (*MODEL_SPLITS, "ALL"):
        of = [i for i, s in cells.items() if split in ("ALL", MODEL_SPLITS[s])]
        true = [seconds[i, cells[i]] for i in of]
        table[split] = (len(of), *((np.mean([errors[best][i] for i in of]), min(true), max(true)) if of else (None,) * 3))
    return best, table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pooled_run_equals_comparing_all_pairs(spark, folder):
    best, want = pooled_by_all_pairs(data_dir(folder))
    got = run_knn_impute_pooled_run(spark, data_dir(folder)).collect()
    assert {(r["best_k"], r["best_weights"]) for r in got} == {best} and len(got) == 6
    for row in got:
        assert tuple(row)[3:] == pytest.approx(want[row["split"]])
    assert spark.read.parquet(lake_path(spark, "pooled_run", "plot_points")).count() == want["ALL"][0]
    assert spark.read.parquet(lake_path(spark, "pooled_run", "grid_scores")).count() == 10
