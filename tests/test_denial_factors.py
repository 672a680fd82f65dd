"""Odds ratios of denial against a plain Newton fit of the same regression."""

import numpy as np
import pytest

from conftest import data_dir
from wagegrid.plans import denial_factors
from wagegrid.sources.inputs import PETITIONS_DDL


def plain(rows):
    facts = {}
    for r in {tuple(r) for r in rows}:
        year, _, ia, idn, ca, cd, naics, _, state, _, _ = r
        for kind, good, bad in (("Initial", ia, idn), ("Continuing", ca, cd)):
            key = (kind, naics and naics.strip(" "), state and state.strip(" "), str(year))
            had = facts.setdefault(key, [0, 0])
            had[0] += good or 0
            had[1] += bad or 0
    facts = {k: v for k, v in facts.items() if sum(v)}
    totals = [{} for _ in range(4)]
    for key, (good, bad) in facts.items():
        for t, value in zip(totals, key):
            had = t.setdefault(value, [0, 0])
            had[0] += good + bad
            had[1] += bad
    columns = {}
    for i, t in enumerate(totals):
        for value in sorted(t, key=lambda v: (-t[v][0], v is None, v or ""))[1:]:
            columns[i, value] = len(columns) + 1
    x = np.zeros((len(facts), len(columns) + 1))
    x[:, 0] = 1
    for row, key in enumerate(facts):
        for i, value in enumerate(key):
            if (i, value) in columns:
                x[row, columns[i, value]] = 1
    n, y = (np.array([f(v) for v in facts.values()], float) for f in (sum, lambda v: v[1]))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq(x.T @ (x * (n * p * (1 - p))[:, None]), x.T @ (y - n * p), rcond=None)[0]
    names = denial_factors.TRAITS
    return {(names[i], v): (t[v][0], t[v][1] / t[v][0], float(np.exp(w[columns[i, v]])) if (i, v) in columns else 1.0)
            for i, t in enumerate(totals) for v in t}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_a_plain_fit(spark, folder):
    source = data_dir(folder)
    want = plain(spark.read.parquet(f"{source}/employer_petitions.parquet").collect())
    got = {(r["trait"], r["value"]): r for r in denial_factors.run_denial_factors(spark, source).collect()}
    assert set(got) == set(want)
    for key, (petitions, rate, ratio) in want.items():
        r = got[key]
        assert r["petitions"] == petitions and r["denial_rate"] == pytest.approx(rate)
        if 0 < rate < 1:
            assert r["odds_ratio"] == pytest.approx(ratio, rel=1e-4), key


def test_tables_without_a_choice(spark):
    assert denial_factors.denial_factors(spark.createDataFrame([], PETITIONS_DDL)).count() == 0
    one = spark.createDataFrame([(2010, "A", 5, 0, None, None, "54", None, None, None, None)], PETITIONS_DDL)
    assert {(r["petitions"], r["odds_ratio"]) for r in denial_factors.denial_factors(one).collect()} == {(5, 1.0)}
