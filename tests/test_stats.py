"""Order statistics against brute-force definitions on hand-built values."""

from __future__ import annotations

import random

import numpy as np
import pytest

from indexlens.operators import analytics, stats


def _values(spark, values, group="g"):
    return spark.createDataFrame([(group, v) for v in values], "sector string, x double")


def test_box_stats_example(spark):
    got = stats.box_stats(_values(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), "sector", "x").collect()[0]
    assert (got.q1, got.median, got.q3) == (2.0, 3.0, 4.0)
    assert (got.whisker_lo, got.whisker_hi, got.n_outliers) == (1.0, 4.0, 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_box_stats_match_numpy(spark, seed):
    rng = random.Random(seed)
    vals = [round(rng.lognormvariate(0, 1), 3) for _ in range(rng.randint(1, 60))]
    vals += [vals[0]] * 3 + [50.0]
    got = stats.box_stats(_values(spark, vals), "sector", "x").collect()[0]
    q1, med, q3 = np.percentile(vals, [25, 50, 75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert got.q1 == pytest.approx(q1) and got.median == pytest.approx(med)
    assert got.q3 == pytest.approx(q3)
    assert got.whisker_lo == min(inside) and got.whisker_hi == max(inside)
    assert got.n_outliers == len(vals) - len(inside)


@pytest.mark.parametrize("values", [
    [1.0, 2.0, 2.0, 3.5, 10.0, 0.5],
    [4.2],
    [0.1 * i for i in range(31)],
    [7.0, 7.0, 7.0],
])
def test_histogram_matches_edge_definition(spark, values):
    rows = stats.equal_width_histogram(_values(spark, values + [None]), "x", 30).orderBy("bin").collect()
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / 30.0
    counts = [0] * 30
    for v in values:
        for i in range(30):
            if v >= lo + i * w and (i == 29 or v < lo + (i + 1) * w):
                counts[i] += 1
                break
    assert [r.bin for r in rows] == list(range(30))
    assert [r.n for r in rows] == counts
    assert sum(r.n for r in rows) == len(values)
    assert rows[0].lo == lo and rows[-1].hi == hi


def test_histogram_of_nothing_has_no_rows(spark):
    empty = spark.createDataFrame([], "sector string, x double")
    assert stats.equal_width_histogram(empty, "x").count() == 0


def test_average_rank_ties(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.2), ("c", 0.2), ("d", 0.1)],
                               "ticker string, r double").selectExpr("1 as year", "*")
    got = {r.ticker: r.rank for r in stats.average_rank(df, ["year"], "r", descending=True).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}


def test_top_n_share_with_ties(spark):
    conc = spark.createDataFrame(
        [("a", "s", 2020, 0.5), ("b", "s", 2020, 0.2), ("c", "s", 2020, 0.2), ("d", "s", 2020, 0.1),
         ("e", "s", 2021, -0.3)],
        "ticker string, sector string, year long, pct_change_in_adj_close double")
    ranked = analytics.positive_return_rank(conc)
    got = {r.year: r.share for r in analytics.top_n_return_share(ranked, 2).collect()}
    assert got == {2020: pytest.approx(0.5)}
    totals = [r.total_pos_return for r in ranked.collect()]
    assert totals == pytest.approx([1.0] * 4)


def test_approx_median_rank_is_within_tolerance(spark):
    rng = random.Random(7)
    vals = [rng.random() for _ in range(5000)]
    got = stats.approx_quantiles(_values(spark, vals), "x", [0.5], ["m"]).collect()[0]
    n = len(vals)
    ranks = [i + 1 for i, v in enumerate(sorted(vals)) if v == got.m]
    assert got.n_values == n
    assert any(abs(r - (n + 1) / 2) <= 0.01 * n for r in ranks)


def _skewed(seed, n):
    """Values for two groups; one value holds a third of group 'hot'."""
    rng = random.Random(seed)
    rows = [("hot", 0.25) for _ in range(n // 3)]
    rows += [("hot", round(rng.gauss(0, 1), 4)) for _ in range(n - n // 3)]
    rows += [("cold", round(rng.random(), 2)) for _ in range(n // 10)]
    return rows


def test_exact_quantiles_on_large_skewed_groups(spark):
    rows = _skewed(11, 30000)
    df = spark.createDataFrame(rows, "sector string, x double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.99]
    got = {r.sector: [r[n] for n in ("a", "b", "c", "d", "e")] for r in
           stats.exact_quantiles(df, "x", probs, ["a", "b", "c", "d", "e"], ["sector"]).collect()}
    for g in ("hot", "cold"):
        want = np.percentile([v for k, v in rows if k == g], [p * 100 for p in probs])
        assert got[g] == pytest.approx(list(want), abs=1e-12)


def test_average_rank_on_large_skewed_groups(spark):
    import pandas as pd

    rows = _skewed(5, 20000)
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)],
                               "sector string, x double, id long")
    ranked = stats.average_rank(df, ["sector"], "x", descending=True)
    got = {r.id: r.rank for r in ranked.collect()}
    pdf = pd.DataFrame(rows, columns=["sector", "x"])
    want = pdf.groupby("sector")["x"].rank(method="average", ascending=False)
    assert [got[i] for i in range(len(rows))] == list(want)


def test_global_median_of_nothing_is_one_null_row(spark):
    empty = spark.createDataFrame([], "sector string, x double")
    assert [r.median for r in stats.exact_median(empty, "x").collect()] == [None]


def test_null_groups_and_null_values_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 3.0), (None, 1.0), ("a", None), ("a", 2.0)], "g string, x double")
    medians = {r.g: r.median for r in stats.exact_median(df, "x", ["g"]).collect()}
    assert medians == {None: 2.0, "a": 2.0}
    ranks = {(r.g, r.x): r["rank"] for r in stats.average_rank(df, ["g"], "x").collect()}
    assert ranks == {(None, 3.0): 2.0, (None, 1.0): 1.0, ("a", None): None, ("a", 2.0): 1.0}


def test_matrix_has_the_requested_columns(spark):
    from indexlens.operators.analytics import as_matrix

    long = spark.createDataFrame([("Tech", 2020, 0.2), ("Tech", 2021, 0.3), ("Energy", 2021, 0.4)],
                                 "sector string, year long, m double")
    wide = as_matrix(long, "sector", "year", "m", [2020, 2021, 2022])
    assert wide.columns == ["sector", "2020", "2021", "2022"]
    got = {r.sector: (r["2020"], r["2021"], r["2022"]) for r in wide.collect()}
    assert got == {"Tech": (0.2, 0.3, None), "Energy": (None, 0.4, None)}


@pytest.mark.parametrize("n", [1, 2, 3, 10])
def test_top_n_share_equals_the_full_ranking(spark, n):
    rng = random.Random(n)
    rows = [("t%d" % i, "s", 2000 + i % 3, rng.choice([0.5, 0.2, 0.2, 0.1, 0.3, -0.1, 0.05]))
            for i in range(60)]
    conc = spark.createDataFrame(rows, "ticker string, sector string, year long, "
                                       "pct_change_in_adj_close double")
    full = {r.year: r.share for r in
            analytics.top_n_return_share(analytics.positive_return_rank(conc), n).collect()}
    fast = {r.year: r.share for r in analytics.top_n_share(conc, n).collect()}
    assert fast.keys() == full.keys()
    for y in full:
        assert (fast[y] is None) == (full[y] is None)
        if full[y] is not None:
            assert fast[y] == pytest.approx(full[y], rel=1e-12)
