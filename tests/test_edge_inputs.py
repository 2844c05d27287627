"""Inputs that the usual tables don't hold, with results written out by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np

from indexlens.operators import returns, stats


def test_benchmark_that_changes_its_ticker_has_one_row_per_year(spark):
    day = dt.date
    rows = [("OLD", day(2020, 12, 30), 100.0), ("OLD", day(2021, 3, 1), 105.0), ("NEW", day(2021, 12, 30), 110.0),
            ("NEW", day(2022, 12, 30), None)]
    benchmark = spark.createDataFrame(rows, "ticker string, date date, adj_close double")
    found = returns.benchmark_year_end_close(benchmark).orderBy("year").collect()
    assert [tuple(row) for row in found] == [
        ("OLD", 2020, day(2020, 12, 30), 100.0), ("NEW", 2021, day(2021, 12, 30), 110.0), ("NEW", 2022, day(2022, 12, 30), None)]


def test_approximate_quartiles_are_nearest_ranks(spark):
    sizes = range(25, 121)
    values = spark.createDataFrame([(n, float(i)) for n in sizes for i in range(1, n + 1)], "size long, value double")
    found = stats.approx_quantiles(values, "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["size"]).collect()
    assert len(found) == len(sizes)
    for row in found:
        exact = np.percentile(np.arange(1, row["size"] + 1), [25, 50, 75])
        assert np.abs(np.array([row.q1, row.median, row.q3]) - exact).max() < 1
