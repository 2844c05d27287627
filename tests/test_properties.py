"""Properties of the return series on generated price paths (prices made up
for the test)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from indexlens.operators import marts, returns, staging
from indexlens.sources.schemas import CONSTITUENTS, PRICE_BARS

UTC = dt.timezone.utc


def _bars(seed: int, scale: float = 1.0):
    rng = random.Random(seed)
    rows, bar_id = [], 0
    for ticker in ("AAA", "BBB.B"):
        price = 50.0
        day = dt.datetime(2019, 12, 20, 5, 0, tzinfo=UTC)
        for _ in range(120):
            day += dt.timedelta(days=1 if day.weekday() < 4 else 3)
            price *= math.exp(rng.gauss(0, 0.02))
            bar_id += 1
            p = price * scale
            rows.append((bar_id, ticker.replace(".", "-"), day, "America/New_York", p, p, p, p,
                         p, 1000, 0.0, 0.0, 1, dt.datetime(2025, 6, 2, tzinfo=UTC)))
    return rows


def _members(spark):
    rows = [(t, "x", "Tech", None, None, "2000-01-01", 1, None, None) for t in ("AAA", "BBB-B")]
    return spark.createDataFrame(rows, CONSTITUENTS)


def _daily(spark, rows, partitions=None):
    bars = spark.createDataFrame(rows, PRICE_BARS)
    if partitions:
        bars = bars.repartition(partitions)
    prices = staging.stage_prices(bars, ["adj_close"])
    return returns.daily_log_return(returns.member_prices(prices, _members(spark)))


def test_log_returns_telescope(spark):
    rows = _bars(1)
    daily = _daily(spark, rows).groupBy("ticker").agg({"daily_return": "sum"}).collect()
    for r in daily:
        path = [x[8] for x in rows if x[1] == r.ticker]
        assert r["sum(daily_return)"] == pytest.approx(math.log(path[-1] / path[0]), abs=1e-9)


def test_scaling_prices_changes_no_return(spark):
    a = {(r.ticker, r.date): r.daily_return for r in _daily(spark, _bars(2)).collect()}
    b = {(r.ticker, r.date): r.daily_return for r in _daily(spark, _bars(2, 3.7)).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-12) for k in a)


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = _bars(3)
    base = sorted(tuple(r) for r in marts.annualised_volatility(_daily(spark, rows)).collect())
    other = sorted(tuple(r) for r in
                   marts.annualised_volatility(_daily(spark, rows, partitions)).collect())
    assert len(base) == len(other)
    for x, y in zip(base, other):
        assert x[:3] == y[:3] and x[3] == pytest.approx(y[3], rel=1e-12)
