"""Reports on faults in stored history, on small hand-written tables (all made up)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from indexlens.operators import history, risk

D = dt.date


def day(n):
    return D(2024, 1, 1) + dt.timedelta(days=n)


def test_gaps_lie_between_usable_prices_on_trading_days(spark):
    trading = spark.createDataFrame([(day(n),) for n in (0, 1, 2, 5, 6, 7)], "date date")  # days 3 and 4 are a weekend
    prices = {"WHOLE": {n: 1.0 for n in (0, 1, 2, 5, 6, 7)}, "LATE": {5: 1.0, 7: 2.0}, "ONCE": {2: 1.0},
              "BAD": {0: 1.0, 1: None, 2: math.inf, 4: 9.0, 5: -1.0, 6: math.e, 7: 0.0}}
    rows = [(t, day(n), p) for t, own in prices.items() for n, p in own.items()]
    got = history.price_gaps(spark.createDataFrame(rows, "ticker string, date date, adj_close double"), trading).collect()
    assert sorted(map(tuple, got)) == [("BAD", day(1), day(5), 3, pytest.approx(1)), ("LATE", day(6), day(6), 1, pytest.approx(math.log(2)))]


def test_gaps_of_odd_prices(spark):
    trading = spark.createDataFrame([(day(n),) for n in range(6)], "date date")
    rows = [(None, day(0), 1.0), (None, day(4), 1.0), ("TWICE", day(1), 2.0), ("TWICE", day(1), 2.0), ("TWICE", day(3), 2.0),
            ("TWICE", day(3), 2.0), ("OFF", day(-3), 1.0), ("OFF", day(0), 1.0), ("OFF", day(9), 1.0), ("UNDATED", None, 1.0)]
    schema = "ticker string, date date, adj_close double"
    got = history.price_gaps(spark.createDataFrame(rows, schema), trading).collect()
    assert {tuple(r) for r in got} == {(None, day(1), day(3), 3, 0.0), ("TWICE", day(2), day(2), 1, 0.0)} and len(got) == 2
    assert history.price_gaps(spark.createDataFrame([], schema), trading).collect() == []
    assert history.price_gaps(spark.createDataFrame(rows, schema), trading.limit(0)).collect() == []


def test_renamed_companies_are_found_by_their_letters(spark):
    members = spark.createDataFrame([("Ab & Co.", "N.W"), ("Ab & Co.", "N.W"), ("Solo", "S"), (None, "X")], "security string, symbol string")
    changes = spark.createDataFrame([("AB CO", " OLD ", "solo!", "S"), ("Ünique", "U", "unique", "V"), ("ab-co", " ", "?", "Q")],
                                    "added_security string, added_ticker string, removed_security string, removed_ticker string")
    bars = spark.createDataFrame([("N-W", day(3)), ("N-W", day(1)), ("OLD ", day(0))], "ticker string, date date")
    got = history.ticker_renames(members, changes, bars).collect()
    assert sorted(map(tuple, got)) == [("abco", "N-W", True, day(1), day(3)), ("abco", "OLD", False, None, None)]


def test_membership_is_rebuilt_from_today_backwards(spark):
    events = [("A", D(2000, 5, 1), 1), ("A", D(2000, 5, 1), 1), ("A", D(2003, 5, 1), 2), ("A ", D(2005, 5, 1), 1),
              ("OUT", D(2001, 1, 1), 2),   # a member before it left
              ("TWICE", D(2001, 1, 1), 1), ("TWICE", D(2002, 1, 1), 1), ("TWICE", D(2003, 1, 1), 2),
              ("BACK", D(2004, 1, 1), 2)]  # left, yet is listed today
    sequenced = spark.createDataFrame(events, "ticker string, event_date date, event int")
    listed = spark.createDataFrame([("A",), ("BACK",), ("EVER",), ("EVER",)], "symbol string")
    spans = spark.createDataFrame([("A", D(2005, 5, 1)), ("BACK", None)], "ticker string, start_date date")
    timeline = history.membership_timeline(sequenced, spans, listed)
    members, conflicts = history.members_by_year(timeline), history.contradictory_events(timeline)
    assert sorted(map(tuple, conflicts.collect())) == [("BACK", D(2004, 1, 1), 2), ("TWICE", D(2001, 1, 1), 1)]
    got = {r.year: tuple(r)[1:] for r in history.membership_by_year(timeline, members, conflicts).collect()}
    assert len(got) == 70 and got[1957] == (3, 0, 0, 0)  # OUT, BACK and EVER
    assert got[2000] == (4, 1, 0, 0) and got[2001] == (3, 1, 1, 1) and got[2002] == (4, 1, 0, 0)
    assert got[2003] == (2, 0, 2, 0) and got[2004] == (2, 0, 1, 1) and got[2026] == (3, 0, 0, 0)


def test_adjusted_closes_follow_later_dividends_and_splits(spark):
    at = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [("A", day(0), at(0), 9.0, 100.0, 0.0, 0.0), ("A", day(1), at(0), 9.0, None, 0.0, 0.0),
            ("A", day(2), at(0), 9.0, 80.0, 10.0, 0.0),   # pays a tenth of 100
            ("A", day(3), at(5), 9.0, 50.0, None, 2.0),   # splits; the rows before it came on earlier days
            ("B", day(0), at(5), 1.0, 10.0, 0.0, 0.0), ("B", day(1), at(5), 1.0, 10.0, 99.0, 2.0)]
    got = history.rebuild_adjusted_close(spark.createDataFrame(
        rows, "ticker string, date date, received_at timestamp, adj_close double, close double, dividends double, stock_splits double"))
    assert {(r.ticker, r.date): (r.current_close, r.rebuilt_adj_close) for r in got.collect()} == {
        ("A", day(0)): (50.0, pytest.approx(45.0)), ("A", day(1)): (None, None), ("A", day(2)): (40.0, 40.0),
        ("A", day(3)): (50.0, 50.0), ("B", day(0)): (10.0, 10.0), ("B", day(1)): (10.0, 10.0)}


DAILY = "ticker string, sector string, date date, daily_return double"


def test_members_that_move_alike_have_one_factor(spark):
    moves = [0.1, -0.2, 0.3, 0.05]
    rows = [(t, "x", day(i), a * r) for t, a in (("A", 1.0), ("B", 3.0), ("FLAT", 0.0)) for i, r in enumerate(moves)]
    rows += [("A", "y", day(i), r) for i, r in enumerate(moves)] + [("ONE", "x", day(0), 5.0), ("A", "x", day(9), math.inf)]
    (got,) = risk.market_factor_share(spark.createDataFrame(rows, DAILY)).collect()
    assert tuple(got) == (2024, 2, 4, pytest.approx(1), pytest.approx(1))


def test_market_factor_equals_the_matrix_of_members(spark):
    rng = np.random.default_rng(3)
    returns = rng.normal(size=(12, 40)) + rng.normal(size=40)
    present = rng.random((12, 40)) < 0.8
    rows = [(f"T{t}", "x", day(n), float(returns[t, n])) for t in range(12) for n in range(40) if present[t, n]]
    scaled = np.array([np.where(p, (r - r[p].mean()) / r[p].std(), 0) for r, p in zip(returns, present)])
    values = np.linalg.eigvalsh(scaled @ scaled.T)
    (got,) = risk.market_factor_share(spark.createDataFrame(rows, DAILY).repartition(5)).collect()
    assert (got.n_members, got.n_days) == (12, 40)
    assert got.first_share == pytest.approx(values[-1] / values.sum())
    assert got.effective_factors == pytest.approx(values.sum() ** 2 / (values ** 2).sum())
