"""Risk and bias reports on small hand-written series (all made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from indexlens.operators import analytics, bias, risk

PX = "ticker string, sector string, date date, adj_close double"


def day(n, year=2024):
    return dt.date(year, 1, 1) + dt.timedelta(days=n)


def test_drawdown_follows_the_high_of_its_own_year(spark):
    rows = [("A", "x", day(i), p) for i, p in enumerate([100.0, None, 120.0, 0.0, 90.0, 150.0, 130.0])]
    rows += [("A", "x", day(1, 2025), 10.0), ("B", None, day(0), 5.0), ("B", None, day(1), 6.0), ("C", "x", day(0), None)]
    got = {(r.ticker, r.sector, r.year): r.max_drawdown for r in risk.max_drawdown(spark.createDataFrame(rows, PX)).collect()}
    assert got == {("A", "x", 2024): 0.25, ("A", "x", 2025): 0.0, ("B", None, 2024): 0.0}


def test_beta_and_correlation_with_the_benchmark(spark):
    market = [0.01, -0.02, 0.03, 0.0]
    series = {"same": market, "twice": [2 * r for r in market], "flat": [0.01] * 4, "one": market[:1]}
    daily = [(t, "x", day(i), r) for t, own in series.items() for i, r in enumerate(own)]
    daily += [("late", "x", day(i, 2025), 0.1 * i) for i in range(3)] + [("same", "x", day(40), 9.0)]
    bench = [(day(i), r) for i, r in enumerate(market)] + [(day(i, 2025), 0.02) for i in range(3)]
    got = {r.ticker: r for r in risk.member_beta(
        spark.createDataFrame(daily, "ticker string, sector string, date date, daily_return double"),
        spark.createDataFrame(bench, "date date, daily_return double")).collect()}
    assert (got["same"].n_days, got["same"].beta, got["same"].correlation) == (4, pytest.approx(1), pytest.approx(1))
    assert got["twice"].beta == pytest.approx(2)
    assert (got["flat"].beta, got["flat"].correlation) == (pytest.approx(0), None)
    assert (got["one"].n_days, got["one"].beta, got["one"].correlation) == (1, None, None)
    assert (got["late"].n_days, got["late"].beta, got["late"].correlation) == (3, None, None)


def test_one_series_skips_missing_prices(spark):
    rows = [(day(0), 1.0), (day(1), 2.0), (day(2), None), (day(3), 4.0), (day(4), 4.0)]
    got = risk.series_log_return(spark.createDataFrame(rows, "date date, adj_close double")).collect()
    assert sorted(map(tuple, got)) == [(day(1), math.log(2)), (day(4), 0.0)]


def test_sector_pairs_appear_once(spark):
    own = {"Oil": [1.0, 2.0, 4.0], "Tech": [2.0, 4.0, 8.0], "oil": [3.0, 3.0, 3.0], None: [1.0, 5.0, 2.0]}
    rows = [(t, s, day(i), r + bump) for s, series in own.items() for i, r in enumerate(series) for t, bump in (("a", -1.0), ("b", 1.0))]
    rows.append(("c", "Gas", day(0), 1.0))
    got = {(r.sector_a, r.sector_b): (r.n_days, r.correlation) for r in risk.sector_correlation(
        spark.createDataFrame(rows, "ticker string, sector string, date date, daily_return double")).collect()}
    assert got == {("Oil", "Tech"): (3, pytest.approx(1)), ("Oil", "oil"): (3, None), ("Tech", "oil"): (3, None),
                   ("Gas", "Oil"): (1, None), ("Gas", "Tech"): (1, None), ("Gas", "oil"): (1, None)}


def test_the_matrix_has_a_column_for_each_year(spark):
    medians = spark.createDataFrame([("x", 2020, 0.1), ("x", 2022, 0.2), ("y", 2022, 0.3)], "sector string, year long, m double")
    matrix = analytics.as_matrix(medians, "sector", "year", "m", [2020, 2022])
    assert matrix.columns == ["sector", "2020", "2022"]
    assert sorted(map(tuple, matrix.collect())) == [("x", 0.1, 0.2), ("y", None, 0.3)]


SPANS = "ticker string, start_date date, end_date date"


def test_a_span_counts_for_the_years_that_begin_in_it(spark):
    spans = [("A.B", dt.date(2019, 12, 31), dt.date(2020, 12, 31)), ("A.B", dt.date(2019, 5, 1), dt.date(2021, 1, 1)),
             ("C", dt.date(2020, 1, 1), dt.date(2020, 12, 31)), ("D", None, dt.date(2021, 1, 1)), ("D", dt.date(2019, 1, 1), None)]
    got = sorted(map(tuple, bias.years_of_membership(spark.createDataFrame(spans, SPANS)).collect()))
    assert got == [("A-B", 2020), ("A-B", 2021)]


def test_survivorship_compares_members_then_and_today(spark):
    spans = spark.createDataFrame([("OLD", dt.date(2018, 1, 1), dt.date(2020, 6, 1)), ("OLD", dt.date(2018, 1, 1), dt.date(2020, 6, 1)),
                                   ("GONE", dt.date(2018, 1, 1), dt.date(2020, 6, 1)), ("N.W", dt.date(2020, 2, 1), dt.date(2026, 7, 1))], SPANS)
    members = spark.createDataFrame([("N.W",), ("N.W",)], "symbol string")
    annual = spark.createDataFrame([("OLD", 2020, -0.5), ("N-W", 2020, 1.0), ("N-W", 2021, 0.2), ("OLD", 2021, 9.0)],
                                   "ticker string, year long, pct_change_in_adj_close double")
    years = spark.createDataFrame([(y,) for y in (1999, 2020, 2021)], "year long")
    got = sorted(map(tuple, bias.survivorship_report(spans, members, annual, years).collect()))
    assert got == [(1999, 0, 0, None, None), (2020, 2, 1, -0.5, 1.0), (2021, 1, 1, 0.2, 0.2)]


def _effect(spark, events, prices, bench):
    return {r.day_offset: tuple(r)[1:] for r in bias.inclusion_effect(
        spark.createDataFrame(events, "event_date date, ticker string, event int"),
        spark.createDataFrame(prices, "ticker string, date date, adj_close double"),
        spark.createDataFrame(bench, "date date, daily_return double")).collect()}


def test_inclusion_effect_counts_trading_days(spark):
    # weekdays 0, 1, 4, 5: the addition on day 2 takes effect on day 4
    prices = [(t, day(n), p) for t in ("A-B", "LATE") for n, p in ((0, 1.0), (1, 1.0), (4, math.e), (5, None), (6, 2.0))]
    bench = [(day(n), 0.25) for n in (1, 4, 5, 6)]
    events = [(day(2), "A.B", 1), (day(2), "A-B", 1), (day(4), "A.B", 2), (day(0), "LATE", 1), (day(9), "LATE", 1), (day(1), "NONE", 1)]
    got = _effect(spark, events, prices, bench)
    assert len(got) == 41
    assert got[-1] == (1, -0.25, -0.25) and got[0] == (1, pytest.approx(0.75), pytest.approx(0.5))
    assert got[-2] == (0, None, 0.0) and got[1] == (0, None, pytest.approx(0.5)) and got[20][0] == 0


def test_inclusion_effect_without_events(spark):
    assert _effect(spark, [], [("A", day(0), 1.0)], []) == {n: (0, None, 0.0) for n in range(-20, 21)}


def test_inclusion_effect_equals_each_addition_taken_alone(spark):
    rng = random.Random(4)
    prices = {t: {day(n): rng.choice([None, 0.0, *map(float, range(1, 9))]) for n in rng.sample(range(300), size)}
              for t, size in (("A-B", 220), ("C", 90), ("D", 30), ("E", 1), (None, 60))}
    bench = {day(n): rng.random() for n in range(300) if n % 7}
    # several additions may fall within a few days, or between the same two dates
    events = [(day(rng.choice([40, 41, 42, rng.randrange(320)])), t, rng.choice([1, 1, 2])) for t in ("A.B", "A-B", "C", "D", "E", "F") for _ in range(9)]
    found = {n: [] for n in range(-20, 21)}
    for date, ticker in {(date, t.replace(".", "-")) for date, t, event in events if event == 1}:
        own = sorted(prices.get(ticker, {}))
        zero = sum(d < date for d in own)
        for offset in found if 0 < zero < len(own) else ():
            at = zero + offset
            if 0 < at < len(own) and own[at] in bench and prices[ticker][own[at]] and prices[ticker][own[at - 1]]:
                found[offset].append(math.log(prices[ticker][own[at]] / prices[ticker][own[at - 1]]) - bench[own[at]])
    got = _effect(spark, events, [(t, d, p) for t, own in prices.items() for d, p in own.items()], list(bench.items()))
    assert {n: x[0] for n, x in got.items()} == {n: len(x) for n, x in found.items()}
    assert [x[1] for _, x in sorted(got.items())] == pytest.approx([sum(x) / len(x) for x in found.values()])


def test_resent_equal_prices_are_no_restatement(spark):
    at = lambda n: dt.datetime(2025, 1, 1) + dt.timedelta(days=n)
    rows = [("A", day(0), at(0), 1, 10.0), ("A", day(0), at(1), 2, 12.0), ("A", day(0), at(2), 3, 10.0),  # back to the first
            ("A", day(1), at(0), 4, 10.0), ("A", day(1), at(0), 4, 10.0), ("A", day(1), at(3), 5, 11.0),
            ("A", day(2), at(0), 6, 0.0), ("A", day(2), at(1), 7, 5.0), ("A", day(3), at(0), 8, None), ("A", day(3), at(1), 9, 5.0),
            ("B", day(0), at(0), 10, 1.0), ("B", day(0), at(5), 11, 1.0)]
    got = bias.restated_prices(spark.createDataFrame(
        rows, "ticker string, date date, received_at timestamp, bar_id long, adj_close double")).collect()
    assert [tuple(r) for r in got] == [("A", 4, 2, day(1), day(2), pytest.approx(0.1))]
