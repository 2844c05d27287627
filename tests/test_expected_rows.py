"""Operators on small hand-written tables with the rows they must return.  All
companies, prices and dates are made up."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from indexlens.operators import analytics, marts, quality, returns, staging
from indexlens.sources import loading, tables
from indexlens.sources.schemas import CONSTITUENTS, PRICE_BARS

UTC = dt.timezone.utc
D = dt.date
PX = "ticker string, sector string, date date, adj_close double"
DAILY = "ticker string, sector string, date date, daily_return double"
ANNUAL = "ticker string, sector string, year long, pct_change_in_adj_close double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    found, expected = rows(df), sorted(expected, key=repr)
    assert len(found) == len(expected), found
    for a, b in zip(found, expected):
        assert a == tuple(pytest.approx(x) if isinstance(x, float) else x for x in b)


def bar(bar_id, ticker, at, batch, received, adj=1.0, zone="America/New_York"):
    return (bar_id, ticker, dt.datetime(*at, tzinfo=UTC), zone, *[1.0] * 4, adj, 5, 0.0, 0.0, batch,
            dt.datetime(2025, 2, received, tzinfo=UTC))


@pytest.fixture(scope="module")
def bars(spark):
    return spark.createDataFrame([
        bar(1, "A", (2025, 1, 7, 3), 1, 1, 10.0),  # still the 6th in New York
        bar(2, "A", (2025, 1, 6, 5), 1, 1, 11.0), bar(2, "A", (2025, 1, 6, 5), 1, 1, 11.0),
        bar(3, "A", (2025, 1, 6, 5), 2, 2, 12.0), bar(4, "A", (2025, 1, 7, 3), 2, 2, math.nan, "Asia/Tokyo"),
        bar(5, "a", (2025, 1, 6, 5), 2, 1, None)], PRICE_BARS)


def test_missing_tables_read_as_empty(spark, scratch_dir):
    found = tables.read_table(spark, scratch_dir, "price_bars")
    assert found.schema == PRICE_BARS and found.count() == 0


def test_the_first_arrival_of_a_trading_date_is_kept(bars):
    sixth, seventh = D(2025, 1, 6), D(2025, 1, 7)
    same(staging.stage_prices(bars, ["adj_close"]), [("A", sixth, 10.0), ("A", seventh, None), ("a", sixth, None)])
    same(staging.dedup_batch(bars).select("batch_id", "ticker", "date", "bar_id", "adj_close"),
         [(1, "A", sixth, 1, 10.0), (2, "A", sixth, 3, 12.0), (2, "A", seventh, 4, None), (2, "a", sixth, 5, None)])


def member(symbol, sector, added="2020-01-01", security="X"):
    return (symbol, security, sector, "sub", "place", added, 1, "1990", dt.datetime(2026, 7, 1))


def test_members_keep_their_text_and_repeats(spark):
    staged = staging.stage_members(spark.createDataFrame([member("A.B ", None), member("A.B ", None)], CONSTITUENTS))
    assert staged.columns == ["ticker", "company_name", "sector", "sub_industry", "headquarters", "date_added", "cik", "founded"]
    assert rows(staged) == [("A.B ", "X", None, "sub", "place", "2020-01-01", 1, "1990")] * 2


def test_member_prices_match_the_exact_symbol(spark):
    prices = spark.createDataFrame([("A-B", D(2025, 1, 6), 1.0), ("C", D(2025, 1, 6), 2.0), ("c", D(2025, 1, 6), 3.0)],
                                   "ticker string, date date, adj_close double")
    members = spark.createDataFrame([member("A.B", "x"), member("C", None), member("C", None), member("C", "y")], CONSTITUENTS)
    same(returns.member_prices(prices, members), [("C", D(2025, 1, 6), 2.0, None), ("C", D(2025, 1, 6), 2.0, "y")])
    assert ("A-B", D(2025, 1, 6), 1.0, "x") in rows(returns.member_prices(prices, members, normalize=True))


def test_annual_returns_span_gap_years_and_stop_at_missing_closes(spark):
    closes = [("A", "x", D(2019, 6, 3), 50.0), ("A", "x", D(2019, 12, 30), 100.0), ("A", "x", D(2021, 12, 30), 150.0),  # no 2020
              ("A", "x", D(2022, 12, 29), 170.0), ("A", "x", D(2022, 12, 30), None), ("A", "x", D(2023, 12, 29), 200.0),
              ("A", "x", D(2024, 12, 30), 100.0), ("Z", "x", D(2019, 12, 30), 0.0), ("Z", "x", D(2020, 12, 30), 5.0)]
    ends = returns.year_end_close(spark.createDataFrame(closes, PX), ["ticker", "sector"])
    assert ("A", "x", 2022, D(2022, 12, 30), None) in rows(ends)
    series = [("I", D(year, 12, 30), 100.0 * 1.1 ** n) for n, year in enumerate((2018, 2019, 2021, 2024))]
    market = returns.benchmark_annual_return(returns.benchmark_year_end_close(
        spark.createDataFrame(series, "ticker string, date date, adj_close double")))
    same(market, [("I", year, 0.1) for year in (2019, 2021, 2024)])
    same(returns.member_annual_return(ends, market), [("A", "x", 2021, 0.5), ("A", "x", 2024, -0.5)])


@pytest.fixture(scope="module")
def daily(spark):
    own = {"A": [0.2, -0.1, 0.0, 0.1], "UP": [0.1, 0.3], "DOWN": [-0.1], "FLAT": [0.0]}
    return spark.createDataFrame([(t, "x", D(2024, 12, 30) + dt.timedelta(days=i), r) for t, series in own.items()
                                  for i, r in enumerate(series)], DAILY)


def test_day_counts_make_the_win_rate_and_the_gain_loss_ratio(daily):
    assert {r.daily_return_category for r in returns.classify_return(daily).where("ticker = 'A'").collect()} == {
        "up_days", "down_days", "flat_days"}
    same(marts.win_rate(daily), [("A", "x", 0.5), ("UP", "x", 1.0)])
    same(marts.gain_loss_ratio(daily), [("A", "x", 3.0), ("UP", "x", None), ("DOWN", "x", None), ("FLAT", "x", None)])
    same(marts.gain_loss_ratio(daily, "mean").where("ticker = 'A'"), [("A", "x", 1.5)])


def test_volatility_is_annualised_within_calendar_years(daily):
    expected = [("A", "x", 2024, 0.15 * math.sqrt(2) * math.sqrt(252)), ("A", "x", 2025, 0.05 * math.sqrt(2) * math.sqrt(252)),
                ("UP", "x", 2024, 0.1 * math.sqrt(2) * math.sqrt(252)), ("DOWN", "x", 2024, None), ("FLAT", "x", 2024, None)]
    same(marts.annualised_volatility(daily), expected)


def test_members_beat_the_benchmark_only_with_a_higher_return(spark):
    annual = spark.createDataFrame([("A", "x", 2024, 0.3), ("B", None, 2024, 0.1), ("C", "x", 2024, -0.1)], ANNUAL)
    found = marts.return_concentration(annual, spark.createDataFrame([("I", 2024, 0.1)], "ticker string, year long, pct_change_in_adj_close double"))
    same(found, [("A", "x", 2024, 0.3, 0.1, 1), ("B", None, 2024, 0.1, 0.1, 0), ("C", "x", 2024, -0.1, 0.1, 0)])
    same(analytics.benchmark_beat_rate(found), [(2024, 1 / 3)])


def test_sector_shares(spark):
    members = spark.createDataFrame([member("A", "x"), member("A", "x"), member("B", "x "), member("C", None), member("D", "x")], CONSTITUENTS)
    shares = marts.sector_composition(members)
    same(shares, [("x", 2, 0.5), ("x ", 1, 0.25), (None, 1, 0.25)])
    same(analytics.sector_share_ranked(shares), [(1, "x", 0.5), (2, "x ", 0.25), (3, None, 0.25)])


def test_sectors_are_ranked_and_spread_by_volatility(spark):
    values = {"calm": [0.1, 0.3, 0.2], "even": [0.2, 0.2], "wild": [0.9], None: [0.0]}
    vol = spark.createDataFrame([(f"T{i}", s, 2024, v) for s, own in values.items() for i, v in enumerate(own)],
                                "ticker string, sector string, year long, annualised_volatility double")
    same(analytics.sector_volatility_rank(vol), [(2024, "calm", 1.5), (2024, "even", 1.5), (2024, "wild", 3.0)])
    same(analytics.sector_volatility_dispersion(vol), [(2024, "calm", 0.1), (2024, "even", 0.0), (2024, "wild", None)])


def test_requests_start_after_the_watermark(spark):
    members = spark.createDataFrame([member("A.B", "x"), member("NEW", "x")], CONSTITUENTS)
    changes = spark.createDataFrame([("A-B", None), (" ", "OLD")], "added_ticker string, removed_ticker string")
    universe = loading.symbol_universe(members, changes)
    assert rows(universe) == [(" ",), ("A-B",), ("NEW",), ("OLD",)]
    assert (" ",) not in rows(loading.symbol_universe(members, changes, drop_blank=True))
    marks = spark.createDataFrame([("A-B", D(2025, 12, 31)), ("OTHER", D(2020, 1, 1))], "ticker string, last_date date")
    ranges = loading.load_ranges(universe.where("ticker <> ' '"), marks)
    assert rows(ranges) == [("A-B", "incremental", D(2026, 1, 1)), ("NEW", "full", None), ("OLD", "full", None)]
    feed = spark.createDataFrame([("A-B", D(2025, 12, 31)), ("A-B", D(2026, 1, 1)), ("NEW", D(1999, 1, 1)), ("OTHER", D(2026, 1, 1))],
                                 "ticker string, date date")
    assert rows(loading.incremental_extract(feed, ranges)) == [("A-B", D(2026, 1, 1)), ("NEW", D(1999, 1, 1))]


def test_quality_findings(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "b"), (2, None)], "id long, s string")
    assert rows(quality.row_counts({"t": df, "none": df.limit(0)})) == [("none", 0, False), ("t", 5, True)]
    assert rows(quality.null_counts(df, "t", ["id", "s"])) == [("t", "id", 2), ("t", "s", 1)]
    assert rows(quality.duplicate_key_count(df, ["id", "s"])) == [(2,)]
    assert rows(quality.unique_violations(df, "id", "t", "id")) == [("t", "id", "1", 2)]
