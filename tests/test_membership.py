"""Membership spans on small hand-built change logs (tickers made up for the test)."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter

import pytest

from indexlens.operators import analytics, membership, staging

D = dt.date


def _changes(spark, rows):
    return spark.createDataFrame(
        [(d, a, None, r, None, "why", None) for d, a, r in rows],
        "effective_date string, added_ticker string, added_security string, "
        "removed_ticker string, removed_security string, reason string, "
        "scraped_at timestamp_ntz")


def _rules(spark, rows=()):
    return spark.createDataFrame(list(rows), "ticker string, event_date date, event int")


def _spans(df):
    return sorted((r.ticker, r.start_date, r.end_date) for r in df.collect())


def _sequenced(spark, rows, rules=()):
    return membership.sequenced_events(staging.stage_changes(_changes(spark, rows)),
                                       _rules(spark, rules))


IN_OUT_IN_OUT = [("January 1, 2000", "AAA", None), ("January 1, 2005", None, "AAA"),
                 ("January 1, 2010", "AAA", None), ("January 1, 2015", None, "AAA")]


def test_all_pairs_versus_adjacent(spark):
    seq = _sequenced(spark, IN_OUT_IN_OUT)
    interior = membership.interior_events(seq)
    all_pairs = _spans(membership.paired_spans_all(interior))
    nonzero = [s for s in all_pairs if s[1] != s[2]]
    assert len(all_pairs) == 10 and len(nonzero) == 6
    assert _spans(membership.paired_spans_adjacent(interior)) == [
        ("AAA", D(2000, 1, 1), D(2005, 1, 1)), ("AAA", D(2010, 1, 1), D(2015, 1, 1))]


def test_repeated_events_multiply_pairs(spark):
    rows = IN_OUT_IN_OUT[:2] + [IN_OUT_IN_OUT[1]]
    seq = _sequenced(spark, rows)
    pairs = _spans(membership.paired_spans_all(membership.interior_events(seq)))
    # entry on 2000 and two identical exits on 2005 (the first is interior)
    by_hand = [("AAA", D(2000, 1, 1), D(2000, 1, 1)), ("AAA", D(2000, 1, 1), D(2005, 1, 1)),
               ("AAA", D(2000, 1, 1), D(2005, 1, 1)), ("AAA", D(2005, 1, 1), D(2005, 1, 1)),
               ("AAA", D(2005, 1, 1), D(2005, 1, 1)), ("AAA", D(2005, 1, 1), D(2005, 1, 1)),
               ("AAA", D(2005, 1, 1), D(2005, 1, 1))]
    assert pairs == by_hand


def test_leading_exit_and_exclusions(spark):
    rows = [("June 1, 1990", None, "BBB"), ("June 1, 1995", "BBB", None),
            ("June 1, 1999", "CCC", "DDD"), ("Jun 2, 2001", "EEE", None),
            ("July 1, 2001", " ", " ")]
    seq = _sequenced(spark, rows, rules=[("DDD", None, None), ("CCC", D(1999, 6, 1), 1)])
    tickers = sorted({r.ticker for r in seq.collect()})
    assert tickers == ["BBB"]
    assert _spans(membership.leading_exit_spans(seq)) == [("BBB", D(1957, 3, 4), D(1990, 6, 1))]
    orders = sorted((r.event_order, r.max_event_order) for r in seq.collect())
    assert orders == [(1, 2), (2, 2)]


def test_exclusion_keeps_numbering_gaps(spark):
    rows = [("June 1, 1990", "FFF", None), ("June 1, 1995", None, "FFF"),
            ("June 1, 1999", "FFF", None)]
    seq = _sequenced(spark, rows, rules=[("FFF", D(1995, 6, 1), 2)])
    got = sorted((r.event_date, r.event_order, r.max_event_order) for r in seq.collect())
    assert got == [(D(1990, 6, 1), 1, 3), (D(1999, 6, 1), 3, 3)]


def test_tenure_drops_zero_length_and_non_members(spark):
    members = spark.createDataFrame(
        [("AAA", "Sec", "Tech", None, None, "2020-01-01", 1, None, None),
         ("AAA", "Sec", "Tech", None, None, "2020-01-01", 1, None, None),
         ("ZZZ", "Sec", "Tech", None, None, "2001", 2, None, None)],
        "symbol string, security string, gics_sector string, gics_sub_industry string, "
        "headquarters_location string, date_added string, cik long, founded string, "
        "scraped_at timestamp_ntz")
    seq = _sequenced(spark, IN_OUT_IN_OUT)
    hist = membership.historical_spans(seq, "adjacent")
    open_ = membership.open_spans(staging.stage_members(members), D(2026, 7, 1))
    tenure = membership.member_tenure(hist, open_, members).collect()
    spans = sorted((r.start_date, r.end_date, round(r.tenure_in_years, 4)) for r in tenure)
    # two open spans from the repeated member row, joined to one distinct member row
    assert spans == [(D(2000, 1, 1), D(2005, 1, 1), round(1827 / 365.25, 4)),
                     (D(2010, 1, 1), D(2015, 1, 1), round(1826 / 365.25, 4)),
                     (D(2020, 1, 1), D(2026, 7, 1), round(2373 / 365.25, 4)),
                     (D(2020, 1, 1), D(2026, 7, 1), round(2373 / 365.25, 4))]


def test_prices_within_spans_keep_each_day_once(spark):
    from indexlens.operators import returns

    prices = spark.createDataFrame(
        [("AAA", D(2000, 1, d), float(d), "Tech") for d in range(1, 11)]
        + [("BBB", D(2000, 1, 5), 1.0, "Tech")],
        "ticker string, date date, adj_close double, sector string")
    spans = spark.createDataFrame(
        [("AAA", D(2000, 1, 2), D(2000, 1, 5)), ("AAA", D(2000, 1, 4), D(2000, 1, 7)),
         ("AAA", None, D(2000, 1, 10)), ("BBB", D(2000, 1, 5), D(2000, 1, 5))],
        "ticker string, start_date date, end_date date")
    kept = sorted((r.ticker, r.date.day) for r in
                  returns.prices_within_spans(prices, spans).collect())
    assert kept == [("AAA", d) for d in range(2, 7)]


def test_adjacent_pairing_with_repeated_entries(spark):
    rows = [("January 1, 2000", "AAA", None), ("January 1, 2000", "AAA", None),
            ("January 1, 2005", None, "AAA"), ("January 1, 2010", "AAA", None)]
    interior = membership.interior_events(_sequenced(spark, rows))
    # entry, entry, exit: only the second entry is followed by the exit
    assert _spans(membership.paired_spans_adjacent(interior)) == [
        ("AAA", D(2000, 1, 1), D(2005, 1, 1))]


def test_tenure_counts_equal_the_repeated_spans(spark):
    d = D
    events = [("A", d(2001, 1, 1), 1)] * 3 + [("A", d(2004, 1, 1), 2)] * 2 + [
        ("A", d(2009, 1, 1), 1), ("B", d(1990, 1, 1), 2), ("C", d(2000, 1, 1), 1), ("C", d(2002, 1, 1), 2)]
    sequenced = membership.sequence_events(spark.createDataFrame(events, "ticker string, event_date date, event int"))
    open_ = spark.createDataFrame([("A", "X", d(2009, 1, 1), d(2020, 1, 1)), ("B", "X", None, d(2020, 1, 1))],
                                  "ticker string, sector string, start_date date, end_date date")
    members = spark.createDataFrame([("A", "X"), ("B", "X")], "symbol string, gics_sector string")
    spans = membership.member_tenure(membership.historical_spans(sequenced), open_, members)
    counts = membership.tenure_counts(sequenced, open_, members)
    expected = Counter(r.tenure_in_years for r in spans.collect())
    assert {r.tenure_in_years: r.n_spans for r in counts.collect()} == expected
    assert max(expected.values()) == 6
    assert analytics.tenure_median(counts).first()["median"] == pytest.approx(statistics.median(expected.elements()))
