"""Membership history: event log, sequencing, exclusions, spans and tenure.

The change log is turned into entry (1) and exit (2) events, numbered per
ticker, cleaned of known-bad history and paired into spans.  Two pairings are
offered:

* ``all_pairs`` reproduces the published tenure mart: every ordered pair of a
  ticker's interior events, whatever their type, becomes a span.  A ticker
  with n events on distinct dates yields n(n+1)/2 spans, so the output grows
  quadratically with one ticker's history by definition.
* ``adjacent`` pairs each entry with the immediately following exit, which is
  linear and what a membership span means.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import INDEX_INCEPTION, has_visible_char, parse_iso_date

ENTRY, EXIT = 1, 2
DAYS_PER_YEAR = 365.25


def membership_events(staged_changes: DataFrame) -> DataFrame:
    """Unpivot each dated change into an entry and an exit event in one scan.

    A side is skipped when its ticker is NULL, empty or only white space;
    tickers are kept exactly as written and repeated rows repeat events.
    """
    sides = F.array(
        F.struct(F.col("added_ticker").alias("ticker"), F.lit(ENTRY).alias("event")),
        F.struct(F.col("removed_ticker").alias("ticker"), F.lit(EXIT).alias("event")),
    )
    return (staged_changes
            .where(F.col("start_date").isNotNull())
            .select(F.col("start_date").alias("event_date"), F.inline(sides))
            .where(has_visible_char("ticker"))
            .select("event_date", "ticker", F.col("event").cast("int").alias("event")))


def sequence_events(events: DataFrame) -> DataFrame:
    """Number each ticker's events by (event_date, event) and add the ticker's
    highest number.  An entry precedes an exit on the same day; identical
    repeated events take consecutive numbers.

    Identical events are first counted (a map-side combine), so the window
    orders one row per (ticker, date, event) - at most two per calendar day -
    and each count is expanded back into its consecutive numbers.
    """
    per_key = events.groupBy("ticker", "event_date", "event").agg(
        F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy("ticker").orderBy("event_date", "event").rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy("ticker")
    keyed = per_key.select(
        "ticker", "event_date", "event", "_c",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).cast("long").alias("_before"),
        F.sum("_c").over(whole).cast("long").alias("max_event_order"))
    numbers = F.sequence(F.col("_before") + 1, F.col("_before") + F.col("_c"))
    return keyed.select("event_date", "ticker", "event",
                        F.explode(numbers).alias("event_order"), "max_event_order")


def exclude_events(sequenced: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop events matched by an exclusion rule, keeping the numbering.

    A rule matches on equal ticker; its NULL ``event_date`` or ``event``
    matches any value.  Exclusion runs after numbering, so survivors may show
    gaps and ``max_event_order`` may name a removed event.
    """
    ru = rules.select(F.col("ticker").alias("_r_ticker"), F.col("event_date").alias("_r_date"),
                      F.col("event").alias("_r_event"))
    cond = ((F.col("ticker") == F.col("_r_ticker"))
            & (F.col("_r_date").isNull() | (F.col("event_date") == F.col("_r_date")))
            & (F.col("_r_event").isNull() | (F.col("event") == F.col("_r_event"))))
    return sequenced.join(ru, cond, "left_anti")


def sequenced_events(staged_changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Events numbered per ticker, then cleaned by the exclusion rules."""
    return exclude_events(sequence_events(membership_events(staged_changes)), rules).select(
        "event_date", "ticker", "event", "event_order", "max_event_order")


def leading_exit_spans(sequenced: DataFrame, inception: _dt.date = INDEX_INCEPTION) -> DataFrame:
    """A ticker whose first (surviving, first-numbered) event is an exit gets a
    span from index inception to that exit."""
    return (sequenced
            .where((F.col("event") == EXIT) & (F.col("event_order") == 1))
            .select("ticker", F.lit(inception).alias("start_date"),
                    F.col("event_date").alias("end_date")))


def interior_events(sequenced: DataFrame) -> DataFrame:
    """Events left after dropping a leading exit and a trailing entry."""
    leading_exit = (F.col("event") == EXIT) & (F.col("event_order") == 1)
    trailing_entry = (F.col("event") == ENTRY) & (F.col("event_order") == F.col("max_event_order"))
    return sequenced.where(~(leading_exit | trailing_entry))


def paired_span_counts(interior: DataFrame) -> DataFrame:
    """Distinct spans of :func:`paired_spans_all` with ``n_spans``, the number
    of event pairs that each stands for.

    Events are first counted per (ticker, date), so the self-join runs on
    distinct dates only.
    """
    per_date = interior.groupBy("ticker", "event_date").agg(F.count(F.lit(1)).alias("n"))
    a = per_date.select("ticker", F.col("event_date").alias("start_date"), F.col("n").alias("n_a"))
    b = per_date.select(F.col("ticker").alias("_b_ticker"), F.col("event_date").alias("end_date"),
                        F.col("n").alias("n_b"))
    pairs = a.join(b, (F.col("ticker") == F.col("_b_ticker"))
                   & (F.col("start_date") <= F.col("end_date")), "inner")
    return pairs.select("ticker", "start_date", "end_date",
                        (F.col("n_a") * F.col("n_b")).alias("n_spans"))


def paired_spans_all(interior: DataFrame) -> DataFrame:
    """Every ordered pair (a, b) of a ticker's interior events with
    a.event_date <= b.event_date (a = b included) as a span."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("n_spans").cast("int")))
    return paired_span_counts(interior).select(
        "ticker", "start_date", "end_date", copies.alias("_copy")).drop("_copy")


def paired_spans_adjacent(interior: DataFrame) -> DataFrame:
    """Each entry paired with the next event of the same ticker when that is
    an exit; order is (event_date, event, event_order).

    Identical repeated events sit next to each other in that order, and only
    the last of them can be followed by a different event, so the pairing runs
    over distinct (ticker, event_date, event) keys: at most two rows per
    calendar day of one ticker reach the window.
    """
    keys = interior.select("ticker", "event_date", "event").distinct()
    w = Window.partitionBy("ticker").orderBy("event_date", "event")
    nxt = keys.select(
        "ticker", "event", "event_date",
        F.lead("event").over(w).alias("next_event"),
        F.lead("event_date").over(w).alias("next_date"))
    return (nxt.where((F.col("event") == ENTRY) & (F.col("next_event") == EXIT))
            .select("ticker", F.col("event_date").alias("start_date"),
                    F.col("next_date").alias("end_date")))


def historical_spans(sequenced: DataFrame, pairing: str = "all_pairs",
                     inception: _dt.date = INDEX_INCEPTION) -> DataFrame:
    """Closed spans: paired interior events plus inception spans."""
    interior = interior_events(sequenced)
    if pairing == "all_pairs":
        paired = paired_spans_all(interior)
    elif pairing == "adjacent":
        paired = paired_spans_adjacent(interior)
    else:
        raise ValueError("pairing must be 'all_pairs' or 'adjacent'")
    return paired.unionByName(leading_exit_spans(sequenced, inception))


def open_spans(staged_members: DataFrame, as_of: _dt.date) -> DataFrame:
    """One open span per member row, from ``date_added`` (strict yyyy-MM-dd,
    else NULL) to ``as_of``."""
    return staged_members.select(
        "ticker", "sector", parse_iso_date("date_added").alias("start_date"),
        F.lit(as_of).alias("end_date"))


def _spans_of_members(spans: DataFrame, constituents: DataFrame) -> DataFrame:
    """Add ``sector`` and ``tenure_in_years`` to the spans of current members."""
    members = constituents.distinct().select(F.col("symbol").alias("ticker"),
                                             F.col("gics_sector").alias("sector"))
    kept = spans.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                       & (F.col("start_date") != F.col("end_date")))
    years = F.datediff("end_date", "start_date") / F.lit(DAYS_PER_YEAR)
    return kept.join(members, "ticker", "inner").withColumn("tenure_in_years", years)


def tenure_counts(sequenced: DataFrame, open_: DataFrame, constituents: DataFrame) -> DataFrame:
    """``tenure_in_years`` and ``n_spans``: how many spans of the all-pairs
    :func:`member_tenure` have each length.  No span is repeated on the way."""
    single = leading_exit_spans(sequenced).unionByName(open_.select("ticker", "start_date", "end_date"))
    spans = paired_span_counts(interior_events(sequenced)).unionByName(
        single.withColumn("n_spans", F.lit(1).cast("long")))
    return (_spans_of_members(spans, constituents)
            .groupBy("tenure_in_years").agg(F.sum("n_spans").alias("n_spans")))


def member_tenure(historical: DataFrame, open_: DataFrame, constituents: DataFrame) -> DataFrame:
    """All spans of current members with ``tenure_in_years``.

    Spans join the distinct member rows by exact ticker for the sector;
    zero-length spans and spans with a NULL date are dropped; duplicates stay.
    """
    spans = historical.select("ticker", "start_date", "end_date").unionByName(
        open_.select("ticker", "start_date", "end_date"))
    return _spans_of_members(spans, constituents).select(
        "ticker", "sector", "start_date", "end_date", "tenure_in_years")
