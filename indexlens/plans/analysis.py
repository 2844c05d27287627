"""Analysis jobs: returns, marts and cross-sectional statistics.

Each function reads the raw tables it needs from ``tables_dir`` and composes the
operators into one lazy plan.  Shared steps (staged prices, daily returns) are
ordinary functions, so Catalyst sees and optimises the whole chain: only the
price columns a job uses are read from Parquet.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from indexlens.operators import analytics, marts, membership, returns, staging
from indexlens.session import materialize
from indexlens.sources.tables import RawTables

#: Date the current member snapshot describes; open spans end here.
SNAPSHOT_AS_OF = _dt.date(2026, 7, 1)


# --- shared steps ---------------------------------------------------------

def staged_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_prices(RawTables(spark, tables_dir).price_bars, ["adj_close"])


def member_prices_of(spark: SparkSession, tables_dir: str, normalize: bool = False) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return returns.member_prices(staged_prices(spark, tables_dir), t.constituents, normalize)


def daily_returns_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.daily_log_return(member_prices_of(spark, tables_dir))


def benchmark_year_end_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    bench = staging.dedup_benchmark(RawTables(spark, tables_dir).benchmark_bars,
                                    ["ticker", "adj_close"])
    return returns.benchmark_year_end_close(bench)


def benchmark_annual_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.benchmark_annual_return(benchmark_year_end_of(spark, tables_dir))


def member_year_end_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns.year_end_close(member_prices_of(spark, tables_dir), ["ticker", "sector"]).select(
        "ticker", "sector", "year", "date", "adj_close")


def member_annual_of(spark: SparkSession, tables_dir: str,
                     bench_annual: DataFrame | None = None) -> DataFrame:
    bench = bench_annual if bench_annual is not None else benchmark_annual_of(spark, tables_dir)
    return returns.member_annual_return(member_year_end_of(spark, tables_dir), bench)


def concentration_of(spark: SparkSession, tables_dir: str,
                     bench_annual: DataFrame | None = None) -> DataFrame:
    bench = bench_annual if bench_annual is not None else benchmark_annual_of(spark, tables_dir)
    return marts.return_concentration(member_annual_of(spark, tables_dir, bench), bench)


def volatility_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.annualised_volatility(daily_returns_of(spark, tables_dir))


def sequenced_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = RawTables(spark, tables_dir)
    return membership.sequenced_events(staging.stage_changes(t.index_changes), t.event_exclusions)


def tenure_of(spark: SparkSession, tables_dir: str, pairing: str = "all_pairs",
              as_of: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    t = RawTables(spark, tables_dir)
    hist = membership.historical_spans(sequenced_of(spark, tables_dir), pairing)
    open_ = membership.open_spans(staging.stage_members(t.constituents), as_of)
    return membership.member_tenure(hist, open_, t.constituents)


def tenure_counts_of(spark: SparkSession, tables_dir: str,
                     as_of: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    t = RawTables(spark, tables_dir)
    open_ = membership.open_spans(staging.stage_members(t.constituents), as_of)
    return membership.tenure_counts(sequenced_of(spark, tables_dir), open_, t.constituents)


# --- staging ----------------------------------------------------------------

def stage_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member snapshot under analysis names."""
    return staging.stage_members(RawTables(spark, tables_dir).constituents)


def stage_changes_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Change log with parsed dates (lenient unless ``strict``)."""
    return staging.stage_changes(RawTables(spark, tables_dir).index_changes, strict=strict)


def change_date_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-date texts that do not parse, with row counts."""
    return staging.change_date_parse_failures(RawTables(spark, tables_dir).index_changes)


def conform_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed bar with its trading date."""
    bars = staging.conform_bars(RawTables(spark, tables_dir).price_bars)
    return bars.select("bar_id", "ticker", "date", "adj_close")


def dedup_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival per (batch, ticker, date)."""
    return staging.dedup_batch(RawTables(spark, tables_dir).price_bars)


def stage_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ticker and trading date, first arrival winning."""
    return staging.stage_prices(RawTables(spark, tables_dir).price_bars)


def stage_benchmark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark rows dated in New York, not deduplicated."""
    return staging.stage_benchmark(RawTables(spark, tables_dir).benchmark_bars)


# --- returns ----------------------------------------------------------------

def member_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members' daily closes, exact ticker match."""
    return member_prices_of(spark, tables_dir)


def member_prices_normalized_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current members' daily closes, symbols in provider spelling."""
    return member_prices_of(spark, tables_dir, normalize=True)


def daily_log_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily log returns of current members."""
    return daily_returns_of(spark, tables_dir)


def classify_daily_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily returns labelled up, down or flat."""
    return returns.classify_return(daily_returns_of(spark, tables_dir))


def member_year_end_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last stored close of each member in each year."""
    return member_year_end_of(spark, tables_dir)


def benchmark_year_end_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last benchmark close in each year."""
    return benchmark_year_end_of(spark, tables_dir)


def benchmark_annual_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark year-over-year return."""
    return benchmark_annual_of(spark, tables_dir)


def member_annual_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members' year-over-year returns in benchmark years."""
    return member_annual_of(spark, tables_dir)


def member_prices_in_index_job(spark: SparkSession, tables_dir: str,
                               as_of: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Current members' daily closes on the dates they were index members:
    adjacent entry-to-exit spans, inception spans and the open span from the
    date added to the snapshot date."""
    t = RawTables(spark, tables_dir)
    closed = membership.historical_spans(sequenced_of(spark, tables_dir), "adjacent")
    open_ = membership.open_spans(staging.stage_members(t.constituents), as_of)
    spans = closed.unionByName(open_.select("ticker", "start_date", "end_date"))
    return returns.prices_within_spans(member_prices_of(spark, tables_dir), spans)


# --- marts ------------------------------------------------------------------

def annualised_volatility_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualised volatility per member and year."""
    return volatility_of(spark, tables_dir)


def win_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of up days per member."""
    return marts.win_rate(daily_returns_of(spark, tables_dir))


def gain_loss_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed gains over summed losses per member."""
    return marts.gain_loss_ratio(daily_returns_of(spark, tables_dir))


def gain_loss_ratio_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average gain over average loss per member."""
    return marts.gain_loss_ratio(daily_returns_of(spark, tables_dir), stat="mean")


def member_return_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, win rate and gain/loss ratio per member."""
    return marts.member_return_profile(daily_returns_of(spark, tables_dir))


def rolling_volatility_job(spark: SparkSession, tables_dir: str, window: int = 63) -> DataFrame:
    """63-day rolling annualised volatility per member."""
    return marts.rolling_volatility(daily_returns_of(spark, tables_dir), window)


def sector_equal_weight_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-weighted daily return per sector."""
    return marts.sector_equal_weight_return(daily_returns_of(spark, tables_dir))


def return_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member-year returns against the benchmark."""
    return concentration_of(spark, tables_dir)


def sector_composition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per sector and their share, published as the temporary view
    ``sector_composition``."""
    composition = marts.sector_composition(RawTables(spark, tables_dir).constituents)
    composition.createOrReplaceTempView("sector_composition")
    return spark.table("sector_composition")


# --- membership -------------------------------------------------------------

def membership_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry and exit events from the change log."""
    t = RawTables(spark, tables_dir)
    return membership.membership_events(staging.stage_changes(t.index_changes))


def sequenced_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered events after exclusions."""
    return sequenced_of(spark, tables_dir)


def leading_exit_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inception spans of tickers whose history starts with an exit."""
    return membership.leading_exit_spans(sequenced_of(spark, tables_dir))


def interior_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events without a leading exit or a trailing entry."""
    return membership.interior_events(sequenced_of(spark, tables_dir)).select(
        "event_date", "ticker", "event")


def paired_spans_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans from every ordered pair of interior events."""
    return membership.paired_spans_all(membership.interior_events(sequenced_of(spark, tables_dir)))


def paired_spans_adjacent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans from each entry to the immediately following exit."""
    return membership.paired_spans_adjacent(
        membership.interior_events(sequenced_of(spark, tables_dir)))


def historical_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed spans: all pairs plus inception spans."""
    return membership.historical_spans(sequenced_of(spark, tables_dir))


def open_spans_job(spark: SparkSession, tables_dir: str,
                   as_of: _dt.date = SNAPSHOT_AS_OF) -> DataFrame:
    """Open spans of current members up to the snapshot date."""
    t = RawTables(spark, tables_dir)
    return membership.open_spans(staging.stage_members(t.constituents), as_of)


def member_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure mart, all-pairs spans."""
    return tenure_of(spark, tables_dir)


def member_tenure_adjacent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure mart, adjacent entry-to-exit spans."""
    return tenure_of(spark, tables_dir, pairing="adjacent")


# --- cross-sectional analytics ---------------------------------------------

def sector_volatility_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sector_volatility_median(materialize(volatility_of(spark, tables_dir)))


def sector_volatility_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sector_volatility_median_approx(volatility_of(spark, tables_dir))


def sector_volatility_dispersion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sector_volatility_dispersion(volatility_of(spark, tables_dir))


def sector_volatility_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sector_volatility_rank(materialize(volatility_of(spark, tables_dir)))


def tenure_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tenure_histogram(materialize(tenure_counts_of(spark, tables_dir)))


def tenure_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tenure_median(tenure_counts_of(spark, tables_dir))


def tenure_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tenure_median_approx(tenure_of(spark, tables_dir))


def gain_loss_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gain_loss_histogram(materialize(marts.gain_loss_ratio(
        daily_returns_of(spark, tables_dir))))


def gain_loss_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gain_loss_median(materialize(marts.gain_loss_ratio(
        daily_returns_of(spark, tables_dir))))


def gain_loss_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gain_loss_box_stats(materialize(marts.gain_loss_ratio(
        daily_returns_of(spark, tables_dir))))


def gain_loss_box_stats_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.gain_loss_box_stats_approx(
        marts.gain_loss_ratio(daily_returns_of(spark, tables_dir)))


def win_rate_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.win_rate_box_stats(materialize(marts.win_rate(daily_returns_of(spark, tables_dir))))


def positive_return_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.positive_return_rank(materialize(concentration_of(spark, tables_dir)))


def top_n_return_share_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return analytics.top_n_share(concentration_of(spark, tables_dir), n)


def benchmark_beat_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.benchmark_beat_rate(concentration_of(spark, tables_dir))


def sector_share_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.sector_share_ranked(
        marts.sector_composition(RawTables(spark, tables_dir).constituents))


def annual_performance_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bench = materialize(benchmark_annual_of(spark, tables_dir))
    return analytics.annual_performance_report(
        bench, materialize(concentration_of(spark, tables_dir, bench)))


__all__ = [name for name in dir() if name.endswith("_job")] + ["SNAPSHOT_AS_OF"]
