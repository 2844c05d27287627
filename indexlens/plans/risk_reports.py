"""Risk and bias reports: jobs over the raw tables of a folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from indexlens.operators import analytics, bias, membership, returns, risk, staging
from indexlens.plans import analysis
from indexlens.session import materialize
from indexlens.sources.tables import RawTables


def _benchmark_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.series_log_return(staging.dedup_benchmark(RawTables(spark, tables_dir).benchmark_bars, ["adj_close"]))


def member_max_drawdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deepest peak-to-trough fall of each member in each year."""
    return risk.max_drawdown(analysis.member_prices_of(spark, tables_dir))


def member_beta_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beta and correlation of each member with the benchmark in each year."""
    return risk.member_beta(analysis.daily_returns_of(spark, tables_dir), _benchmark_returns(spark, tables_dir))


def sector_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily returns between each two sectors in each year."""
    return risk.sector_correlation(analysis.daily_returns_of(spark, tables_dir))


def market_factor_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of a common market factor in all members' daily movement, by year."""
    return risk.market_factor_share(analysis.daily_returns_of(spark, tables_dir))


def sector_volatility_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median volatility with a row per sector and a column per year.

    The columns are the years that have a median, in order: one value per calendar
    year is read before the pivot.
    """
    medians = materialize(analysis.sector_volatility_median_job(spark, tables_dir))
    years = [r.year for r in medians.select("year").distinct().orderBy("year").collect()]
    return analytics.as_matrix(medians, "sector", "year", "median_volatility", years)


def survivorship_report_job(spark: SparkSession, tables_dir: str, as_of: _dt.date = analysis.SNAPSHOT_AS_OF) -> DataFrame:
    """Annual returns of each year's members beside those of today's members."""
    t = RawTables(spark, tables_dir)
    sequenced = materialize(analysis.sequenced_of(spark, tables_dir))
    spans = membership.historical_spans(sequenced, "adjacent").unionByName(
        membership.open_spans(staging.stage_members(t.constituents), as_of).select("ticker", "start_date", "end_date"))
    years = materialize(analysis.benchmark_annual_of(spark, tables_dir))
    prices = analysis.staged_prices(spark, tables_dir)
    annual = materialize(returns.ticker_annual_return(returns.year_end_close(prices, ["ticker"]), years))
    return bias.survivorship_report(spans, t.constituents, annual, years)


def index_inclusion_effect_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns above the benchmark on the trading days around additions to the index."""
    return bias.inclusion_effect(analysis.sequenced_of(spark, tables_dir), analysis.staged_prices(spark, tables_dir),
                                 _benchmark_returns(spark, tables_dir))


def restated_price_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose history needs a full reload, since later deliveries restated it."""
    return bias.restated_prices(staging.conform_bars(RawTables(spark, tables_dir).price_bars))
