"""Reports on faults in stored history: jobs over the raw tables of a folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from indexlens.operators import history, membership, staging
from indexlens.plans import analysis, loads
from indexlens.session import new_work_dir
from indexlens.sources import store
from indexlens.sources.tables import RawTables


def price_gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each ticker's prices on the benchmark's trading days."""
    t = RawTables(spark, tables_dir)
    return history.price_gaps(analysis.staged_prices(spark, tables_dir), loads.compacted_benchmark(t.benchmark_bars).select("date"))


def ticker_renames_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies listed under several tickers over time."""
    t = RawTables(spark, tables_dir)
    return history.ticker_renames(t.constituents, t.index_changes, staging.conform_bars(t.price_bars))


def membership_reconstruction_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                  as_of: _dt.date = analysis.SNAPSHOT_AS_OF) -> DataFrame:
    """Members at each year's end, rebuilt from today's by undoing the change log.

    The members of each year and the contradictory events are published as the tables
    ``members_by_year`` and ``contradictory_events``.
    """
    t = RawTables(spark, tables_dir)
    work = work_dir or new_work_dir(spark, "membership")
    timeline = history.membership_timeline(
        analysis.sequenced_of(spark, tables_dir), membership.open_spans(staging.stage_members(t.constituents), as_of), t.constituents)

    def published(df: DataFrame, name: str) -> DataFrame:
        store.publish_version(spark, df, f"{work}/{name}")
        return store.read_stored(spark, f"{work}/{name}", df.schema)

    timeline = published(timeline, "timeline")
    return history.membership_by_year(timeline, published(history.members_by_year(timeline), "members_by_year"),
                                      published(history.contradictory_events(timeline), "contradictory_events"))


def adjusted_close_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored adjusted closes beside those rebuilt from closes, dividends and splits."""
    bars = staging.conform_bars(RawTables(spark, tables_dir).price_bars)
    columns = ["adj_close", "close", "dividends", "stock_splits", *staging.ARRIVAL_ORDER]
    return history.rebuild_adjusted_close(staging.first_arrival(bars, ["ticker", "date"], columns))
