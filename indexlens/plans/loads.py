"""Load jobs: what to request, incremental price and benchmark loads, failure
logs, load summaries and compaction.

Jobs that write keep their tables in a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) unless ``work_dir`` is given, and return the
published result read back from storage.

A replay splits the landed batches into two runs by the day on which a batch
began to arrive: a catch-up run over all batches before the last such day (it
creates the store) and the last day's run (it appends).  A batch is never split.
:func:`indexlens.sources.loading.plan_price_load` makes the catch-up run produce
exactly what applying each of its loads in turn would produce.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.operators.staging import conform_bars, first_arrival
from indexlens.functions import BENCHMARK_ZONE
from indexlens.session import materialize, new_work_dir
from indexlens.sources import loading, store, year_store
from indexlens.sources.tables import RawTables

#: Default split between stored and newly landed rows for request planning.
REQUEST_CUTOFF = _dt.datetime(2026, 1, 1, tzinfo=_dt.timezone.utc)

PRICE_LOAD_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume",
                      "dividends", "stock_splits", "batch_id", "bar_id")
BENCHMARK_LOAD_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close",
                          "volume", "dividends", "stock_splits", "capital_gains", "batch_id",
                          "bar_id")


def _universe(t: RawTables, drop_blank: bool = False) -> DataFrame:
    return loading.symbol_universe(t.constituents, t.index_changes, drop_blank)


def _stored_before(t: RawTables, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    bars = conform_bars(t.price_bars)
    at = loading.utc_instant(cutoff)
    return bars.where(F.col("received_at") < at), bars.where(F.col("received_at") >= at)


# --- request planning -------------------------------------------------------------

def symbol_universe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ticker ever in the index, in provider spelling."""
    return _universe(RawTables(spark, tables_dir))


def ticker_watermarks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trading date per ticker over the whole price feed."""
    return loading.ticker_watermarks(conform_bars(RawTables(spark, tables_dir).price_bars))


def benchmark_watermark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest benchmark date (New York), or NULL when the feed is empty."""
    bars = conform_bars(RawTables(spark, tables_dir).benchmark_bars, BENCHMARK_ZONE)
    return loading.global_watermark(bars)


def load_ranges_job(spark: SparkSession, tables_dir: str,
                    cutoff: _dt.datetime = REQUEST_CUTOFF) -> DataFrame:
    """Full or incremental request per universe ticker, given the rows stored
    before ``cutoff``."""
    t = RawTables(spark, tables_dir)
    stored, _ = _stored_before(t, cutoff)
    return loading.load_ranges(_universe(t), loading.ticker_watermarks(stored))


def incremental_extract_job(spark: SparkSession, tables_dir: str,
                            cutoff: _dt.datetime = REQUEST_CUTOFF) -> DataFrame:
    """Rows landed at or after ``cutoff`` that the requested tickers still need."""
    t = RawTables(spark, tables_dir)
    stored, landed = _stored_before(t, cutoff)
    ranges = loading.load_ranges(_universe(t), loading.ticker_watermarks(stored))
    return loading.incremental_extract(landed, ranges).select(
        "bar_id", "ticker", "date", "adj_close", "batch_id")


def combined_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share and benchmark bars as delivered, stacked into one table."""
    t = RawTables(spark, tables_dir)
    return loading.union_batches(t.price_bars, t.benchmark_bars)


def unpriced_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers ever in the index with no price history in the feed."""
    t = RawTables(spark, tables_dir)
    return loading.unpriced_tickers(_universe(t, drop_blank=True), t.price_bars)


# --- replays ------------------------------------------------------------------------

@dataclass(frozen=True)
class Replay:
    """Where a replay stored its tables and what its last run reported."""

    store_path: str
    failure_log_path: str
    first: loading.LoadResult
    last: loading.LoadResult


def _split(feed: DataFrame, last_ids: list[int]) -> tuple[DataFrame, DataFrame]:
    """The bars of all other batches, and those of ``last_ids``.  The few ids of one
    day's batches become a filter that reaches the scan."""
    is_last = F.coalesce(F.col("batch_id").isin(last_ids), F.lit(False))
    return feed.where(~is_last), feed.where(F.col("batch_id").isin(last_ids))


def _catch_up_and_last(feed: DataFrame, outline: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Whole batches that began to arrive before the last landing day, and the others."""
    batches = loading.load_sequence(outline).withColumn("_day", loading.utc_day("first_at"))
    newest = batches.agg(F.max("_day")).scalar()
    return _split(feed, [r.batch_id for r in batches.where(F.col("_day") == newest).collect()])


def replay_price_feed(spark: SparkSession, price_bars: DataFrame, requested: DataFrame, errors: DataFrame,
                      work: str) -> Replay:
    """Load the landed price feed into an empty store in a catch-up run and a
    last-day run, and publish the failure log of each load (``run`` is the
    load's position)."""
    store_path, failure_path = f"{work}/prices", f"{work}/load_failures"
    outline = materialize(loading.feed_outline(loading.conform_price_feed(price_bars)))
    earlier, newest = _catch_up_and_last(price_bars, outline)
    first = loading.run_price_load(spark, earlier, store_path, report_total=False)
    last = loading.run_price_load(spark, newest, store_path)
    order = loading.load_sequence(outline).select("batch_id", F.col("seq").alias("run"))
    history = loading.failure_history(requested, outline.join(order, "batch_id"), errors.join(order, "batch_id"))
    store.publish_version(spark, history, failure_path)
    return Replay(store_path, failure_path, first, last)


def price_incremental_load_job(spark: SparkSession, tables_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """The stored price table after replaying the landed feed."""
    t = RawTables(spark, tables_dir)
    replay = replay_price_feed(spark, t.price_bars, _universe(t), t.fetch_errors,
                               work_dir or new_work_dir(spark, "price-load"))
    return store.read_stored(spark, replay.store_path, loading.PRICE_STORE_SCHEMA).select(
        *PRICE_LOAD_COLUMNS)


def load_failure_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failure log of every day on which prices were received or requested, to
    tell tickers that always fail from passing trouble."""
    t = RawTables(spark, tables_dir)
    landed = loading.conform_price_feed(t.price_bars).withColumn("run", loading.utc_day("received_at"))
    errors = t.fetch_errors.withColumn("run", loading.utc_day("requested_at"))
    return loading.failure_history(_universe(t), landed, errors).withColumnRenamed("run", "run_date")


def load_failures_job(spark: SparkSession, tables_dir: str,
                      work_dir: str | None = None) -> DataFrame:
    """Failure log of the last day on which prices were received; it replaces
    the stored log."""
    log = f"{work_dir or new_work_dir(spark, 'load-failures')}/load_failures"
    last_day = RawTables(spark, tables_dir).price_bars.agg(
        F.max(loading.utc_day("received_at"))).scalar()
    failures = load_failure_history_job(spark, tables_dir).where(F.col("run_date") == last_day)
    store.publish_version(spark, failures.select("ticker", "error"), log)
    return store.read_stored(spark, log, loading.FAILURE_LOG_SCHEMA)


def load_summary_job(spark: SparkSession, tables_dir: str,
                     work_dir: str | None = None) -> DataFrame:
    """Rows inserted, rows stored and tickers failed in the last load run.

    The run is the last UTC day on which bars were received.  It applies the batches
    with a bar of that day to a store that holds all batches completed before.
    """
    bars = RawTables(spark, tables_dir).price_bars
    work = work_dir or new_work_dir(spark, "load-summary")
    batches = materialize(bars.groupBy("batch_id").agg(loading.utc_day(F.max("received_at")).alias("day")))
    newest = batches.agg(F.max("day")).scalar()
    earlier, last = _split(bars, [r.batch_id for r in batches.where(F.col("day") == newest).collect()])
    loading.run_price_load(spark, earlier, f"{work}/prices", report_total=False)
    result = loading.run_price_load(spark, last, f"{work}/prices")
    failed = load_failures_job(spark, tables_dir, f"{work}/last_day").count()
    return spark.createDataFrame([(result.inserted, result.total, failed)],
                                 "inserted long, total long, failed long")


def replay_benchmark_feed(spark: SparkSession, benchmark_bars: DataFrame, work: str
                          ) -> tuple[str, loading.LoadResult, loading.LoadResult]:
    """Load the benchmark feed in a catch-up run and a last-day run, then
    compact the store to one row per date."""
    store_path = f"{work}/benchmark"
    earlier, newest = _catch_up_and_last(benchmark_bars, benchmark_bars)
    first = loading.run_benchmark_load(spark, earlier, store_path, report_total=False)
    last = loading.run_benchmark_load(spark, newest, store_path)
    loading.compact_store(spark, store_path, ["date"], loading.BENCHMARK_STORE_SCHEMA,
                          loading.benchmark_load_summary)
    return store_path, first, last


def benchmark_incremental_load_job(spark: SparkSession, tables_dir: str,
                                   work_dir: str | None = None) -> DataFrame:
    """The stored benchmark series after replaying the landed feed."""
    store_path, _, _ = replay_benchmark_feed(spark, RawTables(spark, tables_dir).benchmark_bars,
                                             work_dir or new_work_dir(spark, "benchmark-load"))
    return store.read_stored(spark, store_path, loading.BENCHMARK_STORE_SCHEMA).select(
        *BENCHMARK_LOAD_COLUMNS)


# --- compaction ---------------------------------------------------------------------

def _compact(spark: SparkSession, bars: DataFrame, keys: list[str], schema, table: str, summarize) -> DataFrame:
    """Publish the first arrival of each key of the landed ``bars`` and read it back."""
    store.publish_version(spark, first_arrival(bars, keys, schema.names).select(*schema.names), table, summarize)
    return store.read_stored(spark, table, schema)


def compact_prices_job(spark: SparkSession, tables_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """The landed price table rewritten with one row per (ticker, date), the
    first arrival winning, published as a new version."""
    bars = conform_bars(RawTables(spark, tables_dir).price_bars)
    table = f"{work_dir or new_work_dir(spark, 'compact-prices')}/prices"
    return _compact(spark, bars, ["ticker", "date"], loading.PRICE_STORE_SCHEMA, table, loading.price_load_summary).select(
        "ticker", "date", "bar_id", "batch_id", "received_at", "open", "high", "low", "close",
        "adj_close", "volume", "dividends", "stock_splits")


def price_store_by_year_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the price feed in a store divided by year, then clean the years that hold
    a (ticker, date) more than once.  One row per year."""
    table = f"{work_dir or new_work_dir(spark, 'prices-by-year')}/prices"
    schema = loading.PRICE_STORE_SCHEMA
    year_store.land_by_year(conform_bars(RawTables(spark, tables_dir).price_bars), table, schema)
    landed = year_store.rows_by_year(spark, table, schema)
    rewritten = year_store.clean_years(spark, table, ["ticker", "date"], schema)
    stored = year_store.rows_by_year(spark, table, schema)
    return spark.createDataFrame([(year, n, stored[year], year in rewritten) for year, n in landed.items()],
                                 "year long, n_landed long, n_stored long, rewritten boolean")


def compact_benchmark_job(spark: SparkSession, tables_dir: str,
                          work_dir: str | None = None) -> DataFrame:
    """The landed benchmark table rewritten with one row per date."""
    bars = conform_bars(RawTables(spark, tables_dir).benchmark_bars, BENCHMARK_ZONE)
    table = f"{work_dir or new_work_dir(spark, 'compact-benchmark')}/benchmark"
    return _compact(spark, bars, ["date"], loading.BENCHMARK_STORE_SCHEMA, table, loading.benchmark_load_summary).select(
        "date", "ticker", "bar_id", "adj_close", "close", "volume", "dividends", "capital_gains")


def compacted_benchmark(benchmark_bars: DataFrame) -> DataFrame:
    """First arrival per New York date, as an in-memory plan (no write)."""
    return first_arrival(conform_bars(benchmark_bars, BENCHMARK_ZONE), ["date"],
                         [f.name for f in loading.BENCHMARK_STORE_SCHEMA])
