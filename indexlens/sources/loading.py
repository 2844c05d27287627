"""Incremental loading of the landed price and benchmark feeds.

The loaders keep a stored table per feed (see :mod:`indexlens.sources.store`)
and take from each landed load only what the store still needs:

* prices use a watermark **per ticker**: a load takes a ticker's bars dated
  after the latest date stored for that ticker, or its whole history when the
  ticker is new;
* the benchmark uses one **global** watermark, the latest stored date.

Within a load the first arrival of each key wins (smallest ``received_at``,
then ``bar_id``).  Stored rows are never changed, so a restated or late bar at
or before the watermark is ignored and re-running an applied load adds
nothing.

Applying loads one after another has a closed form: before load k, a ticker's
watermark is the maximum of its stored watermark and of the latest bar dates
of all earlier loads of the run (each load moves the watermark to at least its
own latest date).  :func:`plan_price_load` uses it to apply any number of
pending loads in one distributed plan that gives exactly the rows that
applying them one by one would give.  The running maximum is a window over
one row per (ticker, load), so it never holds the bars themselves.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from indexlens.functions import BENCHMARK_ZONE, has_visible_char, local_date, provider_symbol
from indexlens.operators.staging import ARRIVAL_ORDER, conform_bars, first_arrival
from indexlens.sources import store

NO_NEW_DATA = "no new data"
ERROR_TEXT_LIMIT = 100

#: Columns of the stored price table.
PRICE_STORE_SCHEMA = StructType([
    StructField("ticker", StringType()), StructField("date", DateType()),
    StructField("open", DoubleType()), StructField("high", DoubleType()),
    StructField("low", DoubleType()), StructField("close", DoubleType()),
    StructField("adj_close", DoubleType()), StructField("volume", LongType()),
    StructField("dividends", DoubleType()), StructField("stock_splits", DoubleType()),
    StructField("batch_id", LongType()), StructField("bar_id", LongType()),
    StructField("received_at", TimestampType()),
])

#: Columns of the stored benchmark series.
BENCHMARK_STORE_SCHEMA = StructType(
    PRICE_STORE_SCHEMA.fields[:10] + [StructField("capital_gains", DoubleType())]
    + PRICE_STORE_SCHEMA.fields[10:])

#: Per-load summary of the price store: latest date and rows per ticker.
PRICE_SUMMARY_SCHEMA = StructType([StructField("ticker", StringType()),
                                   StructField("last_date", DateType()),
                                   StructField("n_rows", LongType())])

#: Per-load summary of the benchmark store.
BENCHMARK_SUMMARY_SCHEMA = StructType([StructField("last_date", DateType()),
                                       StructField("n_rows", LongType())])

#: Columns of the failure log.
FAILURE_LOG_SCHEMA = StructType([StructField("ticker", StringType()),
                                 StructField("error", StringType())])

#: Columns of a log that keeps the failures of every run.
FAILURE_HISTORY_SCHEMA = StructType([StructField("run", IntegerType()), *FAILURE_LOG_SCHEMA.fields])


def utc_instant(moment: _dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session
    time zone."""
    micros = int(moment.astimezone(_dt.timezone.utc).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return local_date(c, "UTC")


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack landed batches by column name; a column missing from a batch
    (an older feed layout) is NULL there."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out


# --- what to request ------------------------------------------------------------

def symbol_universe(constituents: DataFrame, changes: DataFrame,
                    drop_blank: bool = False) -> DataFrame:
    """Every ticker ever in the index, in provider spelling ('.' -> '-').

    NULLs are dropped; blank or untrimmed values are kept as written unless
    ``drop_blank`` is set, which also drops empty and white-space-only values.
    """
    names = (constituents.select(F.col("symbol").alias("t"))
             .unionByName(changes.select(F.col("added_ticker").alias("t")))
             .unionByName(changes.select(F.col("removed_ticker").alias("t")))
             .where(F.col("t").isNotNull()))
    if drop_blank:
        names = names.where(has_visible_char("t"))
    return names.select(provider_symbol("t").alias("ticker")).distinct()


def ticker_watermarks(stored: DataFrame) -> DataFrame:
    """Latest stored date per ticker (``ticker, last_date``)."""
    return stored.groupBy("ticker").agg(F.max("date").alias("last_date"))


def global_watermark(stored: DataFrame) -> DataFrame:
    """Exactly one row: the latest stored date, NULL when nothing is stored."""
    return stored.agg(F.max("date").alias("last_date"))


def load_ranges(universe: DataFrame, marks: DataFrame) -> DataFrame:
    """Full history for a ticker without stored rows, otherwise the day after
    its watermark."""
    joined = universe.join(marks, "ticker", "left")
    known = F.col("last_date").isNotNull()
    return joined.select(
        "ticker",
        F.when(known, F.lit("incremental")).otherwise(F.lit("full")).alias("mode"),
        F.when(known, F.date_add("last_date", 1)).alias("start_date"))


def incremental_extract(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Feed rows that a requested ticker still needs: any date for a new
    ticker, dates from its start date on for a known one.  Nothing is
    deduplicated here."""
    r = ranges.select("ticker", F.col("start_date").alias("_start"))
    return (feed.join(r, "ticker", "inner")
            .where(F.col("_start").isNull() | (F.col("date") >= F.col("_start")))
            .drop("_start"))


def unpriced_tickers(universe: DataFrame, price_bars: DataFrame) -> DataFrame:
    """Universe tickers with no row at all in the price feed.  The feed's
    tickers are made distinct first (a map-side combine), so a ticker with a
    huge history sends one row per task to the anti-join, not its bars."""
    priced = price_bars.select("ticker").distinct()
    return universe.join(priced, "ticker", "left_anti")


# --- planning a load --------------------------------------------------------------

def feed_outline(feed: DataFrame) -> DataFrame:
    """One row per landed batch and ticker: ``date``, the latest; ``received_at``, the
    first; and ``last_at``, the last receipt.  ``feed`` is conformed.

    The order of loads and their failures follow from it, so they needn't read the
    bars again.
    """
    return feed.groupBy("batch_id", "ticker").agg(
        F.max("date").alias("date"), F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_at"))


def load_sequence(feed: DataFrame) -> DataFrame:
    """One row per landed batch, ``(batch_id, first_at, seq)``: batches load in the
    order of their earliest receipt, then batch id.  The window sorts one row
    per batch."""
    first = feed.groupBy("batch_id").agg(F.min("received_at").alias("first_at"))
    return first.withColumn("seq", F.row_number().over(Window.orderBy("first_at", "batch_id")))


def price_load_summary(rows: DataFrame) -> DataFrame:
    """Latest date and row count per ticker of one load's rows."""
    return rows.groupBy("ticker").agg(F.max("date").alias("last_date"),
                                      F.count(F.lit(1)).alias("n_rows"))


def benchmark_load_summary(rows: DataFrame) -> DataFrame:
    """Latest date and row count of one benchmark load."""
    return rows.agg(F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_rows"))


def plan_price_load(marks: DataFrame, feed: DataFrame,
                    columns: tuple[str, ...] = tuple(f.name for f in PRICE_STORE_SCHEMA),
                    one_batch: bool = False) -> DataFrame:
    """Rows that applying the landed batches of ``feed`` in load order appends
    to a store whose per-ticker watermarks are ``marks`` (``ticker,
    last_date``).  ``feed`` is conformed (has ``date``, NaN-free
    ``adj_close``).

    Bars meet their watermark through a join on (ticker, batch) against one
    row per ticker and load; adaptive execution broadcasts that side when it
    is small and splits skewed partitions of a hot ticker otherwise.

    A caller that knows that ``feed`` is a single batch says so with ``one_batch``.
    No earlier batch moves a watermark then, so the bars are read once and meet
    the store's watermarks directly.
    """
    if one_batch:
        taken = (feed.where(F.col("ticker").isNotNull())
                 .join(marks.select("ticker", F.col("last_date").alias("_mark")), "ticker", "left")
                 .where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))))
        return first_arrival(taken, ["ticker", "date"], list(columns))
    per_load = feed.groupBy("ticker", "batch_id").agg(F.max("date").alias("_max_date"),
                                                      F.min("received_at").alias("_first_at"))
    per_load = per_load.withColumn("_batch_at", F.min("_first_at").over(Window.partitionBy("batch_id")))
    earlier = Window.partitionBy("ticker").orderBy("_batch_at", "batch_id").rowsBetween(
        Window.unboundedPreceding, -1)
    per_load = (per_load.withColumn("_prior", F.max("_max_date").over(earlier))
                .join(marks.select("ticker", "last_date"), "ticker", "left")
                .select("ticker", "batch_id",
                        F.greatest("_prior", "last_date").alias("_mark")))
    taken = (feed.join(per_load, ["ticker", "batch_id"], "inner")
             .where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))))
    return first_arrival(taken, ["ticker", "date"], list(columns))


def plan_benchmark_load(mark: DataFrame, feed: DataFrame,
                        columns: tuple[str, ...] = tuple(f.name for f in BENCHMARK_STORE_SCHEMA)
                        ) -> DataFrame:
    """Rows that applying the benchmark batches of ``feed`` in load order
    appends to a store whose latest date is ``mark`` (one row,
    ``last_date``)."""
    stored_mark = mark.agg(F.max("last_date")).scalar()
    per_load = feed.groupBy("batch_id").agg(F.max("date").alias("_max_date"),
                                            F.min("received_at").alias("_first_at"))
    earlier = Window.orderBy("_first_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
    per_load = per_load.select(
        "batch_id", F.greatest(F.max("_max_date").over(earlier), stored_mark).alias("_mark"))
    taken = (feed.join(per_load, "batch_id", "inner")
             .where(F.col("_mark").isNull() | (F.col("date") > F.col("_mark"))))
    return first_arrival(taken, ["date"], list(columns))


def load_failures(requested: DataFrame, appended: DataFrame, errors: DataFrame) -> DataFrame:
    """Requested tickers (distinct) that got no new row (``appended`` holds
    the tickers that did), with the first error message
    of the run (earliest ``requested_at``, then ``error_id``) cut to 100
    characters, or ``no new data`` when there is none or it is NULL."""
    failed = requested.select("ticker").join(appended.select("ticker"), "ticker", "left_anti")
    first_error = first_arrival(errors, ["ticker"], ["error"],
                                order=("requested_at", "error_id"))
    return failed.join(first_error, "ticker", "left").select(
        "ticker", F.coalesce(F.substring("error", 1, ERROR_TEXT_LIMIT),
                             F.lit(NO_NEW_DATA)).alias("error"))


def failure_history(requested: DataFrame, landed: DataFrame, errors: DataFrame) -> DataFrame:
    """The failure log of every load run: ``(run, ticker, error)``.

    ``landed`` has the runs' bars (``run, ticker, date``) and ``errors`` their
    fetch errors (``run, ticker, error, requested_at, error_id``); runs apply in
    the order of ``run``.  A ticker succeeds in a run that delivers a date
    after all dates of its earlier runs.  Every other requested ticker has one
    row, with its error as in :func:`load_failures`.
    """
    latest = landed.groupBy("run", "ticker").agg(F.max("date").alias("_latest"))
    earlier = Window.partitionBy("ticker").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    succeeded = latest.withColumn("_mark", F.max("_latest").over(earlier)).where(
        F.col("_mark").isNull() | (F.col("_latest") > F.col("_mark"))).select("run", "ticker")
    # one element per run, so the array stays small
    runs = latest.select("run").union(errors.select("run")).agg(F.collect_set("run")).scalar()
    asked = requested.select("ticker").distinct().withColumn("_runs", runs).select(
        F.explode("_runs").alias("run"), "ticker")
    first_error = first_arrival(errors, ["run", "ticker"], ["error"],
                                order=("requested_at", "error_id"))
    return (asked.join(succeeded, ["run", "ticker"], "left_anti")
            .join(first_error, ["run", "ticker"], "left")
            .select("run", "ticker", F.coalesce(F.substring("error", 1, ERROR_TEXT_LIMIT),
                                                F.lit(NO_NEW_DATA)).alias("error")))


# --- running a load -----------------------------------------------------------------

@dataclass(frozen=True)
class LoadResult:
    """Counts a load run reports (``total`` is -1 when not requested)."""

    inserted: int
    total: int
    failed: int


def conform_price_feed(price_bars: DataFrame) -> DataFrame:
    return conform_bars(price_bars)


def conform_benchmark_feed(benchmark_bars: DataFrame) -> DataFrame:
    return conform_bars(benchmark_bars, BENCHMARK_ZONE)


def _stored_total(spark: SparkSession, store_path: str, schema: StructType) -> int:
    total = store.read_summaries(spark, store_path, schema).agg(F.sum("n_rows")).collect()
    return int(total[0][0] or 0)


def run_price_load(spark: SparkSession, feed: DataFrame, store_path: str,
                   requested: DataFrame | None = None, errors: DataFrame | None = None,
                   failure_log_path: str | None = None, load_id: str | None = None,
                   report_total: bool = True, one_batch: bool = False) -> LoadResult:
    """Apply the landed price batches in ``feed`` to the store at
    ``store_path`` and publish the run's failure log.

    The first run creates the store and later runs append; an empty load
    writes nothing.  Watermarks and the stored total come from the loads'
    summaries, so a load costs work in proportion to the landed rows and the
    number of tickers, not to the size of the store.  ``one_batch`` says that
    ``feed`` is a single landed batch (see :func:`plan_price_load`).
    """
    if load_id is not None and store.has_load(spark, store_path, load_id):
        # A retry of a load that was already published: append nothing, but
        # still publish its failure log from the load's stored summary.
        inserted, written = 0, load_id
    else:
        summaries = store.read_summaries(spark, store_path, PRICE_SUMMARY_SCHEMA)
        marks = summaries.groupBy("ticker").agg(F.max("last_date").alias("last_date"))
        new_rows = plan_price_load(marks, conform_price_feed(feed), one_batch=one_batch)
        inserted, written = store.append_load(spark, new_rows, store_path, load_id,
                                              summarize=price_load_summary)
    failed = 0
    if requested is not None and failure_log_path is not None:
        if written is None:
            appended = spark.createDataFrame([], PRICE_SUMMARY_SCHEMA)
        else:
            appended = store.read_summaries(spark, store_path, PRICE_SUMMARY_SCHEMA, written)
        errs = errors if errors is not None else spark.createDataFrame(
            [], "ticker string, error string, requested_at timestamp, error_id long")
        failures = load_failures(requested, appended, errs)
        failed = store.publish_version(spark, failures, failure_log_path)
    total = _stored_total(spark, store_path, PRICE_SUMMARY_SCHEMA) if report_total else -1
    return LoadResult(inserted, total, failed)


def run_benchmark_load(spark: SparkSession, feed: DataFrame, store_path: str,
                       load_id: str | None = None, report_total: bool = True) -> LoadResult:
    """Apply landed benchmark batches with the global watermark."""
    if load_id is not None and store.has_load(spark, store_path, load_id):
        return LoadResult(0, _stored_total(spark, store_path, BENCHMARK_SUMMARY_SCHEMA), 0)
    mark = store.read_summaries(spark, store_path, BENCHMARK_SUMMARY_SCHEMA)
    new_rows = plan_benchmark_load(mark, conform_benchmark_feed(feed))
    inserted, _ = store.append_load(spark, new_rows, store_path, load_id,
                                    summarize=benchmark_load_summary)
    total = _stored_total(spark, store_path, BENCHMARK_SUMMARY_SCHEMA) if report_total else -1
    return LoadResult(inserted, total, 0)


def compact_store(spark: SparkSession, store_path: str, keys: list[str],
                  schema: StructType, summarize=None) -> int:
    """Rewrite a stored table with one row per ``keys`` (first arrival) as a
    new version; the old version stays readable until the new one is
    published in one rename."""
    stored = store.read_stored(spark, store_path, schema)
    compacted = first_arrival(stored, keys, [f.name for f in schema])
    return store.publish_version(spark, compacted.select(*[f.name for f in schema]),
                                 store_path, summarize)


__all__ = [
    "ARRIVAL_ORDER", "BENCHMARK_STORE_SCHEMA", "BENCHMARK_SUMMARY_SCHEMA", "feed_outline",
    "PRICE_SUMMARY_SCHEMA", "benchmark_load_summary", "failure_history", "load_sequence", "price_load_summary", "FAILURE_HISTORY_SCHEMA", "FAILURE_LOG_SCHEMA", "LoadResult",
    "NO_NEW_DATA", "PRICE_STORE_SCHEMA", "compact_store", "conform_benchmark_feed",
    "conform_price_feed", "global_watermark", "incremental_extract", "load_failures",
    "load_ranges", "plan_benchmark_load", "plan_price_load", "run_benchmark_load",
    "run_price_load", "symbol_universe", "union_batches", "ticker_watermarks", "unpriced_tickers",
    "utc_day", "utc_instant",
]
