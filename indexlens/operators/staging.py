"""Staging: raw tables under analysis names, trading dates, first arrivals.

Nothing here trims or recases values; staging only renames, types and
deduplicates.  Cleaning would change which rows join later and is left to the
caller.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexlens.functions import (
    BENCHMARK_ZONE,
    CHANGE_DATE_REGEX,
    local_date,
    nan_to_null,
    parse_change_date,
)

#: Arrival order of landed bars: the earliest receipt wins, then the lower id.
ARRIVAL_ORDER = ("received_at", "bar_id")

PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume",
                 "dividends", "stock_splits")


def stage_members(constituents: DataFrame) -> DataFrame:
    """The eight member columns under their analysis names; the load stamp is
    dropped and repeated rows are kept."""
    return constituents.select(
        F.col("symbol").alias("ticker"),
        F.col("security").alias("company_name"),
        F.col("gics_sector").alias("sector"),
        F.col("gics_sub_industry").alias("sub_industry"),
        F.col("headquarters_location").alias("headquarters"),
        "date_added", "cik", "founded",
    )


def stage_changes(changes: DataFrame, strict: bool = False) -> DataFrame:
    """Change log with ``effective_date`` parsed into ``start_date``.

    Lenient mode (the default) gives NULL for a text that is not exactly
    ``Month d, yyyy``; strict mode fails the job on the first such text.
    """
    return changes.select(
        parse_change_date("effective_date", strict=strict).alias("start_date"),
        "added_ticker", "added_security", "removed_ticker", "removed_security", "reason",
    )


def change_date_parse_failures(changes: DataFrame) -> DataFrame:
    """Distinct change-date texts that do not parse, with their row counts."""
    parsed = parse_change_date("effective_date")
    return (changes
            .where(parsed.isNull())
            .groupBy("effective_date")
            .agg(F.count(F.lit(1)).alias("n")))


def conform_bars(bars: DataFrame, zone: Column | str | None = None) -> DataFrame:
    """Add ``date``, the bar's trading date, and turn NaN closes into NULL.

    ``zone`` defaults to the per-row ``exchange_tz`` column; pass a zone name
    for a single-listing feed such as the benchmark.
    """
    zone_col = F.col("exchange_tz") if zone is None else zone
    return (bars
            .withColumn("date", local_date("bar_ts", zone_col))
            .withColumn("adj_close", nan_to_null("adj_close")))


def first_arrival(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                  order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple.

    Expressed as a ``min`` over a struct that leads with the ordering columns,
    so Spark aggregates partially on the map side before the shuffle.  Exact
    repeats and restated deliveries of one hot key collapse locally instead of
    all reaching one task.
    """
    payload = [c for c in columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload]))
    out = df.groupBy(*keys).agg(best.alias("_first"))
    keep_order = [c for c in order if c in columns]
    return out.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in keep_order + payload])


def stage_prices(price_bars: DataFrame, columns: Sequence[str] = PRICE_COLUMNS) -> DataFrame:
    """One row per (ticker, trading date): the first arrival's prices."""
    cols = list(columns)
    staged = first_arrival(conform_bars(price_bars), ["ticker", "date"],
                           cols + list(ARRIVAL_ORDER))
    return staged.select("ticker", "date", *cols)


def stage_benchmark(benchmark_bars: DataFrame) -> DataFrame:
    """Benchmark rows renamed and dated in New York, without deduplication."""
    return conform_bars(benchmark_bars, BENCHMARK_ZONE).select(
        "ticker", "date", *PRICE_COLUMNS, "capital_gains")


def dedup_benchmark(benchmark_bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One benchmark row per New York date, the first arrival winning."""
    conformed = conform_bars(benchmark_bars, BENCHMARK_ZONE)
    return first_arrival(conformed, ["date"], list(columns))


def dedup_batch(price_bars: DataFrame) -> DataFrame:
    """Within each landed batch, the first arrival of every (ticker, date)."""
    return first_arrival(conform_bars(price_bars), ["batch_id", "ticker", "date"],
                         ["bar_id", "adj_close"])


__all__ = [
    "ARRIVAL_ORDER", "CHANGE_DATE_REGEX", "PRICE_COLUMNS", "change_date_parse_failures",
    "conform_bars", "dedup_batch", "dedup_benchmark", "first_arrival",
    "stage_benchmark", "stage_changes", "stage_members", "stage_prices",
]
