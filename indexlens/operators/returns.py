"""Return series: member prices, daily log returns and annual returns.

Daily returns need each ticker's rows in date order, so they are computed with
a window partitioned by ticker.  The window sees deduplicated prices (one row
per ticker and trading date), so a partition holds at most one row per trading
day of the ticker's history, however many restated copies were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import provider_symbol

#: Trading days per year used to annualise daily volatility.
TRADING_DAYS_PER_YEAR = 252


def current_members(constituents: DataFrame) -> DataFrame:
    """Distinct (symbol, sector) pairs of the member snapshot."""
    return constituents.select(F.col("symbol"), F.col("gics_sector").alias("sector")).distinct()


def member_prices(prices: DataFrame, constituents: DataFrame, normalize: bool = False) -> DataFrame:
    """Daily adjusted closes of current members with today's sector.

    ``prices`` is staged (one row per ticker and date).  Membership dates are
    ignored: today's members and sectors apply to all history.  By default the
    ticker must equal the member symbol exactly, so a class share listed as
    ``ABCD.B`` does not match the provider's ``ABCD-B``; ``normalize=True``
    compares against the provider spelling of the symbol instead.

    The member side is tiny next to the price panel; Spark broadcasts it when
    its measured size is under the broadcast threshold and falls back to a
    shuffle join otherwise.
    """
    members = current_members(constituents)
    key = provider_symbol("symbol") if normalize else F.col("symbol")
    members = members.select(key.alias("ticker"), "sector").distinct()
    return (prices.select("ticker", "date", "adj_close")
            .join(members, "ticker", "inner")
            .select("ticker", "date", "adj_close", "sector"))


def daily_log_return(member_px: DataFrame) -> DataFrame:
    """``ln(adj_close / previous adj_close)`` per (ticker, sector) in date order.

    The previous row is the preceding stored date even across gaps or when its
    price is NULL; rows without a price or a return are dropped after the lag,
    so one missing price removes two returns.
    """
    w = Window.partitionBy("ticker", "sector").orderBy("date")
    ratio = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(w))
    ret = F.when(ratio > 0, F.ln(ratio))
    return (member_px
            .withColumn("daily_return", ret)
            .where(F.col("adj_close").isNotNull() & F.col("daily_return").isNotNull())
            .select("ticker", "sector", "date", "adj_close", "daily_return"))


def classify_return(daily: DataFrame) -> DataFrame:
    """Label each daily return as an up, down or flat day."""
    r = F.col("daily_return")
    label = (F.when(r > 0, "up_days").when(r < 0, "down_days").when(r == 0, "flat_days"))
    return daily.select("ticker", "sector", "date", "daily_return",
                        label.alias("daily_return_category"))


def year_end_close(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last row of each calendar year per ``keys``.

    Needs unique dates per key.  The latest row's price is kept even when it is
    NULL.  ``max_by`` over a double is a partial-then-final hash aggregate.
    """
    return (prices
            .groupBy(*keys, F.year("date").cast("long").alias("year"))
            .agg(F.max("date").alias("date"),
                 F.max_by("adj_close", "date").alias("adj_close")))


def benchmark_year_end_close(benchmark: DataFrame) -> DataFrame:
    """The benchmark's last row of each calendar year, with the ticker it had then.

    A series that changes its ticker within a year still gives one row.
    """
    return (benchmark.groupBy(F.year("date").cast("long").alias("year"))
            .agg(F.max_by("ticker", "date").alias("ticker"), F.max("date").alias("date"),
                 F.max_by("adj_close", "date").alias("adj_close"))
            .select("ticker", "year", "date", "adj_close"))


def _annual_change(year_end: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("date") if keys else Window.orderBy("date")
    pct = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(w)) - F.lit(1.0)
    return year_end.withColumn("pct_change_in_adj_close", pct).where(
        F.col("pct_change_in_adj_close").isNotNull())


def benchmark_annual_return(bench_year_end: DataFrame) -> DataFrame:
    """Benchmark simple return from one year-end close to the previous year
    present.  Input has one row per year, so the unpartitioned window sorts a
    few dozen rows."""
    return _annual_change(bench_year_end, []).select(
        "ticker", "year", "pct_change_in_adj_close")


def member_annual_return(member_year_end: DataFrame, bench_annual: DataFrame) -> DataFrame:
    """Each member's simple annual return, kept for years with a benchmark return.

    The lag runs before the year filter, so a gap year yields a multi-year
    return.  The benchmark side has one row per calendar year, a fixed bound,
    so it is broadcast.
    """
    changed = _annual_change(member_year_end, ["ticker", "sector"])
    return restrict_to_benchmark_years(changed, bench_annual).select(
        "ticker", "sector", "year", "pct_change_in_adj_close")


def ticker_annual_return(year_end: DataFrame, bench_annual: DataFrame) -> DataFrame:
    """The same for tickers of any kind, without a sector."""
    return restrict_to_benchmark_years(_annual_change(year_end, ["ticker"]), bench_annual).select(
        "ticker", "year", "pct_change_in_adj_close")


def restrict_to_benchmark_years(annual: DataFrame, bench_annual: DataFrame) -> DataFrame:
    """Keep the rows of years that have a benchmark return (a semi-join on
    one row per calendar year, broadcast)."""
    years = F.broadcast(bench_annual.select("year").distinct())
    return annual.join(years, "year", "left_semi")


def prices_within_spans(member_px: DataFrame, spans: DataFrame) -> DataFrame:
    """Member prices only on dates inside one of the ticker's membership spans
    (``start_date <= date < end_date``), which removes the history a ticker
    had before it joined or after it left.

    A semi-join on ticker with the date range as a residual condition keeps
    each price row at most once however many spans overlap; a ticker with a
    long history is split across tasks by adaptive skew handling.
    """
    s = spans.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        F.col("ticker").alias("_s_ticker"), F.col("start_date").alias("_s_start"),
        F.col("end_date").alias("_s_end"))
    cond = ((F.col("ticker") == F.col("_s_ticker")) & (F.col("date") >= F.col("_s_start"))
            & (F.col("date") < F.col("_s_end")))
    return member_px.join(s, cond, "left_semi")
