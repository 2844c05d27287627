"""The published marts: volatility, win rate, gain/loss, concentration and
sector composition.  (The tenure mart lives in :mod:`membership`.)

Per-member marts are single aggregations over the daily returns keyed by
(ticker, sector[, year]); Spark combines partial aggregates on the map side, so
one very active ticker costs one small row per task before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import round_half_up
from indexlens.operators.returns import TRADING_DAYS_PER_YEAR


def _r():
    return F.col("daily_return")


def annualised_volatility(daily: DataFrame, periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Sample standard deviation of daily log returns times sqrt(periods), per
    (ticker, sector, year of the return's date); NULL for a single return."""
    r = _r()
    return (daily
            .groupBy("ticker", "sector", F.year("date").cast("long").alias("year"))
            .agg((F.stddev_samp(r) * F.lit(math.sqrt(periods))).alias("annualised_volatility")))


def return_day_counts(daily: DataFrame) -> DataFrame:
    """Per (ticker, sector): counts of returns, up, down and flat days and the
    sums of gains and losses, all in one aggregation."""
    r = _r()
    return daily.groupBy("ticker", "sector").agg(
        F.count(r).alias("n_returns"),
        F.count_if(r > 0).alias("up_days"),
        F.count_if(r < 0).alias("down_days"),
        F.count_if(r == 0).alias("flat_days"),
        F.sum(F.when(r > 0, r)).alias("sum_gain"),
        F.sum(F.when(r < 0, r)).alias("sum_loss"),
        F.avg(F.when(r > 0, r)).alias("avg_gain"),
        F.avg(F.when(r < 0, r)).alias("avg_loss"),
    )


def win_rate(daily: DataFrame) -> DataFrame:
    """Up days over all days with a return (flat days included), over the whole
    history.  A member that never rose has no row rather than a rate of 0."""
    counts = return_day_counts(daily)
    return (counts.where(F.col("up_days") > 0)
            .select("ticker", "sector",
                    (F.col("up_days") / F.col("n_returns")).alias("win_rate")))


def gain_loss_ratio(daily: DataFrame, stat: str = "sum") -> DataFrame:
    """Gains over absolute losses per member, named ``win_loss_ratio``.

    ``stat="sum"`` divides summed gains by summed losses (the published mart);
    ``stat="mean"`` divides average gain by average loss.  NULL when the member
    has no up day or no down day; flat days count on neither side.
    """
    if stat not in ("sum", "mean"):
        raise ValueError("stat must be 'sum' or 'mean'")
    gain, loss = ("sum_gain", "sum_loss") if stat == "sum" else ("avg_gain", "avg_loss")
    counts = return_day_counts(daily)
    return counts.select("ticker", "sector",
                         F.try_divide(F.col(gain), F.abs(F.col(loss))).alias("win_loss_ratio"))


def member_return_profile(daily: DataFrame) -> DataFrame:
    """Days with a return, up/down/flat days, win rate (0 without an up day)
    and the summed gain/loss ratio, one row per member."""
    counts = return_day_counts(daily)
    return counts.select(
        "ticker", "sector", "n_returns", "up_days", "down_days", "flat_days",
        (F.col("up_days") / F.col("n_returns")).alias("win_rate"),
        F.try_divide(F.col("sum_gain"), F.abs(F.col("sum_loss"))).alias("win_loss_ratio"))


def return_concentration(member_annual: DataFrame, bench_annual: DataFrame) -> DataFrame:
    """Member-year returns beside the benchmark's, with a strict beat flag.

    The benchmark side has one row per year (a fixed bound) and is broadcast.
    """
    bench = F.broadcast(bench_annual.select(
        "year", F.col("pct_change_in_adj_close").alias("benchmark_return")))
    joined = member_annual.join(bench, "year", "inner")
    flag = F.when(F.col("pct_change_in_adj_close") > F.col("benchmark_return"), 1).otherwise(0)
    return joined.select("ticker", "sector", "year", "pct_change_in_adj_close",
                         "benchmark_return", flag.cast("int").alias("beat_benchmark_flag"))


def sector_composition(constituents: DataFrame) -> DataFrame:
    """Members per sector (exact text, NULL its own group) and their fraction
    of all member rows, rounded half up to 2 decimals.

    The grand total is a window over the aggregated rows, one per sector.
    """
    members = constituents.distinct()
    per_sector = members.groupBy(F.col("gics_sector").alias("sector")).agg(
        F.count(F.lit(1)).alias("number_of_companies_in_sector"))
    total = F.sum("number_of_companies_in_sector").over(Window.partitionBy())
    return per_sector.select(
        "sector", "number_of_companies_in_sector",
        round_half_up(F.col("number_of_companies_in_sector") / total, 2)
        .alias("percentage_of_companies"))


def rolling_volatility(daily: DataFrame, window: int = 63,
                       periods: int = TRADING_DAYS_PER_YEAR) -> DataFrame:
    """Annualised volatility over each member's last ``window`` daily returns,
    one row per return that closes a full window.

    A bounded row frame over one member's deduplicated returns, so a task
    holds at most one row per trading day of that member.
    """
    frame = (Window.partitionBy("ticker", "sector").orderBy("date")
             .rowsBetween(-(window - 1), 0))
    r = _r()
    return (daily
            .select("ticker", "sector", "date",
                    (F.stddev_samp(r).over(frame) * F.lit(math.sqrt(periods)))
                    .alias("rolling_volatility"),
                    F.count(r).over(frame).alias("_n"))
            .where(F.col("_n") == window)
            .drop("_n"))


def sector_equal_weight_return(daily: DataFrame) -> DataFrame:
    """Equal-weighted daily log return of each sector: the mean of its
    members' returns on each date, with the number of members averaged."""
    return daily.groupBy("sector", "date").agg(
        F.avg("daily_return").alias("sector_return"),
        F.count(F.lit(1)).alias("n_members"))
