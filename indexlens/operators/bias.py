"""How membership and stored history distort results: survivorship, the effect of
joining the index, and stored prices that later deliveries restated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import provider_symbol
from indexlens.operators.membership import ENTRY

#: Trading days before and after an addition.
EVENT_DAYS = 20


def years_of_membership(spans: DataFrame) -> DataFrame:
    """Distinct (ticker, year): the ticker was a member when the year began.

    A span counts for a year if it holds 31 December of the year before, its end date
    excluded.  Spans with a NULL date don't count; overlapping and repeated ones count
    once.  Tickers come in the price provider's spelling.
    """
    first, last = F.year("start_date") + 1, F.year("end_date")
    return (spans.where(first <= last)
            .select(provider_symbol("ticker").alias("ticker"), 
                    F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("year"))
            .distinct())


def survivorship_report(spans: DataFrame, constituents: DataFrame, annual: DataFrame, years: DataFrame) -> DataFrame:
    """Mean annual return of each year's own members beside that of today's members.

    ``annual`` has the return of every ticker (``ticker, year,
    pct_change_in_adj_close``) and ``years`` one row per reported year.
    """
    r = F.col("pct_change_in_adj_close")
    then = years_of_membership(spans).join(annual, ["ticker", "year"], "left").groupBy("year").agg(
        F.count("*").alias("n_members"), F.count(r).alias("n_priced"), F.avg(r).alias("mean_return_then"))
    members = constituents.select(provider_symbol("symbol").alias("ticker")).distinct()
    today = annual.join(members, "ticker", "left_semi").groupBy("year").agg(F.avg(r).alias("mean_return_today"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return years.select("year").join(then, "year", "left").join(today, "year", "left").select(
        "year", count("n_members"), count("n_priced"), "mean_return_then", "mean_return_today")


def inclusion_effect(sequenced: DataFrame, prices: DataFrame, benchmark: DataFrame, days: int = EVENT_DAYS) -> DataFrame:
    """Mean return above the benchmark on each trading day around additions.

    ``prices`` has one row per ticker and date; ``benchmark`` the benchmark's
    ``daily_return`` per ``date``.  Day 0 is the ticker's first date on or after the
    addition.  Prices and additions meet once, in date order within their ticker.
    Additions are counted along the way, so the count rises at each day 0, and dates
    far from one are dropped where it stays the same.
    """
    added = sequenced.where(F.col("event") == ENTRY).select(
        provider_symbol("ticker").alias("ticker"), F.col("event_date").alias("date"),
        F.lit(None).cast("double").alias("adj_close"), F.lit(True).alias("added")).distinct()
    so_far = Window.partitionBy("ticker").orderBy("date", F.desc("added")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    dates = (prices.select("ticker", "date", "adj_close", F.lit(False).alias("added")).unionByName(added)
             .withColumn("n_added", F.count_if("added").over(so_far)).where("NOT added"))
    order = Window.partitionBy("ticker").orderBy("date")
    ratio = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(order))
    # NULL next to either end of a ticker's dates, which are kept
    near = F.lead("n_added", days).over(order) != F.lag("n_added", days + 1).over(order)
    numbered = dates.select(
        "ticker", "date", F.row_number().over(order).alias("day"), F.when(ratio > 0, F.ln(ratio)).alias("own"),
        # NULL on the first date: additions up to then have no earlier one
        (F.col("n_added") - F.lag("n_added").over(order)).alias("n_events"),
        F.coalesce(near, F.lit(True)).alias("near")).where("near")
    around = Window.partitionBy("ticker").orderBy("day").rangeBetween(-days, days)
    zeros = F.collect_list(F.when(F.col("n_events") > 0, F.struct(F.col("day").alias("zero"), "n_events"))).over(around)
    market = F.broadcast(benchmark.select("date", F.col("daily_return").alias("market")))
    abnormal = (numbered.select("date", "day", "own", zeros.alias("zeros")).select("date", "day", "own", F.inline("zeros"))
                .join(market, "date").select((F.col("day") - F.col("zero")).alias("day_offset"), "n_events",
                                             (F.col("own") - F.col("market")).alias("abnormal")).where("abnormal IS NOT NULL"))
    means = abnormal.groupBy("day_offset").agg(F.sum("n_events").alias("n"), (
        F.sum(F.col("abnormal") * F.col("n_events")) / F.sum("n_events")).alias("mean_abnormal_return"))
    offsets = prices.sparkSession.range(-days, days + 1).select(F.col("id").cast("int").alias("day_offset"))
    total = F.sum(F.coalesce("mean_abnormal_return", F.lit(0.0))).over(Window.orderBy("day_offset"))
    return offsets.join(means, "day_offset", "left").select(
        "day_offset", F.coalesce("n", F.lit(0)).cast("long").alias("n_events"), "mean_abnormal_return",
        total.alias("cumulative_return"))


def restated_prices(bars: DataFrame) -> DataFrame:
    """Tickers whose stored adjusted closes differ from those delivered last.

    ``bars`` is conformed.  The first and the last arrival of each (ticker, date) come
    from one aggregation, which combines deliveries before the shuffle.
    """
    arrival = F.struct("received_at", "bar_id", "adj_close")
    per_date = bars.groupBy("ticker", "date").agg(F.min(arrival).alias("first"), F.max(arrival).alias("last")).select(
        "ticker", "date", F.col("first.adj_close").alias("stored"), F.col("last.adj_close").alias("latest"))
    restated = F.col("stored") != F.col("latest")
    change = F.abs(F.try_divide(F.col("latest"), F.col("stored")) - 1)
    return per_date.groupBy("ticker").agg(
        F.count("*").alias("n_dates"), F.count_if(restated).alias("n_restated"),
        F.min(F.when(restated, F.col("date"))).alias("first_restated"),
        F.max(F.when(restated, F.col("date"))).alias("last_restated"),
        F.max(F.when(restated, change)).alias("max_relative_change")).where("n_restated > 0")
