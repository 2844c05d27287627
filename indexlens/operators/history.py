"""Faults in stored history: holes in price series, renamed companies, contradictory
memberships and adjusted closes that later dividends or splits have made stale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import local_date, provider_symbol, strip_spaces
from indexlens.operators.membership import ENTRY, EXIT

#: Years for which memberships are rebuilt.
FIRST_YEAR, LAST_YEAR = 1957, 2026


def _usable(c: str) -> Column:
    """The number if it is positive and finite, else NULL."""
    return F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c))


def price_gaps(prices: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Runs of trading days without a usable price between two days with one.

    ``prices`` has one row per ticker and date; ``trading_days`` has distinct dates, a
    calendar that doesn't grow with the tickers, and is broadcast.  Prices are compared
    by the number of their trading day, and only gaps get dates.
    """
    days = trading_days.select("date", F.row_number().over(Window.orderBy("date")).alias("day"))
    priced = prices.select("ticker", "date", _usable("adj_close").alias("price")).where("price IS NOT NULL").join(F.broadcast(days), "date")
    own = Window.partitionBy("ticker").orderBy("day")
    gaps = priced.select("ticker", "day", F.lag("day").over(own).alias("day_before"),
                         F.ln(F.col("price") / F.lag("price").over(own)).alias("gap_return")).where("day - day_before > 1")
    first = days.select((F.col("day") - 1).alias("day_before"), F.col("date").alias("first_missing"))
    last = days.select((F.col("day") + 1).alias("day"), F.col("date").alias("last_missing"))
    return gaps.join(F.broadcast(first), "day_before").join(F.broadcast(last), "day").select(
        "ticker", "first_missing", "last_missing", (F.col("day") - F.col("day_before") - 1).cast("long").alias("n_days"), "gap_return")


def ticker_renames(constituents: DataFrame, changes: DataFrame, bars: DataFrame) -> DataFrame:
    """Companies listed under two or more tickers, one row per ticker.

    Names count as equal if their letters and digits are, whatever their case.
    ``bars`` needs ``ticker`` and ``date``; repeats don't matter.
    """
    spelled = lambda c: provider_symbol(strip_spaces(c))
    pair = lambda name, ticker: F.struct(F.col(name).alias("name"), F.col(ticker).alias("ticker"))
    named = constituents.select(F.col("security").alias("name"), F.col("symbol").alias("ticker")).unionByName(
        changes.select(F.inline(F.array(pair("added_security", "added_ticker"), pair("removed_security", "removed_ticker")))))
    listed = named.select(F.regexp_replace(F.lower("name"), r"[^\p{L}\p{Nd}]", "").alias("company"),
                          spelled("ticker").alias("ticker")).where("company <> '' AND ticker <> ''").distinct()
    several = listed.withColumn("_n", F.count("*").over(Window.partitionBy("company"))).where("_n > 1")
    members = constituents.select(spelled("symbol").alias("ticker")).distinct().withColumn("_member", F.lit(True))
    priced = bars.groupBy("ticker").agg(F.min("date").alias("first_priced"), F.max("date").alias("last_priced"))
    return several.join(members, "ticker", "left").join(priced, "ticker", "left").select(
        "company", "ticker", F.coalesce("_member", F.lit(False)).alias("is_member"), "first_priced", "last_priced")


def membership_timeline(sequenced: DataFrame, open_spans: DataFrame, constituents: DataFrame) -> DataFrame:
    """Each ticker's events with the state that undoing the log from today gives.

    Returns ``ticker``, ``event_date`` and ``event`` (NULL for the time before the
    first event), ``next_date`` (NULL after the last) and ``member``, whether the
    ticker was a member from the event up to the next one.
    """
    ticker = strip_spaces("ticker").alias("ticker")
    events = sequenced.select(ticker, "event_date", "event").unionByName(
        open_spans.where("start_date IS NOT NULL").select(ticker, F.col("start_date").alias("event_date"), F.lit(ENTRY).alias("event")))
    listed = constituents.select(strip_spaces("symbol").alias("ticker")).distinct()
    # a row without an event stands for the time before a ticker's first one
    starts = events.select("ticker").unionByName(listed).distinct().select(
        "ticker", F.lit(None).cast("date").alias("event_date"), F.lit(None).cast("int").alias("event"))
    order = Window.partitionBy("ticker").orderBy("event_date", "event")
    timeline = events.distinct().unionByName(starts).join(listed.withColumn("_listed", F.lit(True)), "ticker", "left")
    following = F.lead("event").over(order)
    return timeline.select("ticker", "event_date", "event", F.lead("event_date").over(order).alias("next_date"),
                           F.when(following.isNull(), F.coalesce("_listed", F.lit(False))).otherwise(following == EXIT).alias("member"))


def members_by_year(timeline: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """(year, ticker): members after all events of the year."""
    start = F.greatest(F.coalesce(F.year("event_date"), F.lit(first)), F.lit(first)).cast("long")
    end = F.least(F.coalesce(F.year("next_date") - 1, F.lit(last)), F.lit(last)).cast("long")
    return timeline.where("member").where(start <= end).select(F.explode(F.sequence(start, end)).alias("year"), "ticker")


def contradictory_events(timeline: DataFrame) -> DataFrame:
    """Entries after which a ticker is no member, and exits after which it is one."""
    return timeline.where(F.col("event").isNotNull() & ((F.col("event") == ENTRY) != F.col("member"))).select(
        "ticker", "event_date", "event")


def membership_by_year(timeline: DataFrame, members: DataFrame, conflicts: DataFrame, first: int = FIRST_YEAR,
                       last: int = LAST_YEAR) -> DataFrame:
    """Members, entries, exits and contradictory events of each year."""
    year = F.year("event_date").cast("long").alias("year")
    moves = timeline.where("event IS NOT NULL").groupBy(year).agg(
        F.count_if(F.col("event") == ENTRY).alias("n_added"), F.count_if(F.col("event") == EXIT).alias("n_removed"))
    years = timeline.sparkSession.range(first, last + 1).withColumnRenamed("id", "year")
    joined = (years.join(members.groupBy("year").agg(F.count("*").alias("n_members")), "year", "left")
              .join(moves, "year", "left").join(conflicts.groupBy(year).agg(F.count("*").alias("n_conflicts")), "year", "left"))
    return joined.select("year", *(F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                   for c in ("n_members", "n_added", "n_removed", "n_conflicts")))


def rebuild_adjusted_close(prices: DataFrame) -> DataFrame:
    """Adjusted closes as today's knowledge of dividends and splits gives them.

    ``prices`` has one row per (ticker, date) with ``received_at``.  A split rescales
    older rows that were received on an earlier day than it; delivered amounts already
    reflect all others.  A ticker's splits, at most one per trading day, meet its rows
    as an array.
    """
    rows = prices.select("ticker", "date", "adj_close", local_date("received_at", "UTC").alias("_day"), *(
        _usable(c).alias(c) for c in ("close", "dividends", "stock_splits")))
    splits = rows.where("stock_splits IS NOT NULL").groupBy("ticker").agg(
        F.collect_list(F.struct("date", "_day", "stock_splits")).alias("_splits"))

    def applied(product: Column, split: Column) -> Column:
        later = (split["date"] > F.col("date")) & (split["_day"] > F.col("_day"))
        return F.when(later, product * split["stock_splits"]).otherwise(product)

    scale = F.coalesce(F.aggregate("_splits", F.lit(1.0), applied), F.lit(1.0))
    order = Window.partitionBy("ticker").orderBy("date")
    earlier = order.rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    later = Window.partitionBy("ticker").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    current = (rows.join(splits, "ticker", "left").withColumn("_scale", scale)
               .withColumn("current_close", F.col("close") / F.col("_scale"))
               .withColumn("_factor", 1 - F.col("dividends") / F.col("_scale") / F.last("current_close", ignorenulls=True).over(earlier))
               .withColumn("_factor", F.when(F.col("_factor") > 0, F.col("_factor")).otherwise(1.0)))
    return current.select("ticker", "date", F.col("adj_close").alias("stored_adj_close"), "current_close", (
        F.col("current_close") * F.coalesce(F.product("_factor").over(later), F.lit(1.0))).alias("rebuilt_adj_close"))
