"""Risk of members and sectors by calendar year: drawdown, beta, correlation and the
share of a common market factor."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Day numbers of a year.
_YEAR_DAYS = 367


def _year() -> Column:
    return F.year("date").cast("long").alias("year")


def max_drawdown(member_px: DataFrame) -> DataFrame:
    """Deepest fall of each member from an earlier high of the same year, as a fraction.

    Prices that are NULL, zero or negative are ignored.  A window holds the trading
    days of one member in one year.
    """
    so_far = Window.partitionBy("ticker", "sector", "year").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    prices = member_px.where(F.col("adj_close") > 0).select("ticker", "sector", "date", "adj_close", _year())
    return (prices.withColumn("_fall", 1 - F.col("adj_close") / F.max("adj_close").over(so_far))
            .groupBy("ticker", "sector", "year").agg(F.max("_fall").alias("max_drawdown")))


def series_log_return(series: DataFrame) -> DataFrame:
    """``date`` and ``daily_return`` of one price series with a row per date.

    The unpartitioned window orders the trading days of a single series, a few
    thousand rows whatever the number of members.
    """
    ratio = F.try_divide(F.col("adj_close"), F.lag("adj_close").over(Window.orderBy("date")))
    return series.select("date", F.when(ratio > 0, F.ln(ratio)).alias("daily_return")).where(
        F.col("daily_return").isNotNull())


def _varies(x: str) -> Column:
    """Whether a group holds two different values; exact, unlike a variance of 0."""
    return F.min(x) != F.max(x)


def _correlation(a: str, b: str) -> Column:
    """Pearson correlation, NULL if either side has one value only."""
    spread = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(_varies(a) & _varies(b), F.try_divide(F.covar_pop(a, b), spread)).alias("correlation")


def member_beta(daily: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Beta and correlation of member returns with the benchmark's of the same date.

    ``benchmark`` has one row per date (``date``, ``daily_return``), a bound that
    doesn't grow with the members, and is broadcast.  All moments come from one
    aggregation that combines on the map side.
    """
    market = F.broadcast(benchmark.select("date", F.col("daily_return").alias("_market")))
    beta = F.try_divide(F.covar_pop("daily_return", "_market"), F.var_pop("_market"))
    return (daily.join(market, "date").groupBy("ticker", "sector", _year()).agg(
        F.count("*").alias("n_days"),
        F.when(_varies("_market"), beta).alias("beta"), _correlation("daily_return", "_market")))


def sector_correlation(daily: DataFrame) -> DataFrame:
    """Correlation of the mean daily returns of each two sectors in each year.

    Members are averaged to one row per sector and date first.  A date's sectors then
    meet in one array, so the pairs come from dates and sectors, not from members.
    """
    means = daily.where("sector IS NOT NULL").groupBy("date", "sector").agg(F.avg("daily_return").alias("r"))
    by_date = means.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("sector", "r"))).alias("all"))
    first = by_date.select("date", "all", F.posexplode("all").alias("at", "a"))
    pairs = first.select(_year(), "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b")).select(
        "year", F.col("a.sector").alias("sector_a"), F.col("b.sector").alias("sector_b"),
        F.col("a.r").alias("_a"), F.col("b.r").alias("_b"))
    return pairs.groupBy("year", "sector_a", "sector_b").agg(
        F.count("*").alias("n_days"), _correlation("_a", "_b"))


def market_factor_share(daily: DataFrame) -> DataFrame:
    """How much of all members' movement in a year is one common factor.

    The members' standardised returns form a matrix of members by days.  Its products
    by member and by day have the same eigenvalues, apart from zeros, and the one by
    day has at most 366 rows however many members there are.  So each task sums the
    products of its members' days, and the sums meet row by row.

    Returns, for each year with a member whose returns differ: ``n_members``,
    ``n_days``, ``first_share`` (largest eigenvalue in all) and ``effective_factors``.
    """
    r = F.col("daily_return")
    finite = daily.where(F.abs(r) < float("inf")).select("ticker", "date", r, F.year("date").cast("long").alias("year"))
    one = finite.groupBy("year", "ticker", "date").agg(F.first("daily_return").alias("r"))
    series = one.groupBy("year", "ticker").agg(
        F.collect_list(F.struct(F.dayofyear("date").alias("day"), "r")).alias("days")).where(
            F.array_min("days.r") != F.array_max("days.r"))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for year, days in zip(batch["year"], batch["days"]):
                place, value = np.array([(x["day"], x["r"]) for x in days]).T
                place = place.astype(int)
                value = (value - value.mean()) / value.std()
                own = sums.setdefault(year, np.zeros((_YEAR_DAYS, _YEAR_DAYS)))
                own[np.ix_(place, place)] += np.outer(value, value)
                own[0, place] += 1  # no day has number 0
                own[0, 0] += 1
        for year, own in sums.items():
            held = np.flatnonzero(own.any(1))
            yield pd.DataFrame({"year": year, "row": held, "cells": list(own[held])})

    def eigen(year: pd.DataFrame) -> pd.DataFrame:
        matrix = np.zeros((_YEAR_DAYS, _YEAR_DAYS))
        matrix[year["row"]] = np.stack(year["cells"])
        counts, matrix = matrix[0], matrix[1:, 1:]
        values = np.linalg.eigvalsh(matrix)
        return pd.DataFrame({"year": [year["year"].iloc[0]], "n_members": [round(counts[0])], "n_days": [np.count_nonzero(counts[1:])],
                             "first_share": [values[-1] / values.sum()], "effective_factors": [values.sum() ** 2 / (values ** 2).sum()]})

    parts = series.mapInPandas(products, "year long, row int, cells array<double>")
    cells = parts.select("year", "row", F.posexplode("cells").alias("column", "v")).groupBy("year", "row", "column").agg(F.sum("v").alias("v"))
    rows = cells.groupBy("year", "row").agg(F.transform(F.sort_array(F.collect_list(F.struct("column", "v"))), lambda x: x["v"]).alias("cells"))
    return rows.groupBy("year").applyInPandas(
        eigen, "year long, n_members long, n_days long, first_share double, effective_factors double")
