"""Cross-sectional analytics over the marts: the numbers behind the sector heat
maps, tenure and gain/loss histograms, box plots, return concentration and the
composition chart.  Every function returns a small long-form DataFrame whose
schema does not depend on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indexlens.functions import round_half_up
from indexlens.operators import stats

#: Decimals to which aggregated doubles are rounded before ranking or binning,
#: so that summation order cannot move a value across a tie or an edge.
RANK_DECIMALS = 6


def _volatility_values(vol: DataFrame) -> DataFrame:
    return vol.where(F.col("sector").isNotNull() & F.col("annualised_volatility").isNotNull())


def sector_volatility_median(vol: DataFrame) -> DataFrame:
    """Median member volatility per (sector, year), long form."""
    return stats.exact_median(_volatility_values(vol), "annualised_volatility",
                              ["sector", "year"], alias="median_volatility")


def as_matrix(long: DataFrame, row: str, column: str, value: str,
              column_values: list) -> DataFrame:
    """Chart-shaped matrix of a long result: one row per ``row`` value and one
    column per entry of ``column_values`` (given explicitly, so the schema
    does not depend on the data).  For example sector rows by year columns of
    the median volatility, or year rows by sector columns of the dispersion."""
    return long.groupBy(row).pivot(column, column_values).agg(F.first(value))


def sector_volatility_median_approx(vol: DataFrame) -> DataFrame:
    """Sketch-based median volatility per (sector, year) with the exact count."""
    return stats.approx_quantiles(_volatility_values(vol), "annualised_volatility", [0.5],
                                  ["approx_median_volatility"], ["sector", "year"]).select(
        "sector", "year", "approx_median_volatility", "n_values")


def sector_volatility_dispersion(vol: DataFrame) -> DataFrame:
    """Sample standard deviation of member volatility per (year, sector)."""
    return _volatility_values(vol).groupBy("year", "sector").agg(
        F.stddev_samp("annualised_volatility").alias("dispersion"))


def sector_volatility_rank(vol: DataFrame) -> DataFrame:
    """Sectors ranked by median volatility within each year, 1 the calmest,
    ties sharing the mean rank.  Medians are rounded to 6 decimals first."""
    med = sector_volatility_median(vol).select(
        "year", "sector", round_half_up("median_volatility", RANK_DECIMALS).alias("m"))
    # one row per sector and year, so a window holds few rows whatever the input
    year = Window.partitionBy("year")
    ties = F.count("*").over(Window.partitionBy("year", "m"))
    return med.select("year", "sector", (F.rank().over(year.orderBy("m")) + (ties - 1) / 2.0).alias("rank"))


def tenure_histogram(counts: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of tenure over every span, from the spans' counts per length."""
    return stats.equal_width_histogram(counts, "tenure_in_years", bins, "n_spans")


def tenure_median(counts: DataFrame) -> DataFrame:
    """Median tenure over all spans, from their counts per length."""
    return stats.exact_median(counts, "tenure_in_years", count_col="n_spans")


def tenure_median_approx(tenure: DataFrame) -> DataFrame:
    """Sketch-based median tenure with the exact span count."""
    return stats.approx_quantiles(tenure, "tenure_in_years", [0.5], ["approx_median"]).select(
        "approx_median", "n_values")


def gain_loss_histogram(ratio: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins of the non-NULL gain/loss ratios rounded to 6 decimals."""
    rounded = ratio.select(round_half_up("win_loss_ratio", RANK_DECIMALS).alias("x"))
    return stats.equal_width_histogram(rounded, "x", bins)


def gain_loss_median(ratio: DataFrame) -> DataFrame:
    """Median of the non-NULL gain/loss ratios."""
    return stats.exact_median(ratio, "win_loss_ratio")


def gain_loss_box_stats(ratio: DataFrame) -> DataFrame:
    """Box-plot statistics of the rounded gain/loss ratio per sector."""
    rounded = ratio.select("sector", round_half_up("win_loss_ratio", RANK_DECIMALS).alias("x"))
    return stats.box_stats(rounded, "sector", "x")


def gain_loss_box_stats_approx(ratio: DataFrame) -> DataFrame:
    """Sketch-based quartiles of the gain/loss ratio per sector."""
    values = ratio.where(F.col("sector").isNotNull())
    return stats.approx_quantiles(values, "win_loss_ratio", [0.25, 0.5, 0.75],
                                  ["q1", "median", "q3"], ["sector"]).select(
        "sector", "n_values", "q1", "median", "q3")


def win_rate_box_stats(win: DataFrame) -> DataFrame:
    """Box-plot statistics of the rounded win rate per sector."""
    rounded = win.select("sector", round_half_up("win_rate", RANK_DECIMALS).alias("x"))
    return stats.box_stats(rounded, "sector", "x")


def positive_return_rank(conc: DataFrame) -> DataFrame:
    """Positive member returns ranked best-first within each year (ties share
    the mean rank), with the year's total positive return."""
    pos = conc.where(F.col("pct_change_in_adj_close") > 0).select(
        "ticker", "sector", "year", "pct_change_in_adj_close")
    totals = pos.groupBy("year").agg(F.sum("pct_change_in_adj_close").alias("total_pos_return"))
    ranked = stats.average_rank(pos, ["year"], "pct_change_in_adj_close", descending=True)
    return ranked.join(totals, "year").select(
        "ticker", "sector", "year", "pct_change_in_adj_close", "total_pos_return", "rank")


def top_n_return_share(ranked: DataFrame, n: int = 10) -> DataFrame:
    """Share of each year's positive return held by members ranked <= n; NULL
    when no member qualifies."""
    r = F.col("pct_change_in_adj_close")
    return ranked.groupBy("year").agg(
        (F.sum(F.when(F.col("rank") <= n, r)) / F.sum(r)).alias("share"))


def top_n_share(conc: DataFrame, n: int = 10) -> DataFrame:
    """The same result as :func:`top_n_return_share` over
    :func:`positive_return_rank`, computed without ranking every return.

    Positive returns are collapsed to (year, value, count) on the map side;
    ``row_number() <= n`` over the distinct values lets Spark keep only each
    partition's n best values before the shuffle; the tie-averaged rank of a
    value is then the count of better returns plus (count + 1) / 2.  Only
    values whose first position is within the top n can qualify, and there are
    at most n of them per year.
    """
    r = F.col("pct_change_in_adj_close")
    pos = conc.where(r > 0).select("year", r.alias("_r"))
    totals = pos.groupBy("year").agg(F.sum("_r").alias("_total"))
    values = pos.groupBy("year", "_r").agg(F.count(F.lit(1)).alias("_c"))
    best = Window.partitionBy("year").orderBy(F.col("_r").desc())
    top = values.withColumn("_pos", F.row_number().over(best)).where(F.col("_pos") <= n)
    before = F.coalesce(F.sum("_c").over(best.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    ranked = top.select("year", "_r", "_c", (before + (F.col("_c") + 1) / 2.0).alias("_rank"))
    kept = ranked.groupBy("year").agg(
        F.sum(F.when(F.col("_rank") <= n, F.col("_r") * F.col("_c"))).alias("_top"))
    return totals.join(kept, "year", "left").select(
        "year", (F.col("_top") / F.col("_total")).alias("share"))


def benchmark_beat_rate(conc: DataFrame) -> DataFrame:
    """Fraction of member rows that beat the benchmark, per year."""
    return conc.groupBy("year").agg(F.avg("beat_benchmark_flag").alias("beat_rate"))


def sector_share_ranked(comp: DataFrame) -> DataFrame:
    """Sectors by share descending (then name, NULL last) with shares rescaled
    to sum to one.  One row per sector, so the unpartitioned windows are tiny."""
    order = Window.orderBy(F.col("percentage_of_companies").desc(), F.col("sector").asc_nulls_last())
    total = F.sum("percentage_of_companies").over(Window.partitionBy())
    return comp.select(
        F.row_number().over(order).cast("int").alias("position"), "sector",
        F.try_divide(F.col("percentage_of_companies"), total).alias("share"))


def annual_performance_report(bench_annual: DataFrame, conc: DataFrame,
                              n: int = 10) -> DataFrame:
    """One line per benchmark year: benchmark return, member count, beat rate
    and top-n share of positive returns."""
    per_year = conc.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.avg("beat_benchmark_flag").alias("beat_rate"))
    top = top_n_share(conc, n).withColumnRenamed("share", f"top{n}_share")
    return (bench_annual.select("year", F.col("pct_change_in_adj_close").alias("benchmark_return"))
            .join(per_year, "year", "left")
            .join(top, "year", "left")
            .select("year", "benchmark_return",
                    F.coalesce(F.col("n_members"), F.lit(0)).cast("long").alias("n_members"),
                    "beat_rate", f"top{n}_share"))
