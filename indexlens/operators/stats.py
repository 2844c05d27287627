"""Order statistics shared by the cross-sectional analytics.

* :func:`equal_width_histogram` - fixed number of equal-width bins between the
  minimum and the maximum, the last bin closed, empty bins kept.
* :func:`exact_quantiles` / :func:`exact_median` - interpolated quantiles
  (position p * (n - 1) of the sorted values), exact.
* :func:`box_stats` - quartiles, 1.5 x IQR whiskers and outlier counts.
* :func:`average_rank` - rank within a group where ties share the mean of the
  positions they occupy.
* :func:`approx_quantiles` - sketch-based quantiles for very large groups.

None of them gathers a whole group in one task.  A group (a sector, a year)
can hold a large share of all rows, so the exact statistics share one plan
(:func:`_positions`) for inputs of every size: equal values collapse into
(value, count) rows with a map-side combine, these are dealt into sorted slices
by range, and each slice starts at the total of the slices before it.  A large
group spreads over as many slices as it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexlens.session import materialize

#: Rank accuracy of approximate quantiles: the returned value's rank is within
#: n / APPROX_ACCURACY of the exact rank.
APPROX_ACCURACY = 10000


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 30,
                          count_col: str | None = None) -> DataFrame:
    """Counts of non-NULL ``value_col`` in ``bins`` equal-width bins.

    Bin i covers [lo + i*w, lo + (i+1)*w) with w = (hi - lo) / bins; the last
    bin also holds hi.  When all values are equal the range is widened by 0.5
    on each side.  Output: ``bin, lo, hi, n`` for every bin, or no rows when
    there are no values.  With ``count_col`` a row stands for that many values.
    """
    times = F.col(count_col) if count_col else F.lit(1)
    v = values.select(F.col(value_col).alias("v"), times.alias("times")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).select(F.struct(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi")))
    edges = bounds.scalar()
    lo_s, hi_s = edges.getField("lo"), edges.getField("hi")
    width = (hi_s - lo_s) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return lo_s + i.cast("double") * width

    guess = F.least(F.greatest(F.floor((F.col("v") - lo_s) / width), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    # Settle values that floating-point division put one bin off their edges.
    settled = (F.when((guess > 0) & (F.col("v") < edge(guess)), guess - 1)
               .when((guess < bins - 1) & (F.col("v") >= edge(guess + 1)), guess + 1)
               .otherwise(guess))
    counts = v.select(settled.alias("bin"), "times").groupBy("bin").agg(F.sum("times").alias("n"))
    spark = values.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    hi_edge = F.when(F.col("bin") == bins - 1, hi_s).otherwise(edge(F.col("bin") + 1))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lo"), hi_edge.alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
            .where(F.col("lo").isNotNull()))


def _join_groups(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner"
                 ) -> DataFrame:
    """Join on ``cols``, where a NULL group matches itself."""
    renamed = right.withColumnsRenamed({c: f"_r_{c}" for c in cols})
    same = F.lit(True)
    for c in cols:
        same = same & left[c].eqNullSafe(renamed[f"_r_{c}"])
    return left.join(renamed, same, how).drop(*[f"_r_{c}" for c in cols])


def _positions(values: DataFrame, keys: Sequence[str], value_col: str,
               times: Column | None = None) -> DataFrame:
    """One row per group and distinct non-NULL value: ``(*keys, value_col, _c,
    _start, _n)``, with the value's count, the number of smaller values in its
    group and the group's size.  A row counts ``times`` times, once by default.

    The slices are stored, because range bounds come from a sample and every
    reader must see the same ones.
    """
    counts = (values.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
              .agg(F.sum(F.lit(1) if times is None else times).alias("_c")))
    slices = materialize(counts.repartitionByRange(*keys, value_col)
                         .withColumn("_slice", F.spark_partition_id()))
    group = Window.partitionBy(*keys)
    totals = slices.groupBy(*keys, "_slice").agg(F.sum("_c").alias("_t"))
    offsets = totals.select(
        *keys, "_slice", F.sum("_t").over(group).alias("_n"),
        (F.sum("_t").over(group.orderBy("_slice")) - F.col("_t")).alias("_offset"))
    inside = F.sum("_c").over(Window.partitionBy(*keys, "_slice").orderBy(value_col)) - F.col("_c")
    return _join_groups(slices.withColumn("_inside", inside), offsets, [*keys, "_slice"]).select(
        *keys, value_col, "_c", (F.col("_offset") + F.col("_inside")).alias("_start"), "_n")


def exact_quantiles(values: DataFrame, value_col: str, probs: Sequence[float],
                    names: Sequence[str], groups: Sequence[str] = (),
                    count_col: str | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at p * (n - 1) of the sorted
    non-NULL values (as NumPy's default), one row per group with at least one
    value.  With ``count_col`` a row stands for that many values."""
    keys = list(groups) or ["_all"]
    cols = [F.col(g) for g in groups] or [F.lit(0).alias("_all")]
    times = F.col(count_col) if count_col else F.lit(1)
    placed = _positions(values.select(*cols, F.col(value_col).alias("_v"), times.alias("_times")),
                        keys, "_v", F.col("_times"))

    def value_at(position: Column) -> Column:
        held = (F.col("_start") <= position) & (position < F.col("_start") + F.col("_c"))
        return F.max(F.when(held, F.col("_v")))

    wanted = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    found = placed.groupBy(*keys, "_n").agg(
        *[value_at(F.floor(w)).alias(f"_lo{i}") for i, w in enumerate(wanted)],
        *[value_at(F.ceil(w)).alias(f"_hi{i}") for i, w in enumerate(wanted)])
    return found.select(*groups, *[
        (F.col(f"_lo{i}") + (w - F.floor(w)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name)
        for i, (w, name) in enumerate(zip(wanted, names))])


def exact_median(values: DataFrame, value_col: str, groups: Sequence[str] = (),
                 alias: str = "median", count_col: str | None = None) -> DataFrame:
    """Middle value, or mean of the two middle values, of the non-NULL values;
    without groups exactly one row (NULL when there are no values)."""
    med = exact_quantiles(values, value_col, [0.5], [alias], groups, count_col)
    if groups:
        return med
    value = med.select(F.col(alias)).scalar()
    return values.sparkSession.range(1).select(value.alias(alias))


def approx_quantiles(values: DataFrame, value_col: str, probs: Sequence[float],
                     names: Sequence[str], groups: Sequence[str] = (),
                     count_alias: str | None = "n_values") -> DataFrame:
    """Quantiles from a mergeable sketch (``percentile_approx``).

    Each returned value is an input value whose rank is within
    n / APPROX_ACCURACY of the exact rank.  Memory per group is bounded by the
    sketch, so this suits groups of any size.
    """
    v = values.where(F.col(value_col).isNotNull())
    # Where p * n is whole, the sketch returns that rank, but the nearest rank to
    # (n - 1) * p + 1 lies one higher for p below one half.
    q = F.percentile_approx(value_col, [p + 1e-9 if p < 0.5 else p for p in probs], APPROX_ACCURACY)
    aggs = [q.alias("_q")]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    out = v.groupBy(*groups).agg(*aggs)
    cols = [*groups]
    if count_alias:
        cols.append(count_alias)
    return out.select(*cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def box_stats(values: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Quartiles (linear interpolation at p*(n-1)), whiskers at the furthest
    values within 1.5 x IQR of the quartiles, and the outlier count, per group.
    """
    v = values.select(F.col(group_col).alias("g"), F.col(value_col).alias("v")).where(
        F.col("g").isNotNull() & F.col("v").isNotNull())
    quart = exact_quantiles(v, "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["g"])
    iqr = F.col("q3") - F.col("q1")
    fenced = quart.select("g", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * iqr).alias("_lo_fence"),
                          (F.col("q3") + 1.5 * iqr).alias("_hi_fence"))
    # A value lies outside [whisker_lo, whisker_hi] exactly when it lies
    # outside the fences, so one aggregation gives whiskers and outliers.
    joined = v.join(fenced, "g", "inner")
    outside = (F.col("v") < F.col("_lo_fence")) | (F.col("v") > F.col("_hi_fence"))
    stats = joined.groupBy("g", "q1", "median", "q3").agg(
        F.min(F.when(F.col("v") >= F.col("_lo_fence"), F.col("v"))).alias("whisker_lo"),
        F.max(F.when(F.col("v") <= F.col("_hi_fence"), F.col("v"))).alias("whisker_hi"),
        F.count_if(outside).cast("long").alias("n_outliers"))
    return stats.select(F.col("g").alias(group_col), "q1", "median", "q3",
                        "whisker_lo", "whisker_hi", "n_outliers")


def average_rank(df: DataFrame, partition_cols: Sequence[str], value_col: str,
                 descending: bool = False, alias: str = "rank") -> DataFrame:
    """Rank within ``partition_cols`` by ``value_col``; tied values share the
    mean of the positions they occupy (0.5, 0.2, 0.2, 0.1 descending gives
    1, 2.5, 2.5, 4).  Rows with a NULL value get a NULL rank."""
    keys = list(partition_cols)
    before = F.col("_n") - F.col("_start") - F.col("_c") if descending else F.col("_start")
    ranks = _positions(df, keys, value_col).select(
        *keys, value_col, (before + (F.col("_c") + 1) / 2.0).cast("double").alias(alias))
    return _join_groups(df, ranks, [*keys, value_col], "left")
