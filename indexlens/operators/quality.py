"""Data-quality checks that return their findings as DataFrames.

Checks never raise on their own: the caller decides whether a finding stops a
run.  Each check is a single aggregation per table (all NULL counts of one
table in one pass), and the per-table results are unioned, so a report over
several tables is one Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, ok`` (ok = n_rows > 0) for each table, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name, df in tables.items()]
    out = _union(parts)
    return out.select("table_name", "n_rows", (F.col("n_rows") > 0).alias("ok"))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str | tuple[str, Column]],
                model_col: str = "table_name", count_col: str = "n_null") -> DataFrame:
    """NULL counts of ``columns`` in one pass over ``df``, one row per column.

    A column may be given as ``(name, expression)`` to check a derived value.
    """
    exprs, names = [], []
    for i, c in enumerate(columns):
        name, expr = (c, F.col(c)) if isinstance(c, str) else c
        names.append(name)
        exprs.append(F.count_if(expr.isNull()).alias(f"_n{i}"))
    counts = df.agg(*exprs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"_n{i}").alias(count_col))
        for i, n in enumerate(names)]))
    return counts.select(stacked).select(F.lit(table_name).alias(model_col), "column_name",
                                         F.col(count_col).cast("long"))


def not_null_rows(df: DataFrame, column: str | Column) -> DataFrame:
    """The rows that break a not-null rule on ``column``."""
    value = F.col(column) if isinstance(column, str) else column
    return df.where(value.isNull())


def duplicate_key_count(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """One row, ``n_keys``: key values carried by more than one row.  NULL
    keys form a group like any other value."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.count_if(F.col("_n") > 1).cast("long").alias("n_keys"))


def unique_violations(df: DataFrame, column: str | Column, model: str,
                      column_name: str) -> DataFrame:
    """Non-NULL values occurring more than once: ``model, column_name, value, n``.
    Dates print as yyyy-MM-dd."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    return (df.select(value.alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(model).alias("model"), F.lit(column_name).alias("column_name"),
                    "value", "n"))


def repeated_keys(df: DataFrame, keys: Sequence[str], model: str) -> DataFrame:
    """One row, ``model, column_name, n_failing``: distinct keys without a NULL part
    that more than one row has."""
    complete = df.dropna(subset=list(keys)).groupBy(*keys).count()
    return complete.agg(F.count_if(F.col("count") > 1).alias("n_failing")).select(
        F.lit(model).alias("model"), F.lit(", ".join(keys)).alias("column_name"), "n_failing")


def overlapping_spans(spans: DataFrame, key: str, model: str) -> DataFrame:
    """One row, ``model, column_name, n_failing``: values of ``key`` with two different
    spans that each start before the other ends.

    In order of their starts, a span overlaps an earlier one exactly if it starts
    before the latest end so far.
    """
    before = Window.partitionBy(key).orderBy("start_date", "end_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow - 1)
    distinct = spans.where("start_date < end_date").select(key, "start_date", "end_date").distinct()
    late = distinct.withColumn("_reach", F.max("end_date").over(before)).where(F.col("start_date") < F.col("_reach"))
    return late.agg(F.count_distinct(key).alias("n_failing")).select(
        F.lit(model).alias("model"), F.lit(key).alias("column_name"), "n_failing")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
