"""Quality jobs: the post-load report and the declared source and staging tests.

Post-load checks watch the raw tables right after a load: emptiness, NULLs in
required columns and duplicate keys in the two price tables.  The declared
tests (ten not-null rules and four uniqueness rules on raw and staged tables)
run after the marts are published; :func:`run_staging_tests` marks the run
failed when any of them fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.functions import BENCHMARK_ZONE, local_date
from indexlens.operators import quality, staging
from indexlens.sources.tables import RawTables

POST_LOAD_TABLES = ("constituents", "index_changes", "price_bars", "benchmark_bars")

#: Required raw columns watched after every load, per table.
REQUIRED_COLUMNS = {
    "constituents": ("symbol", "date_added", "gics_sector"),
    "index_changes": ("effective_date", "reason"),
    "price_bars": ("ticker", "bar_ts", "adj_close"),
    "benchmark_bars": ("ticker", "bar_ts", "adj_close"),
}


class QualityTestFailure(RuntimeError):
    """Raised by :func:`run_staging_tests` when a declared test fails."""


def _price_date() -> F.Column:
    return local_date("bar_ts", F.col("exchange_tz"))


def _bench_date() -> F.Column:
    return local_date("bar_ts", BENCHMARK_ZONE)


def check_non_empty_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and non-empty flag of the four raw tables (missing = 0)."""
    t = RawTables(spark, tables_dir)
    return quality.row_counts({name: getattr(t, name) for name in POST_LOAD_TABLES})


def null_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the eleven required raw columns."""
    t = RawTables(spark, tables_dir)
    parts = [quality.null_counts(getattr(t, name), name, cols)
             for name, cols in REQUIRED_COLUMNS.items()]
    return quality._union(parts)


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by more than one row in the two raw price tables."""
    t = RawTables(spark, tables_dir)
    prices = quality.duplicate_key_count(t.price_bars, ["ticker", _price_date().alias("date")])
    bench = quality.duplicate_key_count(t.benchmark_bars, [_bench_date().alias("date")])
    return prices.select(F.lit("price_bars").alias("table_name"),
                         F.lit("ticker, date").alias("key_columns"), "n_keys").unionByName(
        bench.select(F.lit("benchmark_bars").alias("table_name"),
                     F.lit("date").alias("key_columns"), "n_keys"))


def findings(row_counts: DataFrame, null_counts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Every failed emptiness, NULL or duplicate-key check with a message."""
    empty = row_counts.where(~F.col("ok")).select(
        "table_name", F.lit("empty").alias("check_name"),
        F.lit(None).cast("string").alias("column_name"), F.col("n_rows").alias("n"),
        F.format_string("%s is empty", F.col("table_name")).alias("message"))
    nulls = null_counts.where(F.col("n_null") > 0).select(
        "table_name", F.lit("null").alias("check_name"), "column_name",
        F.col("n_null").alias("n"),
        F.format_string("%s.%s has %d null rows", "table_name", "column_name", "n_null")
        .alias("message"))
    dups = duplicate_keys.where(F.col("n_keys") > 0).select(
        "table_name", F.lit("duplicate").alias("check_name"),
        F.col("key_columns").alias("column_name"), F.col("n_keys").alias("n"),
        F.format_string("%s contains duplicate (%s)", "table_name", "key_columns").alias("message"))
    return empty.unionByName(nulls).unionByName(dups)


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of the post-load checks on the raw tables."""
    return findings(check_non_empty_job(spark, tables_dir), null_counts_job(spark, tables_dir),
                    duplicate_keys_job(spark, tables_dir))


def loaded_findings(members: DataFrame, changes: DataFrame, prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Findings of the post-load checks on the tables that a refresh stored.

    The two stores are checked for the keys that their loads keep unique.
    """
    tables = {"members": members, "changes": changes, "prices": prices, "benchmark": benchmark}
    nulls = [quality.null_counts(tables[name], name, columns) for name, columns in (
        ("members", ("symbol", "date_added", "gics_sector")), ("changes", ("effective_date", "reason")),
        ("prices", ("ticker", "date", "adj_close")), ("benchmark", ("ticker", "date", "adj_close")))]
    repeated = [quality.duplicate_key_count(tables[name], keys).select(
        F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"), "n_keys")
        for name, keys in (("prices", ["ticker", "date"]), ("benchmark", ["date"]))]
    return findings(quality.row_counts(tables), quality._union(nulls), quality._union(repeated))


def loaded_tests(members: DataFrame, changes: DataFrame, prices: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The declared tests on the tables that a refresh stored: ``model, column_name,
    test, n_failing, passed``, one row per rule."""
    not_null = quality._union([
        quality.null_counts(df, name, columns, "model", "n_failing") for df, name, columns in (
            (members, "members", ["symbol", "gics_sector"]), (prices, "prices", ["ticker", "date"]),
            (benchmark, "benchmark", ["date"]), (staging.stage_changes(changes), "changes", ["start_date"]))])
    unique = [quality.unique_violations(df, column, name, column).agg(F.count("*").alias("n_failing")).select(
        F.lit(name).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "n_failing")
        for df, name, column in ((members, "members", "symbol"), (benchmark, "benchmark", "date"))]
    return not_null.select("model", "column_name", F.lit("not_null").alias("test"), "n_failing").unionByName(
        quality._union(unique)).withColumn("passed", F.col("n_failing") == 0)


#: Keys of the intermediate tables and marts that are tested after a build.
MART_KEYS = {
    "daily_log_returns": ("ticker", "date"), "member_annual_return": ("ticker", "year"), "benchmark_annual_return": ("year",),
    "annualised_volatility": ("ticker", "year"), "win_rate": ("ticker",), "gain_loss_ratio": ("ticker",),
    "return_concentration": ("ticker", "year"), "member_tenure": ("ticker", "start_date"), "sector_composition": ("sector",),
}


def mart_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Test published tables for NULLs in any column, repeated keys and, in
    ``member_tenure``, overlapping spans: ``model, column_name, test, n_failing, passed``."""
    found = [quality.null_counts(df, name, df.columns, "model", "n_failing").withColumn("test", F.lit("not_null"))
             for name, df in tables.items()]
    found += [quality.repeated_keys(df, MART_KEYS[name], name).withColumn("test", F.lit("unique")) for name, df in tables.items()]
    found.append(quality.overlapping_spans(tables["member_tenure"], "ticker", "member_tenure").withColumn("test", F.lit("no_overlap")))
    return quality._union(found).select("model", "column_name", "test", "n_failing", (F.col("n_failing") == 0).alias("passed"))


def not_null_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each of the ten declared not-null rules."""
    t = RawTables(spark, tables_dir)
    col = quality.null_counts
    parts = [
        col(t.constituents, "constituents", ["symbol"], "model", "n_failing"),
        col(t.price_bars, "price_bars", ["ticker", "bar_ts"], "model", "n_failing"),
        col(t.benchmark_bars, "benchmark_bars", ["bar_ts"], "model", "n_failing"),
        col(staging.stage_members(t.constituents), "stage_members", ["ticker", "sector"],
            "model", "n_failing"),
        # staged prices have one row per key, so only keys with a NULL part need counting
        col(staging.conform_bars(t.price_bars).where("ticker IS NULL OR date IS NULL").select("ticker", "date").distinct(),
            "stage_prices", ["ticker", "date"], "model", "n_failing"),
        col(staging.stage_benchmark(t.benchmark_bars), "stage_benchmark", ["date"],
            "model", "n_failing"),
        col(staging.stage_changes(t.index_changes), "stage_changes", ["start_date"],
            "model", "n_failing"),
    ]
    return quality._union(parts)


def unique_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking the four declared uniqueness rules, with counts."""
    t = RawTables(spark, tables_dir)
    uv = quality.unique_violations
    return quality._union([
        uv(t.constituents, "symbol", "constituents", "symbol"),
        uv(t.benchmark_bars, _bench_date(), "benchmark_bars", "date"),
        uv(staging.stage_members(t.constituents), "ticker", "stage_members", "ticker"),
        uv(staging.stage_benchmark(t.benchmark_bars), "date", "stage_benchmark", "date"),
    ])


def staging_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass/fail of the fourteen declared tests (ten not-null, four unique)."""
    not_null = not_null_violations_job(spark, tables_dir).select(
        "model", "column_name", F.lit("not_null").alias("test"), "n_failing")
    unique_rules = spark.createDataFrame(
        [("constituents", "symbol"), ("benchmark_bars", "date"),
         ("stage_members", "ticker"), ("stage_benchmark", "date")],
        "model string, column_name string")
    found = unique_violations_job(spark, tables_dir).groupBy("model", "column_name").agg(
        F.count(F.lit(1)).alias("n_failing"))
    unique = unique_rules.join(found, ["model", "column_name"], "left").select(
        "model", "column_name", F.lit("unique").alias("test"),
        F.coalesce(F.col("n_failing"), F.lit(0)).cast("long").alias("n_failing"))
    return not_null.unionByName(unique).withColumn("passed", F.col("n_failing") == 0)


def run_staging_tests(spark: SparkSession, tables_dir: str, fail: bool = True) -> DataFrame:
    """Run the declared tests once, cache nothing, and raise
    :class:`QualityTestFailure` when any fails (unless ``fail=False``)."""
    results = staging_tests_job(spark, tables_dir)
    rows = results.collect()  # fourteen rows, one per declared rule
    failed = [f"{r.model}.{r.column_name} ({r.test}): {r.n_failing}" for r in rows if not r.passed]
    if failed and fail:
        raise QualityTestFailure("declared tests failed: " + "; ".join(failed))
    return spark.createDataFrame(rows, results.schema)
