"""Scheduled runs: building the marts, and the whole index refresh.

``build_marts`` publishes the six marts from staged inputs in one run.  The
daily and annual returns feed several of them, so they are stored once in the run's
folder (a table in the shared folder cuts the lineage and survives the loss of
executors) and the marts read those tables.  Sector composition is
published as a temporary view, the other five as stored tables.

``refresh_index`` chains the snapshot load, the price and benchmark loads, the
post-load checks, the marts and, last, the declared tests.  Each stage reads the
tables that the earlier ones stored.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexlens.operators import marts, membership, returns, staging
from indexlens.plans import loads, quality_checks, snapshots
from indexlens.plans.analysis import SNAPSHOT_AS_OF
from indexlens.session import new_work_dir
from indexlens.sources import loading, store
from indexlens.sources.tables import RawTables

REPORT_SCHEMA = "step string, item string, n_rows long, detail string"


def publish_mart(spark: SparkSession, df: DataFrame, out_dir: str, name: str,
                 as_view: bool = False) -> tuple[str, int, str]:
    """Publish one mart: a new version of the stored table ``out_dir/name``
    (replacing the old one in one rename), or a temporary view ``name``."""
    if as_view:
        df.createOrReplaceTempView(name)
        return name, df.count(), f"view {name}"
    n = store.publish_version(spark, df, f"{out_dir}/{name}")
    return name, n, f"{out_dir}/{name}"


def _stored(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Store an intermediate table that several marts read, and read it back."""
    store.publish_version(df.sparkSession, df, f"{out_dir}/{name}")
    return store.read_stored(df.sparkSession, f"{out_dir}/{name}", df.schema)


def published_marts(spark: SparkSession, out_dir: str, composition_view: str = "sector_composition") -> dict[str, DataFrame]:
    """The intermediate tables and marts of the last :func:`build_marts` in ``out_dir``."""
    def read(name: str) -> DataFrame:
        version = store.current_version(spark, f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}/version={version}/load=*")

    return {name: spark.table(composition_view) if name == "sector_composition" else read(name)
            for name in quality_checks.MART_KEYS}


def build_marts(spark: SparkSession, prices: DataFrame, benchmark: DataFrame,
                constituents: DataFrame, changes: DataFrame, exclusions: DataFrame,
                out_dir: str, as_of: _dt.date = SNAPSHOT_AS_OF,
                composition_view: str = "sector_composition") -> list[tuple]:
    """Publish the six marts; returns (mart, rows, location) per mart.

    ``prices`` has one row per (ticker, date) with ``adj_close``;
    ``benchmark`` one row per date with ``ticker`` and ``adj_close``.
    """
    member_px = returns.member_prices(prices, constituents)
    daily = _stored(returns.daily_log_return(member_px), out_dir, "daily_log_returns")
    bench_annual = _stored(returns.benchmark_annual_return(returns.benchmark_year_end_close(benchmark)),
                           out_dir, "benchmark_annual_return")
    member_annual = _stored(returns.member_annual_return(
        returns.year_end_close(member_px, ["ticker", "sector"]), bench_annual), out_dir, "member_annual_return")
    sequenced = membership.sequenced_events(staging.stage_changes(changes), exclusions)
    tenure = membership.member_tenure(
        membership.historical_spans(sequenced),
        membership.open_spans(staging.stage_members(constituents), as_of), constituents)

    tables = {
        "annualised_volatility": marts.annualised_volatility(daily),
        "win_rate": marts.win_rate(daily),
        "gain_loss_ratio": marts.gain_loss_ratio(daily),
        "return_concentration": marts.return_concentration(member_annual, bench_annual),
        "member_tenure": tenure,
    }
    report = [publish_mart(spark, df, out_dir, name) for name, df in tables.items()]
    _, n, where = publish_mart(spark, marts.sector_composition(constituents), out_dir,
                               composition_view, as_view=True)
    report.append(("sector_composition", n, where))
    return report


def _build_from_raw(spark: SparkSession, tables_dir: str, out_dir: str) -> list[tuple]:
    t = RawTables(spark, tables_dir)
    prices = staging.stage_prices(t.price_bars, ["adj_close"])
    return build_marts(spark, prices, loads.compacted_benchmark(t.benchmark_bars), t.constituents, t.index_changes,
                       t.event_exclusions, out_dir)


def mart_tests_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                   fail_on_tests: bool = False) -> DataFrame:
    """Build and publish the marts, then test them and the tables they come from.

    With ``fail_on_tests`` a failed test raises after everything is published.
    """
    out = work_dir or new_work_dir(spark, "marts")
    _build_from_raw(spark, tables_dir, out)
    results = quality_checks.mart_tests(published_marts(spark, out))
    rows = results.collect()  # one row per test
    failed = [f"{r.model}.{r.column_name} ({r.test}): {r.n_failing}" for r in rows if not r.passed]
    if fail_on_tests and failed:
        raise quality_checks.QualityTestFailure("mart tests failed: " + "; ".join(failed))
    return spark.createDataFrame(rows, results.schema)


def mart_build_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None
                   ) -> DataFrame:
    """Build and publish the six marts from the raw tables' staged form."""
    rows = _build_from_raw(spark, tables_dir, work_dir or new_work_dir(spark, "marts"))
    return spark.createDataFrame([("mart", n, r, loc) for n, r, loc in rows], REPORT_SCHEMA)


@dataclass(frozen=True)
class Refresh:
    """What a refresh stored and found."""

    #: Rows of each loaded table and each mart.
    sizes: dict[str, int]
    #: One row per outcome, as in ``REPORT_SCHEMA``.
    steps: list[tuple[str, str, int, str]]
    #: Declared tests that failed.
    failed_tests: int


def refresh_index(spark: SparkSession, pages: DataFrame, price_bars: DataFrame, benchmark_bars: DataFrame,
                  exclusions: DataFrame, errors: DataFrame, work: str,
                  as_of: _dt.date = SNAPSHOT_AS_OF) -> Refresh:
    """Load the snapshots and both feeds, check them, build the marts and test.

    Each stage reads what the stages before it stored under ``work``: requests, marts,
    checks and tests all see the loaded members, changes and price stores.  An empty
    snapshot stops the run before anything is replaced.  The declared tests run last,
    so the marts are published whatever they find.
    """
    steps: list[tuple[str, str, int, str]] = []
    snap = snapshots.snapshot_ingest(spark, pages, f"{work}/snapshots")
    members, changes = (snap[name].drop("page_id", "row_idx") for name in ("members", "changes"))
    steps += [("snapshot", "members", members.count(), "replaced"), ("snapshot", "changes", changes.count(), "replaced"),
              ("snapshot", "rejected_pages", snap["rejected_pages"].count(), "pages without exactly three tables")]

    replay = loads.replay_price_feed(spark, price_bars, loading.symbol_universe(members, changes), errors, f"{work}/prices")
    steps += [("price_load", "inserted", replay.last.inserted, f"total {replay.last.total}"),
              ("price_load", "failed", _last_failures(spark, replay.failure_log_path), replay.failure_log_path)]
    bench_path, _, bench_last = loads.replay_benchmark_feed(spark, benchmark_bars, f"{work}/benchmark")
    steps.append(("benchmark_load", "inserted", bench_last.inserted, f"total {bench_last.total}"))
    prices = store.read_stored(spark, replay.store_path, loading.PRICE_STORE_SCHEMA)
    bench = store.read_stored(spark, bench_path, loading.BENCHMARK_STORE_SCHEMA)

    for r in quality_checks.loaded_findings(members, changes, prices, bench).collect():  # a row per failed check
        steps.append(("quality", f"{r.table_name}.{r.check_name}", r.n, r.message))
    marts_built = build_marts(spark, prices, bench, members, changes, exclusions, f"{work}/marts", as_of)
    steps += [("mart", name, n, place) for name, n, place in marts_built]
    tests = quality_checks.loaded_tests(members, changes, prices, bench).collect()  # a row per declared rule
    steps += [("test", f"{r.model}.{r.column_name}.{r.test}", r.n_failing, "passed" if r.passed else "failed") for r in tests]
    failed = sum(not r.passed for r in tests)
    steps.append(("run", "failed_tests", failed, "failed" if failed else "passed"))
    sizes = {"members": steps[0][2], "changes": steps[1][2], "prices": replay.last.total, "benchmark": bench.count()}
    return Refresh(sizes | {name: n for name, n, _ in marts_built}, steps, failed)


def _last_failures(spark: SparkSession, log: str) -> int:
    """Tickers that got nothing in the last load of a failure log."""
    failures = store.read_stored(spark, log, loading.FAILURE_HISTORY_SCHEMA)
    return failures.where(F.col("run") == failures.agg(F.max("run")).scalar()).count()


def _refresh(spark: SparkSession, tables_dir: str, work_dir: str | None) -> Refresh:
    t = RawTables(spark, tables_dir)
    return refresh_index(spark, t.snapshot_pages, t.price_bars, t.benchmark_bars, t.event_exclusions,
                         t.fetch_errors, work_dir or new_work_dir(spark, "refresh"))


def index_refresh_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      fail_on_tests: bool = False) -> DataFrame:
    """The whole scheduled run, one row per outcome of a step.

    The last row says whether the run passed.  With ``fail_on_tests`` a failed test
    raises instead, after the marts are published.
    """
    done = _refresh(spark, tables_dir, work_dir)
    if fail_on_tests and done.failed_tests:
        raise quality_checks.QualityTestFailure(f"{done.failed_tests} declared tests failed")
    return spark.createDataFrame(done.steps, REPORT_SCHEMA)


def refresh_report_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The whole scheduled run in short: rows of each loaded table and mart, and
    whether all declared tests passed."""
    done = _refresh(spark, tables_dir, work_dir)
    return spark.createDataFrame([(name, n, done.failed_tests == 0) for name, n in done.sizes.items()],
                                 "table_name string, n_rows long, run_passed boolean")
