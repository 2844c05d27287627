"""Scheduled runs: the marts a run publishes equal the individual jobs, and a
refresh reads only what its own stages stored."""

from __future__ import annotations

import datetime as dt

import pytest

from indexlens.plans import analysis, quality_checks, refresh
from indexlens.sources import store
from indexlens.sources.schemas import BENCHMARK_BARS, EVENT_EXCLUSIONS, FETCH_ERRORS, PRICE_BARS
from tests.compare import rows_match, spark_rows

NY = "America/New_York"
AT = dt.datetime(2026, 6, 30, 12, tzinfo=dt.timezone.utc)


def test_mart_build_publishes_the_same_marts(spark, sf0001, scratch_dir):
    report = {r.item: r for r in refresh.mart_build_job(spark, sf0001, scratch_dir).collect()}
    assert set(report) == {"annualised_volatility", "win_rate", "gain_loss_ratio",
                           "return_concentration", "member_tenure", "sector_composition"}
    for name in ("annualised_volatility", "win_rate", "gain_loss_ratio",
                 "return_concentration", "member_tenure"):
        version = store.current_version(spark, f"{scratch_dir}/{name}")
        stored = spark.read.parquet(f"{scratch_dir}/{name}/version={version}").drop("load")
        job = getattr(analysis, f"{name}_job")(spark, sf0001)
        got, want = spark_rows(stored.select(*job.columns)), spark_rows(job)
        assert rows_match(got, want) is None, (name, rows_match(got, want))
        assert report[name].n_rows == len(want)
    view = spark_rows(spark.table("sector_composition"))
    assert rows_match(view, spark_rows(analysis.sector_composition_job(spark, sf0001))) is None


def test_published_marts_are_tested(spark, scratch_dir):
    tables = {name: spark.createDataFrame([], ", ".join(f"{k} string" for k in keys)) for name, keys in quality_checks.MART_KEYS.items()}
    tables["win_rate"] = spark.createDataFrame([("A", None), ("A", 0.5), (None, 0.5), (None, 0.5)], "ticker string, win_rate double")
    d = lambda year: dt.date(year, 1, 1)
    spans = [("A", d(2000), d(2010)), ("A", d(2000), d(2010)), ("A", d(2010), d(2011)), ("B", d(2000), d(2010)), ("B", d(2001), d(2002)),
             ("B", d(2005), d(2006)), ("C", d(2005), d(2001)), ("C", d(2000), d(2006))]
    tables["member_tenure"] = spark.createDataFrame(spans, "ticker string, start_date date, end_date date")
    found = {(r.model, r.test, r.column_name): r.n_failing for r in quality_checks.mart_tests(tables).where("not passed").collect()}
    assert found == {("win_rate", "not_null", "ticker"): 2, ("win_rate", "not_null", "win_rate"): 1, ("win_rate", "unique", "ticker"): 1,
                     ("member_tenure", "unique", "ticker, start_date"): 1, ("member_tenure", "no_overlap", "ticker"): 1}


def test_mart_tests_follow_the_build(spark, sf0001, scratch_dir):
    rows = refresh.mart_tests_job(spark, sf0001, scratch_dir).collect()
    assert len(rows) == 46 and all(r.passed == (r.n_failing == 0) for r in rows)


def _row(*cells, tag="td"):
    return "<tr>" + "".join(f"<{tag}>{c}</{tag}>" for c in cells) + "</tr>"


def _page(members, changes):
    """A made-up list page with its three tables."""
    head = _row("Symbol", "Security", "Sector", "Sub", "Place", "Added", "CIK", "Founded", tag="th")
    change_head = ('<tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th><th colspan="2">Removed</th>'
                   '<th rowspan="2">Reason</th></tr>' + _row("Ticker", "Security", "Ticker", "Security", tag="th"))
    rows = "".join(_row(symbol, f"{symbol} Inc.", sector, "x", "y", added, "7", "1990") for symbol, sector, added in members)
    log = "".join(_row(day, new, new, old, old, "why") for day, new, old in changes)
    return f"<table>{head}{rows}</table><table>{change_head}{log}</table><table>{_row('See also')}</table>"


MEMBERS = [("AAA", "Tech", "2025-01-02"), ("BBB", "Oil", "2024-01-02")]
CHANGES = [("January 2, 2025", "AAA", "CCC")]


def _tables(spark, members, changes):
    """Made-up pages and feeds: two members with prices on the last days of three years."""
    pages = spark.createDataFrame([(1, "u", AT, _page(members, changes)), (2, "u", AT, "<p>error</p>")],
                                  "page_id long, url string, fetched_at timestamp, html string")
    days = [dt.datetime(year, 12, day, 5, tzinfo=dt.timezone.utc) for year in (2023, 2024, 2025) for day in (29, 30)]
    bars, bench = [], []
    for i, at in enumerate(days):
        common = (1.0, 1.0, 1.0, 1.0)
        bars += [(2 * i + k, t, at, NY, *common, 10.0 + i * (k + 1), 1, 0.0, 0.0, i // 5, AT + dt.timedelta(days=i // 5))
                 for k, t in enumerate(("AAA", "BBB"))]
        bench.append((i, "IDX", at, *common, 100.0 + i, 1, 0.0, 0.0, None, i // 5, AT + dt.timedelta(days=i // 5)))
    return (pages, spark.createDataFrame(bars, PRICE_BARS), spark.createDataFrame(bench, BENCHMARK_BARS),
            spark.createDataFrame([], EVENT_EXCLUSIONS), spark.createDataFrame([], FETCH_ERRORS))


def test_a_refresh_reads_what_it_loaded(spark, scratch_dir):
    done = refresh.refresh_index(spark, *_tables(spark, MEMBERS, CHANGES), scratch_dir)
    assert done.failed_tests == 0
    assert done.sizes == {"members": 2, "changes": 1, "prices": 12, "benchmark": 6, "annualised_volatility": 6,
                          "win_rate": 2, "gain_loss_ratio": 2, "return_concentration": 4, "member_tenure": 2,
                          "sector_composition": 2}
    steps = {(step, item): (n, detail) for step, item, n, detail in done.steps}
    assert steps["snapshot", "rejected_pages"][0] == 1
    assert steps["price_load", "inserted"] == (2, "total 12")
    assert steps["price_load", "failed"][0] == 1  # CCC left the index and has no prices
    assert steps["run", "failed_tests"] == (0, "passed")


@pytest.mark.parametrize("members,changes,failing", [
    ([*MEMBERS, ("DDD", "", "2025-01-02")], CHANGES, "members.gics_sector.not_null"),
    ([*MEMBERS, ("BBB", "Oil", "2024-01-03")], CHANGES, "members.symbol.unique"),
    (MEMBERS, [*CHANGES, ("circa 1990", "EEE", "")], "changes.start_date.not_null"),
])
def test_a_bad_row_fails_the_run_after_the_marts_are_published(spark, scratch_dir, members, changes, failing):
    done = refresh.refresh_index(spark, *_tables(spark, members, changes), scratch_dir)
    assert [item for step, item, _, detail in done.steps if step == "test" and detail == "failed"] == [failing]
    assert store.current_version(spark, f"{scratch_dir}/marts/win_rate") == 0


def test_refresh_jobs_report_the_run(spark, sf0001, scratch_dir, monkeypatch):
    rows = refresh.refresh_report_job(spark, sf0001, scratch_dir).collect()
    assert len(rows) == 10 and len({r.run_passed for r in rows}) == 1
    failed = refresh.Refresh({"members": 0}, [("run", "failed_tests", 2, "failed")], 2)
    monkeypatch.setattr(refresh, "_refresh", lambda *_: failed)
    assert not refresh.refresh_report_job(spark, sf0001).first().run_passed
    assert refresh.index_refresh_job(spark, sf0001).first().n_rows == 2
    with pytest.raises(quality_checks.QualityTestFailure):
        refresh.index_refresh_job(spark, sf0001, fail_on_tests=True)


def test_not_null_rows_are_the_failing_rows(spark):
    from indexlens.operators import quality

    df = spark.createDataFrame([(1, "a"), (2, None), (3, None)], "id long, s string")
    assert sorted(r.id for r in quality.not_null_rows(df, "s").collect()) == [2, 3]
