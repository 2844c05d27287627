"""Incremental loads on a small hand-built feed (all rows made up for the test).

The feed has a ticker that appears only in a later batch with old history, a
restated bar resent in a later batch, a late bar dated before the watermark,
exact repeats, a partial and a final bar for one date in one batch, and NaN
prices.  Loads applied one by one, loads applied in one catch-up run and a
plain Python simulation must agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from indexlens.plans import loads
from indexlens.sources import loading, store
from indexlens.sources.schemas import BENCHMARK_BARS, PRICE_BARS

UTC = dt.timezone.utc
NY = "America/New_York"


def _bar(bar_id, ticker, day, batch, received, adj, hour=5, minute=0):
    ts = dt.datetime(2025, 1, day, hour, minute, tzinfo=UTC)
    return (bar_id, ticker, ts, NY, 1.0, 1.0, 1.0, 1.0, adj, 100, 0.0, 0.0, batch,
            dt.datetime(2025, 2, 1, tzinfo=UTC) + dt.timedelta(hours=received))


ROWS = [
    # batch 10: first load of AAA and BBB
    _bar(1, "AAA", 6, 10, 0, 10.0), _bar(2, "AAA", 7, 10, 0, 11.0),
    _bar(3, "AAA", 8, 10, 0, float("nan")), _bar(3, "AAA", 8, 10, 0, float("nan")),
    _bar(4, "BBB", 6, 10, 0, 20.0),
    # batch 11: AAA resent day 8 (restated) plus day 9; CCC appears with history
    _bar(5, "AAA", 8, 11, 1, 12.5), _bar(6, "AAA", 9, 11, 1, 13.0),
    _bar(7, "CCC", 2, 11, 1, 5.0), _bar(8, "CCC", 3, 11, 1, 5.5),
    # batch 12 arrives before batch 11 is finished but sorts later by first arrival
    _bar(9, "BBB", 5, 12, 2, 19.0),  # late bar before BBB's watermark: ignored
    _bar(11, "BBB", 7, 12, 2, 21.0, hour=20, minute=59),  # partial bar, arrives first
    _bar(10, "BBB", 7, 12, 3, 21.5),  # final bar of the same date, arrives later
    _bar(12, "AAA", 9, 12, 2, 99.0),  # restated day 9: ignored
]
LOAD_ORDER = [10, 11, 12]


def simulate(rows):
    """Apply loads one by one with plain Python."""
    stored = {}
    marks = {}
    for batch in LOAD_ORDER:
        mine = [r for r in rows if r[12] == batch]
        best = {}
        for r in mine:
            day = r[2].astimezone(dt.timezone(dt.timedelta(hours=-5))).date()
            if r[1] in marks and day <= marks[r[1]]:
                continue
            key = (r[1], day)
            if key not in best or (r[13], r[0]) < (best[key][13], best[key][0]):
                best[key] = r
        for (t, day), r in best.items():
            stored[(t, day)] = (r[0], batch)
        for r in mine:
            day = r[2].astimezone(dt.timezone(dt.timedelta(hours=-5))).date()
            marks[r[1]] = max(marks.get(r[1], day), day)
    return {k: v for k, v in stored.items()}


def _feed(spark):
    return spark.createDataFrame(ROWS, PRICE_BARS)


def _stored(spark, path):
    rows = store.read_stored(spark, path, loading.PRICE_STORE_SCHEMA).collect()
    return {(r.ticker, r.date): (r.bar_id, r.batch_id) for r in rows}


def test_one_batch_is_read_once_and_gives_the_same_rows(spark, scratch_dir):
    rows = [r for r in ROWS if r[12] == 11] + [_bar(20, None, 9, 11, 1, 1.0), _bar(21, "AAA", 9, 11, 2, 14.0)]
    spark.createDataFrame(rows, PRICE_BARS).write.parquet(f"{scratch_dir}/bars")
    feed = loading.conform_price_feed(spark.read.parquet(f"{scratch_dir}/bars"))
    marks = spark.createDataFrame([("AAA", dt.date(2025, 1, 8)), ("BBB", dt.date(2025, 1, 6))], "ticker string, last_date date")
    load = loading.plan_price_load(marks, feed, one_batch=True)
    assert sorted(load.collect()) == sorted(loading.plan_price_load(marks, feed).collect())
    assert {(r.ticker, r.date.day, r.bar_id) for r in load.collect()} == {("AAA", 9, 6), ("CCC", 2, 7), ("CCC", 3, 8)}
    assert load._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1


def test_catch_up_equals_one_by_one_and_simulation(spark, scratch_dir):
    feed = _feed(spark)
    expected = simulate(ROWS)
    one_by_one = f"{scratch_dir}/one"
    for i, batch in enumerate(LOAD_ORDER):
        loading.run_price_load(spark, feed.where(F.col("batch_id") == batch), one_by_one,
                               load_id=f"run-{i}")
    catch_up = f"{scratch_dir}/all"
    result = loading.run_price_load(spark, feed, catch_up)
    assert _stored(spark, one_by_one) == expected
    assert _stored(spark, catch_up) == expected
    assert result.inserted == result.total == len(expected)
    # the late bar and the restated bars never replace stored rows
    assert expected[("BBB", dt.date(2025, 1, 7))] == (11, 12)
    assert expected[("AAA", dt.date(2025, 1, 9))] == (6, 11)


def test_rerun_adds_nothing_and_empty_loads_write_nothing(spark, scratch_dir):
    feed = _feed(spark)
    path = f"{scratch_dir}/store"
    first = loading.run_price_load(spark, feed, path)
    loads_before = store.loads_of(spark, path)
    again = loading.run_price_load(spark, feed.where(F.col("batch_id") == 11), path)
    empty = loading.run_price_load(spark, feed.where(F.lit(False)), path)
    assert again.inserted == 0 and empty.inserted == 0
    assert store.loads_of(spark, path) == loads_before
    assert again.total == first.total
    # a retried load id is skipped outright
    retried = loading.run_price_load(spark, feed, path, load_id=loads_before[0])
    assert retried.inserted == 0


def test_failure_log_lists_tickers_without_new_rows(spark, scratch_dir):
    feed = _feed(spark)
    requested = spark.createDataFrame([("AAA",), ("BBB",), ("ZZZ",), ("ZZ-B",)], "ticker string")
    # made-up fetch errors for the test
    errors = spark.createDataFrame(
        [(1, 12, "ZZZ", dt.datetime(2025, 2, 1, 3, tzinfo=UTC), "x" * 150),
         (2, 12, "ZZZ", dt.datetime(2025, 2, 1, 1, tzinfo=UTC), None),
         (3, 12, "ZZ-B", dt.datetime(2025, 2, 1, 1, tzinfo=UTC), "")],
        "error_id long, batch_id long, ticker string, requested_at timestamp, error string")
    path, log = f"{scratch_dir}/store", f"{scratch_dir}/failures"
    loading.run_price_load(spark, feed.where(F.col("batch_id") < 12), path)
    res = loading.run_price_load(spark, feed.where(F.col("batch_id") == 12), path,
                                 requested, errors, log)
    got = {r.ticker: r.error for r in
           store.read_stored(spark, log, loading.FAILURE_LOG_SCHEMA).collect()}
    assert got == {"AAA": loading.NO_NEW_DATA, "ZZZ": loading.NO_NEW_DATA, "ZZ-B": ""}
    assert res.failed == 3 and res.inserted == 1
    # a retried load id appends nothing but publishes the same failure log again
    last = store.loads_of(spark, path)[-1]
    retry = loading.run_price_load(spark, feed.where(F.col("batch_id") == 12), path,
                                   requested, errors, log, load_id=last)
    assert retry.inserted == 0 and retry.failed == 3
    assert store.current_version(spark, log) == 1


def test_benchmark_uses_one_global_watermark(spark, scratch_dir):
    def bench(bar_id, day, batch, received, adj):
        ts = dt.datetime(2025, 1, day, 5, tzinfo=UTC)
        return (bar_id, "IXFB", ts, 1.0, 1.0, 1.0, 1.0, adj, 1, 0.0, 0.0, None, batch,
                dt.datetime(2025, 2, 1, tzinfo=UTC) + dt.timedelta(hours=received))
    rows = [bench(1, 6, 1, 0, 1.0), bench(2, 7, 1, 0, 1.1), bench(3, 7, 2, 1, 9.9),
            bench(4, 8, 2, 1, 1.2), bench(5, 3, 2, 1, 0.5), bench(6, 8, 2, 0, 1.25)]
    feed = spark.createDataFrame(rows, BENCHMARK_BARS)
    path = f"{scratch_dir}/bench"
    loading.run_benchmark_load(spark, feed.where("batch_id = 1"), path)
    res = loading.run_benchmark_load(spark, feed.where("batch_id = 2"), path)
    got = {r.date.day: r.bar_id for r in
           store.read_stored(spark, path, loading.BENCHMARK_STORE_SCHEMA).collect()}
    assert got == {6: 1, 7: 2, 8: 6}
    assert (res.inserted, res.total) == (1, 3)


def test_compaction_publishes_a_new_version(spark, scratch_dir):
    feed = loading.conform_price_feed(_feed(spark))
    path = f"{scratch_dir}/landed"
    cols = [f.name for f in loading.PRICE_STORE_SCHEMA]
    store.append_load(spark, feed.select(*cols), path, summarize=loading.price_load_summary)
    assert store.current_version(spark, path) == 0
    n = loading.compact_store(spark, path, ["ticker", "date"], loading.PRICE_STORE_SCHEMA,
                              loading.price_load_summary)
    assert store.current_version(spark, path) == 1
    keys = [(r.ticker, r.date) for r in
            store.read_stored(spark, path, loading.PRICE_STORE_SCHEMA).collect()]
    assert n == len(keys) == len(set(keys))


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "AAA", 1.0)], "bar_id long, ticker string, close double")
    b = spark.createDataFrame([(2, "BBB")], "bar_id long, ticker string")
    rows = sorted(tuple(r) for r in loading.union_batches(a, b).collect())
    assert rows == [(1, "AAA", 1.0), (2, "BBB", None)]


def test_a_batch_received_across_midnight_is_one_load(spark, scratch_dir):
    # batch 2 begins before midnight UTC and ends after it, with an older date last
    rows = [_bar(1, "AAA", 6, 1, 0, 10.0), _bar(2, "AAA", 8, 2, 23, 11.0),
            _bar(3, "AAA", 7, 2, 25, 12.0)]
    spark.createDataFrame(rows, PRICE_BARS).write.parquet(f"{scratch_dir}/t/price_bars.parquet")
    got = loads.price_incremental_load_job(spark, f"{scratch_dir}/t", f"{scratch_dir}/work").collect()
    assert sorted(r.bar_id for r in got) == [1, 2, 3]


def test_the_last_run_holds_the_batches_of_the_last_day_of_receipts(spark, scratch_dir):
    # batch 2 ends after midnight UTC; batch 1 began on the same day and ended before
    rows = [_bar(1, "AAA", 6, 1, 0, 10.0), _bar(2, "AAA", 8, 2, 23, 11.0), _bar(3, "AAA", 7, 2, 25, 12.0)]
    spark.createDataFrame(rows, PRICE_BARS).write.parquet(f"{scratch_dir}/t/price_bars.parquet")
    assert loads.load_summary_job(spark, f"{scratch_dir}/t").collect() == [(2, 3, 0)]


def test_failure_history_has_a_log_for_each_run(spark):
    landed = spark.createDataFrame(
        [(1, "AAA", dt.date(2025, 1, 6)), (2, "AAA", dt.date(2025, 1, 6)), (3, "AAA", dt.date(2025, 1, 7)),
         (2, "BBB", dt.date(2025, 1, 2))], "run int, ticker string, date date")
    # made-up fetch errors for the test
    errors = spark.createDataFrame(
        [(4, "AAA", "timeout", dt.datetime(2025, 2, 1), 1), (1, "BBB", "", dt.datetime(2025, 2, 1), 2)],
        "run int, ticker string, error string, requested_at timestamp, error_id long")
    asked = spark.createDataFrame([("AAA",), ("BBB",)], "ticker string")
    got = sorted(tuple(r) for r in loading.failure_history(asked, landed, errors).collect())
    none = loading.NO_NEW_DATA
    assert got == [(1, "BBB", ""), (2, "AAA", none), (3, "BBB", none), (4, "AAA", "timeout"), (4, "BBB", none)]
