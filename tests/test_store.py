"""The stored tables: merged summaries, named loads and the folders of a run."""

from __future__ import annotations

import datetime as dt
import os

from indexlens import session
from indexlens.sources import loading, store, year_store

ROWS = "ticker string, date date"


def test_summaries_of_many_loads_are_read_from_few_folders(spark, scratch_dir):
    path, rows = f"{scratch_dir}/t", {}
    for n in range(1, 22):
        own = [("A", dt.date(2025, 1, n)), (f"T{n % 3}", dt.date(2025, 2, n))]
        name = f"stream-{n}" if n % 4 else None
        loaded, load = store.append_load(spark, spark.createDataFrame(own, ROWS), path, name, loading.price_load_summary)
        assert loaded == 2 and store.append_load(spark, spark.createDataFrame(own, ROWS), path, load) == (0, None)
        for ticker, date in own:
            last, count = rows.get(ticker, (date, 0))
            rows[ticker] = (max(last, date), count + 1)
        assert len(store.summary_paths(spark, path)) == n.bit_count() <= n.bit_length()
        if n % 5 == 1:
            merged = store.merge_summaries(store.read_summaries(spark, path, loading.PRICE_SUMMARY_SCHEMA))
            assert {r.ticker: (r.last_date, r.n_rows) for r in merged.collect()} == rows
    assert store.loads_of(spark, path)[:4] == ["0-stream-1", "1-stream-2", "2-stream-3", "3"]
    assert store.has_load(spark, path, "stream-21") and not store.has_load(spark, path, "stream-4")
    own = store.read_summaries(spark, path, loading.PRICE_SUMMARY_SCHEMA, "stream-2").collect()
    assert sorted(r.ticker for r in own) == ["A", "T2"]


def test_work_folders_are_removed_after_use(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(session, "_WORK_DIRS", {})
    kept = f"{scratch_dir}/own"
    spark.range(3).write.parquet(kept)
    stored = session.materialize(spark.range(5))
    folder = os.path.dirname(stored.inputFiles()[0].removeprefix("file://"))
    assert stored.count() == 5 and os.path.isdir(folder)
    assert session.remove_work_dirs(spark) == 1 and not os.path.exists(folder)
    assert session.remove_work_dirs(spark) == 0 and os.path.isdir(kept)


def test_only_years_with_repeated_keys_are_rewritten(spark, scratch_dir):
    schema, path = loading.PRICE_STORE_SCHEMA, f"{scratch_dir}/prices"
    at = dt.datetime(2025, 3, 1)

    def bars(*rows):
        own = [(t, date, *[1.0] * 4, adj, 1, 0.0, 0.0, 1, bar, at) for t, date, adj, bar in rows]
        return spark.createDataFrame(own, schema)

    def files():
        return {y: sorted(f for f in year_store.read_years(spark, path, schema).where(f"year = {y}").inputFiles()
                          if f"year={y}/" in f) for y in year_store.years_of(spark, path)}

    a, b = dt.date(2023, 12, 29), dt.date(2024, 1, 2)
    assert year_store.read_years(spark, path, schema).collect() == []
    year_store.land_by_year(bars(("A", a, 1.0, 1), ("A", b, 2.0, 3), ("A", b, 3.0, 2), ("a", b, 4.0, 4)), path, schema)
    landed = files()
    assert year_store.clean_years(spark, path, ["ticker", "date"], schema) == [2024]
    cleaned = files()
    assert cleaned[2023] == landed[2023] and not set(cleaned[2024]) & set(landed[2024])
    assert year_store.clean_years(spark, path, ["ticker", "date"], schema) == []
    year_store.land_by_year(bars(("A", a, 9.0, 9), ("B", dt.date(2022, 1, 3), 1.0, 10)), path, schema)
    assert files()[2024] == cleaned[2024] and year_store.rows_by_year(spark, path, schema) == {2022: 1, 2023: 2, 2024: 2}
    assert year_store.clean_years(spark, path, ["ticker", "date"], schema) == [2023]
    rows = year_store.read_years(spark, path, schema).collect()
    assert sorted((r.year, r.ticker, r.bar_id) for r in rows) == [(2022, "B", 10), (2023, "A", 1), (2024, "A", 2), (2024, "a", 4)]
    one_year = year_store.read_years(spark, path, schema).where("year = 2024")
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2024)]" in plan
