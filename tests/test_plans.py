"""Physical-plan properties of the jobs: no Cartesian products, Python only
where HTML is parsed, and only the needed price columns read from Parquet."""

from __future__ import annotations

import re

import pytest

from indexlens.plans import analysis, history_reports, risk_reports
WRITING = {"price_incremental_load_job", "benchmark_incremental_load_job", "load_failures_job",
           "load_summary_job", "compact_prices_job", "compact_benchmark_job",
           "price_store_by_year_job", "membership_reconstruction_job",
           "snapshot_ingest_job"}
HTML_JOBS = {"html_table_extract_job", "flatten_headers_job", "members_from_pages_job",
             "changes_from_pages_job"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


def test_price_scan_reads_only_needed_columns(spark, sf001):
    text = _formatted(analysis.annualised_volatility_job(spark, sf001))
    price_scans = [s for s in re.findall(r"ReadSchema: (struct<.*>)", text) if "bar_ts" in s]
    assert price_scans, text
    for s in price_scans:
        fields = {f.split(":")[0] for f in s[len("struct<"):-1].split(",")}
        assert fields == {"bar_id", "ticker", "bar_ts", "exchange_tz", "adj_close",
                          "received_at"}, s


def test_deduplication_combines_before_the_shuffle(spark, sf001):
    plan = _plan(analysis.stage_prices_job(spark, sf001))
    # a partial aggregate of the first arrival runs below the exchange
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, date#\d+", plan)
    assert "partial_min(struct(received_at" in plan


def test_inclusion_effect_reads_prices_once(spark, sf001):
    text = _formatted(risk_reports.index_inclusion_effect_job(spark, sf001))
    assert len(re.findall(r"ReadSchema: struct<.*exchange_tz.*>", text)) == 1


def test_gap_report_shuffles_no_calendar_dates_with_prices(spark, sf001):
    text = _formatted(history_reports.price_gap_report_job(spark, sf001))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(ticker#\d+, \d+\)", text)
    assert [sorted(re.findall(r"(\w+)#", columns)) for columns in shuffled] == [["day", "price", "ticker"]]
