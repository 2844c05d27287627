"""Declared schemas of the raw tables.

Every field is nullable so that quality checks can see bad rows instead of the
reader rejecting them.  Scans always use these schemas: no inference pass over
the files, and a file that drifts fails loudly on read.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Current member snapshot, one scrape.  ``scraped_at`` is a naive local time.
CONSTITUENTS = _schema(
    ("symbol", StringType()), ("security", StringType()), ("gics_sector", StringType()),
    ("gics_sub_industry", StringType()), ("headquarters_location", StringType()),
    ("date_added", StringType()), ("cik", LongType()), ("founded", StringType()),
    ("scraped_at", TimestampNTZType()),
)

#: Membership change log, one row per published change.
INDEX_CHANGES = _schema(
    ("effective_date", StringType()), ("added_ticker", StringType()),
    ("added_security", StringType()), ("removed_ticker", StringType()),
    ("removed_security", StringType()), ("reason", StringType()),
    ("scraped_at", TimestampNTZType()),
)

#: Known-bad membership history; a NULL date or event matches any value.
EVENT_EXCLUSIONS = _schema(
    ("ticker", StringType()), ("event_date", DateType()), ("event", IntegerType()),
)

_BAR_PRICES = (
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("adj_close", DoubleType()), ("volume", LongType()),
    ("dividends", DoubleType()), ("stock_splits", DoubleType()),
)

#: Landed daily price feed.  Instants are UTC; ``exchange_tz`` names the zone
#: whose local date is the trading date.
PRICE_BARS = _schema(
    ("bar_id", LongType()), ("ticker", StringType()), ("bar_ts", TimestampType()),
    ("exchange_tz", StringType()), *_BAR_PRICES,
    ("batch_id", LongType()), ("received_at", TimestampType()),
)

#: Landed benchmark feed: one series, New York listing.
BENCHMARK_BARS = _schema(
    ("bar_id", LongType()), ("ticker", StringType()), ("bar_ts", TimestampType()),
    *_BAR_PRICES, ("capital_gains", DoubleType()),
    ("batch_id", LongType()), ("received_at", TimestampType()),
)

#: Feed requests that returned nothing or failed.
FETCH_ERRORS = _schema(
    ("error_id", LongType()), ("batch_id", LongType()), ("ticker", StringType()),
    ("requested_at", TimestampType()), ("error", StringType()),
)

#: Stored HTML of index list pages.
SNAPSHOT_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
    ("html", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "constituents": CONSTITUENTS,
    "index_changes": INDEX_CHANGES,
    "event_exclusions": EVENT_EXCLUSIONS,
    "price_bars": PRICE_BARS,
    "benchmark_bars": BENCHMARK_BARS,
    "fetch_errors": FETCH_ERRORS,
    "snapshot_pages": SNAPSHOT_PAGES,
}
