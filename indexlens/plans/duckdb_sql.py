"""SQL statements that state what the analysis jobs return.

Each constant is one DuckDB query over the raw tables registered as views under
their own names (``constituents``, ``price_bars``, ...).  They are written from
the definitions of the results, in plain SQL with row-at-a-time logic where
that is clearest, and serve as an independent cross-check of the Spark plans.

Dialect notes: doubles are rounded half up through their printed decimal value
(``CAST(CAST(x AS VARCHAR) AS DECIMAL)``), which is what Spark's ``round`` does
on a double; DuckDB's own ``round`` on doubles differs on values such as 0.145.
"""

from __future__ import annotations

MONTHS = ("January|February|March|April|May|June|July|August|September|October"
          "|November|December")


def _round6(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 6) AS DOUBLE)"


# --- shared common table expressions -----------------------------------------

_CONFORMED_PRICES = """
conformed AS (
    SELECT *, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS date,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj
    FROM price_bars)"""

_STAGED_PRICES = _CONFORMED_PRICES + """,
staged_prices AS (
    SELECT ticker, date, open, high, low, close, adj AS adj_close, volume, dividends, stock_splits
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                       ORDER BY received_at, bar_id) AS rn
          FROM conformed)
    WHERE rn = 1)"""

_MEMBER_PRICES = _STAGED_PRICES + """,
members AS (SELECT DISTINCT symbol, gics_sector AS sector FROM constituents),
member_prices AS (
    SELECT p.ticker, p.date, p.adj_close, m.sector
    FROM staged_prices p JOIN members m ON p.ticker = m.symbol)"""

_DAILY = _MEMBER_PRICES + """,
lagged AS (
    SELECT ticker, sector, date, adj_close,
           lag(adj_close) OVER (PARTITION BY ticker, sector ORDER BY date) AS prev
    FROM member_prices),
daily AS (
    SELECT ticker, sector, date, adj_close, ln(adj_close / prev) AS daily_return
    FROM lagged
    WHERE adj_close IS NOT NULL AND prev IS NOT NULL AND prev <> 0 AND adj_close / prev > 0)"""

_VOLATILITY = _DAILY + """,
vol AS (
    SELECT ticker, sector, CAST(year(date) AS BIGINT) AS year,
           stddev_samp(daily_return) * sqrt(252) AS annualised_volatility
    FROM daily GROUP BY ALL),
vol_values AS (
    SELECT * FROM vol WHERE sector IS NOT NULL AND annualised_volatility IS NOT NULL)"""

_GAIN_LOSS = _DAILY + """,
gl AS (
    SELECT ticker, sector,
           sum(daily_return) FILTER (WHERE daily_return > 0)
             / abs(sum(daily_return) FILTER (WHERE daily_return < 0)) AS win_loss_ratio
    FROM daily GROUP BY ticker, sector)"""

_WIN_RATE = _DAILY + """,
wr AS (
    SELECT ticker, sector,
           count(*) FILTER (WHERE daily_return > 0) / count(*) AS win_rate
    FROM daily GROUP BY ticker, sector
    HAVING count(*) FILTER (WHERE daily_return > 0) > 0)"""

_BENCHMARK = """
bench_conformed AS (
    SELECT *, CAST(timezone('America/New_York', bar_ts) AS DATE) AS date,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj
    FROM benchmark_bars),
bench AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date
                                               ORDER BY received_at, bar_id) AS rn
                   FROM bench_conformed)
    WHERE rn = 1),
bench_year_end AS (
    SELECT ticker, CAST(year(date) AS BIGINT) AS year, date, adj AS adj_close
    FROM (SELECT *, row_number() OVER (PARTITION BY year(date) ORDER BY date DESC) AS rn_year
          FROM bench)
    WHERE rn_year = 1),
bench_annual AS (
    SELECT ticker, year, adj_close / prev - 1 AS pct_change_in_adj_close
    FROM (SELECT *, lag(adj_close) OVER (ORDER BY date) AS prev FROM bench_year_end)
    WHERE adj_close IS NOT NULL AND prev IS NOT NULL AND prev <> 0)"""

_MEMBER_ANNUAL = _MEMBER_PRICES + ",\n" + _BENCHMARK + """,
member_year_end AS (
    SELECT ticker, sector, CAST(year(date) AS BIGINT) AS year, date, adj_close
    FROM (SELECT *, row_number() OVER (PARTITION BY ticker, sector, year(date)
                                       ORDER BY date DESC) AS rn
          FROM member_prices)
    WHERE rn = 1),
member_annual AS (
    SELECT ticker, sector, year, adj_close / prev - 1 AS pct_change_in_adj_close
    FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker, sector ORDER BY date) AS prev
          FROM member_year_end)
    WHERE adj_close IS NOT NULL AND prev IS NOT NULL AND prev <> 0
      AND year IN (SELECT year FROM bench_annual)),
conc AS (
    SELECT m.ticker, m.sector, m.year, m.pct_change_in_adj_close,
           b.pct_change_in_adj_close AS benchmark_return,
           CAST(CASE WHEN m.pct_change_in_adj_close > b.pct_change_in_adj_close
                     THEN 1 ELSE 0 END AS INTEGER) AS beat_benchmark_flag
    FROM member_annual m JOIN bench_annual b ON m.year = b.year),
pos AS (
    SELECT ticker, sector, year, pct_change_in_adj_close,
           sum(pct_change_in_adj_close) OVER (PARTITION BY year) AS total_pos_return,
           rank() OVER (PARTITION BY year ORDER BY pct_change_in_adj_close DESC)
             + (count(*) OVER (PARTITION BY year, pct_change_in_adj_close) - 1) / 2.0 AS rank
    FROM conc WHERE pct_change_in_adj_close > 0),
top_share AS (
    SELECT year, sum(pct_change_in_adj_close) FILTER (WHERE rank <= 10)
                 / sum(pct_change_in_adj_close) AS share
    FROM pos GROUP BY year)"""

_STAGED_CHANGES = f"""
staged_changes AS (
    SELECT CASE WHEN regexp_full_match(effective_date, '({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')
                THEN CAST(try_strptime(effective_date, '%B %d, %Y') AS DATE) END AS start_date,
           added_ticker, added_security, removed_ticker, removed_security, reason
    FROM index_changes)"""

_SEQUENCED = _STAGED_CHANGES + r""",
events AS (
    SELECT start_date AS event_date, added_ticker AS ticker, 1 AS event FROM staged_changes
    WHERE start_date IS NOT NULL AND regexp_matches(added_ticker, '[^\s\p{Z}]')
    UNION ALL
    SELECT start_date, removed_ticker, 2 FROM staged_changes
    WHERE start_date IS NOT NULL AND regexp_matches(removed_ticker, '[^\s\p{Z}]')),
numbered AS (
    SELECT event_date, ticker, CAST(event AS INTEGER) AS event,
           row_number() OVER (PARTITION BY ticker ORDER BY event_date, event) AS event_order,
           count(*) OVER (PARTITION BY ticker) AS max_event_order
    FROM events),
sequenced AS (
    SELECT * FROM numbered n
    WHERE NOT EXISTS (
        SELECT 1 FROM event_exclusions x
        WHERE x.ticker = n.ticker
          AND (x.event_date IS NULL OR x.event_date = n.event_date)
          AND (x.event IS NULL OR x.event = n.event))),
interior AS (
    SELECT * FROM sequenced
    WHERE NOT ((event = 2 AND event_order = 1) OR (event = 1 AND event_order = max_event_order))),
leading_exit AS (
    SELECT ticker, DATE '1957-03-04' AS start_date, event_date AS end_date
    FROM sequenced WHERE event = 2 AND event_order = 1),
pairs_all AS (
    SELECT a.ticker, a.event_date AS start_date, b.event_date AS end_date
    FROM interior a JOIN interior b ON a.ticker = b.ticker AND a.event_date <= b.event_date),
pairs_adjacent AS (
    SELECT ticker, event_date AS start_date, next_date AS end_date
    FROM (SELECT *, lead(event) OVER w AS next_event, lead(event_date) OVER w AS next_date
          FROM interior
          WINDOW w AS (PARTITION BY ticker ORDER BY event_date, event, event_order))
    WHERE event = 1 AND next_event = 2)"""

_OPEN_SPANS = """
open_spans AS (
    SELECT symbol AS ticker, gics_sector AS sector,
           CASE WHEN regexp_full_match(date_added, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_added, '%Y-%m-%d') AS DATE) END AS start_date,
           DATE '2026-07-01' AS end_date
    FROM constituents)"""


def _tenure(pairs: str) -> str:
    return _SEQUENCED + "," + _OPEN_SPANS + f""",
spans AS (
    SELECT ticker, start_date, end_date FROM {pairs}
    UNION ALL SELECT ticker, start_date, end_date FROM leading_exit
    UNION ALL SELECT ticker, start_date, end_date FROM open_spans),
tenure AS (
    SELECT s.ticker, c.gics_sector AS sector, s.start_date, s.end_date,
           datediff('day', s.start_date, s.end_date) / 365.25 AS tenure_in_years
    FROM spans s JOIN (SELECT DISTINCT * FROM constituents) c ON c.symbol = s.ticker
    WHERE s.start_date IS NOT NULL AND s.end_date IS NOT NULL AND s.start_date <> s.end_date)"""


_TENURE = _tenure("pairs_all")


def _histogram(values_cte: str, column: str) -> str:
    return f"""{values_cte},
hv AS (SELECT {column} AS x FROM hist_source WHERE {column} IS NOT NULL),
hb AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM hv),
edges AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30.0) AS e_lo,
           CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 30.0) END AS e_hi,
           lo + (i + 1) * ((hi - lo) / 30.0) AS e_next
    FROM hb, range(30) t(i) WHERE lo IS NOT NULL)
SELECT bin, e_lo AS lo, e_hi AS hi,
       (SELECT count(*) FROM hv WHERE x >= e_lo AND (bin = 29 OR x < e_next)) AS n
FROM edges"""


def _box(values_cte: str) -> str:
    return f"""{values_cte},
bq AS (
    SELECT sector, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM box_source GROUP BY sector),
bw AS (
    SELECT q.sector, q.q1, q.median, q.q3,
           min(b.x) FILTER (WHERE b.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_lo,
           max(b.x) FILTER (WHERE b.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_hi
    FROM bq q JOIN box_source b ON b.sector = q.sector GROUP BY ALL)
SELECT w.sector, w.q1, w.median, w.q3, w.whisker_lo, w.whisker_hi,
       (SELECT count(*) FROM box_source b
        WHERE b.sector = w.sector AND (b.x < w.whisker_lo OR b.x > w.whisker_hi)) AS n_outliers
FROM bw w"""


# --- staging -----------------------------------------------------------------

STAGE_MEMBERS_SQL = """
SELECT symbol AS ticker, security AS company_name, gics_sector AS sector,
       gics_sub_industry AS sub_industry, headquarters_location AS headquarters,
       date_added, cik, founded
FROM constituents"""

STAGE_CHANGES_SQL = "WITH" + _STAGED_CHANGES + "\nSELECT * FROM staged_changes"

CHANGE_DATE_PARSE_FAILURES_SQL = f"""
SELECT effective_date, count(*) AS n FROM index_changes
WHERE effective_date IS NULL
   OR NOT regexp_full_match(effective_date, '({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')
   OR try_strptime(effective_date, '%B %d, %Y') IS NULL
GROUP BY effective_date"""

CONFORM_BARS_SQL = "WITH" + _CONFORMED_PRICES + """
SELECT bar_id, ticker, date, adj AS adj_close FROM conformed"""

DEDUP_BATCH_SQL = "WITH" + _CONFORMED_PRICES + """
SELECT batch_id, ticker, date, bar_id, adj AS adj_close
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, ticker, date
                                   ORDER BY received_at, bar_id) AS rn FROM conformed)
WHERE rn = 1"""

STAGE_PRICES_SQL = "WITH" + _STAGED_PRICES + "\nSELECT * FROM staged_prices"

STAGE_BENCHMARK_SQL = """
SELECT ticker, CAST(timezone('America/New_York', bar_ts) AS DATE) AS date,
       open, high, low, close, CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       volume, dividends, stock_splits, capital_gains
FROM benchmark_bars"""

# --- returns -------------------------------------------------------------------

MEMBER_PRICES_SQL = "WITH" + _MEMBER_PRICES + "\nSELECT * FROM member_prices"

MEMBER_PRICES_NORMALIZED_SQL = "WITH" + _STAGED_PRICES + """,
members AS (SELECT DISTINCT replace(symbol, '.', '-') AS symbol, gics_sector AS sector
            FROM constituents)
SELECT p.ticker, p.date, p.adj_close, m.sector
FROM staged_prices p JOIN members m ON p.ticker = m.symbol"""

DAILY_LOG_RETURNS_SQL = "WITH" + _DAILY + "\nSELECT * FROM daily"

CLASSIFY_DAILY_RETURN_SQL = "WITH" + _DAILY + """
SELECT ticker, sector, date, daily_return,
       CASE WHEN daily_return > 0 THEN 'up_days' WHEN daily_return < 0 THEN 'down_days'
            WHEN daily_return = 0 THEN 'flat_days' END AS daily_return_category
FROM daily"""

MEMBER_YEAR_END_CLOSE_SQL = "WITH" + _MEMBER_ANNUAL + "\nSELECT * FROM member_year_end"

BENCHMARK_YEAR_END_CLOSE_SQL = "WITH" + _BENCHMARK + "\nSELECT * FROM bench_year_end"

BENCHMARK_ANNUAL_RETURN_SQL = "WITH" + _BENCHMARK + "\nSELECT * FROM bench_annual"

MEMBER_ANNUAL_RETURN_SQL = "WITH" + _MEMBER_ANNUAL + "\nSELECT * FROM member_annual"

# --- marts ---------------------------------------------------------------------

ANNUALISED_VOLATILITY_SQL = "WITH" + _VOLATILITY + "\nSELECT * FROM vol"

WIN_RATE_SQL = "WITH" + _WIN_RATE + "\nSELECT * FROM wr"

GAIN_LOSS_RATIO_SQL = "WITH" + _GAIN_LOSS + "\nSELECT * FROM gl"

GAIN_LOSS_RATIO_MEAN_SQL = "WITH" + _DAILY + """
SELECT ticker, sector,
       avg(daily_return) FILTER (WHERE daily_return > 0)
         / abs(avg(daily_return) FILTER (WHERE daily_return < 0)) AS win_loss_ratio
FROM daily GROUP BY ticker, sector"""

MEMBER_RETURN_PROFILE_SQL = "WITH" + _DAILY + """
SELECT ticker, sector, count(*) AS n_returns,
       count(*) FILTER (WHERE daily_return > 0) AS up_days,
       count(*) FILTER (WHERE daily_return < 0) AS down_days,
       count(*) FILTER (WHERE daily_return = 0) AS flat_days,
       count(*) FILTER (WHERE daily_return > 0) / count(*) AS win_rate,
       sum(daily_return) FILTER (WHERE daily_return > 0)
         / abs(sum(daily_return) FILTER (WHERE daily_return < 0)) AS win_loss_ratio
FROM daily GROUP BY ticker, sector"""

RETURN_CONCENTRATION_SQL = "WITH" + _MEMBER_ANNUAL + "\nSELECT * FROM conc"

SECTOR_COMPOSITION_SQL = """
WITH m AS (SELECT DISTINCT * FROM constituents),
c AS (SELECT gics_sector AS sector, count(*) AS n FROM m GROUP BY gics_sector)
SELECT sector, n AS number_of_companies_in_sector,
       CAST(round(CAST(CAST(n / (SELECT sum(n) FROM c) AS VARCHAR) AS DECIMAL(38,18)), 2)
            AS DOUBLE) AS percentage_of_companies
FROM c"""

# --- membership ------------------------------------------------------------------

MEMBERSHIP_EVENTS_SQL = "WITH" + _SEQUENCED + """
SELECT event_date, ticker, CAST(event AS INTEGER) AS event FROM events"""

SEQUENCED_EVENTS_SQL = "WITH" + _SEQUENCED + """
SELECT event_date, ticker, event, event_order, max_event_order FROM sequenced"""

INTERIOR_EVENTS_SQL = "WITH" + _SEQUENCED + "\nSELECT event_date, ticker, event FROM interior"

LEADING_EXIT_SPANS_SQL = "WITH" + _SEQUENCED + "\nSELECT * FROM leading_exit"

PAIRED_SPANS_ALL_SQL = "WITH" + _SEQUENCED + "\nSELECT * FROM pairs_all"

PAIRED_SPANS_ADJACENT_SQL = "WITH" + _SEQUENCED + "\nSELECT * FROM pairs_adjacent"

HISTORICAL_SPANS_SQL = "WITH" + _SEQUENCED + """
SELECT * FROM pairs_all UNION ALL SELECT * FROM leading_exit"""

OPEN_SPANS_SQL = "WITH" + _OPEN_SPANS + "\nSELECT * FROM open_spans"

MEMBER_TENURE_SQL = "WITH" + _TENURE + "\nSELECT * FROM tenure"

MEMBER_TENURE_ADJACENT_SQL = "WITH" + _tenure("pairs_adjacent") + "\nSELECT * FROM tenure"

# --- cross-sectional analytics ---------------------------------------------------

SECTOR_VOLATILITY_MEDIAN_SQL = "WITH" + _VOLATILITY + """
SELECT sector, year, median(annualised_volatility) AS median_volatility
FROM vol_values GROUP BY sector, year"""

SECTOR_VOLATILITY_DISPERSION_SQL = "WITH" + _VOLATILITY + """
SELECT year, sector, stddev_samp(annualised_volatility) AS dispersion
FROM vol_values GROUP BY year, sector"""

SECTOR_VOLATILITY_RANK_SQL = "WITH" + _VOLATILITY + f""",
med AS (SELECT year, sector, {_round6('median(annualised_volatility)')} AS m
        FROM vol_values GROUP BY year, sector)
SELECT year, sector,
       (SELECT count(*) FROM med b WHERE b.year = a.year AND b.m < a.m)
       + ((SELECT count(*) FROM med b WHERE b.year = a.year AND b.m = a.m) + 1) / 2.0 AS rank
FROM med a"""

TENURE_HISTOGRAM_SQL = _histogram("WITH" + _TENURE + ",\nhist_source AS (SELECT * FROM tenure)",
                                  "tenure_in_years")

TENURE_MEDIAN_SQL = "WITH" + _TENURE + "\nSELECT median(tenure_in_years) AS median FROM tenure"

GAIN_LOSS_HISTOGRAM_SQL = _histogram(
    "WITH" + _GAIN_LOSS + f",\nhist_source AS (SELECT {_round6('win_loss_ratio')} AS r FROM gl)",
    "r")

GAIN_LOSS_MEDIAN_SQL = "WITH" + _GAIN_LOSS + "\nSELECT median(win_loss_ratio) AS median FROM gl"

GAIN_LOSS_BOX_STATS_SQL = _box(
    "WITH" + _GAIN_LOSS + f""",
box_source AS (SELECT sector, {_round6('win_loss_ratio')} AS x FROM gl
               WHERE sector IS NOT NULL AND win_loss_ratio IS NOT NULL)""")

WIN_RATE_BOX_STATS_SQL = _box(
    "WITH" + _WIN_RATE + f""",
box_source AS (SELECT sector, {_round6('win_rate')} AS x FROM wr
               WHERE sector IS NOT NULL AND win_rate IS NOT NULL)""")

POSITIVE_RETURN_RANK_SQL = "WITH" + _MEMBER_ANNUAL + "\nSELECT * FROM pos"

TOP_N_RETURN_SHARE_SQL = "WITH" + _MEMBER_ANNUAL + "\nSELECT * FROM top_share"

BENCHMARK_BEAT_RATE_SQL = "WITH" + _MEMBER_ANNUAL + """
SELECT year, avg(beat_benchmark_flag) AS beat_rate FROM conc GROUP BY year"""

SECTOR_SHARE_RANKED_SQL = "WITH comp AS (" + SECTOR_COMPOSITION_SQL + """)
SELECT CAST(row_number() OVER (ORDER BY percentage_of_companies DESC, sector ASC NULLS LAST)
            AS INTEGER) AS position,
       sector,
       percentage_of_companies / nullif(sum(percentage_of_companies) OVER (), 0) AS share
FROM comp"""

ANNUAL_PERFORMANCE_REPORT_SQL = "WITH" + _MEMBER_ANNUAL + """
SELECT b.year, b.pct_change_in_adj_close AS benchmark_return,
       (SELECT count(*) FROM conc c WHERE c.year = b.year) AS n_members,
       (SELECT avg(beat_benchmark_flag) FROM conc c WHERE c.year = b.year) AS beat_rate,
       (SELECT share FROM top_share t WHERE t.year = b.year) AS top10_share
FROM bench_annual b"""

# --- quality -------------------------------------------------------------------

CHECK_NON_EMPTY_SQL = """
SELECT 'constituents' AS table_name, count(*) AS n_rows, count(*) > 0 AS ok FROM constituents
UNION ALL SELECT 'index_changes', count(*), count(*) > 0 FROM index_changes
UNION ALL SELECT 'price_bars', count(*), count(*) > 0 FROM price_bars
UNION ALL SELECT 'benchmark_bars', count(*), count(*) > 0 FROM benchmark_bars"""

NULL_COUNTS_SQL = """
SELECT 'constituents' AS table_name, 'symbol' AS column_name,
       count(*) FILTER (WHERE symbol IS NULL) AS n_null FROM constituents
UNION ALL SELECT 'constituents', 'date_added', count(*) FILTER (WHERE date_added IS NULL) FROM constituents
UNION ALL SELECT 'constituents', 'gics_sector', count(*) FILTER (WHERE gics_sector IS NULL) FROM constituents
UNION ALL SELECT 'index_changes', 'effective_date', count(*) FILTER (WHERE effective_date IS NULL) FROM index_changes
UNION ALL SELECT 'index_changes', 'reason', count(*) FILTER (WHERE reason IS NULL) FROM index_changes
UNION ALL SELECT 'price_bars', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_bars
UNION ALL SELECT 'price_bars', 'bar_ts', count(*) FILTER (WHERE bar_ts IS NULL) FROM price_bars
UNION ALL SELECT 'price_bars', 'adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM price_bars
UNION ALL SELECT 'benchmark_bars', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM benchmark_bars
UNION ALL SELECT 'benchmark_bars', 'bar_ts', count(*) FILTER (WHERE bar_ts IS NULL) FROM benchmark_bars
UNION ALL SELECT 'benchmark_bars', 'adj_close', count(*) FILTER (WHERE adj_close IS NULL) FROM benchmark_bars"""

DUPLICATE_KEYS_SQL = """
SELECT 'price_bars' AS table_name, 'ticker, date' AS key_columns,
       (SELECT count(*) FROM (SELECT ticker, CAST(timezone(exchange_tz, bar_ts) AS DATE) AS d
                              FROM price_bars GROUP BY ALL HAVING count(*) > 1)) AS n_keys
UNION ALL
SELECT 'benchmark_bars', 'date',
       (SELECT count(*) FROM (SELECT CAST(timezone('America/New_York', bar_ts) AS DATE) AS d
                              FROM benchmark_bars GROUP BY ALL HAVING count(*) > 1))"""

QUALITY_REPORT_SQL = f"""
WITH ne AS ({CHECK_NON_EMPTY_SQL}), nc AS ({NULL_COUNTS_SQL}), dk AS ({DUPLICATE_KEYS_SQL})
SELECT table_name, 'empty' AS check_name, NULL AS column_name, n_rows AS n,
       table_name || ' is empty' AS message FROM ne WHERE NOT ok
UNION ALL
SELECT table_name, 'null', column_name, n_null,
       table_name || '.' || column_name || ' has ' || n_null || ' null rows' FROM nc WHERE n_null > 0
UNION ALL
SELECT table_name, 'duplicate', key_columns, n_keys,
       CASE table_name WHEN 'price_bars' THEN 'price_bars contains duplicate (ticker, date)'
                       ELSE 'benchmark_bars contains duplicate (date)' END
FROM dk WHERE n_keys > 0"""

NOT_NULL_VIOLATIONS_SQL = "WITH" + _STAGED_PRICES + "," + _STAGED_CHANGES + """
SELECT 'constituents' AS model, 'symbol' AS column_name,
       count(*) FILTER (WHERE symbol IS NULL) AS n_failing FROM constituents
UNION ALL SELECT 'price_bars', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM price_bars
UNION ALL SELECT 'price_bars', 'bar_ts', count(*) FILTER (WHERE bar_ts IS NULL) FROM price_bars
UNION ALL SELECT 'benchmark_bars', 'bar_ts', count(*) FILTER (WHERE bar_ts IS NULL) FROM benchmark_bars
UNION ALL SELECT 'stage_members', 'ticker', count(*) FILTER (WHERE symbol IS NULL) FROM constituents
UNION ALL SELECT 'stage_members', 'sector', count(*) FILTER (WHERE gics_sector IS NULL) FROM constituents
UNION ALL SELECT 'stage_prices', 'ticker', count(*) FILTER (WHERE ticker IS NULL) FROM staged_prices
UNION ALL SELECT 'stage_prices', 'date', count(*) FILTER (WHERE date IS NULL) FROM staged_prices
UNION ALL SELECT 'stage_benchmark', 'date', count(*) FILTER (WHERE bar_ts IS NULL) FROM benchmark_bars
UNION ALL SELECT 'stage_changes', 'start_date', count(*) FILTER (WHERE start_date IS NULL)
          FROM staged_changes"""

UNIQUE_VIOLATIONS_SQL = """
WITH bd AS (SELECT strftime(CAST(timezone('America/New_York', bar_ts) AS DATE), '%Y-%m-%d') AS v
            FROM benchmark_bars)
SELECT 'constituents' AS model, 'symbol' AS column_name, symbol AS value, count(*) AS n
FROM constituents WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'benchmark_bars', 'date', v, count(*) FROM bd WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1
UNION ALL
SELECT 'stage_members', 'ticker', symbol, count(*)
FROM constituents WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1
UNION ALL
SELECT 'stage_benchmark', 'date', v, count(*) FROM bd WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1"""

STAGING_TESTS_SQL = f"""
WITH nn AS ({NOT_NULL_VIOLATIONS_SQL}), uv AS ({UNIQUE_VIOLATIONS_SQL}),
rules(model, column_name) AS (VALUES ('constituents', 'symbol'), ('benchmark_bars', 'date'),
                                     ('stage_members', 'ticker'), ('stage_benchmark', 'date'))
SELECT model, column_name, 'not_null' AS test, n_failing, n_failing = 0 AS passed FROM nn
UNION ALL
SELECT r.model, r.column_name, 'unique',
       (SELECT count(*) FROM uv WHERE uv.model = r.model AND uv.column_name = r.column_name),
       (SELECT count(*) FROM uv WHERE uv.model = r.model AND uv.column_name = r.column_name) = 0
FROM rules r"""

# --- loads ---------------------------------------------------------------------

_UNIVERSE = """
universe AS (
    SELECT DISTINCT replace(t, '.', '-') AS ticker
    FROM (SELECT symbol AS t FROM constituents
          UNION ALL SELECT added_ticker FROM index_changes
          UNION ALL SELECT removed_ticker FROM index_changes)
    WHERE t IS NOT NULL)"""

_CUTOFF = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

SYMBOL_UNIVERSE_SQL = "WITH" + _UNIVERSE + "\nSELECT ticker FROM universe"

TICKER_WATERMARKS_SQL = "WITH" + _CONFORMED_PRICES + """
SELECT ticker, max(date) AS last_date FROM conformed GROUP BY ticker"""

BENCHMARK_WATERMARK_SQL = """
SELECT max(CAST(timezone('America/New_York', bar_ts) AS DATE)) AS last_date FROM benchmark_bars"""

_RANGES = "WITH" + _CONFORMED_PRICES + "," + _UNIVERSE + f""",
marks AS (SELECT ticker, max(date) AS last_date FROM conformed
          WHERE received_at < {_CUTOFF} GROUP BY ticker),
ranges AS (
    SELECT u.ticker, CASE WHEN m.last_date IS NULL THEN 'full' ELSE 'incremental' END AS mode,
           CAST(m.last_date + INTERVAL 1 DAY AS DATE) AS start_date
    FROM universe u LEFT JOIN marks m ON u.ticker = m.ticker)"""

LOAD_RANGES_SQL = _RANGES + "\nSELECT * FROM ranges"

INCREMENTAL_EXTRACT_SQL = _RANGES + f"""
SELECT c.bar_id, c.ticker, c.date, c.adj AS adj_close, c.batch_id
FROM conformed c JOIN universe u ON c.ticker = u.ticker
LEFT JOIN marks m ON c.ticker = m.ticker
WHERE c.received_at >= {_CUTOFF} AND (m.last_date IS NULL OR c.date > m.last_date)"""

UNPRICED_TICKERS_SQL = "WITH" + _UNIVERSE + r"""
SELECT ticker FROM universe u
WHERE regexp_matches(ticker, '[^\s\p{Z}]')
  AND NOT EXISTS (SELECT 1 FROM price_bars p WHERE p.ticker = u.ticker)"""

_REPLAY = "WITH" + _CONFORMED_PRICES + """,
load_seq AS (
    SELECT batch_id, row_number() OVER (ORDER BY min(received_at), batch_id) AS k
    FROM conformed GROUP BY batch_id),
per_load AS (
    SELECT c.ticker, c.batch_id, s.k, max(c.date) AS max_date
    FROM conformed c JOIN load_seq s ON c.batch_id = s.batch_id GROUP BY ALL),
load_marks AS (
    SELECT ticker, batch_id,
           max(max_date) OVER (PARTITION BY ticker ORDER BY k
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM per_load),
taken AS (
    SELECT c.* FROM conformed c JOIN load_marks m ON c.ticker = m.ticker AND c.batch_id = m.batch_id
    WHERE m.mark IS NULL OR c.date > m.mark),
stored AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date
                                               ORDER BY received_at, bar_id) AS rn_stored
                   FROM taken)
    WHERE rn_stored = 1)"""

PRICE_INCREMENTAL_LOAD_SQL = _REPLAY + """
SELECT ticker, date, open, high, low, close, adj AS adj_close, volume, dividends, stock_splits,
       batch_id, bar_id
FROM stored"""

_FAILURES = "WITH" + _CONFORMED_PRICES + "," + _UNIVERSE + """,
run AS (SELECT max(CAST(timezone('UTC', received_at) AS DATE)) AS d FROM price_bars),
prior AS (SELECT ticker, max(date) AS wm FROM conformed, run
          WHERE CAST(timezone('UTC', received_at) AS DATE) < run.d GROUP BY ticker),
succeeded AS (
    SELECT DISTINCT c.ticker FROM conformed c CROSS JOIN run LEFT JOIN prior p ON c.ticker = p.ticker
    WHERE CAST(timezone('UTC', c.received_at) AS DATE) = run.d AND (p.wm IS NULL OR c.date > p.wm)),
first_error AS (
    SELECT ticker, error FROM (
        SELECT e.*, row_number() OVER (PARTITION BY ticker ORDER BY requested_at, error_id) AS rn
        FROM fetch_errors e, run WHERE CAST(timezone('UTC', requested_at) AS DATE) = run.d)
    WHERE rn = 1),
failures AS (
    SELECT u.ticker, coalesce(substr(f.error, 1, 100), 'no new data') AS error
    FROM universe u LEFT JOIN first_error f ON u.ticker = f.ticker
    WHERE u.ticker NOT IN (SELECT ticker FROM succeeded))"""

LOAD_FAILURES_SQL = _FAILURES + "\nSELECT * FROM failures"

LOAD_SUMMARY_SQL = _REPLAY.replace("WITH", "WITH run AS (SELECT max(CAST(timezone('UTC', "
                                   "received_at) AS DATE)) AS d FROM price_bars),", 1) + """,
failures_n AS (SELECT count(*) AS n FROM (""" + LOAD_FAILURES_SQL + """))
SELECT (SELECT count(*) FROM stored, run WHERE CAST(timezone('UTC', received_at) AS DATE) = run.d)
         AS inserted,
       (SELECT count(*) FROM stored) AS total,
       (SELECT n FROM failures_n) AS failed"""

_BENCH_REPLAY = """
WITH bc AS (
    SELECT *, CAST(timezone('America/New_York', bar_ts) AS DATE) AS date,
           CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj
    FROM benchmark_bars),
load_seq AS (
    SELECT batch_id, max(date) AS max_date,
           row_number() OVER (ORDER BY min(received_at), batch_id) AS k
    FROM bc GROUP BY batch_id),
load_marks AS (
    SELECT batch_id, max(max_date) OVER (ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING) AS mark
    FROM load_seq),
taken AS (
    SELECT c.* FROM bc c JOIN load_marks m ON c.batch_id = m.batch_id
    WHERE m.mark IS NULL OR c.date > m.mark),
stored AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date
                                               ORDER BY received_at, bar_id) AS rn_stored
                   FROM taken)
    WHERE rn_stored = 1)"""

BENCHMARK_INCREMENTAL_LOAD_SQL = _BENCH_REPLAY + """
SELECT ticker, date, open, high, low, close, adj AS adj_close, volume, dividends, stock_splits,
       capital_gains, batch_id, bar_id
FROM stored"""

COMPACT_PRICES_SQL = "WITH" + _CONFORMED_PRICES + """
SELECT ticker, date, bar_id, batch_id, received_at, open, high, low, close, adj AS adj_close,
       volume, dividends, stock_splits
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, bar_id) AS rn
      FROM conformed)
WHERE rn = 1"""

COMPACT_BENCHMARK_SQL = "WITH" + _BENCHMARK + """
SELECT date, ticker, bar_id, adj AS adj_close, close, volume, dividends, capital_gains FROM bench"""

# --- snapshot pages ----------------------------------------------------------------

HTML_TABLE_COUNT_CHECK_SQL = r"""
SELECT page_id, CAST(len(regexp_extract_all(html, '(?i)<table[\s/>]')) AS INTEGER) AS n_tables,
       len(regexp_extract_all(html, '(?i)<table[\s/>]')) = 3 AS ok
FROM snapshot_pages"""

# --- stream loads (their final stores equal the batch replays) -----------------------

STREAM_PRICE_LOAD_SQL = ("SELECT ticker, date, adj_close, volume, batch_id, bar_id FROM ("
                         + PRICE_INCREMENTAL_LOAD_SQL + ")")

STREAM_BENCHMARK_LOAD_SQL = ("SELECT date, adj_close, capital_gains, batch_id, bar_id FROM ("
                             + BENCHMARK_INCREMENTAL_LOAD_SQL + ")")


# --- membership-aware prices ------------------------------------------------------

MEMBER_PRICES_IN_INDEX_SQL = "WITH" + _MEMBER_PRICES + "," + _SEQUENCED + "," + _OPEN_SPANS + """,
in_index AS (
    SELECT ticker, start_date, end_date FROM pairs_adjacent
    UNION ALL SELECT ticker, start_date, end_date FROM leading_exit
    UNION ALL SELECT ticker, start_date, end_date FROM open_spans)
SELECT * FROM member_prices p
WHERE EXISTS (SELECT 1 FROM in_index s
              WHERE s.ticker = p.ticker AND p.date >= s.start_date AND p.date < s.end_date)"""

ROLLING_VOLATILITY_SQL = "WITH" + _DAILY + """
SELECT ticker, sector, date, vol AS rolling_volatility FROM (
    SELECT ticker, sector, date,
           stddev_samp(daily_return) OVER w * sqrt(252) AS vol, count(*) OVER w AS n
    FROM daily
    WINDOW w AS (PARTITION BY ticker, sector ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW))
WHERE n = 63"""

SECTOR_EQUAL_WEIGHT_RETURN_SQL = "WITH" + _DAILY + """
SELECT sector, date, avg(daily_return) AS sector_return, count(*) AS n_members
FROM daily GROUP BY sector, date"""


# --- risk and bias --------------------------------------------------------------------

MEMBER_MAX_DRAWDOWN_SQL = "WITH" + _MEMBER_PRICES + """
SELECT ticker, sector, CAST(year(date) AS BIGINT) AS year, max(1 - adj_close / high) AS max_drawdown
FROM (SELECT *, max(adj_close) OVER (PARTITION BY ticker, sector, year(date) ORDER BY date) AS high
      FROM member_prices WHERE adj_close > 0)
GROUP BY ALL"""

_BENCH_RETURNS = _BENCHMARK + """,
market AS (
    SELECT date, ln(adj / prev) AS market_return
    FROM (SELECT date, adj, lag(adj) OVER (ORDER BY date) AS prev FROM bench)
    WHERE prev <> 0 AND adj / prev > 0)"""

MEMBER_BETA_SQL = "WITH" + _DAILY + "," + _BENCH_RETURNS + """
SELECT ticker, sector, CAST(year(date) AS BIGINT) AS year, count(*) AS n_days,
       CASE WHEN min(market_return) <> max(market_return)
            THEN covar_pop(daily_return, market_return) / var_pop(market_return) END AS beta,
       CASE WHEN min(market_return) <> max(market_return) AND min(daily_return) <> max(daily_return)
            THEN corr(daily_return, market_return) END AS correlation
FROM daily JOIN market USING (date) GROUP BY ALL"""

SECTOR_CORRELATION_SQL = "WITH" + _DAILY + """,
sector_returns AS (
    SELECT sector, date, avg(daily_return) AS r FROM daily WHERE sector IS NOT NULL GROUP BY ALL)
SELECT CAST(year(a.date) AS BIGINT) AS year, a.sector AS sector_a, b.sector AS sector_b, count(*) AS n_days,
       CASE WHEN min(a.r) <> max(a.r) AND min(b.r) <> max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM sector_returns a JOIN sector_returns b ON a.date = b.date AND a.sector < b.sector GROUP BY ALL"""

_TICKER_DAYS = _STAGED_PRICES + """,
ticker_days AS (
    SELECT ticker, date, adj_close, lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS prev,
           row_number() OVER (PARTITION BY ticker ORDER BY date) AS day
    FROM staged_prices)"""

SURVIVORSHIP_REPORT_SQL = "WITH" + _STAGED_PRICES + "," + _BENCHMARK + "," + _SEQUENCED + "," + _OPEN_SPANS + """,
spans AS (
    SELECT ticker, start_date, end_date FROM pairs_adjacent
    UNION ALL SELECT ticker, start_date, end_date FROM leading_exit
    UNION ALL SELECT ticker, start_date, end_date FROM open_spans),
ticker_annual AS (
    SELECT ticker, year(date) AS year, adj_close / prev - 1 AS r
    FROM (SELECT *, lag(adj_close) OVER (PARTITION BY ticker ORDER BY date) AS prev
          FROM (SELECT * FROM staged_prices
                QUALIFY row_number() OVER (PARTITION BY ticker, year(date) ORDER BY date DESC) = 1))
    WHERE prev <> 0 AND adj_close IS NOT NULL),
belongs AS (
    SELECT DISTINCT replace(s.ticker, '.', '-') AS ticker, y.year
    FROM spans s JOIN bench_annual y
      ON s.start_date <= make_date(y.year - 1, 12, 31) AND make_date(y.year - 1, 12, 31) < s.end_date)
SELECT y.year, (SELECT count(*) FROM belongs b WHERE b.year = y.year) AS n_members,
       (SELECT count(*) FROM belongs b JOIN ticker_annual a USING (ticker, year) WHERE b.year = y.year) AS n_priced,
       (SELECT avg(r) FROM belongs b JOIN ticker_annual a USING (ticker, year) WHERE b.year = y.year) AS mean_return_then,
       (SELECT avg(r) FROM ticker_annual a WHERE a.year = y.year
          AND a.ticker IN (SELECT replace(symbol, '.', '-') FROM constituents)) AS mean_return_today
FROM bench_annual y"""

INDEX_INCLUSION_EFFECT_SQL = "WITH" + _TICKER_DAYS + "," + _BENCH_RETURNS + "," + _SEQUENCED + """,
additions AS (SELECT DISTINCT replace(ticker, '.', '-') AS ticker, event_date FROM sequenced WHERE event = 1),
zeros AS (
    SELECT a.ticker, a.event_date, min(p.day) AS zero
    FROM additions a JOIN ticker_days p ON p.ticker = a.ticker AND p.date >= a.event_date GROUP BY ALL),
abnormal AS (
    SELECT p.day - z.zero AS day_offset, ln(p.adj_close / p.prev) - m.market_return AS r
    FROM zeros z JOIN ticker_days p ON p.ticker = z.ticker AND p.day BETWEEN z.zero - 20 AND z.zero + 20
    JOIN market m ON m.date = p.date
    WHERE z.zero > 1 AND p.prev <> 0 AND p.adj_close / p.prev > 0),
means AS (SELECT day_offset, count(*) AS n_events, avg(r) AS mean_abnormal_return FROM abnormal GROUP BY ALL)
SELECT CAST(d.day_offset AS INTEGER) AS day_offset, coalesce(n_events, 0) AS n_events, mean_abnormal_return,
       sum(coalesce(mean_abnormal_return, 0)) OVER (ORDER BY d.day_offset) AS cumulative_return
FROM range(-20, 21) d(day_offset) LEFT JOIN means USING (day_offset)"""

RESTATED_PRICE_REPORT_SQL = "WITH" + _CONFORMED_PRICES + """,
ends AS (
    SELECT DISTINCT ticker, date,
           first_value(adj) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS stored,
           last_value(adj) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS latest
    FROM conformed WINDOW w AS (PARTITION BY ticker, date ORDER BY received_at, bar_id))
SELECT ticker, count(*) AS n_dates, count(*) FILTER (WHERE stored <> latest) AS n_restated,
       min(date) FILTER (WHERE stored <> latest) AS first_restated,
       max(date) FILTER (WHERE stored <> latest) AS last_restated,
       max(abs(latest / nullif(stored, 0) - 1)) FILTER (WHERE stored <> latest) AS max_relative_change
FROM ends GROUP BY ticker HAVING n_restated > 0"""

PRICE_STORE_BY_YEAR_SQL = "WITH" + _CONFORMED_PRICES + """
SELECT CAST(year(date) AS BIGINT) AS year, count(*) AS n_landed, count(DISTINCT (ticker, date)) AS n_stored,
       n_landed > n_stored AS rewritten
FROM conformed GROUP BY ALL"""

# --- faults in stored history -----------------------------------------------------------

PRICE_GAP_REPORT_SQL = "WITH" + _STAGED_PRICES + "," + _BENCHMARK + """,
calendar AS (SELECT date, row_number() OVER (ORDER BY date) AS day FROM bench),
priced AS (
    SELECT ticker, day, adj_close AS price,
           lag(day) OVER w AS last_day, lag(adj_close) OVER w AS last_price
    FROM staged_prices JOIN calendar USING (date) WHERE isfinite(adj_close) AND adj_close > 0
    WINDOW w AS (PARTITION BY ticker ORDER BY day))
SELECT ticker, (SELECT date FROM calendar c WHERE c.day = last_day + 1) AS first_missing,
       (SELECT date FROM calendar c WHERE c.day = p.day - 1) AS last_missing,
       day - last_day - 1 AS n_days, ln(price / last_price) AS gap_return
FROM priced p WHERE day - last_day > 1"""

_TRIMMED = r"regexp_replace({}, '^[\s\pZ\x1C-\x1F\x{{85}}]+|[\s\pZ\x1C-\x1F\x{{85}}]+$', '', 'g')"

TICKER_RENAMES_SQL = "WITH" + _CONFORMED_PRICES + f""",
named AS (
    SELECT security AS name, symbol AS ticker FROM constituents
    UNION ALL SELECT added_security, added_ticker FROM index_changes
    UNION ALL SELECT removed_security, removed_ticker FROM index_changes),
listed AS (
    SELECT DISTINCT regexp_replace(lower(name), '[^\\pL\\p{{Nd}}]', '', 'g') AS company,
           replace({_TRIMMED.format("ticker")}, '.', '-') AS ticker
    FROM named)
SELECT company, ticker,
       ticker IN (SELECT replace({_TRIMMED.format("symbol")}, '.', '-') FROM constituents) AS is_member,
       (SELECT min(date) FROM conformed c WHERE c.ticker = l.ticker) AS first_priced,
       (SELECT max(date) FROM conformed c WHERE c.ticker = l.ticker) AS last_priced
FROM listed l
WHERE company <> '' AND ticker <> ''
  AND (SELECT count(*) FROM listed o WHERE o.company = l.company AND o.ticker <> '') > 1"""

MEMBERSHIP_RECONSTRUCTION_SQL = "WITH" + _SEQUENCED + "," + _OPEN_SPANS + f""",
moves AS (
    SELECT DISTINCT {_TRIMMED.format("ticker")} AS ticker, event_date, event FROM (
        SELECT ticker, event_date, event FROM sequenced
        UNION ALL SELECT ticker, start_date, 1 FROM open_spans WHERE start_date IS NOT NULL)),
listed AS (SELECT DISTINCT {_TRIMMED.format("symbol")} AS ticker FROM constituents),
after AS (
    SELECT *, coalesce(lead(event) OVER (PARTITION BY ticker ORDER BY event_date, event) = 2,
                       ticker IN (FROM listed)) AS member
    FROM moves),
every AS (SELECT ticker FROM moves UNION SELECT ticker FROM listed),
years AS (SELECT range AS year FROM range(1957, 2027)),
state AS (
    SELECT year, ticker, (SELECT event FROM moves m WHERE m.ticker = e.ticker AND year(m.event_date) > year
                          ORDER BY event_date, event LIMIT 1) AS next_event
    FROM every e, years)
SELECT year, (SELECT count(*) FROM state s WHERE s.year = y.year
                AND coalesce(next_event = 2, ticker IN (FROM listed))) AS n_members,
       (SELECT count(*) FROM moves WHERE year(event_date) = year AND event = 1) AS n_added,
       (SELECT count(*) FROM moves WHERE year(event_date) = year AND event = 2) AS n_removed,
       (SELECT count(*) FROM after WHERE year(event_date) = year AND (event = 1) <> member) AS n_conflicts
FROM years y"""

ADJUSTED_CLOSE_REBUILD_SQL = "WITH" + _CONFORMED_PRICES + """,
kept AS (
    SELECT ticker, date, adj, CAST(timezone('UTC', received_at) AS DATE) AS day,
           CASE WHEN isfinite(close) AND close > 0 THEN close END AS close,
           CASE WHEN isfinite(dividends) AND dividends > 0 THEN dividends END AS dividend,
           CASE WHEN isfinite(stock_splits) AND stock_splits > 0 THEN stock_splits END AS split
    FROM conformed QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, bar_id) = 1),
scaled AS (
    SELECT k.ticker, k.date, any_value(k.adj) AS adj, any_value(k.close) / coalesce(product(s.split), 1) AS close,
           any_value(k.dividend) / coalesce(product(s.split), 1) AS dividend
    FROM kept k LEFT JOIN kept s ON s.ticker = k.ticker AND s.date > k.date AND s.day > k.day AND s.split IS NOT NULL
    GROUP BY k.ticker, k.date),
factors AS (
    SELECT *, 1 - dividend / last_value(close IGNORE NULLS) OVER (
        PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS factor
    FROM scaled)
SELECT ticker, date, adj AS stored_adj_close, close AS current_close,
       close * coalesce(product(CASE WHEN factor > 0 THEN factor ELSE 1 END) OVER (
           PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS rebuilt_adj_close
FROM factors"""

_GOOD = "CASE WHEN isfinite({0}) AND {0} > 0 THEN {0} END AS {0}"

STREAM_BAR_SCREENING_SQL = "WITH good AS (SELECT bar_id, ticker, " + ", ".join(
    _GOOD.format(c) for c in ("open", "high", "low", "close", "adj_close")) + """,
           CAST(timezone(exchange_tz, bar_ts) AS DATE) AS date, CAST(timezone(exchange_tz, received_at) AS DATE) AS received
    FROM price_bars)
SELECT DISTINCT bar_id, ticker, date, 'price' AS fault FROM good
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL
UNION SELECT bar_id, ticker, date, 'range' FROM good
WHERE high < open OR high < low OR high < close OR low > open OR low > close
UNION SELECT bar_id, ticker, date, 'future' FROM good WHERE date > received"""
