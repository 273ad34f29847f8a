"""Cross-check SQL (DuckDB dialect) for the extract audits; see ``equities_sql``."""

from tickwise.plans.equities_sql import CURRENT_BARS_SQL

#: Extract rows failing a quality rule, labelled with the first failed rule.
BAR_QUALITY_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT symbol, date, open, high, low, close, volume, extract_id, extracted_at,
         CASE WHEN symbol IS NULL OR date IS NULL THEN 'null_key'
              WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
              WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
              WHEN high < low THEN 'high_below_low'
              WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range'
              WHEN volume IS NULL THEN 'null_volume'
              WHEN volume < 0 THEN 'negative_volume' END AS rule
  FROM equity_prices
) WHERE rule IS NOT NULL
"""

#: Bars delivered with two or more different value tuples.
BAR_RESTATEMENTS_SQL = """
WITH keyed AS (SELECT * FROM equity_prices WHERE symbol IS NOT NULL AND date IS NOT NULL),
versions AS (
  SELECT symbol, date, count(*) AS versions FROM (
    SELECT DISTINCT symbol, date, open, high, low, close, volume FROM keyed
  ) GROUP BY symbol, date HAVING count(*) >= 2
),
ranked AS (
  SELECT symbol, date, close, volume,
         row_number() OVER (PARTITION BY symbol, date ORDER BY extracted_at, extract_id,
                            close NULLS FIRST, volume NULLS FIRST, open NULLS FIRST, high NULLS FIRST,
                            low NULLS FIRST) AS first_rn,
         row_number() OVER (PARTITION BY symbol, date ORDER BY extracted_at DESC, extract_id DESC,
                            close DESC NULLS LAST, volume DESC NULLS LAST, open DESC NULLS LAST,
                            high DESC NULLS LAST, low DESC NULLS LAST) AS last_rn
  FROM keyed
)
SELECT v.symbol, v.date, f.close AS first_close, c.close AS current_close,
       f.volume AS first_volume, c.volume AS current_volume, v.versions
FROM versions v
JOIN ranked f ON f.symbol = v.symbol AND f.date = v.date AND f.first_rn = 1
JOIN ranked c ON c.symbol = v.symbol AND c.date = v.date AND c.last_rn = 1
"""

#: Extra identical copies per table and extract.
REPEATED_EXTRACT_ROWS_SQL = """
SELECT 'equity_prices' AS table_name, extract_id, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
  SELECT extract_id, count(*) AS n FROM equity_prices
  GROUP BY symbol, date, open, high, low, close, volume, extract_id, extracted_at HAVING count(*) > 1
) GROUP BY extract_id
UNION ALL
SELECT 'macro_indicators' AS table_name, extract_id, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM (
  SELECT extract_id, count(*) AS n FROM macro_indicators
  GROUP BY series_id, indicator_name, date, value, extract_id, extracted_at HAVING count(*) > 1
) GROUP BY extract_id
"""

#: Per extract with a late row: late rows, largest lateness and first bar date.
LATE_EXTRACT_ROWS_SQL = """
SELECT extract_id, count(*) FILTER (WHERE lateness > 10) AS late_rows,
       max(lateness) AS max_lateness_days, min(date) AS first_bar_date
FROM (
  SELECT extract_id, date,
         CAST(date_diff('day', last_day(date), CAST(timezone('UTC', extracted_at) AS DATE)) AS BIGINT) AS lateness
  FROM equity_prices WHERE date IS NOT NULL
) GROUP BY extract_id HAVING count(*) FILTER (WHERE lateness > 10) > 0
"""

_GAPS_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL}),
days AS (SELECT DISTINCT date FROM bars),
spans AS (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY symbol)
SELECT s.symbol, d.date FROM spans s JOIN days d ON d.date BETWEEN s.first_date AND s.last_date
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.symbol = s.symbol AND b.date = d.date)
"""

#: Trading days missing inside each symbol's span.
TRADING_GAPS_SQL = _GAPS_SQL

#: Per symbol: span, bars, missing trading days and NULL closes.
LISTING_SPANS_SQL = f"""
WITH bars AS ({CURRENT_BARS_SQL}), gaps AS ({_GAPS_SQL})
SELECT b.symbol, min(b.date) AS first_date, max(b.date) AS last_date, count(*) AS bars,
       coalesce(max(g.n), 0) AS missing_days, count(*) FILTER (WHERE b.close IS NULL) AS null_closes
FROM bars b LEFT JOIN (SELECT symbol, count(*) AS n FROM gaps GROUP BY symbol) g ON g.symbol = b.symbol
GROUP BY b.symbol
"""

#: The six source not-null tests.
SOURCE_NOT_NULL_CHECKS_SQL = """
SELECT table_name, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'equity_prices' AS table_name, 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS failures FROM equity_prices
  UNION ALL SELECT 'equity_prices', 'date', count(*) FILTER (WHERE date IS NULL) FROM equity_prices
  UNION ALL SELECT 'equity_prices', 'close', count(*) FILTER (WHERE close IS NULL) FROM equity_prices
  UNION ALL SELECT 'macro_indicators', 'indicator_name', count(*) FILTER (WHERE indicator_name IS NULL) FROM macro_indicators
  UNION ALL SELECT 'macro_indicators', 'date', count(*) FILTER (WHERE date IS NULL) FROM macro_indicators
  UNION ALL SELECT 'macro_indicators', 'value', count(*) FILTER (WHERE value IS NULL) FROM macro_indicators
)
"""

#: Row count of each input table.
LOAD_ROW_COUNTS_SQL = """
SELECT 'equity_prices' AS table_name, count(*) AS row_count FROM equity_prices
UNION ALL SELECT 'macro_indicators', count(*) FROM macro_indicators
UNION ALL SELECT 'price_payloads', count(*) FROM price_payloads
UNION ALL SELECT 'indicator_payloads', count(*) FROM indicator_payloads
"""
