"""Cross-check SQL (DuckDB dialect) for the market analytics; see ``equities_sql``."""

from tickwise.plans.equities_sql import CURRENT_BARS_SQL, EQUITY_RETURNS_SQL

_VALID = f"(SELECT symbol, date, daily_return_pct FROM ({EQUITY_RETURNS_SQL}) WHERE daily_return_pct IS NOT NULL)"

#: Per date: counts of rising, falling and flat symbols and the exact mean return.
DAILY_MARKET_BREADTH_SQL = f"""
SELECT date, count(*) AS symbols,
       count(*) FILTER (WHERE daily_return_pct > 0) AS advancers,
       count(*) FILTER (WHERE daily_return_pct < 0) AS decliners,
       count(*) FILTER (WHERE daily_return_pct = 0) AS unchanged,
       round(CAST(sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) AS DOUBLE) / count(*)) / 10000 + 0.0
         AS mean_return_pct
FROM {_VALID} GROUP BY date
"""

#: Per date: five biggest gainers and losers, ties by symbol.
TOP_DAILY_MOVERS_SQL = f"""
SELECT date, side, rank, symbol, daily_return_pct FROM (
  SELECT date, 'gainer' AS side, symbol, daily_return_pct,
         CAST(row_number() OVER (PARTITION BY date ORDER BY daily_return_pct DESC, symbol) AS BIGINT) AS rank
  FROM {_VALID}
  UNION ALL
  SELECT date, 'loser' AS side, symbol, daily_return_pct,
         CAST(row_number() OVER (PARTITION BY date ORDER BY daily_return_pct ASC, symbol) AS BIGINT) AS rank
  FROM {_VALID}
) WHERE rank <= 5
"""

#: Per symbol and month: first and last close and the month's return.
MONTHLY_RETURNS_SQL = f"""
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month,
       arg_min(close, date) AS first_close, arg_max(close, date) AS last_close, count(*) AS bars,
       (arg_max(close, date) - arg_min(close, date)) / nullif(arg_min(close, date), 0) * 100 AS month_return_pct
FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL
GROUP BY symbol, date_trunc('month', date)
"""

#: Bars with volume at least three times the previous 30 bars' mean.
VOLUME_SPIKES_SQL = f"""
SELECT symbol, date, volume, prior_avg_volume, volume / prior_avg_volume AS ratio FROM (
  SELECT symbol, date, volume,
         CAST(sum(volume) OVER w AS DOUBLE) / nullif(count(volume) OVER w, 0) AS prior_avg_volume
  FROM ({CURRENT_BARS_SQL})
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
) WHERE volume IS NOT NULL AND prior_avg_volume > 0 AND volume >= 3 * prior_avg_volume
"""

#: Per symbol: deepest fall from the running peak, its earliest trough and the peak's earliest date.
MAX_DRAWDOWN_SQL = f"""
WITH b AS (
  SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL AND close > 0
), d AS (SELECT *, (close / peak - 1) * 100 AS dd FROM b),
t AS (
  SELECT symbol, dd, date AS trough_date, peak,
         row_number() OVER (PARTITION BY symbol ORDER BY dd, date) AS rn FROM d
)
SELECT t.symbol, t.dd + 0.0 AS max_drawdown_pct,
       CASE WHEN t.dd < 0 THEN (SELECT min(b.date) FROM b WHERE b.symbol = t.symbol AND b.close = t.peak
                                 AND b.date <= t.trough_date) END AS peak_date,
       t.trough_date
FROM t WHERE rn = 1
"""


#: Per symbol's deepest drawdown: the first later bar that regains the peak close, and the bars it took.
DRAWDOWN_RECOVERY_SQL = f"""
WITH b AS (
  SELECT symbol, date, close,
         max(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM ({CURRENT_BARS_SQL}) WHERE close IS NOT NULL AND close > 0
), d AS (SELECT *, (close / peak - 1) * 100 AS dd FROM b),
t AS (
  SELECT symbol, dd, date AS trough_date, peak,
         row_number() OVER (PARTITION BY symbol ORDER BY dd, date) AS rn FROM d
),
w AS (
  SELECT t.symbol, t.dd + 0.0 AS max_drawdown_pct,
         CASE WHEN t.dd < 0 THEN (SELECT min(b.date) FROM b WHERE b.symbol = t.symbol AND b.close = t.peak
                                   AND b.date <= t.trough_date) END AS peak_date,
         t.trough_date, t.peak
  FROM t WHERE rn = 1
),
rec AS (
  SELECT w.symbol, min(b.date) FILTER (WHERE b.close >= w.peak) AS recovery_date
  FROM w JOIN b ON b.symbol = w.symbol AND b.date > w.trough_date GROUP BY w.symbol
)
SELECT w.symbol, w.max_drawdown_pct, w.peak_date, w.trough_date,
       CASE WHEN w.max_drawdown_pct < 0 THEN r.recovery_date END AS recovery_date,
       CASE WHEN w.max_drawdown_pct < 0 AND r.recovery_date IS NOT NULL THEN
            (SELECT count(*) FROM b WHERE b.symbol = w.symbol AND b.date > w.trough_date AND b.date <= r.recovery_date)
       END AS recovery_bars
FROM w LEFT JOIN rec r ON r.symbol = w.symbol
"""
