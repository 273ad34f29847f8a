"""Cross-check SQL (DuckDB dialect) for the equity datasets.

Each constant states, over the landed tables registered as views under their
own names, what the matching job in ``equities`` returns.  The tests run both
and compare; the SQL is written independently of the DataFrame plans
(row_number windows instead of struct aggregates) so that a shared mistake is
unlikely.
"""

#: Current bars: latest delivery per (symbol, date).
CURRENT_BARS_SQL = """
SELECT symbol, date, open, high, low, close, volume, extract_id, extracted_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY symbol, date
           ORDER BY extracted_at DESC, extract_id DESC, close DESC NULLS LAST, volume DESC NULLS LAST,
                    open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
  FROM equity_prices
  WHERE symbol IS NOT NULL AND date IS NOT NULL
) WHERE rn = 1
"""

#: Daily returns over current bars, 4-place, rounded half away from zero.
_RETURNS_SQL = f"""
SELECT *,
       lag(close) OVER (PARTITION BY symbol ORDER BY date) AS previous_close,
       round((close - lag(close) OVER (PARTITION BY symbol ORDER BY date))
             / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY date), 0) * 100 * 10000) / 10000 + 0.0
         AS daily_return_pct
FROM ({CURRENT_BARS_SQL})
"""


def _mean4(frame: str) -> str:
    return (f"round(CAST(sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) OVER ({frame}) AS DOUBLE)"
            f" / nullif(count(daily_return_pct) OVER ({frame}), 0)) / 10000 + 0.0")


_W7 = "PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW"
_W30 = "PARTITION BY symbol ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW"

#: Returns, rolling statistics, cumulative return and recency rank per current bar.
EQUITY_RETURNS_SQL = f"""
SELECT symbol, date, open, high, low, close, volume, previous_close, daily_return_pct,
       {_mean4(_W7)} AS rolling_7d_avg_return_pct,
       {_mean4(_W30)} AS rolling_30d_avg_return_pct,
       round(stddev_samp(daily_return_pct) OVER ({_W30}) * 10000) / 10000 + 0.0 AS rolling_30d_volatility,
       max(high) OVER ({_W7}) AS rolling_7d_high,
       min(low) OVER ({_W7}) AS rolling_7d_low,
       round(CAST(sum(volume) OVER ({_W30}) AS DOUBLE) / nullif(count(volume) OVER ({_W30}), 0)) + 0.0
         AS rolling_30d_avg_volume,
       round((close - first_value(close) OVER (PARTITION BY symbol ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
             / nullif(first_value(close) OVER (PARTITION BY symbol ORDER BY date
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
             * 100 * 10000) / 10000 + 0.0 AS cumulative_return_pct,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS BIGINT) AS recency_rank
FROM ({_RETURNS_SQL})
"""

_MEAN4_AGG = ("round(CAST(sum(CAST(round(daily_return_pct * 10000) AS BIGINT)) AS DOUBLE)"
              " / count(daily_return_pct)) / 10000 + 0.0")

#: Per-symbol count, mean, worst and best return.
PORTFOLIO_PERFORMANCE_SQL = f"""
SELECT symbol, count(daily_return_pct) AS trading_days,
       {_MEAN4_AGG} AS avg_daily_return_pct,
       min(daily_return_pct) AS worst_daily_return_pct,
       max(daily_return_pct) AS best_daily_return_pct
FROM ({_RETURNS_SQL}) WHERE daily_return_pct IS NOT NULL
GROUP BY symbol
"""

#: Per-symbol count, mean, sample volatility and signed extremes.
RISK_METRICS_SQL = f"""
SELECT symbol, count(daily_return_pct) AS observations,
       {_MEAN4_AGG} AS avg_return,
       round(stddev_samp(daily_return_pct) * 10000) / 10000 + 0.0 AS volatility,
       min(daily_return_pct) AS max_loss,
       max(daily_return_pct) AS max_gain
FROM ({_RETURNS_SQL}) WHERE daily_return_pct IS NOT NULL
GROUP BY symbol
"""

#: Each symbol's newest current bar with its daily and cumulative return.
LATEST_BAR_PER_SYMBOL_SQL = f"""
SELECT symbol, date, close, daily_return_pct, cumulative_return_pct
FROM ({EQUITY_RETURNS_SQL}) WHERE recency_rank = 1
"""
