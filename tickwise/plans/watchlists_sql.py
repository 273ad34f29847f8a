"""Cross-check SQL (DuckDB dialect) for the watchlist jobs; see ``equities_sql``."""

from tickwise.plans.equities_sql import CURRENT_BARS_SQL, PORTFOLIO_PERFORMANCE_SQL

_ITEMS_SQL = """
SELECT watchlist_id, tickers, upper(regexp_replace(item, '^[ \\t]+|[ \\t]+$', '', 'g')) AS symbol
FROM watchlists, unnest(string_split(tickers, ',')) AS t(item)
"""

#: Clean, distinct symbols per watchlist; default list for empty text; one invalid row otherwise.
WATCHLIST_SELECT_SQL = f"""
WITH items AS ({_ITEMS_SQL}),
clean AS (SELECT DISTINCT watchlist_id, symbol FROM items WHERE symbol <> '' AND tickers <> ''),
defaults AS (
  SELECT w.watchlist_id, d.symbol FROM watchlists w,
         (VALUES ('AAPL'), ('MSFT'), ('GOOGL'), ('JPM'), ('SPY')) AS d(symbol)
  WHERE w.tickers = ''
)
SELECT watchlist_id, symbol, true AS valid FROM clean
UNION ALL SELECT watchlist_id, symbol, true FROM defaults
UNION ALL SELECT watchlist_id, CAST(NULL AS VARCHAR), false FROM watchlists w
  WHERE tickers <> '' AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.watchlist_id = w.watchlist_id)
"""

#: Current bars of every symbol on a valid watchlist.
WATCHLIST_BARS_SQL = f"""
SELECT * FROM ({CURRENT_BARS_SQL})
WHERE symbol IN (SELECT symbol FROM ({WATCHLIST_SELECT_SQL}) WHERE valid)
"""

#: Per watchlist: symbols, matched, mean of mean returns and the best symbol.
WATCHLIST_PERFORMANCE_SQL = f"""
WITH m AS (SELECT DISTINCT watchlist_id, symbol FROM ({WATCHLIST_SELECT_SQL}) WHERE valid),
j AS (SELECT m.watchlist_id, m.symbol, p.avg_daily_return_pct AS r
      FROM m LEFT JOIN ({PORTFOLIO_PERFORMANCE_SQL}) p ON p.symbol = m.symbol)
SELECT watchlist_id, count(*) AS symbols, count(r) AS matched, avg(r) AS mean_avg_return_pct,
       arg_min(symbol, (-r, symbol)) FILTER (WHERE r IS NOT NULL) AS best_symbol
FROM j GROUP BY watchlist_id
"""
