"""tickwise: market-price and macro-indicator analytics on Spark.

The package turns landed price and indicator data (API payloads and CSV
extracts that accumulate over many runs) into typed, de-duplicated tables and
derives returns, rolling statistics, risk figures, indicator trends and an
executive summary from them.  Every job is a plan of built-in DataFrame
expressions so that Catalyst and adaptive execution choose the physical
strategy; Python runs inside tasks only where a recursion or a stateful
stream has no built-in form.

Layout:

* ``functions``  -- column expressions: exact rounding, percent change,
  strict numeric parsing, trend and health labels.
* ``sources``    -- table readers, payload parsers, CSV extracts, raw-table
  refresh and SQL views.
* ``operators``  -- reusable DataFrame operators: latest-row-per-key merge,
  series windows, as-of attachment, watchlist parsing, quality rules.
* ``plans``      -- the published datasets and reports, each a function of
  ``(spark, data_dir)`` that reads the landed tables and returns a DataFrame.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
