"""Cross-check SQL (DuckDB dialect) for the macro datasets; see ``equities_sql``."""

#: Current observations: latest release per (series_id, date).
CURRENT_OBSERVATIONS_SQL = """
SELECT series_id, indicator_name, date, value, extract_id, extracted_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY series_id, date
           ORDER BY extracted_at DESC, extract_id DESC, indicator_name DESC NULLS LAST, value DESC NULLS LAST) AS rn
  FROM macro_indicators
) WHERE rn = 1
"""

_W = "PARTITION BY indicator_name ORDER BY date, series_id"


def _mean6(rows: int) -> str:
    frame = f"{_W} ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW"
    return (f"round(CAST(sum(CAST(round(value * 1000000) AS BIGINT)) OVER ({frame}) AS DOUBLE)"
            f" / (100 * nullif(count(value) OVER ({frame}), 0))) / 10000 + 0.0")


_SIGNALS_BASE_SQL = f"""
SELECT series_id, indicator_name, date, value,
       lag(value) OVER ({_W}) AS previous_value,
       round((value - lag(value) OVER ({_W})) * 10000) / 10000 + 0.0 AS absolute_change,
       round((value - lag(value) OVER ({_W})) / nullif(lag(value) OVER ({_W}), 0) * 100 * 10000) / 10000 + 0.0
         AS pct_change,
       {_mean6(3)} AS rolling_3p_avg,
       {_mean6(6)} AS rolling_6p_avg,
       CAST(row_number() OVER (PARTITION BY indicator_name ORDER BY date DESC, series_id DESC) AS BIGINT)
         AS recency_rank
FROM ({CURRENT_OBSERVATIONS_SQL})
"""

#: Observations with change, means, rank, trend and health labels.
MACRO_SIGNALS_SQL = f"""
SELECT *,
       CASE WHEN absolute_change > 0 THEN 'INCREASING' WHEN absolute_change = 0 THEN 'STABLE'
            WHEN absolute_change < 0 THEN 'DECREASING' ELSE 'UNKNOWN' END AS trend_direction,
       CASE WHEN indicator_name IN ('inflation_cpi', 'unemployment_rate') THEN
                 CASE WHEN absolute_change IS NULL THEN 'UNKNOWN'
                      WHEN absolute_change > 0 THEN 'DETERIORATING' ELSE 'IMPROVING' END
            WHEN indicator_name = 'gdp' THEN
                 CASE WHEN absolute_change IS NULL THEN 'UNKNOWN'
                      WHEN absolute_change > 0 THEN 'IMPROVING' ELSE 'DETERIORATING' END
            WHEN indicator_name = 'fed_funds_rate' THEN 'NEUTRAL'
            ELSE 'UNKNOWN' END AS economic_health_signal
FROM ({_SIGNALS_BASE_SQL})
"""

#: Newest current observation per indicator name.
MACRO_SUMMARY_SQL = f"""
SELECT indicator_name, value AS latest_value, date AS latest_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY indicator_name ORDER BY date DESC, series_id DESC) AS rn
  FROM ({CURRENT_OBSERVATIONS_SQL})
) WHERE rn = 1
"""

#: One row with the four headline indicators' latest values.
INDICATOR_PIVOT_SQL = f"""
SELECT max(CASE WHEN indicator_name = 'inflation_cpi' THEN latest_value END) AS inflation_cpi,
       max(CASE WHEN indicator_name = 'fed_funds_rate' THEN latest_value END) AS fed_funds_rate,
       max(CASE WHEN indicator_name = 'unemployment_rate' THEN latest_value END) AS unemployment_rate,
       max(CASE WHEN indicator_name = 'gdp' THEN latest_value END) AS gdp
FROM ({MACRO_SUMMARY_SQL})
"""

#: Newest 30 current observations per series.
SERIES_LATEST_N_SQL = f"""
SELECT series_id, indicator_name, date, value, recency_rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS BIGINT) AS recency_rank
  FROM ({CURRENT_OBSERVATIONS_SQL})
) WHERE recency_rank <= 30
"""

#: Indicator rows of catalogued series, with the catalogue's name.
CATALOGUE_NAME_LOOKUP_SQL = """
SELECT m.series_id, c.indicator_name, m.date, m.value, m.extract_id, m.extracted_at
FROM macro_indicators m JOIN series_catalogue c ON m.series_id = c.series_id
"""
