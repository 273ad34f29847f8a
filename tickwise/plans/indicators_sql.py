"""Cross-check SQL (DuckDB dialect) for the indicator analytics; see ``equities_sql``."""

from tickwise.plans.macro_sql import CURRENT_OBSERVATIONS_SQL, MACRO_SIGNALS_SQL

#: Observations whose value changed between releases.
INDICATOR_REVISIONS_SQL = """
WITH g AS (
  SELECT series_id, date, count(DISTINCT extract_id) AS releases,
         count(DISTINCT coalesce(CAST(value AS VARCHAR), '<null>')) AS n_values
  FROM macro_indicators GROUP BY series_id, date
),
r AS (
  SELECT series_id, date, value,
         row_number() OVER (PARTITION BY series_id, date ORDER BY extracted_at, extract_id, value NULLS FIRST) AS f,
         row_number() OVER (PARTITION BY series_id, date ORDER BY extracted_at DESC, extract_id DESC,
                            indicator_name DESC NULLS LAST, value DESC NULLS LAST) AS c
  FROM macro_indicators
)
SELECT g.series_id, g.date, rf.value AS first_value, rc.value AS current_value, g.releases,
       rc.value - rf.value AS revision
FROM g JOIN r rf ON rf.series_id = g.series_id AND rf.date = g.date AND rf.f = 1
       JOIN r rc ON rc.series_id = g.series_id AND rc.date = g.date AND rc.c = 1
WHERE g.releases >= 2 AND g.n_values >= 2
"""

#: Per series: days from period start to first release.
INDICATOR_RELEASE_LAG_SQL = """
SELECT series_id, count(*) AS observations, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       avg(lag) AS mean_lag_days
FROM (
  SELECT series_id, date,
         CAST(date_diff('day', date, CAST(timezone('UTC', min(extracted_at)) AS DATE)) AS BIGINT) AS lag
  FROM macro_indicators GROUP BY series_id, date
) GROUP BY series_id
"""

#: Per indicator: counts of trend label transitions.
TREND_TRANSITION_COUNTS_SQL = f"""
SELECT indicator_name, from_trend, to_trend, count(*) AS transitions FROM (
  SELECT indicator_name, trend_direction AS from_trend,
         lead(trend_direction) OVER (PARTITION BY indicator_name ORDER BY date, series_id) AS to_trend
  FROM ({MACRO_SIGNALS_SQL})
) WHERE to_trend IS NOT NULL
GROUP BY indicator_name, from_trend, to_trend
"""

#: Series fetched or extracted but not catalogued.
UNCATALOGUED_SERIES_SQL = """
WITH ids AS (SELECT series_id FROM macro_indicators UNION SELECT series_id FROM indicator_payloads)
SELECT i.series_id,
       (SELECT count(*) FROM macro_indicators m WHERE m.series_id = i.series_id) AS extract_rows,
       (SELECT count(*) FROM indicator_payloads p WHERE p.series_id = i.series_id) AS payloads
FROM ids i
WHERE i.series_id IS NOT NULL AND i.series_id NOT IN (SELECT series_id FROM series_catalogue WHERE series_id IS NOT NULL)
"""

#: Year-over-year change against the same period a year earlier (364 days for weekly series).
MACRO_YEAR_OVER_YEAR_SQL = f"""
WITH obs AS ({CURRENT_OBSERVATIONS_SQL}),
gaps AS (SELECT series_id, date - lag(date) OVER (PARTITION BY series_id ORDER BY date) AS gap FROM obs),
kind AS (SELECT series_id, coalesce(avg(CASE WHEN gap = 7 THEN 1 WHEN gap IS NOT NULL THEN 0 END), 0) > 0.5 AS weekly
         FROM gaps GROUP BY series_id)
SELECT o.series_id, o.date, o.value, b.value AS base_value,
       (o.value - b.value) / nullif(b.value, 0) * 100 AS yoy_pct
FROM obs o JOIN kind k ON k.series_id = o.series_id
JOIN obs b ON b.series_id = o.series_id
          AND b.date = CASE WHEN k.weekly THEN CAST(o.date - INTERVAL 364 DAY AS DATE)
                            ELSE CAST(o.date - INTERVAL 1 YEAR AS DATE) END
"""

#: Headline indicators as daily series carrying the latest observation forward.
MACRO_DAILY_FORWARD_FILL_SQL = f"""
WITH points AS (
  SELECT indicator_name, date, arg_max(value, series_id) AS value
  FROM ({CURRENT_OBSERVATIONS_SQL})
  WHERE indicator_name IN ('inflation_cpi', 'fed_funds_rate', 'unemployment_rate', 'gdp') AND value IS NOT NULL
  GROUP BY indicator_name, date
),
days AS (
  SELECT indicator_name, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM points GROUP BY indicator_name
)
SELECT d.indicator_name, d.day, p.value, p.date AS as_of_date
FROM days d ASOF JOIN points p ON d.indicator_name = p.indicator_name AND d.day >= p.date
"""

#: Per series: release days, median gap and the expected next release day.
INDICATOR_RELEASE_CALENDAR_SQL = """
WITH first AS (
  SELECT series_id, date, CAST(timezone('UTC', min(extracted_at)) AS DATE) AS day
  FROM macro_indicators GROUP BY series_id, date
),
days AS (SELECT DISTINCT series_id, day FROM first),
gaps AS (SELECT series_id, day, date_diff('day', lag(day) OVER (PARTITION BY series_id ORDER BY day), day) AS gap
         FROM days)
SELECT series_id, count(*) AS release_days, max(day) AS last_release_date,
       median(gap) AS median_gap_days,
       CASE WHEN median(gap) IS NOT NULL
            THEN CAST(max(day) + CAST(round(median(gap)) AS INTEGER) AS DATE) END AS next_expected_date
FROM gaps GROUP BY series_id
"""
