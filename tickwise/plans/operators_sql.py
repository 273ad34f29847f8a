"""Cross-check SQL (DuckDB dialect) for the single-operator views; see ``equities_sql``."""

from tickwise.plans.equities_sql import EQUITY_RETURNS_SQL
from tickwise.plans.macro_sql import MACRO_SIGNALS_SQL


def _equity(column: str) -> str:
    return f"SELECT symbol, date, {column} FROM ({EQUITY_RETURNS_SQL})"


def _macro(column: str) -> str:
    return f"SELECT series_id, indicator_name, date, {column} FROM ({MACRO_SIGNALS_SQL})"


#: Per-bar measures of the equity returns, one column each.
PREVIOUS_CLOSE_SQL = _equity("previous_close")
DAILY_RETURN_PCT_SQL = _equity("daily_return_pct")
ROLLING_7D_AVG_RETURN_PCT_SQL = _equity("rolling_7d_avg_return_pct")
ROLLING_30D_AVG_RETURN_PCT_SQL = _equity("rolling_30d_avg_return_pct")
ROLLING_30D_VOLATILITY_SQL = _equity("rolling_30d_volatility")
ROLLING_7D_HIGH_SQL = _equity("rolling_7d_high")
ROLLING_7D_LOW_SQL = _equity("rolling_7d_low")
ROLLING_30D_AVG_VOLUME_SQL = _equity("rolling_30d_avg_volume")
CUMULATIVE_RETURN_PCT_SQL = _equity("cumulative_return_pct")
PRICE_RECENCY_RANK_SQL = _equity("recency_rank")

#: Per-observation measures and labels of the macro signals, one column each.
PREVIOUS_VALUE_SQL = _macro("previous_value")
ABSOLUTE_CHANGE_SQL = _macro("absolute_change")
PCT_CHANGE_SQL = _macro("pct_change")
ROLLING_3P_AVG_SQL = _macro("rolling_3p_avg")
ROLLING_6P_AVG_SQL = _macro("rolling_6p_avg")
INDICATOR_RECENCY_RANK_SQL = _macro("recency_rank")
TREND_DIRECTION_SQL = _macro("trend_direction")
ECONOMIC_HEALTH_SIGNAL_SQL = _macro("economic_health_signal")

#: Equity returns rows that carry a daily return.
VALID_RETURNS_SQL = f"SELECT * FROM ({EQUITY_RETURNS_SQL}) WHERE daily_return_pct IS NOT NULL"

#: Every landed extract row, unchanged.
STAGING_PRICES_SQL = """
SELECT symbol, date, open, high, low, close, volume, extract_id, extracted_at FROM equity_prices
"""
STAGING_INDICATORS_SQL = "SELECT * FROM macro_indicators"
