"""Each job against independent DuckDB SQL over the same landed tables."""

import pytest

from tests.oracle import assert_same_rows, duckdb_frame, sf_dir
from tickwise.plans import (
    analytics, analytics_sql, audits, audits_sql, equities, equities_sql, indicators, indicators_sql,
    ingest, ingest_sql, macro, macro_sql, operators, operators_sql, refresh, watchlists, watchlists_sql,
)

CASES = {
    "previous_close": (operators.previous_close, operators_sql.PREVIOUS_CLOSE_SQL),
    "rolling_30d_volatility": (operators.rolling_30d_volatility, operators_sql.ROLLING_30D_VOLATILITY_SQL),
    "pct_change": (operators.pct_change, operators_sql.PCT_CHANGE_SQL),
    "valid_returns": (equities.valid_returns_job, operators_sql.VALID_RETURNS_SQL),
    "staging_prices": (operators.staging_prices, operators_sql.STAGING_PRICES_SQL),
    "current_bars": (refresh.current_bars_job, equities_sql.CURRENT_BARS_SQL),
    "current_observations": (refresh.current_observations_job, macro_sql.CURRENT_OBSERVATIONS_SQL),
    "equity_returns": (equities.equity_returns_job, equities_sql.EQUITY_RETURNS_SQL),
    "portfolio_performance": (equities.portfolio_performance_job, equities_sql.PORTFOLIO_PERFORMANCE_SQL),
    "risk_metrics": (equities.risk_metrics_job, equities_sql.RISK_METRICS_SQL),
    "latest_bar_per_symbol": (equities.latest_bar_per_symbol_job, equities_sql.LATEST_BAR_PER_SYMBOL_SQL),
    "macro_signals": (macro.macro_signals_job, macro_sql.MACRO_SIGNALS_SQL),
    "macro_summary": (macro.macro_summary_job, macro_sql.MACRO_SUMMARY_SQL),
    "indicator_pivot": (macro.indicator_pivot_job, macro_sql.INDICATOR_PIVOT_SQL),
    "series_latest_n": (macro.series_latest_n_job, macro_sql.SERIES_LATEST_N_SQL),
    "catalogue_name_lookup": (macro.catalogue_name_lookup_job, macro_sql.CATALOGUE_NAME_LOOKUP_SQL),
    "daily_market_breadth": (analytics.daily_market_breadth_job, analytics_sql.DAILY_MARKET_BREADTH_SQL),
    "top_daily_movers": (analytics.top_daily_movers_job, analytics_sql.TOP_DAILY_MOVERS_SQL),
    "monthly_returns": (analytics.monthly_returns_job, analytics_sql.MONTHLY_RETURNS_SQL),
    "volume_spikes": (analytics.volume_spikes_job, analytics_sql.VOLUME_SPIKES_SQL),
    "max_drawdown": (analytics.max_drawdown_job, analytics_sql.MAX_DRAWDOWN_SQL),
    "drawdown_recovery": (analytics.drawdown_recovery_job, analytics_sql.DRAWDOWN_RECOVERY_SQL),
    "bar_quality_quarantine": (audits.bar_quality_quarantine_job, audits_sql.BAR_QUALITY_QUARANTINE_SQL),
    "bar_restatements": (audits.bar_restatements_job, audits_sql.BAR_RESTATEMENTS_SQL),
    "repeated_extract_rows": (audits.repeated_extract_rows_job, audits_sql.REPEATED_EXTRACT_ROWS_SQL),
    "late_extract_rows": (audits.late_extract_rows_job, audits_sql.LATE_EXTRACT_ROWS_SQL),
    "trading_gaps": (audits.trading_gaps_job, audits_sql.TRADING_GAPS_SQL),
    "listing_spans": (audits.listing_spans_job, audits_sql.LISTING_SPANS_SQL),
    "source_not_null_checks": (audits.source_not_null_checks_job, audits_sql.SOURCE_NOT_NULL_CHECKS_SQL),
    "load_row_counts": (audits.load_row_counts_job, audits_sql.LOAD_ROW_COUNTS_SQL),
    "indicator_revisions": (indicators.indicator_revisions_job, indicators_sql.INDICATOR_REVISIONS_SQL),
    "indicator_release_lag": (indicators.indicator_release_lag_job, indicators_sql.INDICATOR_RELEASE_LAG_SQL),
    "trend_transition_counts": (indicators.trend_transition_counts_job, indicators_sql.TREND_TRANSITION_COUNTS_SQL),
    "uncatalogued_series": (ingest.uncatalogued_series_job, indicators_sql.UNCATALOGUED_SERIES_SQL),
    "price_payload_ingest": (ingest.price_payload_ingest_job, ingest_sql.PRICE_PAYLOAD_INGEST_SQL),
    "price_payload_rejects": (ingest.price_payload_rejects_job, ingest_sql.PRICE_PAYLOAD_REJECTS_SQL),
    "payload_coverage": (ingest.payload_coverage_job, ingest_sql.PAYLOAD_COVERAGE_SQL),
    "indicator_payload_ingest": (ingest.indicator_payload_ingest_job, ingest_sql.INDICATOR_PAYLOAD_INGEST_SQL),
    "indicator_payload_rejects": (ingest.indicator_payload_rejects_job, ingest_sql.INDICATOR_PAYLOAD_REJECTS_SQL),
    "macro_year_over_year": (indicators.macro_year_over_year_job, indicators_sql.MACRO_YEAR_OVER_YEAR_SQL),
    "macro_daily_forward_fill": (indicators.macro_daily_forward_fill_job, indicators_sql.MACRO_DAILY_FORWARD_FILL_SQL),
    "indicator_release_calendar": (indicators.indicator_release_calendar_job,
                                   indicators_sql.INDICATOR_RELEASE_CALENDAR_SQL),
    "watchlist_select": (watchlists.watchlist_select_job, watchlists_sql.WATCHLIST_SELECT_SQL),
    "watchlist_bars": (watchlists.watchlist_bars_job, watchlists_sql.WATCHLIST_BARS_SQL),
    "watchlist_performance": (watchlists.watchlist_performance_job, watchlists_sql.WATCHLIST_PERFORMANCE_SQL),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_cross_check_sql(spark, sf, name):
    job, sql = CASES[name]
    data = sf_dir(sf)
    assert_same_rows(job(spark, data), duckdb_frame(data, sql))
