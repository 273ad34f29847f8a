"""Table schemas, payload schemas and fixed lookup values."""

from __future__ import annotations

from pyspark.sql import types as T

EQUITY_PRICES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
])

MACRO_INDICATORS = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("extract_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
])

PRICE_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INDICATOR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("series_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

SERIES_CATALOGUE = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("frequency", T.StringType()),
    T.StructField("units", T.StringType()),
    T.StructField("seasonal_adjustment", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
])

WATCHLISTS = T.StructType([
    T.StructField("watchlist_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("tickers", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CORPORATE_ACTIONS = T.StructType([
    T.StructField("action_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ex_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("announced_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "equity_prices": EQUITY_PRICES,
    "macro_indicators": MACRO_INDICATORS,
    "price_payloads": PRICE_PAYLOADS,
    "indicator_payloads": INDICATOR_PAYLOADS,
    "series_catalogue": SERIES_CATALOGUE,
    "watchlists": WATCHLISTS,
    "corporate_actions": CORPORATE_ACTIONS,
}

#: Daily bar as published: the first seven columns of an extract.
BAR_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "volume"]
CURRENT_BAR_COLUMNS = BAR_COLUMNS + ["extract_id", "extracted_at"]
OBSERVATION_COLUMNS = ["series_id", "indicator_name", "date", "value", "extract_id", "extracted_at"]

#: Tickers used when a watchlist's text is empty.
DEFAULT_WATCHLIST = ["AAPL", "MSFT", "GOOGL", "JPM", "SPY"]

#: Symbol of the broad market index that every watchlist carries.
MARKET_INDEX_SYMBOL = "XMKT"

#: The four headline indicators of the executive summary, in column order.
HEADLINE_INDICATORS = ["inflation_cpi", "fed_funds_rate", "unemployment_rate", "gdp"]

#: Key of the daily series object in a price API response, and the five text
#: fields of each daily entry, in order.
PRICE_SERIES_KEY = "Time Series (Daily)"
PRICE_FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]

#: Key of the observation list in an indicator API response, and the text that
#: marks a missing value.
OBSERVATIONS_KEY = "observations"
MISSING_VALUE_MARKER = "."

#: Entries kept per payload: the price API's compact output size and the
#: indicator request limit.
PAYLOAD_ENTRY_LIMIT = 30
