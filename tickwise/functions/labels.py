"""Trend and economic-health labels for indicator changes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tickwise.functions.numeric import col_of

#: How a rise in each headline indicator reads for the economy:
#: ``True`` a rise is bad (DETERIORATING), ``False`` a rise is good
#: (IMPROVING), ``None`` the indicator is a policy rate and always NEUTRAL.
HEALTH_POLARITY = {
    "inflation_cpi": True,
    "unemployment_rate": True,
    "gdp": False,
    "fed_funds_rate": None,
}


def trend_direction(change) -> Column:
    """INCREASING, STABLE or DECREASING by the sign of the (rounded) change; UNKNOWN for NULL."""
    change = col_of(change)
    return (F.when(change > 0, F.lit("INCREASING"))
            .when(change == 0, F.lit("STABLE"))
            .when(change < 0, F.lit("DECREASING"))
            .otherwise(F.lit("UNKNOWN")))


def economic_health_signal(indicator_name, change) -> Column:
    """Read a change as good or bad for the economy, per indicator.

    A change of zero counts with the falls.  Names compare exactly; any other
    name is UNKNOWN.
    """
    name, change = col_of(indicator_name), col_of(change)
    expr = None
    for indicator, rise_is_bad in HEALTH_POLARITY.items():
        if rise_is_bad is None:
            label = F.lit("NEUTRAL")
        else:
            up, down = ("DETERIORATING", "IMPROVING") if rise_is_bad else ("IMPROVING", "DETERIORATING")
            label = (F.when(change.isNull(), F.lit("UNKNOWN"))
                     .when(change > 0, F.lit(up)).otherwise(F.lit(down)))
        expr = F.when(name == indicator, label) if expr is None else expr.when(name == indicator, label)
    return expr.otherwise(F.lit("UNKNOWN"))
