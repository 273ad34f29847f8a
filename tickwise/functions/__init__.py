"""Column expressions shared by every job."""

from tickwise.functions.labels import economic_health_signal, trend_direction
from tickwise.functions.numeric import (
    exact_mean6_r4, exact_mean_r4, mean_r4, parse_decimal, parse_iso_date, parse_whole,
    r4, round_places, safe_pct_change, strict_double, strict_long, units4, units6, utc_date, whole_mean,
)

__all__ = [
    "economic_health_signal", "trend_direction", "exact_mean6_r4", "exact_mean_r4", "mean_r4",
    "parse_decimal", "parse_iso_date", "parse_whole", "r4", "round_places", "safe_pct_change",
    "strict_double", "strict_long", "units4", "units6", "utc_date", "whole_mean",
]
