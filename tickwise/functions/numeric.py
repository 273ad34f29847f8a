"""Numeric column expressions with exact, engine-independent rounding.

Measures are published rounded half away from zero.  Rounding a double
directly to 4 places depends on how an engine turns the binary value into a
decimal, so every measure is scaled first and rounded to a whole number,
which is unambiguous: ``round(x * 10^p) / 10^p``.  Adding ``0.0`` turns a
negative zero into zero.

Means of 4-place returns are computed exactly: each return is turned into a
whole number of 1/10000 units, summed as a 64-bit integer and divided once,
so the result does not depend on summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Scale of a 4-place measure and of a 6-place indicator value.
UNITS_4 = 10_000
UNITS_6 = 1_000_000


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_places(x, places: int = 4) -> Column:
    """Round half away from zero to ``places`` decimals (0 or more)."""
    scale = float(10 ** places)
    x = col_of(x)
    if places == 0:
        return F.round(x, 0) + F.lit(0.0)
    return F.round(x * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def r4(x) -> Column:
    """Round half away from zero to 4 places."""
    return round_places(x, 4)


def safe_pct_change(x, base) -> Column:
    """``(x - base) / base * 100``; NULL when either is NULL or ``base`` is 0.

    The order of operations is fixed (difference, division, then scaling) so
    that results are bit-identical wherever the expression is evaluated.
    """
    base = col_of(base)
    return (col_of(x) - base) / F.nullif(base, F.lit(0.0)) * F.lit(100.0)


def units4(x) -> Column:
    """A 4-place measure as a whole number of 1/10000 units (64-bit); NULL when it is not finite."""
    x = col_of(x)
    return F.round(F.when(finite(x), x) * F.lit(float(UNITS_4)), 0).cast("bigint")


def units6(x) -> Column:
    """A value in exact 1/1000000 units, with room for any amount of money; NULL when it is not finite."""
    x = col_of(x)
    return F.when(finite(x), x).cast("decimal(38,10)") * F.lit(UNITS_6)


def exact_mean_r4(unit_sum: Column, n: Column) -> Column:
    """r4 of a mean given the integer sum of 4-place units and the count."""
    return F.round(unit_sum.cast("double") / F.nullif(n, F.lit(0)), 0) / F.lit(float(UNITS_4)) + F.lit(0.0)


def exact_mean6_r4(unit_sum: Column, n: Column) -> Column:
    """r4 of a mean given the integer sum of 6-place units and the count."""
    return (F.round(unit_sum.cast("double") / (F.lit(100.0) * F.nullif(n, F.lit(0))), 0)
            / F.lit(float(UNITS_4)) + F.lit(0.0))


def mean_r4(x) -> Column:
    """Aggregate: exact mean of 4-place values, r4."""
    units = units4(x)
    return exact_mean_r4(F.sum(units), F.count(units))


def correlation(x, y, over=None) -> Column:
    """Aggregate: Pearson correlation; NULL when either side never varies.

    With ``over``, a window, it is computed over that window's rows.
    """
    parts = [F.covar_samp(x, y), F.stddev_samp(x), F.stddev_samp(y)]
    covariance, sx, sy = [part.over(over) for part in parts] if over is not None else parts
    return covariance / F.nullif(sx * sy, F.lit(0.0))


def whole_mean(x) -> Column:
    """Aggregate: mean of a whole-number column, rounded half away from zero."""
    x = col_of(x)
    return F.round(F.sum(x).cast("double") / F.nullif(F.count(x), F.lit(0)), 0) + F.lit(0.0)


def finite(x) -> Column:
    """True when a double is neither NaN nor infinite."""
    x = col_of(x)
    return ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


#: Text accepted as a plain decimal: optional sign, digits, optional fraction.
#: No exponent, thousands separator, blanks or words such as NaN.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: Text accepted as a whole number.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
#: Text accepted as an ISO calendar date.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_decimal(text) -> Column:
    """Parse plain decimal text to a finite double; NULL for anything else."""
    text = col_of(text)
    value = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(finite(value), value)


def parse_whole(text) -> Column:
    """Parse whole-number text to a 64-bit integer; NULL for anything else."""
    text = col_of(text)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def parse_iso_date(text) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date; NULL when malformed or not a real day."""
    text = col_of(text)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def strict_double(text, what: str) -> Column:
    """Parse text to a double and stop the job with an error when it is not a plain decimal."""
    value = parse_decimal(text)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: not a finite decimal: "), F.coalesce(col_of(text), F.lit("NULL")))))


def strict_long(text, what: str) -> Column:
    """Parse text to a 64-bit integer and stop the job with an error when it is not whole."""
    value = parse_whole(text)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: not a whole number: "), F.coalesce(col_of(text), F.lit("NULL")))))


def strict_date(text, what: str) -> Column:
    """Parse ``YYYY-MM-DD`` text to a date and stop the job with an error when it is not a real day."""
    value = parse_iso_date(text)
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: not an ISO date: "), F.coalesce(col_of(text), F.lit("NULL")))))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros((F.floor(F.unix_micros(col_of(ts)) / hour) * hour).cast("bigint"))
