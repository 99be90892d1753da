"""Strict parsing of scraped and manually entered values, and null-safe arithmetic.

Spark's casts are too lenient for this data: they accept ``1d`` and `` 7`` as numbers and
``2018-3`` as a date. Here values are validated against a regex before casting, and invalid values
become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    expr,
    lit,
    stddev_pop,
    try_divide,
    unix_date,
    when,
)

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PATTERNS_BY_TYPE = {
    "bigint": _INTEGER_PATTERN,
    "double": _DECIMAL_PATTERN,
    "date": _DATE_PATTERN,
}


def is_number(text: Column) -> Column:
    """Return whether the text is ASCII digits with an optional sign and decimal point."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``bigint``, ``double``, ``date`` or ``string``, returning null if invalid."""
    if data_type == "string":
        return text
    return when(text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))


def finite_or_null(col_name: str) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"IF(abs(`{col_name}`) < double('Infinity'), `{col_name}`, NULL)")


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return expr(
        " AND ".join(f"`{col_name}` IS NOT NULL" for col_name in col_names) or "TRUE"
    )


def epoch_day(col_name: str) -> Column:
    """Convert a date or timestamp column to days since the Unix epoch."""
    return unix_date(col(col_name).cast("date"))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group has more than one distinct non-null value. Never returns null."""
    return ~F.min(value).eqNullSafe(F.max(value))


def pearson(x: Column, y: Column) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant.

    ``x`` and ``y`` must be null in the same rows. On constant input, the built-in ``corr`` divides
    by zero or reports a spurious correlation from rounding error.
    """
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), correlation)
