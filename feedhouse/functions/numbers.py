"""Column expressions to parse, clean and derive numeric metrics."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

DECIMAL_NUMBER = r"\A *[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"
BIGINT_LIMIT = 2.0**63


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN (which Spark orders above infinity) with null."""
    return when(F.abs(value) < math.inf, value)


def counter(value: Column) -> Column:
    """Floor ``value`` to a bigint; return null if it is non-finite or out of range."""
    return when((value >= -BIGINT_LIMIT) & (value < BIGINT_LIMIT), floor(value))


def parse_number(cell: Column) -> Column:
    """Parse a text cell as a finite double; return null for values like ``N/A`` or ``1,204``."""
    return finite_or_null(when(cell.rlike(DECIMAL_NUMBER), cell).cast("double"))


def engagement_rate(engagements: Column, impressions: Column) -> Column:
    """Return engagements per impression: 0 for zero impressions, else null if either is null."""
    return when(impressions == 0, 0.0).otherwise(engagements / impressions)
