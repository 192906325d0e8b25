"""Integer arithmetic that widens types to avoid overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, nullif

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1


def square(col_name: str) -> Column:
    """Return the exact square of a 32-bit column as a 64-bit integer."""
    long_value = col(col_name).cast("bigint")
    return long_value * long_value


def truncated_quotient(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide integers, truncating toward zero; return null when the divisor is zero."""
    return call_function("div", dividend, nullif(divisor, lit(0)))


def integer_mean(col_name: str) -> Column:
    """Aggregate function: return the mean truncated toward zero. The sum may exceed 64 bits."""
    return truncated_quotient(
        F.sum(col(col_name).cast("decimal(19,0)")), count(col_name)
    )
