"""Validation rules for person records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

MIN_AGE = 1
MAX_AGE = 120


def is_plausible_age(age_col: str = "age") -> Column:
    """Check that an age is in the valid range, which excludes placeholders such as 0, -1 or 999."""
    return col(age_col).between(MIN_AGE, MAX_AGE)
