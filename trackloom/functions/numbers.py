"""Validity checks for price, distance and timing columns, which may contain zero, infinity or NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def is_finite(col_name: str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(col_name) < math.inf


def is_positive(col_name: str) -> Column:
    """Check whether a value is finite and greater than zero."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def positive_or_null(col_name: str) -> Column:
    return when(is_positive(col_name), col(col_name))
