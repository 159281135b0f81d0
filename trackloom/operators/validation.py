"""Data quality rules that detect known extraction errors in service rows, and column profiling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count_if,
    isnan,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructField

from trackloom.functions.times import is_service_time
from trackloom.operators.extraction import ANCHOR_LABEL
from trackloom.operators.keyed import skew_join
from trackloom.schemas import DOUBLE, LONG, PRICE_COLUMNS, SERVICE_SCHEMA, TEXT

_TIME_COLUMNS = [
    "start_arrival_time",
    "start_departure_time",
    "dest_time",
    "end_arrival_time",
    "train_ends_time",
]

# Target column for each data type when unpivoting, so that values are never cast.
_VALUE_COLUMN_BY_TYPE = {TEXT: "text", LONG: "whole", DOUBLE: "real"}


def with_rule_violations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``rules``, the names of the rules that each service row violates; empty for a valid row."""
    known_stations = stations.select("station_id", lit(True)).distinct()
    for endpoint in ("start", "end"):
        id_col = f"{endpoint}_station_id"
        df = skew_join(
            df, known_stations.toDF(id_col, f"{endpoint}_is_known"), [id_col], "left"
        )

    rules = {
        "unknown_station": isnull("start_is_known") | isnull("end_is_known"),
        "no_schedule": isnull("start_departure_time") | isnull("dest_time"),
        "bad_time": _any(~is_service_time(name) for name in _TIME_COLUMNS),
        "swallowed_text": has_overrun_train_name(),
        "terminus_mismatch": col("end_arrival_time") != col("train_ends_time"),
        "fare_order": violates_fare_order(),
        "bad_distance": col("total_distance_km") <= 0,
    }
    violations = array_remove(
        array(
            *(when(condition, name).otherwise("") for name, condition in rules.items())
        ),
        "",
    )
    return df.withColumn("rules", violations).drop("start_is_known", "end_is_known")


def has_overrun_train_name() -> Column:
    """Check whether ``train_name`` overruns into another train's number; null if the name is null.

    In that case the row's values belong to the other train.
    """
    return col("train_name").rlike(f"(?i){ANCHOR_LABEL}")


def violates_fare_order() -> Column:
    """Check whether a higher class costs less than a lower one (e.g. 1,200 parsed as 1); false without prices."""
    price_pairs = combinations(map(col, PRICE_COLUMNS.values()), 2)
    return coalesce(
        _any(
            (higher_class < lower_class) & ~isnan(lower_class)
            for higher_class, lower_class in price_pairs
        ),
        lit(False),
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, exact ``n_distinct`` and, for strings, ``max_length`` per service column.

    All columns are profiled in one scan, and equal values are pre-aggregated before the shuffle.
    """

    def build_stack_args(field: StructField) -> str:
        value_exprs = (
            field.name if data_type == field.dataType else "NULL"
            for data_type in _VALUE_COLUMN_BY_TYPE
        )
        return f"'{field.name}', {', '.join(value_exprs)}"

    unpivot_cols = ["column_name", *_VALUE_COLUMN_BY_TYPE.values()]
    unpivoted = df.selectExpr(
        f"stack({len(SERVICE_SCHEMA)}, {', '.join(map(build_stack_args, SERVICE_SCHEMA))})"
    ).toDF(*unpivot_cols)
    value_counts = unpivoted.groupBy(*unpivot_cols).count()
    # Add a zero-count null row per column so that every column is reported even for an empty table.
    placeholders = df.sparkSession.tvf.explode(lit(SERVICE_SCHEMA.names)).selectExpr(
        "col AS column_name", "0L AS count"
    )
    is_null = isnull("text") & isnull("whole") & isnull("real")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.max(length("text")).cast("long").alias("max_length"),
        )
    )
