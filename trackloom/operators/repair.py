"""Impute invalid service fields from other rows of the same train, without refetching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    isnotnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from trackloom.functions.times import is_service_time
from trackloom.operators.keyed import skew_join
from trackloom.operators.validation import has_overrun_train_name

# Repairable fields by grouping key. Rows that share a key are expected to agree on its fields.
_FIELDS_BY_KEY = {
    ("train_no", "start_station_id"): ["start_arrival_time", "start_departure_time"],
    ("train_no", "end_station_id"): ["dest_time"],
    ("train_no",): ["end_arrival_time", "frequency", "train_name", "train_type"],
}
REPAIRED_FIELDS = [name for names in _FIELDS_BY_KEY.values() for name in names]


def repair_services(services: DataFrame) -> DataFrame:
    """Impute invalid values in :data:`REPAIRED_FIELDS` and add ``n_changed``, the number of fields modified.

    A value is invalid if it is null, is an impossible time, or belongs to a row parsed from another train's data. It
    is replaced with the mode of the valid values for its grouping key, with ties broken by lowest ``row_id``, or with
    null if there are none. Rows that need no repair are not shuffled.
    """
    is_valid = ~exists(
        array(*map(_null_if_invalid, REPAIRED_FIELDS)), lambda value: value.isNull()
    )
    invalid_df = services.filter(~is_valid)
    for keys, names in _FIELDS_BY_KEY.items():
        invalid_df = skew_join(
            invalid_df, _compute_modes(services, keys, names), keys, "left"
        )
    imputed_cols = {
        name: coalesce(_null_if_invalid(name), f"usual_{name}")
        for name in REPAIRED_FIELDS
    }
    n_changed = sum(
        (~value.eqNullSafe(col(name))).cast("long")
        for name, value in imputed_cols.items()
    )
    repaired_df = invalid_df.withColumns(
        imputed_cols | {"n_changed": n_changed}
    ).select(*services.columns, "n_changed")
    return (
        services.filter(is_valid)
        .selectExpr("*", "0L AS n_changed")
        .unionByName(repaired_df)
    )


def _null_if_invalid(name: str) -> Column:
    is_valid = is_service_time(name) if name.endswith("_time") else lit(True)
    return when(has_overrun_train_name(), None).when(is_valid, col(name))


def _compute_modes(
    services: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return the most frequent valid value of each field per key, as ``usual_<field>``."""
    unpivoted = services.select(
        *keys,
        "row_id",
        posexplode(array(*map(_null_if_invalid, names))).alias("field", "value"),
    )
    sort_key = struct(-count("*"), F.min("row_id")).alias("standing")
    value_counts = (
        unpivoted.filter(isnotnull("value"))
        .groupBy(*keys, "field", "value")
        .agg(sort_key)
    )

    def get_mode(field_index: int, name: str) -> Column:
        return min_by(
            "value", when(col("field") == field_index, col("standing"))
        ).alias(f"usual_{name}")

    return value_counts.groupBy(*keys).agg(
        *(get_mode(*indexed_field) for indexed_field in enumerate(names))
    )
