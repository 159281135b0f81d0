"""Deduplicate appended service rows by train and pair, and track their changes over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from trackloom.functions.text import normalize_train_no
from trackloom.functions.times import DAY_S, parse_service_time
from trackloom.operators.keyed import first_per_key, skew_join
from trackloom.operators.ordering import GroupOrder
from trackloom.schemas import SERVICE_COLUMNS, SERVICE_KEY, SERVICE_PAIR_KEY

# A change in any of these columns starts a new version of a service.
VERSIONED_COLUMNS = ["start_departure_time", "dest_time", "frequency", "price_3rd_rs"]


def with_normalized_train_no(rows: DataFrame) -> DataFrame:
    return rows.withColumn("train_no", normalize_train_no())


def deduplicate_services(
    rows: DataFrame,
    order_by: Sequence[str] = ("row_id",),
    within: Sequence[str] = (),
    keep_last: bool = False,
) -> DataFrame:
    """Keep one row per train and pair: the first by ``order_by``, or the last if ``keep_last`` is set.

    Leading zeros are stripped from train numbers first. The ``within`` columns extend the deduplication key.
    """
    direction = desc if keep_last else asc
    return first_per_key(
        with_normalized_train_no(rows),
        [*within, *SERVICE_KEY],
        *map(direction, order_by),
    )


def latest_services(rows: DataFrame) -> DataFrame:
    """Return the most recently written row per train and pair. Late-arriving data never replaces a newer row."""
    return deduplicate_services(rows, ["written_at", "row_id"], keep_last=True)


def build_service_versions(rows: DataFrame) -> DataFrame:
    """Build each service's SCD Type 2 history: 1-based versions with ``valid_from`` and ``valid_to`` (null if current)."""
    observations = with_normalized_train_no(
        rows.select(*SERVICE_KEY, "row_id", "written_at", *VERSIONED_COLUMNS)
    )
    time_order = GroupOrder.measured(observations, SERVICE_KEY, ["written_at"])

    states = first_per_key(
        observations, [*SERVICE_KEY, "written_at"], desc("row_id")
    ).select(*SERVICE_KEY, "written_at", struct(*VERSIONED_COLUMNS).alias("state"))
    changes = (
        time_order.with_previous(states, "state")
        .filter("NOT state <=> previous.state")
        .drop("previous")
    )
    versions = time_order.with_next(
        time_order.with_position(changes, "version"), "written_at"
    )
    return versions.select(
        *SERVICE_KEY,
        "version",
        col("written_at").alias("valid_from"),
        col("next.written_at").alias("valid_to"),
        "state.*",
    )


def detect_timetable_changes(rows: DataFrame) -> DataFrame:
    """Find trains added, withdrawn or retimed between the first and latest crawl of each pair."""
    crawl_times = rows.groupBy(*SERVICE_PAIR_KEY).agg(
        F.min("written_at").alias("first"), F.max("written_at").alias("last")
    )
    recrawled = skew_join(
        with_normalized_train_no(rows),
        crawl_times.filter("first < last"),
        SERVICE_PAIR_KEY,
    )

    def get_row_at(timestamp_col: str) -> Column:
        row = struct("row_id", col("start_departure_time").alias("departure"))
        return F.min(when(col("written_at") == col(timestamp_col), row))

    comparison = (
        recrawled.filter("written_at IN (first, last)")
        .groupBy(*SERVICE_KEY)
        .agg(get_row_at("first").alias("old"), get_row_at("last").alias("new"))
    )
    delta_s = parse_service_time("new.departure") - parse_service_time("old.departure")
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "withdrawn")
        .when(delta_s != 0, "retimed")
    )
    return comparison.select(
        *SERVICE_KEY,
        change_type.alias("change"),
        col("old.departure").alias("old_departure"),
        col("new.departure").alias("new_departure"),
        (pmod(delta_s + DAY_S // 2, lit(DAY_S)) - DAY_S // 2).alias("shift_s"),
    ).filter("change IS NOT NULL")


def find_merge_conflicts(rows: DataFrame) -> DataFrame:
    """Find keys with conflicting rows, where deduplication would lose data, and list the ``differing`` columns."""
    value_cols = sorted(set(SERVICE_COLUMNS) - set(SERVICE_KEY))
    rows = with_normalized_train_no(rows)
    variants = rows.groupBy(*SERVICE_KEY, *value_cols).agg(
        count("*").alias("n"), F.min("row_id").alias("row_id")
    )

    def name_if_differing(name: str) -> Column:
        is_partly_null = f"count({name}) NOT IN (0, count(*))"
        return when(expr(f"min({name}) != max({name}) OR {is_partly_null}"), name)

    key_stats = variants.groupBy(*SERVICE_KEY).agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_variants"),
        F.min("row_id").alias("kept_row_id"),
        concat_ws(",", *map(name_if_differing, value_cols)).alias("differing"),
    )
    shard_counts = rows.groupBy(*SERVICE_KEY).agg(
        count_distinct("shard_tag").alias("n_shards")
    )
    conflicts = key_stats.filter("n_variants > 1").join(shard_counts, SERVICE_KEY)
    return conflicts.select(
        *SERVICE_KEY, "n_rows", "n_variants", "n_shards", "kept_row_id", "differing"
    )
