"""Build the crawl work list: ordered station pairs with their indices, shards and request URLs.

A network's list contains every ordered pair of its station lines with different ids, sorted by start line and
then end line. Pairs are indexed from 0 in that order and assigned to shards round-robin.

The list is quadratic in network size, so it is generated only when it is the required output. The index of a given
pair is derived from line counts instead, as are the counts in :mod:`trackloom.operators.pair_counts`.
"""

from __future__ import annotations

from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, format_string, lit, row_number

from trackloom.operators.keyed import (
    broadcast_if_small,
    fan_out_join,
    first_per_key,
    skew_join,
)
from trackloom.operators.ordering import GroupOrder
from trackloom.operators.stations import join_shared_networks
from trackloom.schemas import PAIR_KEY
from trackloom.session import materialize_and_count
from trackloom.settings import SHARD_TAG_FORMAT, CrawlSettings

# Query parameters of the search request: the fixed ones, and the two that identify the station pair.
FIXED_PARAMETERS = {
    "lang": "en",
    "selectedLocale": "en",
    "searchCriteria.startTime": "00:00:01",
}
START_PARAMETER = "searchCriteria.startStationID"
END_PARAMETER = "searchCriteria.endStationID"

_MEMBER_KEYS = ["network_id", "station_id"]


def generate_indexed_pairs(stations: DataFrame) -> DataFrame:
    """Generate each network's pairs as (network_id, pair_idx, start_id, end_id). Duplicate ids yield duplicate pairs."""
    lines, _ = index_station_lines(stations)
    starts = lines.toDF("network_id", "start_id", "start_line", "first_pair_idx")
    ends = lines.drop("first_pair_idx").toDF("network_id", "end_id", "end_line")
    pairs = fan_out_join(starts, ends, ["network_id"], "start_line").filter(
        "start_id != end_id"
    )
    # Including the salt column (lane) lets the window reuse the join's partitioning, so the pairs are never shuffled.
    start_window = Window.partitionBy("network_id", "lane", "start_line").orderBy(
        "end_line"
    )
    pair_idx = col("first_pair_idx") + row_number().over(start_window) - 1
    return pairs.select("network_id", pair_idx.alias("pair_idx"), *PAIR_KEY)


def generate_member_pairs(members: DataFrame) -> DataFrame:
    """Generate unindexed (network_id, start_id, end_id) pairs from distinct (network_id, station_id) rows."""
    starts, ends = (
        members.select("network_id", col("station_id").alias(name)) for name in PAIR_KEY
    )
    return (
        fan_out_join(starts, ends, ["network_id"], "start_id")
        .filter("start_id != end_id")
        .drop("lane")
    )


def lookup_pair_indices(pairs: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter ``pairs`` (one row per pair) to the planned ones and add the ``pair_idx`` of their first occurrence.

    The first occurrence is the lowest index in the lowest-numbered network. It equals the start station's first pair
    index, plus the number of lines before the end station's first line, excluding lines with the start station's id.
    """
    lines, n_lines = index_station_lines(stations)
    starts = broadcast_if_small(
        lines.toDF("network_id", "start_id", "start_line", "first_pair_idx"), n_lines
    )
    ends = (
        lines.groupBy(*_MEMBER_KEYS)
        .agg(F.min("line"))
        .toDF("network_id", "end_id", "end_line")
    )

    planned_pairs = join_shared_networks(pairs, stations, n_stations=n_lines)
    with_end_lines = skew_join(
        planned_pairs, broadcast_if_small(ends, n_lines), ["network_id", "end_id"]
    )
    n_preceding_start_lines = count_if(col("start_line") < col("end_line"))
    indexed_pairs = (
        skew_join(with_end_lines, starts, ["network_id", "start_id"])
        .groupBy("network_id", *pairs.columns)
        .agg(
            (
                F.min("first_pair_idx") + F.min("end_line") - n_preceding_start_lines
            ).alias("pair_idx")
        )
    )
    return first_per_key(indexed_pairs, PAIR_KEY, "network_id").drop("network_id")


def index_station_lines(stations: DataFrame, *extra_cols: str) -> tuple[DataFrame, int]:
    """Return (network_id, station_id, line, first_pair_idx) for each line, with 0-based indices, and the line count.

    Args:
        extra_cols: Additional columns to include: ``n_lines`` (lines in the network) and/or ``n_own_lines``
            (lines in the network with the same station id).
    """
    order = GroupOrder.measured(stations, ["network_id"], ["row_id"])
    lines = order.with_total(
        stations.select("row_id", *_MEMBER_KEYS), "n_lines", lit(1)
    )
    lines = order.with_total(lines, "n_own_lines", lit(1), also_by=["station_id"])
    n_ends = col("n_lines") - col("n_own_lines")
    running_totals = order.with_running_totals(
        lines, lines_so_far=lit(1), pairs_so_far=n_ends
    )
    first_pair_idx = (col("pairs_so_far") - n_ends).alias("first_pair_idx")
    line = (col("lines_so_far") - 1).alias("line")
    return materialize_and_count(
        running_totals.select(*_MEMBER_KEYS, line, first_pair_idx, *extra_cols)
    )


def shard_tag(shard: Column | str, settings: CrawlSettings) -> Column:
    return format_string(SHARD_TAG_FORMAT, shard, lit(settings.shards))


def assign_shards(pairs: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Derive ``shard`` and ``shard_tag`` from ``pair_idx``, and filter to the shards this run processes."""
    sharded = pairs.withColumn("shard", col("pair_idx") % settings.shards)
    if settings.shard_index is not None:
        sharded = sharded.filter(col("shard") == settings.shard_index)
    return sharded.withColumn("shard_tag", shard_tag("shard", settings))


def with_request_url(pairs: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Add the ``url`` of each pair's search result page."""
    url_prefix = (
        f"{settings.search_url}?{urlencode(FIXED_PARAMETERS)}&{START_PARAMETER}="
    )
    start_id, end_id = (col(name).cast("string") for name in PAIR_KEY)
    return pairs.withColumn(
        "url", concat(lit(url_prefix), start_id, lit(f"&{END_PARAMETER}="), end_id)
    )
