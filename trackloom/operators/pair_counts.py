"""Count the distinct pairs assigned to each shard without enumerating them.

A pair is assigned to a shard by its first occurrence: the first lines of its two station ids in the lowest-numbered
network that contains both. Its index there is the start station's first pair index, plus the end station's line
number, minus the number of the start station's own lines before that line. It is therefore enough to know how many
end stations follow each of a start station's lines, grouped by line number modulo the shard count. These are running
counts, which need one row per line and remainder.

All pairs in each network are counted this way, and those that also occur in a lower-numbered network are subtracted as
duplicates. Stations that belong to the same set of networks form an equivalence class, so duplicates are detected per
class rather than per station. The cost scales with lines times shards, plus, for each class, its station count times
the number of classes it shares multiple networks with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from trackloom.operators.crawl_log import get_recent_pairs
from trackloom.operators.keyed import broadcast_if_small, fan_out_join, skew_join
from trackloom.operators.ordering import GroupOrder
from trackloom.operators.pairs import (
    assign_shards,
    lookup_pair_indices,
    index_station_lines,
    shard_tag,
)
from trackloom.operators.stations import join_shared_networks
from trackloom.session import materialize_and_count
from trackloom.settings import CrawlSettings

_MEMBER_KEYS = ["network_id", "station_id"]
_CLASS_PAIR_KEYS = ["start_class", "end_class"]

# Grouping keys for start stations: one class within a network, or all of the network's stations.
_SCOPE_KEYS = ["network_id", "start_class"]
_ALL = "all"

# Upper bound on the size of a row that contains class ids.
_CLASS_ROW_BYTES = 96


def count_planned_per_shard(stations: DataFrame, settings: CrawlSettings) -> DataFrame:
    """Count the distinct pairs assigned to each ``shard_tag`` in the run, by first occurrence, as ``planned``.

    Shards with no pairs get a count of 0. The result is empty if there are no stations.
    """
    shards = settings.own_shards
    zeros = stations.limit(1).selectExpr(
        f"explode(sequence({shards[0]}L, {shards[-1]})) AS shard", "0L AS n"
    )
    counts = _compute_partial_pair_counts(stations, settings.shards).filter(
        col("shard").between(shards[0], shards[-1])
    )
    return (
        counts.union(zeros)
        .groupBy(shard_tag("shard", settings).alias("shard_tag"))
        .agg(F.sum("n").alias("planned"))
    )


def count_planned_pairs(stations: DataFrame) -> int:
    """Count the distinct pairs across all networks."""
    return _compute_partial_pair_counts(stations, 1).agg(F.sum("n")).first()[0] or 0


def compute_shard_workload(
    stations: DataFrame, log: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Count each shard's ``planned`` pairs, the ``recent`` ones a run would skip, and the remaining ``due`` ones."""
    recent_pairs = assign_shards(
        lookup_pair_indices(get_recent_pairs(log, settings), stations), settings
    )
    recent_counts = recent_pairs.groupBy("shard_tag").agg(count("*").alias("recent"))
    counts = (
        count_planned_per_shard(stations, settings)
        .join(recent_counts, "shard_tag", "left")
        .fillna(0)
    )
    return counts.withColumn("due", col("planned") - col("recent"))


def _compute_partial_pair_counts(stations: DataFrame, n_shards: int) -> DataFrame:
    """Return signed partial counts (shard, n) that sum to each shard's number of distinct pairs."""
    lines, n_lines = _annotate_station_lines(stations)
    duplicates = broadcast_if_small(
        *materialize_and_count(_find_duplicate_class_pairs(lines)), _CLASS_ROW_BYTES
    )
    all_scope_lines = lines.withColumn("start_class", lit(_ALL))
    same_class_duplicates = duplicates.filter("start_class = end_class")
    starts = all_scope_lines.unionByName(
        skew_join(lines, same_class_duplicates, ["network_id", "end_class"])
    )
    ends = all_scope_lines.unionByName(
        skew_join(lines, duplicates, ["network_id", "end_class"])
    ).filter("turn = 1")

    # turn = 0 is a sentinel positioned before all lines, where none of the start station's own lines have occurred yet.
    start_events = starts.withColumn(
        "turn", expr("explode(if(turn = 1, array(0L, 1L), array(turn)))")
    ).selectExpr(
        *_SCOPE_KEYS,
        f"explode(sequence(0L, least({n_shards}, n_lines) - 1)) AS remainder",
        "if(turn = 0, -1, line) AS line",
        "0L AS is_end",
        "turn",
        "first_pair_idx - turn AS base",
    )
    end_events = ends.selectExpr(
        *_SCOPE_KEYS, f"line % {n_shards} AS remainder", "line", "1L AS is_end"
    )
    events = start_events.unionByName(end_events, allowMissingColumns=True)
    desc_order = GroupOrder.measured(
        events,
        [*_SCOPE_KEYS, "remainder"],
        [-col("line"), "is_end"],
        at_most=3 * n_lines,
    )
    running_counts = desc_order.with_running_totals(
        events, n_after=col("is_end")
    ).filter("is_end = 0")

    # Each of the start station's own lines lowers the pair index of all later ends by one, so subtract their counts at
    # the previous index. The start station itself was also counted as an end and must be subtracted too.
    correction = (
        f"if(turn = 0, 0, n_after + int(turn = 1 AND line % {n_shards} = remainder))"
    )
    deltas = f"stack(2, base + remainder, n_after, base + remainder + 1, -{correction}) AS (idx, n)"
    return running_counts.selectExpr("start_class", deltas).selectExpr(
        f"pmod(idx, {n_shards}) AS shard", f"if(start_class = '{_ALL}', n, -n) AS n"
    )


def _annotate_station_lines(stations: DataFrame) -> tuple[DataFrame, int]:
    """Index the lines and add each one's occurrence number (``turn``) and its station's class and first pair index.

    A class id is a 128-bit hash of the station's networks. The column is named ``end_class`` to match later join keys.
    """
    lines, n_lines = index_station_lines(stations, "n_lines")
    line_order = GroupOrder.measured(lines, _MEMBER_KEYS, ["line"], at_most=n_lines)
    first_pair_idx = expr("if(turn = 1, first_pair_idx, 0)")
    occurrences = line_order.with_total(
        line_order.with_position(lines, "turn"), "first_number", first_pair_idx
    )

    hash_parts = (
        F.hex(bit_xor(xxhash64(lit(seed), "network_id"))) for seed in range(2)
    )
    members = lines.select(*_MEMBER_KEYS).distinct()
    classes = members.groupBy("station_id").agg(
        concat_ws("-", *hash_parts), count("*") > 1
    )
    class_lookup = broadcast_if_small(
        classes.toDF("station_id", "end_class", "is_shared"), n_lines, _CLASS_ROW_BYTES
    )
    annotated = skew_join(occurrences, class_lookup, ["station_id"]).drop(
        "first_pair_idx"
    )
    return materialize_and_count(
        annotated.withColumnRenamed("first_number", "first_pair_idx")
    )


def _find_duplicate_class_pairs(lines: DataFrame) -> DataFrame:
    """Find each (network_id, start_class, end_class) whose classes also occur together in a lower-numbered network.

    The two classes may be the same. Classes that share multiple networks must share one other than the start class's
    largest, so that network is skipped when generating candidate pairs. This avoids pairing up all the classes of a
    national network that overlaps thousands of regional ones.
    """
    shared_lines = lines.filter("is_shared").selectExpr(
        "network_id", "end_class AS station_id"
    )
    members, n_members = materialize_and_count(shared_lines.distinct())
    with_sizes = skew_join(
        members,
        broadcast_if_small(members.groupBy("network_id").count(), n_members),
        ["network_id"],
    )
    largest = with_sizes.groupBy("station_id").agg(
        F.max(struct("count", "network_id"))["network_id"].alias("network_id")
    )
    probes = skew_join(
        with_sizes.filter("count > 1"), largest, _MEMBER_KEYS, "left_anti"
    )
    probes, n_probes = materialize_and_count(
        probes.select(*_MEMBER_KEYS).toDF(*_SCOPE_KEYS)
    )

    occurrences = members.selectExpr(
        "station_id AS start_class", "station_id AS end_class", "network_id"
    )
    if n_probes:
        matches = fan_out_join(
            probes,
            members.toDF("network_id", "end_class"),
            ["network_id"],
            "start_class",
        )
        candidate_pairs = matches.select(*_CLASS_PAIR_KEYS).distinct()
        occurrences = occurrences.unionByName(
            join_shared_networks(candidate_pairs, members, _CLASS_PAIR_KEYS)
        )
    first_occurrences = occurrences.groupBy(*_CLASS_PAIR_KEYS).agg(
        F.min("network_id").alias("network_id")
    )
    return skew_join(
        occurrences, first_occurrences, [*_CLASS_PAIR_KEYS, "network_id"], "left_anti"
    )
