"""Tests comparing distinct pair counts per shard with brute-force enumeration and calculated totals."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.builders import NOW, time_ago, make_station_rows, collect_sorted_rows
from trackloom.operators import pair_counts
from trackloom.operators.ordering import MAX_GROUP_ROWS_KEY
from trackloom.operators.pair_counts import (
    count_planned_pairs,
    count_planned_per_shard,
    compute_shard_workload,
)
from trackloom.settings import CrawlSettings


def brute_force_pair_counts(
    station_rows: list[tuple[int, int]], n_shards: int
) -> list[int]:
    shard_by_pair = {}
    for network in sorted({network for network, _ in station_rows}):
        ids = [id for row_network, id in station_rows if row_network == network]
        for pair_index, pair in enumerate((a, b) for a in ids for b in ids if a != b):
            shard_by_pair.setdefault(pair, pair_index % n_shards)
    counts = Counter(shard_by_pair.values())
    return [counts[shard] for shard in range(n_shards)]


def get_planned_pair_counts(stations, n_shards: int) -> list[int]:
    settings = CrawlSettings(NOW, n_shards)
    counts_by_tag = dict(
        collect_sorted_rows(count_planned_per_shard(stations, settings))
    )
    return [counts_by_tag[tag] for tag in settings.own_shard_tags]


@pytest.mark.parametrize(
    ("n_shards", "max_group_rows"), [(1, 1000), (7, 1000), (16, 2), (5000, 1000)]
)
def test_overlapping_networks_with_duplicate_rows(
    table, configure, n_shards, max_group_rows
):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    rng = random.Random(n_shards)
    station_rows = [
        (network := rng.randrange(-2, 5), rng.randrange(25) + 4 * network)
        for _ in range(200)
    ]
    station_rows += [(9, 1), (9, 1), (10, 2**40)]
    stations_df = table(
        "stations",
        *({"network_id": network, "station_id": id} for network, id in station_rows),
    )
    assert get_planned_pair_counts(stations_df, n_shards) == brute_force_pair_counts(
        station_rows, n_shards
    )


def test_counts_two_networks_sharing_100_000_stations_without_fan_out_join(
    spark, monkeypatch
):
    monkeypatch.delattr(pair_counts, "fan_out_join")
    n, n_shards = 100_000, 7
    first_df = spark.range(n).selectExpr(
        "id AS row_id", "1L AS network_id", "id AS station_id"
    )
    # The second network lists one new station, followed by the first network's stations in reverse order.
    second_df = spark.range(n + 1).selectExpr(f"id + {n}", "2L", f"{n} - id")
    new_pair_counts = Counter(
        pair_index % n_shards
        for position in range(n)
        for pair_index in (position, (position + 1) * n)
    )
    expected = [
        len(range(shard, n * (n - 1), n_shards)) + new_pair_counts[shard]
        for shard in range(n_shards)
    ]
    assert get_planned_pair_counts(first_df.union(second_df), n_shards) == expected


def test_counts_national_network_overlapping_many_regional_networks_without_fan_out_join(
    spark, monkeypatch
):
    monkeypatch.delattr(pair_counts, "fan_out_join")
    n = 60_000
    stack_expr = (
        "stack(2, 2 * id, id DIV 20, 2 * id + 1, 1500L) AS (row_id, network_id)"
    )
    assert count_planned_pairs(
        spark.range(n).selectExpr("id AS station_id", stack_expr)
    ) == n * (n - 1)


def test_compute_shard_workload(table):
    stations_df = table(
        "stations",
        *make_station_rows(3, 1, 2),
        *make_station_rows(2, 1, 4, network_id=2),
    )
    visits = [
        (1, 2, NOW),
        (2, 1, NOW),
        (2, 1, NOW),
        (3, 2, time_ago(days=7)),
        (3, 4, NOW),
    ]
    log_df = table(
        "crawl_log",
        *(dict(zip(("start_id", "end_id", "logged_at"), visit)) for visit in visits),
    )
    settings = CrawlSettings(NOW, shards=2)
    assert collect_sorted_rows(
        compute_shard_workload(stations_df, log_df, settings)
    ) == [("shard_0_of_2", 4, 0, 4), ("shard_1_of_2", 6, 2, 4)]
    assert collect_sorted_rows(
        compute_shard_workload(stations_df, log_df, replace(settings, shard_index=1)),
        "planned",
    ) == [6]
