"""Tests for crawl planning, response selection and crawl jobs, including recovery after failures."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import UTC
from itertools import permutations
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.builders import (
    NOW,
    time_ago,
    build_table_with_defaults,
    make_station_dropdown,
    make_station_rows,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trackloom.operators.crawl_log import SUCCESS_SOURCES, get_pending_pairs
from trackloom.operators.pair_counts import count_planned_pairs, count_planned_per_shard
from trackloom.operators.pairs import (
    assign_shards,
    lookup_pair_indices,
    generate_indexed_pairs,
)
from trackloom.operators.responses import choose_responses
from trackloom.plans.crawl_setup import publish_requests, reshard_cache
from trackloom.plans.route_crawl import RouteCrawl, rebuild_offline
from trackloom.plans.shards import ShardFinalizer
from trackloom.queries import crawl as queries
from trackloom.schemas import PAIR_KEY, SERVICE_KEY, TABLE_SCHEMAS
from trackloom.settings import CrawlSettings
from trackloom.sources.datasets import Commits
from trackloom.sources.page_stores import open_shard_stores

TWO_SHARD_SETTINGS = CrawlSettings(NOW, shards=2, earlier_shards=4)


@pytest.mark.parametrize(
    "wrong",
    [
        {"shards": 0},
        {"shard_index": 2},
        {"shard_index": -1},
        {"earlier_shards": -1},
        {"now": NOW.replace(tzinfo=UTC)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        replace(TWO_SHARD_SETTINGS, **wrong)


def test_assigns_pairs_to_shards_round_robin_in_file_order(table):
    pairs_df = assign_shards(
        generate_indexed_pairs(table("stations", *make_station_rows(3, 1, 2))),
        replace(TWO_SHARD_SETTINGS, shard_index=1),
    )
    assert collect_sorted_rows(pairs_df, "pair_idx", *PAIR_KEY) == [
        (1, 3, 2),
        (3, 1, 2),
        (5, 2, 1),
    ]


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(1, 6)), min_size=8, max_size=20)
)
@example([(1, i % 290) for i in range(300)] + [(2, 5), (2, 4)])
def test_pair_indices_and_counts_match_brute_force_enumeration(spark, station_keys):
    rows = [{"network_id": network, "station_id": id} for network, id in station_keys]
    stations_df = spark.createDataFrame(
        build_table_with_defaults("stations", rows), TABLE_SCHEMAS["stations"]
    )
    expected = []
    for network in sorted({network for network, _ in station_keys}):
        ids = [id for station_network, id in station_keys if station_network == network]
        expected += [
            (network, idx, *pair)
            for idx, pair in enumerate((a, b) for a in ids for b in ids if a != b)
        ]
    first_index_by_pair = {entry[2:]: entry[1] for entry in reversed(expected)}
    lookup_pairs_df = spark.createDataFrame(
        [(a, b) for a in range(12) for b in range(12)], TABLE_SCHEMAS["stop_routes"]
    )
    five_shard_settings = CrawlSettings(NOW, shards=5)

    assert collect_sorted_rows(generate_indexed_pairs(stations_df)) == expected
    expected_indices = [
        (*pair, idx) for pair, idx in first_index_by_pair.items() if max(pair) < 12
    ]
    assert collect_sorted_rows(
        lookup_pair_indices(lookup_pairs_df, stations_df)
    ) == sorted(expected_indices)
    assert count_planned_pairs(stations_df) == len(first_index_by_pair)
    planned_counts = Counter(
        dict(
            collect_sorted_rows(
                count_planned_per_shard(stations_df, five_shard_settings)
            )
        )
    )
    assert planned_counts == Counter(
        f"shard_{idx % 5}_of_5" for idx in first_index_by_pair.values()
    )


def test_pending_pairs_exclude_recently_completed_pairs(table):
    log_df = table(
        "crawl_log",
        {"end_id": 2, "source": "net", "logged_at": time_ago(days=7)},
        {"end_id": 3, "source": "net", "logged_at": time_ago(days=7, seconds=-1)},
        {"end_id": 4, "source": "net", "logged_at": time_ago(days=-3)},
        {"end_id": 5, "source": "timeout", "logged_at": time_ago(days=1)},
        {"end_id": 6, "source": "net", "logged_at": None},
        {"start_id": 7, "end_id": 1, "source": "net"},
    )
    pairs_df = table("stop_routes", *({"end_id": end} for end in range(2, 8)))
    assert collect_sorted_rows(
        get_pending_pairs(pairs_df, log_df, TWO_SHARD_SETTINGS), "end_id"
    ) == [2, 6, 7]
    retry_settings = replace(TWO_SHARD_SETTINGS, done_sources=SUCCESS_SOURCES)
    assert collect_sorted_rows(
        get_pending_pairs(pairs_df, log_df, retry_settings), "end_id"
    ) == [2, 5, 6, 7]


def test_selects_responses_in_priority_order(table):
    expired = time_ago(days=14)
    unexpired = time_ago(days=14, seconds=-1)
    page_store_df = table(
        "page_store",
        {"end_id": 2, "tier": "old", "store_index": 0, "code": 500},
        {"end_id": 2, "tier": "old", "store_index": 1, "fetched_at": time_ago(days=99)},
        {"end_id": 2, "tier": "old", "store_index": 3},
        {"end_id": 2, "tier": "current"},
        {"end_id": 3, "tier": "current", "fetched_at": unexpired, "code": 500},
        {"end_id": 3},
        {"end_id": 4, "tier": "current", "fetched_at": expired},
        {"end_id": 4},
        {"end_id": 5, "tier": "current", "fetched_at": expired},
        {"end_id": 5, "code": 503},
        {"end_id": 6, "code": None, "error_kind": "connect_timeout"},
        {"end_id": 7, "tier": "current", "fetched_at": expired},
        {"end_id": 8, "tier": "old", "store_index": 4},
    )
    assert collect_sorted_rows(
        choose_responses(page_store_df, TWO_SHARD_SETTINGS).drop("start_id")
    ) == [
        (2, 2, "cache-old", False),
        (3, 5, "cache-new", False),
        (4, 8, "net", False),
        (5, 9, "cache-new", True),
        (6, 11, "error", False),
    ]
    assert collect_sorted_rows(
        choose_responses(page_store_df, TWO_SHARD_SETTINGS, offline=True), "fetch_id"
    ) == [2, 5, 7, 9, 12]


def test_requests_are_partitioned_by_shard(spark, table, folder):
    requests = publish_requests(
        table("stations", *make_station_rows(1, 2)),
        table("crawl_log"),
        TWO_SHARD_SETTINGS,
        folder,
    )
    (request,) = spark.read.parquet(
        f"{requests.folders()[0]}/shard_tag=shard_1_of_2"
    ).collect()
    assert request.url.endswith(
        "00%3A00%3A01&searchCriteria.startStationID=2&searchCriteria.endStationID=1"
    )


def test_planning_one_shard_overwrites_only_its_partition_even_with_no_requests(
    table, folder
):
    stations_df = table("stations", *make_station_rows(1, 2))
    publish_requests(stations_df, table("crawl_log"), TWO_SHARD_SETTINGS, folder)
    completed_log_df = table(
        "crawl_log", {"start_id": 1, "end_id": 2}, {"start_id": 2, "end_id": 1}
    )
    requests = publish_requests(
        stations_df,
        completed_log_df,
        replace(TWO_SHARD_SETTINGS, shard_index=0),
        folder,
    )
    assert collect_sorted_rows(requests.read(), *PAIR_KEY, "shard_tag") == [
        (2, 1, "shard_1_of_2")
    ]


class TestRouteCrawl:
    FINAL = [
        ("42", 1, 2, "shard_0_of_2"),
        ("7", 1, 2, "shard_0_of_2"),
        ("8", 1, 3, "shard_1_of_2"),
    ]

    @pytest.fixture
    def inputs(self, table):
        page_store_df = table(
            "page_store",
            make_response(1, 2, "0042", "42", "7", "7"),
            make_response(1, 3, "8", tier="current"),
            make_response(2, 1, "9"),
            make_response(2, 3, "10", error_kind="read_timeout"),
            make_response(3, 1, body=None),
            make_response(1, 99, "11", tier="current"),
        )
        return (
            table("stations", *make_station_rows(1, 2, 3)),
            page_store_df,
            table("crawl_log", {"start_id": 2, "end_id": 1}),
        )

    def test_run_writes_partial_log_final_and_report_datasets(
        self, spark, folder, inputs
    ):
        crawl = RouteCrawl(spark, folder, TWO_SHARD_SETTINGS)
        services = collect_sorted_rows(
            crawl.run(*inputs), "train_no", "end_station_name"
        )
        assert services == [("42", "STATION 2"), ("7", "STATION 2"), ("8", "STATION 3")]
        assert collect_sorted_rows(crawl.partial.read(), "train_no") == [
            "0042",
            "42",
            "7",
            "8",
        ]
        assert (
            collect_sorted_rows(crawl.final.read(), *SERVICE_KEY, "shard_tag")
            == self.FINAL
        )
        assert collect_sorted_rows(
            crawl.log.read(), *PAIR_KEY, "rows_written", "source"
        ) == [
            (1, 2, 3, "net"),
            (1, 3, 1, "cache-new"),
            (2, 1, 0, "skip-recent"),
            (2, 3, 0, "timeout"),
            (3, 1, 0, "net"),
        ]
        assert collect_sorted_rows(crawl.report.read()) == [
            ("shard_0_of_2", 3, 3, 1, 0, 2, 0, 0, 0, 3),
            ("shard_1_of_2", 3, 2, 0, 1, 0, 1, 0, 0, 1),
        ]

    def test_rerun_skips_already_logged_pairs(self, spark, folder, inputs):
        RouteCrawl(spark, folder, TWO_SHARD_SETTINGS).visit(*inputs)
        next_crawl = RouteCrawl(
            spark, folder, replace(TWO_SHARD_SETTINGS, now=time_ago(days=-6))
        )
        assert (
            collect_sorted_rows(next_crawl.visit(*inputs[:2]), "source")
            == ["skip-recent"] * 5
        )
        assert len(list(Path(next_crawl.partial.path).glob("commit=*"))) == 1
        assert next_crawl.log.read().count() == 10

    @pytest.mark.parametrize("lost", ["partial", "log", "final"])
    def test_restart_after_failed_commit_produces_same_final_rows(
        self, spark, folder, inputs, monkeypatch, lost
    ):
        original_commit = Commits.commit

        def fail_before_commit(commit_log, *args):
            if Path(commit_log.path).name == lost:
                raise ConnectionError
            original_commit(commit_log, *args)

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Commits, "commit", fail_before_commit)
            RouteCrawl(spark, folder, TWO_SHARD_SETTINGS).run(*inputs)
        crawl = RouteCrawl(spark, folder, TWO_SHARD_SETTINGS)
        assert crawl.final.read().isEmpty()
        assert crawl.log.read().isEmpty() == (lost != "final")
        crawl.run(*inputs)
        assert (
            collect_sorted_rows(crawl.final.read(), *SERVICE_KEY, "shard_tag")
            == self.FINAL
        )

    def test_shards_run_independently_in_shared_output_directory(
        self, spark, folder, inputs
    ):
        for shard_index, expected in [(1, self.FINAL[2:]), (0, self.FINAL)]:
            crawl = RouteCrawl(
                spark, folder, replace(TWO_SHARD_SETTINGS, shard_index=shard_index)
            )
            crawl.run(*inputs)
            assert (
                collect_sorted_rows(crawl.final.read(), *SERVICE_KEY, "shard_tag")
                == expected
            )
        assert collect_sorted_rows(crawl.report.read(), "shard_tag", "done") == [
            ("shard_0_of_2", 3),
            ("shard_1_of_2", 2),
        ]
        assert collect_sorted_rows(
            ShardFinalizer(spark, folder).unique_rows.read()
        ) == [("shard_0_of_2", 2), ("shard_1_of_2", 1)]

    def test_full_crawl_matches_planned_counts_with_duplicate_stations(
        self, spark, table, folder
    ):
        stations_df = table(
            "stations",
            *make_station_rows(1, 2, 1, 3),
            *make_station_rows(3, 2, network_id=2),
        )
        crawl = RouteCrawl(spark, folder, TWO_SHARD_SETTINGS)
        crawl.run(
            stations_df,
            table(
                "page_store",
                *(make_response(*pair) for pair in permutations((1, 2, 3), 2)),
            ),
        )
        assert collect_sorted_rows(crawl.report.read(), "planned", "done") == [
            (2, 2),
            (4, 4),
        ]

    def test_offline_rebuild_uses_only_cached_responses_and_counts_cache_misses(
        self, folder, inputs
    ):
        result = rebuild_offline(*inputs[:2], TWO_SHARD_SETTINGS, folder)
        assert collect_sorted_rows(result.services, *SERVICE_KEY, "source") == [
            ("8", 1, 3, "cache-new")
        ]
        assert result.n_uncached_pairs == 5
        with pytest.raises(ValueError, match="one shard"):
            rebuild_offline(
                *inputs[:2], replace(TWO_SHARD_SETTINGS, shard_index=0), folder
            )


def test_resharding_keeps_latest_valid_body_byte_for_byte(spark, table, folder):
    page_store_df = table(
        "page_store",
        {"body": b"older", "fetched_at": time_ago(days=15)},
        {
            "body": bytes(range(256)),
            "fetched_at": time_ago(days=14),
            "tier": "old",
            "store_index": 9,
        },
        {"body": b""},
        {"body": b"busy", "code": 503},
        {"start_id": 2, "end_id": 1, "body": b"back"},
    )
    resharded_df = reshard_cache(
        table("stations", *make_station_rows(1, 2)),
        page_store_df,
        TWO_SHARD_SETTINGS,
        folder,
    )
    assert collect_sorted_rows(resharded_df) == [
        (1, 2, 0, 2, 256, True),
        (2, 1, 1, 5, 4, False),
    ]
    stored_rows = collect_sorted_rows(
        open_shard_stores(spark, f"{folder}/cache").read(),
        "store_index",
        "tier",
        "body",
    )
    assert stored_rows == [(0, "current", bytes(range(256))), (1, "current", b"back")]


def test_crawl_cycle_tracks_pair_status_between_consecutive_plans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        form_pages=[
            {"html": make_station_dropdown(*zip("123", "ABC"))},
            {"network_id": 2, "html": make_station_dropdown(*zip("21", "AB"))},
        ],
        crawl_log=[
            {"start_id": 2, "end_id": 1},
            {"start_id": 3, "end_id": 2, "logged_at": time_ago(days=7)},
        ],
        page_store=[
            make_response(1, 2, "07", "7", "8"),
            make_response(2, 1, "9"),
            make_response(1, 3),
            make_response(2, 3, code=503),
        ],
    )
    shared_rows = [
        (1, 2, True, "net", 2, False),
        (2, 1, False, "skip-recent", 0, False),
    ]
    no_service_rows = [(1, 3, True, "net", 0, False), (2, 3, True, "http", 0, False)]
    pending_rows = [(3, end, True, None, 0, True) for end in (1, 2)]
    expected = [(1, *row) for row in shared_rows + no_service_rows + pending_rows] + [
        (2, *row) for row in shared_rows
    ]
    assert collect_sorted_rows(queries.crawl_cycle(spark, data_dir)) == sorted(expected)
