"""Tests for the timetable and crawl reports, using inputs small enough to verify by hand."""

from __future__ import annotations

from tests.builders import NOW, time_ago, make_station_rows, ride, collect_sorted_rows
from trackloom.analytics import crawl_health, page_health, stop_reports
from trackloom.analytics.fares import find_direction_mismatches, summarize_fare_bands
from trackloom.operators.crawl_log import compute_running_progress
from trackloom.operators.services import (
    find_merge_conflicts,
    build_service_versions,
    detect_timetable_changes,
)
from trackloom.settings import CrawlSettings

SETTINGS = CrawlSettings(NOW)


def entries(*sources: str | None) -> list[dict]:
    return [{"source": source} for source in sources]


def test_fare_bands_count_each_pair_once(table):
    pairs = [
        (2, 10.0, 20.0),
        (2, 99.0, 999.0),
        (3, 15.0, 30.0),
        (4, 25.0, 100.0),
        (5, 0.0, 7.0),
    ]
    services_df = table(
        "service_rows",
        *(
            ride(1, end, total_distance_km=km, price_3rd_rs=fare)
            for end, km, fare in pairs
        ),
    )
    assert collect_sorted_rows(summarize_fare_bands(services_df)) == [
        ("3rd", None, 3, 20.0, 30.0, 100.0, 3.0),
        ("3rd", 0, 2, 20.0, 25.0, 30.0, 2.0),
        ("3rd", 25, 1, 100.0, 100.0, 100.0, 4.0),
    ]


def test_direction_mismatches_flag_missing_direction_but_ignore_null_distance(table):
    directions = [(1, 2, 5.0), (2, 1, None), (3, 1, 5.0), (1, 4, 5.0), (4, 1, 6.0)]
    services_df = table(
        "service_rows",
        *(ride(start, end, total_distance_km=km) for start, end, km in directions),
    )
    assert collect_sorted_rows(
        find_direction_mismatches(services_df), "high_id", "finding"
    ) == [(3, "one_way"), (4, "distance")]


def test_service_versions_handle_reverted_times_and_late_arriving_rows(table):
    observations = [
        (9, "06:00:00"),
        (1, "06:00:00"),
        (5, "06:30:00"),
        (5, None),
        (7, "06:00:00"),
    ]
    services_df = table(
        "service_rows",
        *(
            ride(1, 2, leaves=time, written_at=time_ago(days=age))
            for age, time in observations
        ),
    )
    assert collect_sorted_rows(
        build_service_versions(services_df),
        "version",
        "valid_from",
        "valid_to",
        "start_departure_time",
    ) == [
        (1, time_ago(days=9), time_ago(days=5), "06:00:00"),
        (2, time_ago(days=5), time_ago(days=1), None),
        (3, time_ago(days=1), None, "06:00:00"),
    ]


def test_timetable_shift_wraps_around_midnight(table):
    earlier = [
        ride(1, 2, train, "23:55:00", written_at=time_ago(days=9))
        for train in ("01", "2", "3")
    ]
    latest = [
        ride(1, 2, "1", "00:05:00"),
        ride(1, 2, "3", "99:00:00"),
        ride(1, 2, "4"),
        ride(1, 3, "5"),
    ]
    changes = collect_sorted_rows(
        detect_timetable_changes(table("service_rows", *earlier, *latest)),
        "train_no",
        "change",
        "shift_s",
    )
    assert changes == [
        ("1", "retimed", 600),
        ("2", "withdrawn", None),
        ("4", "added", None),
    ]


def test_null_and_non_null_values_are_a_merge_conflict(table):
    services_df = table(
        "service_rows",
        ride(1, 2, "07", "06:00:00", frequency="Daily"),
        ride(1, 2, "7"),
        ride(1, 2, "7"),
    )
    assert collect_sorted_rows(find_merge_conflicts(services_df)) == [
        ("7", 1, 2, 3, 2, 1, 1, "frequency,start_departure_time")
    ]


def test_loop_route_implies_services_in_both_directions(table):
    stops = [
        {"visit_id": 1, "station": name}
        for name in ("station  1", "STATION 2", "UNLISTED", "STATION 1")
    ]
    inputs = (
        table("stop_rows", *stops),
        table("stations", *make_station_rows(1, 2)),
        table("service_rows", ride(1, 2, "01")),
    )
    assert collect_sorted_rows(stop_reports.find_missing_services(*inputs)) == [
        ("1", 2, 1, False)
    ]


def test_only_visible_text_changes_create_a_new_page_version(table):
    pages = [
        "<p>A  b</p><script>1</script>",
        "<DIV>A b<script>2</script>",
        "a b",
        "A b",
        None,
        "",
    ]
    changes_df = page_health.detect_page_changes(
        table("route_pages", *({"html": html} for html in pages))
    )
    assert collect_sorted_rows(changes_df, "version") == [1, 1, 2, 3, 4, 4]


def test_progress_is_reported_only_at_full_intervals(table):
    log_df = table("crawl_log", *entries("net", None, "cache-old", "cache-new", "http"))
    assert collect_sorted_rows(
        compute_running_progress(log_df, every=2), "done", "net_hits", "cache_hits"
    ) == [(2, 1, 0), (4, 1, 2)]


def test_cache_hits_and_skips_do_not_end_a_failure_streak(table):
    log_df = table(
        "crawl_log",
        *entries(
            "http",
            "error",
            "net",
            "timeout",
            "cache-new",
            "http",
            "skip-recent",
            "error",
        ),
    )
    assert collect_sorted_rows(
        crawl_health.find_failure_streaks(log_df),
        "first_log_id",
        "last_log_id",
        "n_failures",
    ) == [(4, 8, 3)]


def test_failed_then_skipped_pair_is_queued_for_retry_and_reported_as_starved(table):
    history = [
        (30, "http"),
        (20, "net"),
        (10, "http"),
        (9, "timeout"),
        (3, "skip-recent"),
    ]
    log_df = table(
        "crawl_log",
        *(
            {"logged_at": time_ago(days=age), "source": source}
            for age, source in history
        ),
    )
    assert collect_sorted_rows(crawl_health.build_retry_queue(log_df)) == [
        (1, 2, "timeout", time_ago(days=9), 2, time_ago(days=20))
    ]
    assert collect_sorted_rows(crawl_health.find_starved_pairs(log_df, SETTINGS)) == [
        (1, 2, 1, 1, time_ago(days=20), time_ago(days=-4))
    ]


def test_coverage_counts_a_shared_pair_in_each_network(table):
    stations_df = table(
        "stations",
        *make_station_rows(1, 2, 3),
        *make_station_rows(1, 2, network_id=2),
        *make_station_rows(4, network_id=3),
    )
    log_df = table(
        "crawl_log",
        {"source": "net"},
        {"end_id": 3, "source": "http"},
        {"end_id": 4, "source": "net"},
    )
    totals_df = (
        crawl_health.compute_crawl_coverage(stations_df, log_df, SETTINGS)
        .filter("start_id IS NULL")
        .drop("start_id")
    )
    assert collect_sorted_rows(totals_df) == [
        (None, 8, 2, 0, 1, 5, 0.25),
        (1, 6, 1, 0, 1, 4, 1 / 6),
        (2, 2, 1, 0, 0, 1, 0.5),
    ]
