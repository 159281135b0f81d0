"""Query tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundaries."""

from __future__ import annotations

import math

import pytest

from tests.builders import (
    NOW,
    time_ago,
    make_station_dropdown,
    make_station_rows,
    make_result_page,
    ride,
    collect_sorted_rows,
    train_html,
    write_tables,
)
from trackloom.queries import all_queries


@pytest.fixture
def ask(spark, tmp_path_factory):
    def run_query(name: str, **tables: list[dict]) -> list:
        return collect_sorted_rows(
            all_queries()[name](
                spark, write_tables(tmp_path_factory.mktemp(name), **tables)
            )
        )

    return run_query


def make_stop_rows(
    visit_id: int, train_no: str, *stops: tuple, **overrides
) -> list[dict]:
    visit = {"visit_id": visit_id, "train_no": train_no, **overrides}
    return [
        visit | dict(zip(("stop_seq", "station", "arrival", "departure"), stop))
        for stop in stops
    ]


def test_fetch_outcome(ask):
    responses = [
        {"code": 399},
        {"code": 400},
        {"code": None},
        {"tier": "old", "code": 500},
        {"tier": "current", "code": None},
        {"tier": "current", "error_kind": "read_timeout"},
        {"error_kind": "connect_timeout"},
        {"tier": "OLD"},
    ]
    assert ask("fetch_outcome", page_store=responses) == [
        (1, False, "ok", "net"),
        (2, False, "http", "http"),
        (3, False, "http", "http"),
        (4, True, "ok", "cache-old"),
        (5, True, "ok", "cache-new"),
        (6, True, "timeout", "timeout"),
        (7, False, "error", "error"),
        (8, False, "ok", "net"),
    ]


def test_pair_last_seen(ask):
    times = [
        (2, time_ago(days=7)),
        (2, None),
        (2, time_ago(days=9)),
        (3, time_ago(days=7, seconds=-1)),
        (4, time_ago(days=-1)),
        (5, None),
    ]
    log = [
        {"end_id": end_id, "logged_at": time, "source": "error"}
        for end_id, time in [*times, (None, NOW)]
    ]
    assert ask("pair_last_seen", crawl_log=[*log, {"start_id": 2, "end_id": 1}]) == [
        (1, 2, time_ago(days=7), False),
        (1, 3, time_ago(days=7, seconds=-1), True),
        (1, 4, time_ago(days=-1), True),
        (1, 5, None, False),
        (2, 1, NOW, True),
    ]


def test_station_name_lookup(ask):
    stations = [
        *make_station_rows(1, 2),
        {"station_id": 1, "network_id": 2, "station_name": "New"},
        {"station_id": 2},
    ]
    rows = [
        ride(1, 2, start_station_name="New"),
        ride(1, 9, start_station_name="NEW"),
        ride(9, 2, end_station_name=""),
    ]
    assert ask("station_name_lookup", stations=stations, service_rows=rows) == [
        (1, 1, 2, "New", None, False),
        (2, 1, 9, "New", None, True),
        (3, 9, 2, None, None, True),
    ]


def test_merge_reads_all_archived_files_regardless_of_path(ask):
    folders = [
        "",
        ".bak/",
        "/top/../",
        "_old/",
        "n//12:30 %3A/",
        "n/_",
        "n/dé=[1]/.",
        "n/x.partial.csv/",
        "n/",
    ]
    header = "train_no,start_station_id,end_station_id\r\n"
    files = {
        f"{folder}x.partial.csv": f"{header}0{n},1,2\n\n{n + 1},1,2\n7,1\n"
        for n, folder in enumerate(folders)
    }
    archive = [
        {"file_path": path, "content": text}
        for path, text in (files | {"z.partial.csv": None}).items()
    ]
    n_kept = dict.fromkeys(files, 1) | {".bak/x.partial.csv": 2, "n/x.partial.csv": 2}
    n_kept["n/x.partial.csv/x.partial.csv"] = 0

    expected_report = [(path, 3, 1, 2 - n, n) for path, n in sorted(n_kept.items())] + [
        ("z.partial.csv", 0, 0, 0, 0)
    ]
    assert ask("merge_report", crawl_files=archive) == expected_report
    merged_paths = sorted(row[-1] for row in ask("merge_shards", crawl_files=archive))
    assert merged_paths == [
        path for path, n in sorted(n_kept.items()) for _ in range(n)
    ]


def test_station_and_log_scans_filter_by_file_name(ask):
    content = "station_id,start_id,end_id\n5,1,2"
    paths = [
        "stations.csv",
        "_n/stations.csv",
        "n/old_stations.csv",
        ".bak/completed_pairs.a.csv",
    ]
    archive = [{"file_path": path, "content": content} for path in paths]
    assert ask("station_file_scan", crawl_files=archive) == [
        ("_n/stations.csv", 2, 5, None)
    ]
    assert ask("log_file_scan", crawl_files=archive) == [
        (".bak/completed_pairs.a.csv", 2, None, 1, 2, None, None)
    ]


def test_rows_per_page(ask):
    first_page = {"page_id": 1, "html": "Train No: 42 train no:42 Train No: 042"}
    pages = [
        first_page,
        {"html": "Train No: 42 Train No: 7"},
        {"end_station_id": 3, "html": "Train No: 7"},
        {},
        first_page,
    ]
    expected = [(1, 1, 2, 3, 2), (2, 1, 2, 2, 1), (3, 1, 3, 1, 1), (4, 1, 2, 0, 0)]
    assert ask("rows_per_page", route_pages=pages) == expected


def test_table_cells(ask):
    page = {
        "page_id": 1,
        "html": "<table><tr><th>Arrival Time<tr><td> a <td><table><tr><td>b<td>c</table>d<td>",
    }
    assert ask(
        "table_cells",
        stop_pages=[page, page, {"html": "<table><tr><td>no heading"}, {}],
    ) == [
        (1, 1, []),
        (1, 2, ["a", "b c d", ""]),
    ]


def test_catalog_drift(ask):
    forms = [
        {
            "html": make_station_dropdown(
                ("1", "STATION 1"),
                ("2", "Station 2"),
                ("4", "A"),
                ("4", "B"),
                ("5", "NAMED"),
            )
        }
    ]
    stations = [
        *make_station_rows(1, 2, 3, 5),
        {"station_id": 5},
        *make_station_rows(9, network_id=2),
    ]
    assert ask("catalog_drift", form_pages=forms, stations=stations) == [
        (1, 2, "renamed", "STATION 2", "Station 2"),
        (1, 3, "removed", "STATION 3", None),
        (1, 4, "added", None, "B"),
        (1, 5, "renamed", None, "NAMED"),
    ]


def test_shard_stragglers(ask):
    ages_by_shard = {
        "a": [0, -1],
        "b": [0, 20],
        "c": [0, 20, 20],
        "d": [0, 40],
        "e": [0, 60],
        "f": [0, 80],
    }
    log = [
        {"shard_tag": tag, "logged_at": time_ago(seconds=age)}
        for tag, ages in ages_by_shard.items()
        for age in ages
    ]
    assert ask(
        "shard_stragglers", crawl_log=[*log, {"shard_tag": "g", "logged_at": None}]
    ) == [
        (1, "a", 1, 0, None, 30.0, False),
        (1, "b", 2, 20, 6.0, 30.0, False),
        (1, "c", 3, 20, 9.0, 30.0, False),
        (1, "d", 2, 40, 3.0, 30.0, False),
        (1, "e", 2, 60, 2.0, 30.0, False),
        (1, "f", 2, 80, 1.5, 30.0, True),
    ]


def test_log_reconcile(ask):
    log = [
        {"end_id": end_id, "rows_written": n}
        for end_id, n in [(2, 1), (2, 1), (3, None), (4, 2), (6, 0), (None, 9)]
    ]
    result = ask(
        "log_reconcile",
        crawl_log=log,
        service_rows=[ride(1, end_id) for end_id in (2, 2, 3, 5)],
    )
    assert [row[2:] for row in result] == [
        (3, 0, 1, "surplus"),
        (4, 2, 0, "missing"),
        (5, 0, 1, "unlogged"),
    ]


def test_extraction_quality(ask):
    two_train_page = {
        "page_id": 1,
        "html": make_result_page(train_html("1"), train_html("2")),
    }
    pages = [
        two_train_page,
        {"html": "Train No: 3"},
        {"fetched_at": time_ago(seconds=1)},
        two_train_page,
    ]
    assert ask("extraction_quality", route_pages=pages) == [
        (time_ago(days=1).date(), 1, 1, 0, 0, 0, 0, 0),
        (NOW.date(), 2, 0, 3, 1, 1, 1, 1),
    ]


def test_service_profile(ask):
    rows = [ride(1, 2, "07", train_name=""), ride(1, 3, "7", train_name="É\U0001f686")]
    rows.append(ride(1, 3, "7", price_1st_rs=0.0))
    profile = {
        name: tuple(stats) for name, *stats in ask("service_profile", service_rows=rows)
    }
    assert len(profile) == 21
    assert [
        profile[name]
        for name in (
            "train_no",
            "train_name",
            "end_station_id",
            "price_1st_rs",
            "frequency",
        )
    ] == [
        (3, 0, 2, 2),
        (3, 1, 2, 2),
        (3, 0, 2, None),
        (3, 2, 1, None),
        (3, 3, 0, None),
    ]


def test_route_summary(ask):
    rows = [
        ride(1, 2, "9", "23:30:00", "00:30:00", price_1st_rs=50.0, price_3rd_rs=0.0),
        ride(1, 2, "09", "01:00:00", "01:01:00", price_3rd_rs=1.0),
        ride(1, 2, "10", "06:00:00", "07:00:00", price_2nd_rs=math.nan),
        ride(1, 2, "11", "07:00:00", "11:00:00"),
        ride(1, 2, "12", "05:00:00", "24:00:00"),
        ride(2, 1, "1", "6:00:00", "07:00:00", price_3rd_rs=math.inf),
    ]
    assert ask("route_summary", service_rows=rows) == [
        (1, 2, 4, "05:00:00", "23:30:00", 3600, "10", 7200.0, 50.0),
        (2, 1, 1, None, None, None, None, None, None),
    ]


def test_service_calendar(ask):
    frequencies = [
        ("1", "MON-FRI"),
        ("01", "Daily"),
        ("2", "Monday to Saturday"),
        ("3", "Public Holidays"),
        ("4", None),
    ]
    result = ask(
        "service_calendar",
        service_rows=[
            ride(1, 2, train_no, frequency=frequency)
            for train_no, frequency in frequencies
        ],
    )
    assert result == [
        (1, 2, day, n_trains, 2)
        for day, n_trains in enumerate([2, 2, 2, 2, 2, 1, 0], 1)
    ]


def test_busiest_stations(ask):
    rows = [
        *(ride(500, end_id, "7") for end_id in range(1, 120)),
        ride(119, 500, "007"),
        ride(118, 118, "8"),
    ]
    result = sorted(ask("busiest_stations", service_rows=rows), key=lambda row: row[1])
    assert result[:2] == [(118, 1, 2, 1, 2), (1, 2, 1, 0, 1)] and result[-1] == (
        99,
        100,
        1,
        0,
        1,
    )


def test_stop_segments(ask):
    latest_stops = make_stop_rows(
        2,
        "07",
        (5, "B", "00:10:30", "24:10"),
        (1, "a ", "23:58", "00:01"),
        (9, None, "01:00", ""),
    )
    stops = [
        *make_stop_rows(1, "7", (1, "OLD"), (2, "OLD")),
        *latest_stops,
        *latest_stops,
        *make_stop_rows(3, "8", (1, "ALONE")),
    ]
    assert ask("stop_segments", stop_rows=stops) == [
        ("7", 1, "a ", "B", 570, 180),
        ("7", 5, "B", None, None, None),
    ]


def test_stopping_patterns(ask):
    stops = [
        *make_stop_rows(1, "9", (1, " é  x"), (2, ""), (3, "b")),
        *make_stop_rows(2, "010", (1, "É X"), (2, "B")),
        *make_stop_rows(3, "11", (1, "B"), (2, "É X"), (3, "B")),
        *make_stop_rows(4, "12", (1, "OLD")),
        *make_stop_rows(5, "12", (1, None)),
        *make_stop_rows(6, "9", (1, "B"), network_id=2),
    ]
    assert ask("stopping_patterns", stop_rows=stops) == [
        (1, "10", ["É X", "B"], 2, 2),
        (1, "11", ["B", "É X", "B"], 3, 1),
        (2, "9", ["B"], 1, 1),
    ]


def test_service_stop_check(ask):
    stops = make_stop_rows(
        1,
        "01",
        (1, "north  gate", "", "06:00"),
        (2, "MILL", "", "--"),
        (3, "NORTH GATE", "", "09:00"),
    )
    services = [
        ("North Gate", "06:00:59"),
        ("NORTH GATE", "09:00:00"),
        ("Mill", "07:00:00"),
        (None, "06:00:00"),
    ]
    rows = [
        ride(1, end_id, "1", time, start_station_name=name)
        for end_id, (name, time) in enumerate(services, 2)
    ]
    assert ask(
        "service_stop_check", service_rows=[*rows, ride(1, 2, "2")], stop_rows=stops
    ) == [
        ("1", 1, 2, 1, "agree"),
        ("1", 1, 3, 1, "differ"),
        ("1", 1, 4, 2, "no_time"),
        ("1", 1, 5, None, "no_stop"),
        ("2", 1, 2, None, "no_table"),
    ]


def test_strict_fares_flag_mismatches_with_default_parser(ask):
    texts = [
        "Ticket Prices 1st Class 1,200.50",
        "2nd Class 3 Ticket Prices",
        "Ticket Prices 3RD CLASS 12,34",
        None,
    ]
    assert ask("page_fares_strict", route_pages=[{"html": text} for text in texts]) == [
        (1, 1200.5, None, None, True),
        (2, None, None, None, True),
        (3, None, None, 12.0, False),
        (4, None, None, None, False),
    ]


def test_service_validation_reports_each_rule(ask):
    cases = [
        (
            {
                "price_1st_rs": 5.0,
                "price_2nd_rs": 5.0,
                "total_distance_km": 0.1,
                "train_ends_time": "23:59:59",
            },
            [],
        ),
        ({"end_station_id": 9}, ["unknown_station"]),
        ({"dest_time": None}, ["no_schedule"]),
        ({"start_arrival_time": "24:00:00"}, ["bad_time"]),
        ({"train_name": "X train no: 5"}, ["swallowed_text"]),
        (
            {"end_arrival_time": "08:00:00", "train_ends_time": "8:00:00"},
            ["bad_time", "terminus_mismatch"],
        ),
        ({"price_1st_rs": 1.0, "price_3rd_rs": 2.0}, ["fare_order"]),
        ({"total_distance_km": 0.0}, ["bad_distance"]),
    ]
    rows = [
        ride(1, 2, "1", "06:00:00", "07:00:00") | overrides for overrides, _ in cases
    ]
    expected = [
        (row_id, rule) for row_id, (_, rules) in enumerate(cases, 1) for rule in rules
    ]
    assert (
        ask("service_validation", service_rows=rows, stations=make_station_rows(1, 2))
        == expected
    )


def test_service_repair(ask):
    rows = [
        ride(1, 2, "7", "06:00:00", "07:00:00", frequency="Daily", train_name="DAWN"),
        ride(1, 3, "007", "06:05:00", "24:00:00", frequency="daily"),
        ride(1, 4, "7", "6:00", "09:00:00", frequency="daily", train_type="MIXED"),
        ride(
            2,
            4,
            "7",
            "05:00:00",
            "05:30:00",
            train_name="DUSK TRAIN NO: 8 DAWN",
            train_type="SPECIAL",
        ),
        ride(1, 3, "7", "06:05:00", "08:00:00"),
        ride(1, 2, "8"),
    ]
    assert ask("service_repair", service_rows=rows) == [
        ("7", 1, 2, 1, None, "06:00:00", "07:00:00", None, "Daily", "DAWN", "MIXED", 1),
        ("7", 1, 3, 2, None, "06:05:00", None, None, "daily", "DAWN", "MIXED", 3),
        ("7", 1, 4, 3, None, "06:00:00", "09:00:00", None, "daily", "DAWN", "MIXED", 2),
        ("7", 2, 4, 4, None, None, "09:00:00", None, "daily", "DAWN", "MIXED", 5),
        ("8", 1, 2, 6, None, None, None, None, None, None, None, 0),
    ]


def test_train_cards_handle_line_breaks_and_html_entities_in_labels(ask):
    cards = [
        "Train\n No:&nbsp;007",
        "Train&#32;No: <b>&#52;2</b>",
        "train no: 5",
        "<!-- Train No: 6 -->",
    ]
    html = "".join(
        f'<div><p>{card} <a href="?a=1&amp;b">De&#116;ails</a></p></div>'
        for card in cards
    )
    assert ask("train_cards", card_pages=[{"html": html}]) == [
        (1, 1, "007", "?a=1&b"),
        (1, 2, "42", "?a=1&b"),
    ]
