"""Tests comparing graph and journey searches with brute-force results on small synthetic networks."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import count, pairwise, product

import pytest

from tests.builders import format_time, make_station_rows, ride, collect_sorted_rows
from tests.comparing import assert_same_rows
from trackloom.analytics import distances, journey_arrays, journeys, paths
from trackloom.analytics.journeys import find_journey_options
from trackloom.analytics.line_map import infer_track_sections
from trackloom.analytics.network_shape import (
    find_station_components,
    compute_station_pagerank,
)
from trackloom.analytics.paths import (
    find_busiest_origin,
    find_cheapest_fares,
    find_earliest_arrivals,
    find_fewest_rides,
)
from trackloom.operators import keyed
from trackloom.plans.stop_routes import (
    selected_routes_dataset,
    greedy_set_cover,
    publish_route_cover,
)
from trackloom.sources.tables import read_table

DAYS = {
    "Daily": range(1, 8),
    "Weekdays": range(1, 6),
    "Saturday": [6],
    "Sunday": [7],
    "Public Holidays": [],
}
RIDE_SCHEMA = "train_no string, start_id long, end_id long"


def test_connected_components_handle_long_chain_and_isolated_stations(table):
    chain = random.Random(1).sample(range(100, 5000), 600)
    edges = [*pairwise(chain), (7, 7), (9, 8), (9, 8), (2**40, 8)]
    services_df = table("service_rows", *(ride(*edge) for edge in edges))
    result = find_station_components(
        services_df, table("stations", *make_station_rows(5, 8))
    )
    expected = [
        (5, 5, 1),
        (7, 7, 1),
        (8, 8, 3),
        (9, 8, 3),
        (2**40, 8, 3),
        *((id, min(chain), 600) for id in chain),
    ]
    assert collect_sorted_rows(result) == sorted(expected)


@pytest.mark.parametrize("dead_ends", [[], [50, 51, 52]])
def test_pagerank_matches_power_iteration(table, dead_ends):
    rng = random.Random(2)
    destinations = [*range(9), *dead_ends]
    rides = [
        (rng.randrange(9), rng.choice(destinations), rng.choice(["1", "01", "2"]))
        for _ in range(90)
    ]
    rides.append((60, 1, "1"))
    weights = Counter(
        edge[:2] for edge in {(a, b, int(train)) for a, b, train in rides if a != b}
    )
    stations = {id for edge in weights for id in edge}
    out_weights = {
        id: sum(weight for (start, _), weight in weights.items() if start == id)
        for id in stations
    }
    scores = dict.fromkeys(stations, 1 / len(stations))
    for _ in range(20):
        contributions = dict.fromkeys(
            stations,
            sum(scores[id] for id in stations if not out_weights[id]) / len(stations),
        )
        for (start, end), weight in weights.items():
            contributions[end] += scores[start] * weight / out_weights[start]
        scores = {
            id: 0.15 / len(stations) + 0.85 * contribution
            for id, contribution in contributions.items()
        }
    assert_same_rows(
        compute_station_pagerank(table("service_rows", *(ride(*row) for row in rides))),
        list(scores.items()),
    )


@pytest.mark.parametrize(
    ("max_task_links", "cells_per_task"), [(1000, 10**6), (1000, 40), (9, 10**6)]
)
def test_distances_match_floyd_warshall_for_single_task_multi_task_and_join_plans(
    table, monkeypatch, max_task_links, cells_per_task
):
    monkeypatch.setattr(distances, "_CELLS_PER_TASK", cells_per_task)
    rng = random.Random(3)
    lengths = [1.5, 2.25, 7.0, 30.1, 0.0, math.nan, None]
    rides = [
        (rng.randrange(16), rng.randrange(16), rng.choice(lengths)) for _ in range(90)
    ]
    networks = {1: range(11), 2: [0, 1, 11, 12, 13, 99], 3: [14]}

    expected = []
    for network, ids in networks.items():
        min_km = defaultdict(lambda: math.inf)
        for a, b, km in rides:
            if a != b and a in ids and b in ids and km and km > 0:
                min_km[a, b] = min_km[b, a] = min(min_km[a, b], km)
        direct_pairs = set(min_km)
        for via, a, b in product(ids, repeat=3):
            min_km[a, b] = min(min_km[a, b], min_km[a, via] + min_km[via, b])
        expected += [
            (network, a, b, km, (a, b) in direct_pairs)
            for (a, b), km in min_km.items()
            if a != b and km < math.inf
        ]

    services_df = table(
        "service_rows", *(ride(a, b, total_distance_km=km) for a, b, km in rides)
    )
    stations_df = table(
        "stations",
        *(
            row
            for id, ids in networks.items()
            for row in make_station_rows(*ids, network_id=id)
        ),
    )
    assert_same_rows(
        distances.compute_distance_matrix(services_df, stations_df, max_task_links),
        expected,
    )


def test_search_traverses_full_chain_without_broadcast(table, monkeypatch):
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", 0)
    services_df = table(
        "service_rows", *(ride(id, id + 1) for id in range(1, 26)), ride(99, 1)
    )
    assert collect_sorted_rows(
        find_fewest_rides(services_df, find_busiest_origin(services_df))
    ) == [(id, id - 1, id - 1 or None) for id in range(1, 27)]


def test_cost_can_decrease_after_leaving_working_set(table, monkeypatch):
    monkeypatch.setattr(paths, "_MAX_CARRIED", 0)
    fares = [
        *((1, id, 100.0) for id in range(3, 9)),
        *((id, id + 1, 1.0) for id in range(1, 7)),
        (7, 2, 1.0),
    ]
    services_df = table(
        "service_rows",
        *(ride(start, end, price_3rd_rs=fare) for start, end, fare in fares),
    )
    assert collect_sorted_rows(
        find_cheapest_fares(services_df, find_busiest_origin(services_df)), "best_fare"
    ) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 100.0]


def test_earliest_arrival_requires_five_minute_transfer_except_at_origin(table):
    services_df = table(
        "service_rows",
        ride(1, 2, "1", "06:00:00", "07:00:00"),
        ride(1, 5, "2", "05:59:59", "06:10:00"),
        ride(2, 3, "3", "07:05:00", "08:00:00"),
        ride(2, 4, "4", "07:04:59", "00:30:00"),
    )
    expected_hours = {1: 6, 2: 7, 3: 8, 4: 48.5, 5: 30 + 1 / 6}
    assert collect_sorted_rows(
        find_earliest_arrivals(services_df, find_busiest_origin(services_df))
    ) == [(id, round(h * 3600)) for id, h in expected_hours.items()]


def test_split_tickets_can_be_cheaper_than_direct_fare(table):
    fares = [
        (1, 3, math.inf),
        (1, 3, 100.0),
        (1, 3, 5.0),
        (1, 2, 30.0),
        (2, 3, 40.0),
        (3, 4, 1.0),
        (3, 1, 1.0),
    ]
    services_df = table(
        "service_rows",
        *(ride(start, end, price_3rd_rs=fare) for start, end, fare in fares),
    )
    assert collect_sorted_rows(
        find_cheapest_fares(services_df, find_busiest_origin(services_df))
    ) == [(2, 30.0, 30.0), (3, 70.0, 100.0), (4, 71.0, None)]


def enumerate_journeys(legs: list[dict], fares: dict, day: int) -> dict[tuple, set]:
    """Return all journeys starting on `day` as (-departure, arrival, changes, fare), keyed by station pair.

    Each connecting leg uses its next available departure, even if that is several days later.
    """
    journeys_by_pair = defaultdict(set)

    def extend_journey(
        visited: list[int], departure: int, arrival: int, fare: float
    ) -> None:
        journeys_by_pair[visited[0], visited[-1]].add(
            (-departure, arrival, len(visited) - 2, fare)
        )
        for leg in legs:
            if (
                leg["start"] == visited[-1]
                and leg["end"] not in visited
                and DAYS[leg["days"]]
            ):
                departures = (
                    leg["leaves"] + n * 86400
                    for n in count()
                    if (day + n - 1) % 7 + 1 in DAYS[leg["days"]]
                )
                leg_arrival = (
                    next(
                        leg_departure
                        for leg_departure in departures
                        if leg_departure >= arrival + 300
                    )
                    + leg["ride"]
                )
                extend_journey(
                    [*visited, leg["end"]],
                    departure,
                    leg_arrival,
                    fare + fares[leg["start"], leg["end"]],
                )

    for leg in legs:
        if day in DAYS[leg["days"]]:
            edge = leg["start"], leg["end"]
            extend_journey(
                list(edge), leg["leaves"], leg["leaves"] + leg["ride"], fares[edge]
            )
    return journeys_by_pair


def test_journey_options_match_pareto_front_for_both_search_strategies(
    table, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr(journeys, "_RIDES_BY_STATIONS_PER_TASK", 700)
    monkeypatch.setattr(journey_arrays, "_CANDIDATES_AT_ONCE", 200)
    rng = random.Random(4)
    ids = range(1, 10)
    fares = {
        pair: rng.choice([2.5, 20.0, 35.0, 90.0, math.inf])
        for pair in product(ids, ids)
    }
    legs = [
        dict(
            zip(("start", "end"), rng.sample(ids[:6], 2)),
            leaves=rng.randrange(0, 86400, 1500),
            ride=rng.choice([1200, 2700, 9000, 30000]),
            days=rng.choice(["Daily", *DAYS]),
        )
        for _ in range(70)
    ]
    legs += [
        dict(start=id, end=id + 1, leaves=(id + 14) * 3600, ride=3300, days="Daily")
        for id in (6, 7, 8)
    ]
    expected = [
        (
            *pair,
            day,
            -journey[0],
            *journey[1:3],
            None if math.isinf(journey[3]) else journey[3],
        )
        for day in range(1, 8)
        for pair, candidates in enumerate_journeys(legs, fares, day).items()
        for journey in candidates
        if not any(
            other != journey and all(a <= b for a, b in zip(other, journey))
            for other in candidates
        )
    ]
    assert max(journey[5] for journey in expected) >= 3

    rows = [
        ride(
            leg["start"],
            leg["end"],
            str(train_no),
            format_time(leg["leaves"]),
            format_time(leg["leaves"] + leg["ride"]),
        )
        | {"frequency": leg["days"], "price_3rd_rs": fares[leg["start"], leg["end"]]}
        for train_no, leg in enumerate(legs)
    ]
    invalid_rows = [
        ride(1, 77, "500", "06:00:00", "06:01:00", frequency="Daily"),
        ride(1, 2, "501"),
    ]
    inputs = table("service_rows", *rows, *invalid_rows), table(
        "stations", *make_station_rows(*ids)
    )
    options_df = find_journey_options(*inputs)
    assert collect_sorted_rows(
        find_journey_options(*inputs, max_task_rides=0)
    ) == collect_sorted_rows(options_df)
    assert_same_rows(options_df.drop("network_id", "trains", "via_ids"), expected)
    for option in options_df.collect():
        leg_endpoints = [
            (legs[int(train)]["start"], legs[int(train)]["end"])
            for train in option.trains
        ]
        assert leg_endpoints == list(
            pairwise([option.start_id, *option.via_ids, option.end_id])
        )


def test_friday_journey_can_continue_on_monday(table):
    services_df = table(
        "service_rows",
        ride(1, 2, "1", "22:00:00", "23:00:00", frequency="Weekdays", price_3rd_rs=2.5),
        ride(
            2,
            3,
            "2",
            "08:00:00",
            "09:00:00",
            frequency="Weekdays",
            price_1st_rs=1.0,
            price_3rd_rs=900.0,
        ),
        ride(2, 3, "3", price_3rd_rs=4.0),
    )
    options_df = find_journey_options(
        services_df, table("stations", *make_station_rows(1, 2, 3))
    ).filter("n_changes = 1")
    actual = collect_sorted_rows(
        options_df.selectExpr("day_of_week", "arrival_s / 3600", "fare")
    )
    assert actual == [
        (1, 33, 6.5),
        (2, 33, 6.5),
        (3, 33, 6.5),
        (4, 33, 6.5),
        (5, 81, 6.5),
    ]


def test_journey_search_handles_departures_every_two_seconds(table):
    schedules = [
        (str(n), format_time(2 * n), format_time(2 * n + 600)) for n in range(43_200)
    ]
    rows = [
        ride(start, start + 1, *schedule, frequency="Sunday")
        for start in (1, 2)
        for schedule in schedules
    ]
    options_df = find_journey_options(
        table("service_rows", *rows), table("stations", *make_station_rows(1, 2, 3))
    )
    # Departures in the last 15 minutes connect the following Sunday, and only the latest of them is Pareto-optimal.
    n_with_transfer = 43_200 - 450 + 1
    assert collect_sorted_rows(options_df.groupBy("n_changes").count()) == [
        (0, 2 * 43_200),
        (1, n_with_transfer),
    ]


def test_route_cover_matches_sequential_greedy_set_cover(spark, table, folder):
    rng = random.Random(6)
    rides = [
        (rng.randrange(7), rng.randrange(7), str(rng.randrange(80))) for _ in range(260)
    ]
    uncovered, expected = {train for *_, train in rides} - {"0", "7"}, []
    while uncovered:
        trains_by_route = {
            row[:2]: sorted(
                {t for *route, t in rides if tuple(route) == row[:2]} & uncovered
            )
            for row in rides
        }
        route = min(
            trains_by_route, key=lambda route: (-len(trains_by_route[route]), route)
        )
        expected.append((*route, len(trains_by_route[route]), trains_by_route[route]))
        uncovered -= set(trains_by_route[route])

    services_df = table(
        "service_rows",
        *(ride(a, b, rng.choice(["", "00"]) + train) for a, b, train in rides),
    )
    stops_df = table(
        "stop_rows",
        {"visit_id": 1, "train_no": "000"},
        {"visit_id": 2, "train_no": "07"},
    )
    assert collect_sorted_rows(
        publish_route_cover(services_df, stops_df, folder)
    ) == sorted(expected)
    assert collect_sorted_rows(selected_routes_dataset(spark, folder).read()) == sorted(
        route[:2] for route in expected
    )

    # Three copies with disjoint trains, each initially too large for a single task.
    copies = [
        (f"{n}-{train}", a + 10 * n, b)
        for n in range(3)
        for a, b, train in set(rides)
        if train not in "07"
    ]
    cover_df = greedy_set_cover(
        spark.createDataFrame(copies, RIDE_SCHEMA), max_task_rows=40
    )
    assert collect_sorted_rows(cover_df) == sorted(
        (f"{n}-{train}", a + 10 * n, b)
        for n in range(3)
        for a, b, _, trains in expected
        for train in trains
    )


def test_set_cover_selects_alternate_routes_in_chain_of_10_000_ties(spark):
    rides_df = spark.range(10_000).selectExpr(
        "explode(array(string(id), string(id + 1)))", "id", "0L"
    )
    selected = collect_sorted_rows(
        greedy_set_cover(rides_df.toDF("train_no", "start_id", "end_id")),
        "train_no",
        "start_id",
    )
    assert selected == sorted(
        (str(train), min(train - train % 2, 9999)) for train in range(10_001)
    )


def reference_track_sections(station_ids: set[int], rides: list[tuple]) -> list[tuple]:
    def find_path(start: int, end: int, parent_edge: tuple = ()) -> list | None:
        branches = (
            (edge, find_path(sum(edge) - start, end, edge))
            for edge in lengths
            if start in edge and edge != parent_edge
        )
        return (
            []
            if start == end
            else next(
                ([edge, *subpath] for edge, subpath in branches if subpath is not None),
                None,
            )
        )

    lengths = {}
    network_rides = [ride for ride in rides if set(ride[:2]) <= station_ids]
    for km, *edge in sorted(
        (km, *sorted([a, b])) for a, b, _, km in network_rides if km and km < math.inf
    ):
        if find_path(*edge) is None:
            lengths[tuple(edge)] = km
    train_counts = Counter(
        edge
        for edge, _ in {
            (edge, int(train))
            for a, b, train, _ in network_rides
            for edge in find_path(a, b) or []
        }
    )
    return [(*edge, km, train_counts[edge]) for edge, km in lengths.items()]


@pytest.mark.parametrize("max_task_rides", [1000, 30])
def test_track_sections_match_minimum_spanning_forest_with_train_counts(
    table, max_task_rides
):
    rng = random.Random(7)
    networks = {1: set(range(16)), 2: {0, 1, 2, 3, 14}, 3: {15, 16}}
    lengths = [1.0, 1.0, 2.5, 7.0, 0.0, None, math.inf, math.nan]
    edges = [
        rng.choices(rng.choice([range(11), range(11), range(11, 15)]), k=2)
        for _ in range(70)
    ]
    rides = [
        (*edge, rng.choice(["", "0"]) + str(rng.randrange(25)), rng.choice(lengths))
        for edge in edges
    ]
    rides += [(0, 14, "1", None), (15, 16, "1", None), (3, 15, "2", 0.0)]
    services_df = table(
        "service_rows", *(ride(*row[:3], total_distance_km=row[3]) for row in rides)
    )
    stations_df = table(
        "stations",
        *(
            row
            for network, ids in networks.items()
            for row in make_station_rows(*ids, 0, network_id=network)
        ),
    )
    expected = [
        (network, *section)
        for network, ids in networks.items()
        for section in reference_track_sections(ids | {0}, rides)
    ]
    assert (
        collect_sorted_rows(
            infer_track_sections(services_df, stations_df, max_task_rides)
        )
        == sorted(expected)
        and len(expected) > 12
    )
