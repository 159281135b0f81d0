"""Tests for train card extraction, stop table export and station name matching."""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import expr

from tests.builders import (
    make_card_page,
    collect_sorted_rows,
    make_stop_page,
    write_tables,
)
from tests.comparing import as_tuples, run_sql
from trackloom.operators.stop_pages import (
    find_links_to_fetch,
    train_cards,
    with_linked_stops,
)
from trackloom.operators.stops import match_station_names
from trackloom.plans.stop_export import OtherFiling, StopExport, latest_stop_tables
from trackloom.queries import stops as queries
from trackloom.queries.sql import render_sql
from trackloom.sources.tables import read_table


def test_card_gets_stops_from_its_latest_linked_page(table):
    page = (
        make_card_page(("1", "/a"), ("1", "/a"), ("2", "/b"), ("3", "/c"))
        + "<p>Train No: 4"
    )
    card_pages_df = table("card_pages", {"html": page})
    latest_page = {"page_id": 9, "href": "/a", "html": make_stop_page("B", "A")}
    other_pages = [
        {"href": "/a", "html": make_stop_page("OLD")},
        {"href": "/b", "html": make_stop_page("OLD")},
        {"href": "/b"},
    ]
    linked_df = with_linked_stops(
        train_cards(card_pages_df),
        table("stop_pages", *other_pages, latest_page, latest_page),
    )
    assert collect_sorted_rows(linked_df, "card_seq", "stops.station") == [
        (1, ["B", "A"]),
        (2, ["B", "A"]),
        (3, []),
        (4, []),
        (5, []),
    ]


def test_only_linked_stop_pages_are_parsed(spark, table, tmp_path):
    pages = [{"href": f"/{n % 5}", "html": make_stop_page("A")} for n in range(1, 11)]
    stop_pages_df = read_table(
        spark, write_tables(tmp_path, stop_pages=pages), "stop_pages"
    )
    one_readable_page_df = stop_pages_df.withColumn(
        "html", expr("if(page_id = 6, html, raise_error('parsed'))")
    )
    cards_df = train_cards(table("card_pages", {"html": make_card_page(("1", "/1"))}))
    assert collect_sorted_rows(
        with_linked_stops(cards_df, one_readable_page_df), "stops.station"
    ) == [["A"]]


def test_links_are_fetched_until_their_latest_page_has_stops(table):
    page = (
        make_card_page(("1", "/a"), ("2", "/b"), ("3", "/c"), ("3", "/c"))
        + "<p>Train No: 4"
    )
    cards_df = train_cards(table("card_pages", {"html": page}))
    fetched_pages = [
        {"href": href, "html": make_stop_page("A")} for href in ("/a", "/b")
    ]
    failed_page = {"page_id": 9, "href": "/b"}
    stop_pages_df = table(
        "stop_pages", {"href": "/a"}, *fetched_pages, failed_page, failed_page
    )
    assert collect_sorted_rows(find_links_to_fetch(cards_df, stop_pages_df)) == [
        ("/b", "no_stops", 1, 2),
        ("/c", "never_fetched", 2, 0),
    ]


class TestStopExport:
    @pytest.fixture
    def run(self, table):
        pages = [
            {"href": f"/{n}", "html": make_stop_page(*"CBA"[:n])} for n in range(4)
        ]

        def run_export(export: StopExport, *cards: tuple[str, str]) -> None:
            card_pages_df = table(
                "card_pages",
                {"html": make_card_page(*cards)},
                {"end_id": 9, "html": make_card_page(("9", "/1"))},
            )
            export.run(
                table("stop_routes", {}, {}), card_pages_df, table("stop_pages", *pages)
            )

        return run_export

    def test_keeps_last_non_empty_table_per_train_and_all_rows_in_combined(
        self, spark, folder, run
    ):
        export = StopExport(spark, folder)
        run(
            export,
            ("007", "/3"),
            ("007", "/2"),
            ("007", "/0"),
            ("7", "/1"),
            ("8", "/0"),
        )
        stored_rows = collect_sorted_rows(
            export.read(), "train_no", "stop_seq", "station"
        )
        assert stored_rows == [("007", 1, "C"), ("007", 2, "B"), ("7", 1, "C")]
        assert export.combined.read().count() == 6

    @pytest.mark.parametrize(
        ("shared_digits", "series"),
        [(3, ["01xxx", "2xxx"]), (0, ["01001", "2001", "2002"])],
    )
    def test_incremental_run_overwrites_only_updated_trains(
        self, spark, folder, run, shared_digits, series
    ):
        export = StopExport(spark, folder, shared_digits)
        run(export, ("01001", "/3"), ("2001", "/3"), ("2002", "/2"))
        initial_folders = export.per_train.folders()
        run(export, ("2001", "/1"), ("2002", "/0"))
        stops_by_train = {
            train: [stop.station for stop in export.read(train).collect()]
            for train in ("01001", "2001", "2002")
        }
        assert stops_by_train == {
            "01001": ["C", "B", "A"],
            "2001": ["C"],
            "2002": ["C", "B"],
        }
        assert [Path(path).name for path in initial_folders] == [
            f"series={name}" for name in series
        ]
        assert set(initial_folders) - set(export.per_train.folders()) == {
            initial_folders[1]
        }
        assert len(list(Path(export.per_train.path).rglob("*.csv"))) == len(series) + 1

    @pytest.mark.parametrize("shared_digits", [3, 0])
    def test_single_train_run_prunes_other_partitions(
        self, spark, configure, folder, run, monkeypatch, shared_digits
    ):
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        export = StopExport(spark, folder, shared_digits)
        run(export, ("1001", "/3"), ("2001", "/3"), ("2002", "/2"), ("3001", "/3"))
        for file in Path(folder).glob("train_stops/*/series=[13]*/*.csv"):
            # Corrupt the file so that any read fails checksum validation.
            file.write_bytes(file.read_bytes().upper())

        with monkeypatch.context() as patch:
            patch.setattr(type(spark.range(0)), "collect", None)
            run(export, ("2001", "/1"))
        assert [export.read(train).count() for train in ("2001", "2002")] == [1, 2]
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            export.read("1001").collect()

    @pytest.mark.parametrize(
        ("first", "other", "is_folded"), [(0, 3, False), (2, 0, True)]
    )
    def test_enforces_the_partitioning_of_the_first_run(
        self, spark, folder, run, first, other, is_folded
    ):
        run(StopExport(spark, folder, first), ("2001", "/3"), ("7", "/2"))
        export = StopExport(spark, folder)
        if is_folded:
            export.per_train.fold()
        with pytest.raises(OtherFiling):
            run(StopExport(spark, folder, other), ("2001", "/2"))
        run(export, ("2001", "/1"))
        assert collect_sorted_rows(export.read(), "train_no", "stop_seq") == [
            ("2001", 1),
            ("7", 1),
            ("7", 2),
        ]
        assert export.read("2001").count() == 1

    def test_output_file_contains_complete_trains_in_stop_order(
        self, spark, folder, run
    ):
        run(
            StopExport(spark, folder),
            *((str(train_no), "/3") for train_no in (9, 3, 7, 1, 5)),
        )
        (file,) = Path(folder).glob("train_stops/*/*/*.csv")
        header, *lines = file.read_text().splitlines()
        assert header == "train_no,stop_seq,arrival,departure,station,page_id"
        assert len(lines) == 15 and lines == sorted(lines)

    def test_nothing_is_written_without_stops(self, spark, folder, run):
        run(StopExport(spark, folder), ("1", "/0"))
        assert not Path(folder).exists()


def parse_cards_as_xml(page: str) -> list[tuple]:
    """Return (train_no, href) for each card on a sample page, which is well-formed enough to parse as XML."""
    xml = re.sub(r"<!DOCTYPE.*?>|<(script|style)>.*?</\1>", "", page).replace(
        "<br>", "<br/>"
    )
    root = ElementTree.fromstring(
        re.sub(r"&\w+;", lambda entity: f"&#{ord(html.unescape(entity[0]))};", xml)
    )
    cards = []
    for element in root.iter():
        if "Train No" in " ".join((element.text or "").split()):
            ancestors = [
                node
                for node in root.iter()
                if node is not element and element in node.iter()
            ]
            container = [node for node in ancestors if node.tag in ("div", "section")][
                -1
            ]
            text = " ".join(
                "".join([*element.itertext(), "|", *container.itertext()]).split()
            )
            detail_links = [
                a
                for a in element.iter("a")
                if re.search("Detail|Schedule|Train", "".join(a.itertext()))
            ]
            hrefs = [a.get("href") for a in [*detail_links, *container.iter("a")]]
            cards += [
                (train_no, next(iter(hrefs), None))
                for train_no in re.findall(r"(?i)Train No: ?(\d+)", text)[:1]
            ]
    return cards


def test_stop_queries_match_reference_implementation_on_sample_pages(spark, sample_dir):
    def fetch_rows(sql: str) -> list[tuple]:
        return sorted(as_tuples(run_sql(sql, sample_dir)))

    stops_by_page = defaultdict(list)
    for page_id, stop_seq, _, *stop in fetch_rows(render_sql("stop_table_rows")):
        stops_by_page[page_id].append((stop_seq, *stop))
    latest_page_by_href = dict(fetch_rows("SELECT href, page_id FROM stop_pages"))
    routes = set(fetch_rows("FROM stop_routes"))

    cards = []
    stop_lists = []
    combined = []
    per_train = {}
    for page_id, *route, page in fetch_rows(
        "SELECT page_id, start_id, end_id, html FROM card_pages"
    ):
        for card_seq, (train_no, href) in enumerate(
            parse_cards_as_xml(page or "<p/>"), 1
        ):
            cards.append((page_id, card_seq, train_no, href))
            stops = stops_by_page[latest_page_by_href.get(href)]
            stop_lists.append(
                (page_id, card_seq, train_no, [stop[1:] for stop in stops])
            )
            if stops and tuple(route) in routes:
                combined += [
                    (page_id, card_seq, stop[0], train_no, *stop[1:]) for stop in stops
                ]
                per_train[train_no] = [(train_no, *stop, page_id) for stop in stops]

    assert collect_sorted_rows(queries.train_cards(spark, sample_dir)) == cards
    assert (
        collect_sorted_rows(queries.train_stop_lists(spark, sample_dir)) == stop_lists
    )
    assert collect_sorted_rows(queries.combined_stops(spark, sample_dir)) == combined
    assert collect_sorted_rows(queries.train_stops_export(spark, sample_dir)) == sorted(
        sum(per_train.values(), [])
    )


def test_upsert_replaces_all_stops_for_a_newer_visit_and_ignores_an_older_one(
    spark, table, folder
):
    def make_visit_rows(visit_id: int, train_no: str, stations: str) -> list[dict]:
        return [
            {"visit_id": visit_id, "train_no": train_no, "station": name}
            for name in stations
        ]

    keyed_table = latest_stop_tables(spark, folder)
    for batch in (
        make_visit_rows(2, "42", "ABC") + make_visit_rows(3, "042", "D"),
        make_visit_rows(4, "42", "E"),
        make_visit_rows(1, "42", "FG"),
    ):
        keyed_table.upsert(table("stop_rows", *batch))
    assert collect_sorted_rows(keyed_table.read(), "train_no", "station") == [
        ("042", "D"),
        ("42", "E"),
    ]


def edit_distance(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        previous, row = row, [i]
        for j, b in enumerate(second, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_name_matching_agrees_with_brute_force(table, max_edits):
    rng = random.Random(max_edits)

    def random_name() -> str:
        return "".join(rng.choices("abéÉß \U0001f686", k=rng.randrange(9)))

    def normalize(text: str) -> str:
        return " ".join(text.upper().split())

    stations = [
        (rng.randrange(6), rng.randrange(60), random_name()) for _ in range(200)
    ]
    stop_names = {(rng.randrange(7), random_name()) for _ in range(600)}
    expected = []
    for network, text in stop_names:
        if text.strip():
            candidates = {
                (edit_distance(normalize(text), normalize(s[2])), s[1])
                for s in stations
                if s[0] == network
            }
            distance, station_id = min(
                (entry for entry in candidates if entry[0] <= max_edits),
                default=(None, None),
            )
            expected.append(
                (
                    network,
                    text,
                    station_id,
                    distance,
                    sum(entry[0] == distance for entry in candidates),
                )
            )

    stop_rows = [
        {"visit_id": 1, "network_id": network, "station": text}
        for network, text in [*stop_names, (1, None)] * 2
    ]
    station_rows = [
        dict(zip(("network_id", "station_id", "station_name"), station))
        for station in [*stations, (1, 0, None)]
    ]
    matched_df = match_station_names(
        table("stop_rows", *stop_rows), table("stations", *station_rows), max_edits
    )
    assert collect_sorted_rows(matched_df) == sorted(expected)
