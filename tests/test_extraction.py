"""Tests for extracting services from result pages, using manually derived expected values."""

from __future__ import annotations

import html

import pytest

from tests.builders import (
    make_result_page,
    collect_sorted_rows,
    train_html,
    write_tables,
)
from trackloom.operators.extraction import (
    PageRules,
    anchor_contexts,
    extract_services,
    with_text,
)
from trackloom.queries.pages import route_services_corrected

PRICE_COLUMNS = ("price_1st_rs", "price_2nd_rs", "price_3rd_rs")


@pytest.fixture
def read(spark):
    def parse_page(markup: str, *columns: str, **rules) -> list[tuple]:
        page_df = spark.createDataFrame([(markup,)], "html string")
        services_df = extract_services(with_text(page_df), PageRules(**rules)).orderBy(
            "anchor_seq"
        )
        return (services_df.select(*columns) if columns else services_df).collect()

    return parse_page


def test_extracts_all_fields(read):
    (train,) = read(make_result_page(train_html("08050")))
    assert train.asDict() == {
        "anchor_seq": 1,
        "train_no": "08050",
        "available_classes": "2nd Class, 3rd Class",
        "train_ends_at": "SOUTH BAY",
        "train_ends_time": "10:05:00",
        "your_station": "NORTH GATE",
        "start_arrival_time": "06:50:00",
        "start_departure_time": "06:55:00",
        "dest_station": "MILL ROAD",
        "dest_time": "09:10:00",
        "end_arrival_time": "10:05:00",
        "frequency": "Daily",
        "train_name": "COAST RUNNER",
        "train_type": "EXPRESS TRAIN",
        "price_1st_rs": None,
        "price_2nd_rs": 500.0,
        "price_3rd_rs": 260.0,
        "total_distance_km": 113.5,
    }


def test_page_without_anchors_returns_no_rows(read):
    assert read(make_result_page()) == []


def test_later_train_matches_first_row_unless_nearest_row_is_enabled(read):
    page = make_result_page(
        train_html("1"), train_html("2", "14:25:00", labels="Weekdays COMMUTER")
    )
    columns = ("start_departure_time", "frequency", "train_type")
    assert read(page, *columns)[1] == ("06:55:00", "Daily", "EXPRESS TRAIN")
    assert read(page, *columns, nearest_row=True)[1] == (
        "14:25:00",
        "Weekdays",
        "COMMUTER",
    )


def test_missing_trailer_is_taken_from_next_train_unless_nearest_row_is_enabled(read):
    page = make_result_page(train_html("1", trailer=""), train_html("2"))
    assert read(page, "train_ends_at")[0] == ("SOUTH BAY",)
    assert read(page, "train_ends_at", nearest_row=True)[0] == (None,)


def test_text_before_row_is_included_in_origin_station_name(read):
    page = make_result_page(train_html("1"), heading="Direct Trains")
    assert read(page, "your_station") == [("Direct Trains NORTH GATE",)]


@pytest.mark.parametrize(
    ("origin", "plainly"), [("HALT 01", None), ("ÉCLUSE", "CLUSE")]
)
def test_station_names_with_digits_or_accents_require_wide_names(read, origin, plainly):
    page = make_result_page(train_html("1"), train_html("2", origin=origin))
    assert read(page, "your_station", nearest_row=True)[1] == (plainly,)
    assert read(page, "your_station", nearest_row=True, wide_names=True)[1] == (origin,)


def test_parses_labels_into_frequency_name_and_type(read):
    cases = {
        "saturday and sunday HILL STAR -": ("Saturday and Sunday", "HILL STAR", None),
        "Sundays": ("Sunday", "s", None),
        "Daily Intercity EXPRESS TRAIN": ("Daily", None, "Intercity"),
        "Market days NIGHT special MAIL": (None, "Market days NIGHT MAIL", "special"),
        "MIXED MON-FRI - X": ("Mon-Fri", "- X", "MIXED"),
    }
    page = make_result_page(*(train_html("1", labels=labels) for labels in cases))
    assert read(
        page, "frequency", "train_name", "train_type", nearest_row=True
    ) == list(cases.values())


def test_supports_custom_vocabularies(read):
    page = make_result_page(train_html("1", labels="market (days) OWL Sleeper"))
    rules = {"train_types": ["SLEEPER"], "running_days": ["Market (Days)"]}
    assert read(page, "frequency", "train_name", "train_type", **rules) == [
        ("Market (Days)", "OWL", "Sleeper")
    ]


@pytest.mark.parametrize(
    ("footer", "plain", "strict"),
    [
        ("Ticket Prices 1st Class 1,200.00", (1.0, None, None), (1200.0, None, None)),
        (
            "1st Class 2nd Class. Ticket Prices 1ST CLASS 90",
            (2.0, None, None),
            (90.0, None, None),
        ),
        ("TICKET PRICES 2nd Class 90", (None, None, None), (None, None, None)),
    ],
)
def test_parses_fares_in_default_and_strict_modes(read, footer, plain, strict):
    page = make_result_page(train_html("1"), footer=f"{footer} Total Distance:5km")
    assert read(page, *PRICE_COLUMNS, "total_distance_km") == [(*plain, 5.0)]
    assert read(page, *PRICE_COLUMNS, strict_fares=True) == [strict]


def test_corrected_services_round_trip_page_values(spark, tmp_path):
    names = ["ÉCLUSE", "HALT 01", "O'SHEA'S CROSS", "MILL, LOW LEVEL", "B & B (NORTH)"]
    trains = [
        (str(train_no), f"0{train_no}:30:00", name)
        for train_no, name in enumerate(names)
    ]
    rows = (
        train_html(
            train_no,
            departure_time,
            html.escape(name),
            trailer=f"Train ends at {html.escape(name)} at 10:05:00",
        )
        for train_no, departure_time, name in trains
    )
    page = make_result_page(*rows, footer="Ticket Prices 1st Class 1,234.50")
    services_df = route_services_corrected(
        spark, write_tables(tmp_path, route_pages=[{"html": page}])
    )
    actual = collect_sorted_rows(
        services_df,
        "train_no",
        "start_departure_time",
        "your_station",
        "train_ends_at",
        "price_1st_rs",
    )
    assert actual == [(*train, train[-1], 1234.5) for train in trains]


def test_contexts_are_not_truncated_when_page_contains_only_anchors(spark):
    anchors = [f"Train No:{i % 10}" for i in range(3000)]
    text = "".join(anchors)
    anchor_length = len(anchors[0])
    contexts = (
        anchor_contexts(spark.createDataFrame([(text,)], "text string"))
        .orderBy("anchor_seq")
        .collect()
    )
    assert [(row.left_ctx, row.right_ctx) for row in contexts] == [
        (
            text[: index * anchor_length][-1200:],
            text[(index + 1) * anchor_length :][:600],
        )
        for index in range(len(anchors))
    ]
