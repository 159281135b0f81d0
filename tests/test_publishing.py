"""Tests for the catalog, service table and transit feed publishing jobs and the end-to-end refresh."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import (
    NOW,
    time_ago,
    make_card_page,
    make_station_dropdown,
    make_station_rows,
    make_response,
    make_result_page,
    ride,
    collect_sorted_rows,
    make_stop_page,
    train_html,
    write_tables,
)
from trackloom.operators.stops import get_current_stops
from trackloom.plans.catalog import CatalogJob, CatalogReport
from trackloom.plans.refresh import TimetableRefresh
from trackloom.plans.service_tables import Recrawl, ValidationJob, current_services
from trackloom.plans.shards import ShardFinalizer, merge_shard_files, merged_dataset
from trackloom.plans.transit_feed import (
    FeedInputs,
    FeedSettings,
    build_feed,
    build_feed_manifest,
    publish_feed,
)
from trackloom.schemas import SERVICE_COLUMNS, STOP_SCHEMA
from trackloom.settings import CrawlSettings
from trackloom.sources.listing import NoFilesFound
from trackloom.sources.tables import read_table


def read_csv_lines(folder: str) -> list[str]:
    return [
        line
        for file in sorted(Path(folder).rglob("*.csv"))
        for line in file.read_text().splitlines()
    ]


def test_catalog_job_publishes_sorted_stations_and_reports_exclusions(
    spark, table, folder
):
    options = [
        ("-1", "X"),
        ("7", "Ab"),
        ("07", "Ab"),
        ("8", "Ab"),
        ("9", "AZ"),
        ("5", ""),
        ("n/a", "Halt"),
    ]
    forms_df = table(
        "form_pages",
        {"html": make_station_dropdown(("1", "Tied but earlier"))},
        {"html": make_station_dropdown(*options)},
        {"html": make_station_dropdown(("1", "Late")), "fetched_at": time_ago(days=1)},
        {"html": make_station_dropdown(("1", "Failed")), "code": 500},
        {"network_id": 2, "code": None},
        {"network_id": 3, "html": None},
    )
    job = CatalogJob(spark, folder)
    assert job.run(forms_df) == CatalogReport(
        n_stations=3, n_rejected_options=1, n_networks_without_form=1
    )
    header = "network_id,station_id,station_name,pos"
    assert read_csv_lines(job.stations.path) == [
        header,
        "1,9,AZ,1",
        "1,7,Ab,2",
        "1,8,Ab,3",
    ]
    assert collect_sorted_rows(job.rejected_options.read()) == [(1, 2, "n/a", "Halt")]
    assert collect_sorted_rows(job.networks_without_form.read()) == [(2, 1)]


def test_final_csv_has_service_columns_for_each_shard(spark, table, folder):
    services_df = table(
        "service_rows",
        ride(1, 2, "0042", train_name=' A, "B" '),
        ride(1, 2, "42", "06:00:00"),
        ride(1, 2, "42", shard_tag="shard_1_of_2"),
    )
    job = ShardFinalizer(spark, folder)
    job.run(services_df)
    assert collect_sorted_rows(
        job.final.read(), "shard_tag", "train_no", "train_name", "start_departure_time"
    ) == [
        ("shard_0_of_1", "42", ' A, "B" ', None),
        ("shard_1_of_2", "42", None, None),
    ]
    assert [read_csv_lines(shard)[0] for shard in job.final.folders()] == [
        ",".join(SERVICE_COLUMNS)
    ] * 2
    assert collect_sorted_rows(job.unique_rows.read()) == [
        ("shard_0_of_1", 1),
        ("shard_1_of_2", 1),
    ]


def test_merge_orders_paths_lexicographically_and_preserves_output_when_no_files_match(
    spark, tmp_path, folder
):
    files = {
        "shard_1_of_16.csv": "train_no,start_station_id,end_station_id,train_name\n42,1,2,ONE\nbad\n",
        "shard_10_of_16.csv": "train_name,end_station_id,start_station_id,train_no\nTEN,2,1,042\n",
        "shard_2_of_16.csv": "",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)

    keep_last_result = merge_shard_files(
        spark, f"{tmp_path}/*.csv", folder, keep_last=True
    )
    assert collect_sorted_rows(keep_last_result.services, "train_name") == ["ONE"]
    keep_first_result = merge_shard_files(spark, f"{tmp_path}/*.csv", folder)
    assert (
        keep_first_result.n_files,
        keep_first_result.n_kept,
        keep_first_result.n_rejected,
    ) == (3, 1, 1)
    with pytest.raises(NoFilesFound):
        merge_shard_files(spark, f"{tmp_path}/*.tsv", folder)
    assert collect_sorted_rows(
        merged_dataset(spark, folder).read(), "train_no", "train_name"
    ) == [("42", "TEN")]


def test_recrawl_appends_only_new_keys_and_can_restart_before_finalizing(table, folder):
    existing_df = table("service_rows", ride(1, 2, "042"))
    stations_df = table("stations", *make_station_rows(1, 2))
    pages_df = table(
        "route_pages",
        {"html": make_result_page(train_html("42"), train_html("7"))},
        {"html": None},
    )
    assert Recrawl(existing_df, folder).append(pages_df, stations_df) == 1
    restarted = Recrawl(existing_df, folder)
    assert restarted.append(pages_df, stations_df) == 0
    final_rows = collect_sorted_rows(
        restarted.finalize(), "train_no", "start_departure_time", "is_new"
    )
    assert final_rows == [("42", None, False), ("7", "06:55:00", True)]


def test_upsert_keeps_entire_latest_row_regardless_of_load_order(spark, table, folder):
    newer_df = table("service_rows", ride(1, 2, "42", row_id=1))
    late_df = table(
        "service_rows",
        ride(1, 2, "042", "06:00:00", row_id=2, written_at=time_ago(days=1)),
        ride(1, 3, row_id=3),
    )
    services = current_services(spark, folder)
    for batch_df in (late_df, newer_df, late_df):
        services.upsert(batch_df)
    assert collect_sorted_rows(services.read(), "row_id", "start_departure_time") == [
        (1, None),
        (3, None),
    ]


def test_clean_and_quarantined_rows_reconcile_with_input(spark, tiny_dir, folder):
    services_df = read_table(spark, tiny_dir, "service_rows")
    job = ValidationJob(spark, folder)
    job.run(services_df, read_table(spark, tiny_dir, "stations"))
    assert not job.quarantine.read().isEmpty()
    assert collect_sorted_rows(
        job.clean.read().union(job.quarantine.read().drop("rules"))
    ) == collect_sorted_rows(services_df)


class TestRefresh:
    COUNTS = [("services", 3), ("stations", 2), ("stops", 2)]

    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        shard_csv = "train_no,start_station_id,end_station_id,train_name\n007,1,2,MERGED\n9,5,6,MERGED\n"
        return write_tables(
            tmp_path / "in",
            form_pages=[
                {"html": make_station_dropdown(("1", "NORTH GATE"), ("2", "MILL ROAD"))}
            ],
            stations=make_station_rows(1, 3),
            page_store=[make_response(1, 2, "8", "7"), make_response(1, 3, "5")],
            crawl_files=[{"file_path": "a.partial.csv", "content": shard_csv}],
            stop_routes=[{}],
            card_pages=[{"html": make_card_page(("7", "/stops"))}],
            stop_pages=[{"html": make_stop_page("NORTH GATE", "MILL ROAD")}],
        )

    def test_crawls_new_catalog_and_prefers_merged_rows(self, spark, data_dir, folder):
        refresh = TimetableRefresh(spark, data_dir, folder, CrawlSettings(NOW))
        assert collect_sorted_rows(refresh.run()) == self.COUNTS
        assert collect_sorted_rows(
            refresh.services.read(), "train_no", "train_name", "end_station_name"
        ) == [
            ("7", "MERGED", None),
            ("8", "COAST RUNNER", "MILL ROAD"),
            ("9", "MERGED", None),
        ]

    def test_failed_stage_preserves_existing_data_and_restart_skips_completed_stages(
        self, spark, data_dir, folder, monkeypatch
    ):
        first_day = CrawlSettings(NOW)
        TimetableRefresh(spark, data_dir, folder, first_day).run()

        def raise_connection_error() -> None:
            raise ConnectionError

        next_day = replace(first_day, now=time_ago(days=-1))
        failing = TimetableRefresh(spark, data_dir, folder, next_day)
        monkeypatch.setattr(failing, "publish_services", raise_connection_error)
        with pytest.raises(ConnectionError):
            failing.run()
        assert failing.services.read().count() == 3

        restarted = TimetableRefresh(spark, data_dir, folder, next_day)
        for completed_stage in ("build_catalog", "crawl_routes", "merge_shards"):
            monkeypatch.setattr(restarted, completed_stage, raise_connection_error)
        assert collect_sorted_rows(restarted.run()) == self.COUNTS


class TestFeed:
    SETTINGS = FeedSettings(NOW.date())

    def test_builds_trips_and_fares_and_reports_exclusions(self, spark, tmp_path):
        stop_times = [
            ("", "23:50", "station  1"),
            ("--", None, "STATION 22"),
            ("23:59", "00:02", "STATON 333"),
        ]
        stop_times.append(("", "", ""))
        overnight_times = {
            "leaves": "23:00:00",
            "arrives": "00:30:00",
            "end_arrival_time": "01:00:00",
        }
        rows = [
            ride(
                1,
                333,
                "7",
                frequency="On request",
                price_2nd_rs=math.inf,
                price_3rd_rs=40.0,
            ),
            ride(
                1, 333, "07", frequency="Weekends", price_1st_rs=90.0, price_3rd_rs=45.0
            ),
            ride(1, 333, "7", frequency="Daily"),
            ride(
                22,
                1,
                "8",
                **overnight_times,
                frequency="PUBLIC holidays",
                price_1st_rs=0.0,
            ),
            ride(
                22, 55555, "9", **overnight_times, frequency="Daily", price_3rd_rs=60.0
            ),
            ride(22, 1, "10", **overnight_times),
            ride(333, 4444, "11", **overnight_times, frequency="Daily"),
            ride(1, 4444, "12", price_3rd_rs=70.0),
        ]
        locations = [
            {"station_id": id, "lat": 7.5, "lon": -80.0} for id in (1, 22, 333, 4444, 9)
        ]
        holidays = [
            (1, NOW.date()),
            (1, NOW.date()),
            (1, time_ago(days=1).date()),
            (1, None),
            (2, NOW.date()),
        ]
        data_dir = write_tables(
            tmp_path,
            stations=make_station_rows(1, 22, 4444, network_id=2)
            + make_station_rows(1, 22, 333, 55555),
            service_rows=rows,
            stop_rows=[
                dict(zip(STOP_SCHEMA.names, stop_time), visit_id=1, train_no="07")
                for stop_time in stop_times
            ],
            networks=[{"operator_name": "Coast Lines", "currency": "QQQ"}],
            station_locations=[
                *locations,
                {"station_id": 55555, "lat": 7.5, "lon": math.nan},
            ],
            public_holidays=[
                {"network_id": network, "holiday_date": day}
                for network, day in holidays
            ],
        )
        feed = build_feed(FeedInputs.read(spark, data_dir), self.SETTINGS)
        assert collect_sorted_rows(feed["stop_times"]) == [
            ("7", "23:50:00", "23:50:00", 1, 1),
            ("7", "23:59:00", "24:02:00", 333, 2),
            ("8", "23:00:00", "23:00:00", 22, 1),
            ("8", "24:30:00", "24:30:00", 1, 2),
        ]
        assert collect_sorted_rows(feed["trips"]) == [
            ("7", "1-0000011", "7", "STATION 333"),
            ("8", "1-holidays", "8", "STATION 1"),
        ]
        assert collect_sorted_rows(feed["routes"])[1] == (
            "8",
            1,
            "STATION 22 - STATION 1",
            2,
        )
        assert collect_sorted_rows(feed["calendar"]) == [
            ("1-0000011", 0, 0, 0, 0, 0, 1, 1, "20240131", "20240430"),
            ("1-holidays", 0, 0, 0, 0, 0, 0, 0, "20240131", "20240430"),
        ]
        assert collect_sorted_rows(feed["calendar_dates"]) == [
            ("1-holidays", "20240130", 1),
            ("1-holidays", "20240131", 1),
        ]
        assert collect_sorted_rows(feed["agency"], "agency_id", "agency_name") == [
            (1, "Coast Lines"),
            (2, "Railway"),
        ]
        assert collect_sorted_rows(feed["stops"]) == [
            (id, f"STATION {id}", 7.5, -80.0, id) for id in (1, 22, 333, 4444)
        ]
        assert collect_sorted_rows(
            feed["fare_attributes"], "fare_id", "price", "currency_type"
        ) == [("1-1-333-3rd", 40.0, "QQQ")]
        assert collect_sorted_rows(feed["left_out_stations"]) == [
            (55555, "STATION 55555", "no_coordinates")
        ]
        assert collect_sorted_rows(feed["left_out_trips"]) == [
            ("10", "unknown_days"),
            ("11", "no_single_network"),
            ("12", "too_few_calls"),
            ("9", "too_few_calls"),
        ]
        assert collect_sorted_rows(
            feed["left_out_calls"].where("length(train_no) = 1"),
            "train_no",
            "station",
            "reason",
        ) == [
            ("7", "", "unknown_station"),
            ("7", "STATION 22", "no_time"),
            ("9", "22", "too_few_calls"),
            ("9", "55555", "no_stop"),
        ]

        manifest_df = build_feed_manifest(
            feed | {"stops": feed["stops"].where("stop_id != 1")}
        )
        assert collect_sorted_rows(manifest_df.where("n_broken_links > 0")) == [
            ("fare_rules", 1, 1),
            ("stop_times", 4, 2),
        ]

    def test_published_feed_round_trips_with_referential_integrity(
        self, spark, tiny_dir, folder
    ):
        inputs = FeedInputs.read(spark, tiny_dir)
        feed = build_feed(inputs, self.SETTINGS)
        published = publish_feed(feed, folder)
        assert all(
            collect_sorted_rows(published[name]) == collect_sorted_rows(feed[name])
            for name in feed
        )
        for name, n_rows, n_broken_links in build_feed_manifest(published).collect():
            assert (n_rows > 0 or name == "calendar_dates") and n_broken_links == 0

        trains = {
            str(int(train_no))
            for df in (inputs.service_rows, inputs.stop_rows)
            for train_no in collect_sorted_rows(df, "train_no")
        }
        trip_ids = collect_sorted_rows(published["trips"], "trip_id")
        excluded_df = published["left_out_calls"]
        assert sorted(
            trip_ids + collect_sorted_rows(published["left_out_trips"], "train_no")
        ) == sorted(trains)
        excluded_counts = Counter(
            collect_sorted_rows(excluded_df.where("is_tabled"), "train_no")
        )
        included_counts = (
            Counter(
                collect_sorted_rows(get_current_stops(inputs.stop_rows), "train_no")
            )
            - excluded_counts
        )
        assert (
            included_counts
            and included_counts.items()
            <= Counter(collect_sorted_rows(published["stop_times"], "trip_id")).items()
        )
        for _, trip in (
            published["stop_times"]
            .toPandas()
            .sort_values("stop_sequence")
            .groupby("trip_id")
        ):
            times = list(trip[["arrival_time", "departure_time"]].to_numpy().ravel())
            assert len(trip) >= 2 and times == sorted(times)
