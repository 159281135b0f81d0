"""Tests for the CLI, using the sample tables of a single network."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    make_station_dropdown,
    make_response,
    collect_sorted_rows,
    write_tables,
)
from trackloom.cli import main
from trackloom.plans.shards import merged_dataset
from trackloom.sources.datasets import Commits

RUN_ARGS = "--now 2024-01-31 --shards 4 --earlier-shards 4"


def list_published_tables(output_dir: str) -> set[str]:
    return {
        str(commits_dir.parent.relative_to(output_dir))
        for commits_dir in Path(output_dir).rglob("_commits")
    }


@pytest.mark.parametrize(
    ("command", "dataset"),
    [
        ("catalog", "stations"),
        (f"plan {RUN_ARGS} --shard-index 3 --retry-failed", "requests"),
        (f"workload {RUN_ARGS}", "workload"),
        (f"offline {RUN_ARGS}", "services"),
        ("extract --nearest-row --strict-fares --wide-names", "page_services"),
        ("recrawl", "recrawled"),
        ("finalize", "final"),
        ("validate", "clean"),
        ("repair", "mended"),
        ("cover", "stop_routes"),
        ("upsert stop_rows", "latest_stops"),
        ("learn fare", "model"),
        ("stops --shared-digits 0", "train_stops"),
        ("feed --currency EUR", "feed"),
        (f"refresh {RUN_ARGS}", "services"),
        ("query crawl_summary", "."),
    ],
)
def test_command_publishes_expected_dataset(spark, tiny_dir, folder, command, dataset):
    assert main([*command.split(), "--input", tiny_dir, "--output", folder]) == 0
    assert dataset in list_published_tables(folder)


def test_crawl_from_csv_files_reuses_resharded_cache_and_can_be_merged(
    spark, capsys, tmp_path, folder
):
    (tmp_path / "stations.csv").write_text(
        "station_id,station_name\n1,NORTH GATE\n2,MILL ROAD\n"
    )
    (tmp_path / "log.csv").write_text(
        "timestamp,start_id,end_id\n2024-01-30T00:00:00,2,1\n"
    )
    common_args = (
        f"{RUN_ARGS} --station-files {tmp_path}/stations.csv --output {folder}"
    )
    fetched_dir = write_tables(
        tmp_path / "fetched",
        page_store=[make_response(1, 2, "7"), make_response(2, 1, "8")],
    )
    empty_input_dir = write_tables(tmp_path / "nothing")

    for command in (
        f"reshard {common_args} --input {fetched_dir}",
        f"crawl {common_args} --input {empty_input_dir} --log-files {tmp_path}/log.csv --earlier-cache {folder}/cache",
        f"merge --crawl {folder} --output {folder}",
        f"folders {folder}/merged",
    ):
        assert main(command.split()) == 0
    merged_df = spark.read.csv(capsys.readouterr().out.splitlines()[-1], header=True)
    assert collect_sorted_rows(merged_df, "train_no", "end_station_name") == [
        ("7", "MILL ROAD")
    ]


def test_catalog_plan_crawl_merge_and_replan_share_output_directory(
    spark, tmp_path, folder, monkeypatch
):
    forms = [
        {"html": make_station_dropdown(("1", "HUB"), ("2", "MILL"))},
        {"network_id": 2, "html": make_station_dropdown(("1", "HUB"), ("3", "BAY"))},
    ]
    data_dir = write_tables(
        tmp_path,
        form_pages=forms,
        page_store=[make_response(1, 2, "7"), make_response(2, 3, "8")],
    )

    def run_command(command: str) -> None:
        assert main([*command.split(), "--input", data_dir, "--output", folder]) == 0

    def plan_requests(options: str = "") -> list[tuple]:
        run_command(f"plan {RUN_ARGS} {options}")
        requests_df = spark.read.parquet(
            *Commits(spark, f"{folder}/requests").current_folders()
        )
        return collect_sorted_rows(requests_df, "network_id", "start_id", "end_id")

    run_command("catalog")
    assert plan_requests() == [(1, 1, 2), (1, 2, 1), (2, 1, 3), (2, 3, 1)]
    monkeypatch.setattr(
        "trackloom.plans.route_crawl.RouteCrawl.finalize", lambda crawl: None
    )
    run_command(f"crawl {RUN_ARGS}")
    assert (
        "final" not in list_published_tables(folder)
        and main(["merge", "--crawl", folder, "--output", folder]) == 0
    )
    assert collect_sorted_rows(
        merged_dataset(spark, folder).read(), "train_no", "end_station_name"
    ) == [("7", "MILL")]
    assert (
        plan_requests()
        == plan_requests(f"--station-files {folder}/stations/*/*.csv")
        == [(1, 2, 1), (2, 1, 3), (2, 3, 1)]
    )


def test_stream_processes_available_data_and_exits(table, tmp_path, folder):
    table("crawl_log", {}).write.parquet(f"{tmp_path}/inbox")
    assert (
        main(["stream", "counters", "--inbox", f"{tmp_path}/inbox", "--output", folder])
        == 0
    )
    assert list_published_tables(folder) == {"counters"}


def test_rejects_out_of_range_shard_index(capsys, tiny_dir, folder):
    with pytest.raises(SystemExit):
        main(
            [
                "crawl",
                "--input",
                tiny_dir,
                "--output",
                folder,
                "--shards",
                "4",
                "--shard-index",
                "4",
            ]
        )
    assert "from 0 to 3" in capsys.readouterr().err


def test_merge_fails_without_input_files(spark, capsys, tmp_path, folder):
    assert main(["merge", f"{tmp_path}/*.csv", "--output", folder]) == 1
    assert "no file matches" in capsys.readouterr().err
    assert main(["merge", "--crawl", str(tmp_path), "--output", folder]) == 1
