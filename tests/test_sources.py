"""Tests for published datasets, CSV files and page stores. The corrupt files used here are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import desc

from tests.builders import collect_sorted_rows
from trackloom.operators.keyed import first_per_key
from trackloom.schemas import LONG, TEXT, record
from trackloom.sources.archive import restore_files
from trackloom.sources.crawl_files import (
    SHARD_FILE_SPEC,
    STATION_FILE_SPEC,
    read_files,
    read_log_files,
)
from trackloom.sources.csv_lines import FileSet, explode_archive_lines, read_file_lines
from trackloom.sources.datasets import (
    Commits,
    ConcurrentWriteError,
    Dataset,
    KeyedTable,
    WriteMode,
)
from trackloom.sources.listing import NoFilesFound
from trackloom.sources.page_stores import (
    read_previous_stores,
    open_shard_stores,
    with_decoded_body,
)
from trackloom.sources.tables import read_optional_table, split_into_batches

NOTE_SCHEMA = record(id=LONG, text=TEXT)


@pytest.fixture
def notes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), NOTE_SCHEMA)


def test_append_and_replace(spark, folder, notes):
    dataset = Dataset(spark, folder, NOTE_SCHEMA)
    assert collect_sorted_rows(dataset.read()) == []
    dataset.append(notes((1, "a")))
    second_write = dataset.append(notes((2, "b")))
    snapshot_df = dataset.read()
    assert (
        second_write.n_rows,
        collect_sorted_rows(dataset.read_written(second_write)),
    ) == (1, [(2, "b")])

    dataset.replace(snapshot_df.filter("id = 2"))
    assert collect_sorted_rows(dataset.read()) == [(2, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    dataset.replace(notes())
    assert collect_sorted_rows(dataset.read()) == []


def test_empty_append_creates_no_commit(spark, folder, notes):
    dataset = Dataset(spark, folder, NOTE_SCHEMA)
    assert dataset.append(notes()).n_rows == 0
    assert dataset.folders() == []


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, folder, notes):
    dataset = Dataset(spark, folder, NOTE_SCHEMA, "csv")
    dataset.replace(notes((1, "a")))
    with pytest.raises(Exception, match="lost"):
        dataset.replace(
            spark.range(100).selectExpr(
                "id", "if(id = 99, raise_error('lost'), 'b') AS text"
            )
        )
    assert collect_sorted_rows(dataset.read()) == [(1, "a")]
    dataset.replace(notes((2, "c")))
    assert collect_sorted_rows(dataset.read()) == [(2, "c")]


def test_replace_partitions_preserves_other_partitions_and_leading_zeros(
    spark, folder, notes
):
    dataset = Dataset(spark, folder, NOTE_SCHEMA, "csv", partition_by="text")
    dataset.replace_partitions(notes((1, "007"), (2, "007"), (3, "7")))
    dataset.replace_partitions(notes((4, "007")))
    dataset.append(notes((5, "7")))
    assert collect_sorted_rows(dataset.read()) == [(3, "7"), (4, "007"), (5, "7")]


def test_csv_round_trips_special_characters_and_is_standard_csv(spark, folder, notes):
    texts = [
        "",
        None,
        ' a, "b" ',
        "back\\slash\\",
        '\\"',
        "two\r\nlines\n",
        "#first",
        "É\U0001f686",
        '""',
    ]
    dataset = Dataset(spark, folder, NOTE_SCHEMA, "csv")
    write_result = dataset.replace(notes(*enumerate(texts)).coalesce(1))
    assert collect_sorted_rows(dataset.read()) == list(enumerate(texts))
    with next(Path(write_result.folder).glob("*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        assert [row["text"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_keyed_table_compacts_upserts_without_changing_results(spark, folder, notes):
    keyed_table = KeyedTable(
        Dataset(spark, folder, NOTE_SCHEMA),
        lambda df: first_per_key(df, ["text"], desc("id")),
        2,
    )
    for batch in [[(5, "a"), (1, "b")], [(2, "a")], [(3, "b")], [(3, "b"), (4, "c")]]:
        keyed_table.upsert(notes(*batch))
        assert len(keyed_table.dataset.folders()) <= 2
    assert collect_sorted_rows(keyed_table.read()) == [(3, "b"), (4, "c"), (5, "a")]


def test_append_committed_during_or_after_compaction_is_preserved(spark, folder, notes):
    dataset = Dataset(spark, folder, NOTE_SCHEMA)
    commit_log = Commits(spark, folder)
    pending_folder = commit_log.new_folder()
    notes((1, "slow")).write.parquet(pending_folder)
    dataset.append(notes((2, "a")))
    dataset.append(notes((3, "b")))
    dataset.fold(lambda df: dataset.append(notes((4, "meanwhile"))) and df)
    assert (collect_sorted_rows(dataset.read(), "id"), len(dataset.folders())) == (
        [2, 3, 4],
        2,
    )
    commit_log.commit(pending_folder, WriteMode.APPEND)
    assert collect_sorted_rows(dataset.read(), "id") == [1, 2, 3, 4]
    dataset.fold()
    assert (collect_sorted_rows(dataset.read(), "id"), len(dataset.folders())) == (
        [1, 2, 3, 4],
        1,
    )


def test_replace_partitions_rejects_a_stale_base_version(spark, folder, notes):
    dataset = Dataset(spark, folder, NOTE_SCHEMA, partition_by="text")
    version = dataset.version()
    dataset.append(notes((1, "a")))
    with pytest.raises(ConcurrentWriteError):
        dataset.replace_partitions(notes((2, "a")), based_on=version)
    assert collect_sorted_rows(dataset.read()) == [(1, "a")]


@pytest.mark.parametrize("ids", [[], [5, 5, 5], [-(2**62), 0, 1, 1, 2, 3, 2**62]])
def test_batches_contain_every_row_once_in_arrival_order(notes, ids):
    batches = split_into_batches(notes(*((row_id, "") for row_id in ids)), "id", 3)
    assert [
        row_id for batch in batches for row_id in collect_sorted_rows(batch, "id")
    ] == ids


def test_missing_optional_table_reads_as_empty(spark, folder):
    assert read_optional_table(spark, folder, "crawl_log").count() == 0


def test_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path, folder
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    lines = [
        "\ufeffstation_name,station_id",
        *("" if n % 7 == 0 else f'"É, {n}",{n}' for n in range(2, 3000)),
    ]
    (tmp_path / "stations.csv").write_bytes("\r\n".join(lines).encode())
    stations_df = read_files(
        spark, STATION_FILE_SPEC, str(tmp_path / "stations.csv"), folder
    )
    assert collect_sorted_rows(stations_df) == [
        ("stations.csv", n, n, f"É, {n}") for n in range(2, 3000) if n % 7
    ]


def test_parse_uses_per_file_headers_and_rejects_malformed_lines(table):
    header = "start_station_id,end_station_id,train_no,train_name,price_3rd_rs"
    lines = [
        header,
        '1,2,042," A ""B"", C ",free',
        "1,2,7,x,5,",
        header,
        "1,2,4a",
        '1,2,8,"torn, he',
        "1,2,9",
    ]
    files = [
        {"file_path": "a", "content": "\n".join(lines)},
        {
            "file_path": "b",
            "content": '"note, long",train_no,"end_station_id",start_station_id\r\nx,5,4,3\r\n',
        },
        {"file_path": "c", "content": None},
    ]
    parsed = SHARD_FILE_SPEC.parse(explode_archive_lines(table("crawl_files", *files)))
    assert collect_sorted_rows(
        parsed.accepted(), "file_path", "line_no", *header.split(",")
    ) == [
        ("a", 2, 1, 2, "042", ' A "B", C ', None),
        ("a", 6, 1, 2, "8", "torn, he", None),
        ("a", 7, 1, 2, "9", None, None),
        ("b", 2, 3, 4, "5", None, None),
    ]
    reasons = [(3, "extra_fields"), (4, "bad_station_id"), (5, "bad_train_no")]
    assert collect_sorted_rows(parsed.rejected()) == [
        ("a", line_no, reason, lines[line_no - 1]) for line_no, reason in reasons
    ]


def test_glob_patterns_count_empty_files_and_return_relative_paths(
    spark, table, folder
):
    files = {
        "a b/x.csv": "h\n1",
        "a b/deep/y.csv": "h\n2",
        "c+%20/z.csv": "h\n3",
        "c/0.csv": None,
        "c/x.txt": "h\n4",
    }
    archive_df = table(
        "crawl_files",
        *({"file_path": path, "content": text} for path, text in files.items()),
    )
    assert restore_files(archive_df, folder) == 5

    lines_df, n_files = read_file_lines(spark, f"{folder}/*/*.csv")
    assert (collect_sorted_rows(lines_df, "file_path"), n_files) == (
        ["a b/x.csv", "c+%20/z.csv"],
        3,
    )
    lines_df, n_files = read_file_lines(spark, f"{folder}/a b/**/*.csv")
    assert (collect_sorted_rows(lines_df, "file_path"), n_files) == (
        ["deep/y.csv", "x.csv"],
        2,
    )
    with pytest.raises(OSError, match="5 files instead of 6"):
        read_file_lines(spark, FileSet(f"{folder}/**/*", n_expected=6))
    for pattern in ("*/*.json", "**/*.json", "absent/**/*.csv"):
        with pytest.raises(NoFilesFound, match="no file matches"):
            read_file_lines(spark, f"{folder}/{pattern}")


@pytest.mark.parametrize(
    "path", ["../outside.csv", "a/../../outside.csv", "/outside.csv"]
)
def test_restore_files_rejects_path_traversal(table, tmp_path, folder, path):
    with pytest.raises(Exception, match="leaves its folder"):
        restore_files(table("crawl_files", {"file_path": path, "content": "x"}), folder)
    assert not list(tmp_path.rglob("outside.csv"))


def test_missing_or_unreadable_log_files_are_ignored(spark, tmp_path, folder):
    assert read_log_files(spark, f"{tmp_path}/log*", folder).count() == 0
    (tmp_path / "log.csv.gz").write_bytes(b"not compressed at all")
    (tmp_path / "log.bin").write_bytes(bytes(range(256)))
    (tmp_path / "log.csv").write_text(
        "timestamp,start_id,end_id,rows_written,source\n2024-02-30T00:00:00,1,2,x\n"
    )
    assert collect_sorted_rows(read_log_files(spark, f"{tmp_path}/log*", folder)) == [
        ("log.csv", 2, None, 1, 2, None, None)
    ]


def test_previous_stores_skip_missing_shards_and_decode_arbitrary_bytes(
    spark, table, folder
):
    assert read_previous_stores(spark, folder, 4).count() == 0
    bodies = ["\ufeffé ".encode(), bytes(range(256)), b"\xed\xa0\x80", b"", None]
    responses = [{"store_index": 2, "tier": "current", "body": body} for body in bodies]
    open_shard_stores(spark, folder).replace(
        table("page_store", *responses, {"store_index": 4}, {"store_index": None})
    )

    pages = (
        with_decoded_body(read_previous_stores(spark, folder, 4))
        .orderBy("fetch_id")
        .collect()
    )
    assert [page.charset for page in pages] == [
        "utf-8",
        "iso-8859-1",
        "iso-8859-1",
        "utf-8",
        None,
    ]
    assert [page.charset and page.html.encode(page.charset) for page in pages] == bodies
    assert {page.tier for page in pages} == {"old"}
