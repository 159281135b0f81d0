"""Tests for glob matching and reading matched files on a real file system. All files are synthetic."""

from __future__ import annotations

import bz2
import glob
import gzip
import os
import random
from pathlib import Path

import pytest

from tests.builders import collect_sorted_rows
from trackloom.cli import main
from trackloom.plans.shards import (
    audit_dataset,
    audit_files_by_pattern,
    merge_shard_files,
    merged_dataset,
)
from trackloom.sources import text_files
from trackloom.sources.crawl_files import FileSpec, read_log_files
from trackloom.sources.csv_lines import read_file_lines
from trackloom.sources.folders import Folder
from trackloom.sources.listing import list_files
from trackloom.sources.text_files import UnreadableFiles

HEADER = "train_no,start_station_id,end_station_id\n"
FOLDERS = [
    "",
    "shard_1/",
    "shard_10/",
    "shard_1/deep/er/",
    "_old/",
    ".bak/",
    "k=v/",
    "a b+%41/",
    "[x]/",
    "d.csv/",
]
FILE_NAMES = [
    "a.csv",
    "_b.csv",
    ".c.csv",
    "A.CSV",
    "12:30.csv",
    "é #?.csv",
    "{a,b}*\\.csv",
    "a.csv._COPYING_",
    "_SUCCESS",
]


def write_files(root: Path, contents: dict[str, str | bytes]) -> None:
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )


def reference_glob(
    root: Path, pattern: str, include_dotfiles: bool = False
) -> list[str]:
    matched_paths = glob.glob(
        f"{root}/{pattern}", recursive=True, include_hidden=include_dotfiles
    )
    return sorted(set(filter(os.path.isfile, matched_paths)))


def matches(
    spark, root: Path, pattern: str, include_dotfiles: bool = False
) -> list[str]:
    listing = list_files(spark, f"{root}/{pattern}", include_dotfiles)
    assert all(
        os.path.getsize(f"{listing.folder.path}/{path}") == size
        for path, size in listing.sizes.items()
    )
    return [f"{listing.folder.path}/{path}" for path in listing.sizes]


@pytest.fixture(scope="module")
def tree(tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("tree")
    write_files(
        root,
        {
            folder + name: f"path\n{folder}{name}"
            for folder in FOLDERS
            for name in FILE_NAMES
        },
    )
    return root


@pytest.mark.parametrize("dot_names", [False, True])
def test_list_files_matches_stdlib_glob(spark, tree, dot_names):
    folders = [
        "",
        "*/",
        "**/",
        "shard_?/",
        "shard_1/**/",
        "**/er/",
        "*/**/**/",
        ".*/",
        "[!s]*/",
        "[[]x]/",
        "none/",
    ]
    names = [
        "*",
        "**",
        "*.csv",
        "_*",
        ".*",
        "?.csv",
        "[a-c].*",
        "_b.csv",
        "d.csv",
        "a.csv/*",
    ]
    for pattern in (folder + name for folder in folders for name in names):
        assert matches(spark, tree, pattern, dot_names) == reference_glob(
            tree, pattern, dot_names
        ), pattern


def test_brace_expansion_matches_each_file_once(spark, tree):
    expected = [
        f"{tree}/{path}"
        for path in ("_old/a.csv", "shard_1/a.csv", "shard_1/deep/er/a.csv")
    ]
    assert matches(spark, tree, "{_old,shard_1{,/deep/er}}/{a,[a]}.csv") == expected


def test_listing_prunes_non_matching_folders(spark, tmp_path, monkeypatch):
    write_files(
        tmp_path,
        {
            f"{prefix}_{n}/below/a.csv": ""
            for prefix in ("shard", "cache")
            for n in range(70)
        },
    )
    listed, entries_of = [], Folder.entries_of
    monkeypatch.setattr(
        Folder,
        "entries_of",
        lambda root, folders: listed.extend(folders) or entries_of(root, folders),
    )
    assert len(matches(spark, tmp_path, "shard_*/*/*.csv")) == 70
    assert len(listed) == 1 + 2 * 70 and not any("cache" in folder for folder in listed)


@pytest.mark.parametrize("pattern", ["**/*", "*/.*", "_*.csv"])
def test_reads_every_matched_file_with_its_relative_path(spark, tree, pattern):
    expected = [os.path.relpath(path, tree) for path in reference_glob(tree, pattern)]
    lines, n_files = read_file_lines(spark, f"{tree}/{pattern}")
    assert (collect_sorted_rows(lines, "file_path", "line"), n_files) == (
        [(path, path) for path in expected],
        len(expected),
    )


def test_hidden_and_visible_files_yield_same_lines_across_block_boundaries(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "_BLOCK_BYTES", 64)
    monkeypatch.setattr(text_files, "_BATCH_BYTES", 24)
    rng = random.Random(1)
    lines = (
        rng.choice(
            [b"", b"\r", "É,\r".encode(), b"torn \xff\xc3", b"x" * 63, b"y" * 200]
        )
        for _ in range(400)
    )
    body = "\ufeffa,b\r\n".encode() + b"\n".join(lines)
    contents = {"open": body + b"z", "closed": body + b"\n", "empty": b""}
    contents |= {"packed.gz": gzip.compress(body), "packed.bz2": bz2.compress(body)}
    write_files(
        tmp_path,
        {
            prefix + name: content
            for name, content in contents.items()
            for prefix in ("", "_")
        },
    )

    lines_df, n_files = read_file_lines(spark, f"{tmp_path}/*")
    binary_df = lines_df.selectExpr("file_path", "line_no", "header", "binary(line)")
    visible, hidden = (
        collect_sorted_rows(
            binary_df.filter(f"startswith(file_path, '_') = {is_hidden}")
        )
        for is_hidden in (False, True)
    )
    assert n_files == 10 and len(visible) > 1000
    assert hidden == [(f"_{path}", *line) for path, *line in visible]


def test_merge_and_audit_include_hidden_shards_in_path_order(spark, tmp_path, folder):
    shards = {
        "a.partial.csv": f"{HEADER}1,1,2\n2,1,2\n",
        "_b.partial.csv": f"{HEADER}02,1,2\n3,1,2\ntorn",
    }
    write_files(
        tmp_path,
        shards | {"_empty.partial.csv": "", ".swap.partial.csv": f"{HEADER}9,1,2"},
    )
    merged = merge_shard_files(spark, f"{tmp_path}/*.partial.csv", folder)
    assert (merged.n_files, merged.n_kept, merged.n_rejected) == (3, 3, 1)
    expected_sources = [
        ("1", "a.partial.csv"),
        ("2", "_b.partial.csv"),
        ("3", "_b.partial.csv"),
    ]
    assert (
        collect_sorted_rows(merged.services, "train_no", "file_path")
        == expected_sources
    )
    assert collect_sorted_rows(
        audit_files_by_pattern(spark, f"{tmp_path}/*.partial.csv", keep_last=True)
    ) == [
        ("_b.partial.csv", 3, 1, 1, 1),
        ("_empty.partial.csv", 0, 0, 0, 0),
        ("a.partial.csv", 2, 0, 0, 2),
    ]


def test_audit_reconciles_with_merge_under_concurrent_writes(
    spark, tmp_path, folder, monkeypatch
):
    shard_dir = tmp_path / "shards"
    original_read = FileSpec.read
    write_files(
        shard_dir,
        {
            "a.csv": f"{HEADER}1,1,2\n2,1,2\n",
            "_b.csv": f"{HEADER}02,1,2\ntorn",
            "c.csv": "",
        },
    )

    def read_with_concurrent_write(*args):
        parsed = original_read(*args)
        write_files(
            shard_dir,
            {
                "c.csv": f"{HEADER}3,1,2",
                f"late-{len(os.listdir(shard_dir))}.csv": f"{HEADER}4,1,2",
            },
        )
        return parsed

    monkeypatch.setattr(FileSpec, "read", read_with_concurrent_write)
    assert main(["merge", f"{shard_dir}/*.csv", "--output", folder, "--account"]) == 0
    expected_audit = [
        ("_b.csv", 2, 1, 0, 1),
        ("a.csv", 2, 0, 1, 1),
        ("c.csv", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(audit_dataset(spark, folder).read()) == expected_audit
    assert collect_sorted_rows(merged_dataset(spark, folder).read(), "train_no") == [
        "1",
        "2",
    ]
    expected_after_writes = [
        *expected_audit[:2],
        ("c.csv", 1, 0, 0, 1),
        ("late-3.csv", 1, 0, 0, 1),
    ]
    assert (
        collect_sorted_rows(audit_files_by_pattern(spark, f"{shard_dir}/*.csv"))
        == expected_after_writes
    )


def test_account_command_prints_each_file(spark, capsys, tmp_path, folder):
    write_files(tmp_path, {"_b.csv": f"{HEADER}1,1,2"})
    assert main(["account", f"{tmp_path}/*.csv", "--output", folder]) == 0
    assert "_b.csv" in capsys.readouterr().out


def test_merge_error_names_hidden_shard_on_hadoop_only_file_system(
    spark, capsys, tmp_path, folder
):
    write_files(
        tmp_path / "shards", {"a.csv": f"{HEADER}1,1,2", "_b.csv": f"{HEADER}2,1,2"}
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.listing.link./crawl", tmp_path.as_uri()
    )
    assert merge_shard_files(spark, "viewfs://listing/crawl/*/a*", folder).n_kept == 1
    assert main(["merge", "viewfs://listing/crawl/shards/*", "--output", folder]) == 1
    assert "_b.csv" in capsys.readouterr().err
    assert merged_dataset(spark, folder).version() == 1


def test_corrupt_hidden_file_fails_merge_but_not_log_scan(spark, tmp_path, folder):
    write_files(
        tmp_path,
        {
            "_a.gz": "not compressed at all",
            "_b": "start_id,end_id\n1,2",
            "c/_c.snappy": "",
        },
    )
    assert collect_sorted_rows(
        read_log_files(spark, f"{tmp_path}/_*", folder), "file_path"
    ) == ["_b"]
    with pytest.raises(Exception, match="zlib"):
        merge_shard_files(spark, f"{tmp_path}/_*", folder)
    with pytest.raises(UnreadableFiles, match="_c.snappy"):
        merge_shard_files(spark, f"{tmp_path}/c/*", folder)
