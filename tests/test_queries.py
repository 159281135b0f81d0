"""Run every query on edge-case and empty tables, and compare with reference SQL on sample and edge-case tables."""

from __future__ import annotations

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.comparing import assert_matches_reference_sql
from trackloom.operators.ordering import MAX_GROUP_ROWS_KEY
from trackloom.queries import all_queries
from trackloom.queries.sql import list_sql_queries
from trackloom.sources.listing import NoFilesFound

QUERIES = all_queries()
FIXED_ROW_COUNTS = {
    "service_profile": 21,
    "timetable_refresh": 3,
    "transit_feed_export": 9,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, sample_dir), name, sample_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_sql_on_edge_case_tables_with_large_data_plans(
    spark, configure, awkward_dir, name
):
    configure({MAX_GROUP_ROWS_KEY: 1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert_matches_reference_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - set(list_sql_queries())))
def test_returns_rows_on_edge_case_tables(spark, awkward_dir, name):
    assert QUERIES[name](spark, awkward_dir).collect()


@pytest.mark.parametrize("name", [name for name in QUERIES if name != "merge_shards"])
def test_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


def test_merge_raises_when_no_files_found(spark, empty_dir):
    with pytest.raises(NoFilesFound):
        QUERIES["merge_shards"](spark, empty_dir)
