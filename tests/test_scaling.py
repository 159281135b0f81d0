"""Tests for performance and reliability on a cluster: query plans, data skew, task retries and shared storage."""

from __future__ import annotations

import io
import random
import re
import statistics
from contextlib import redirect_stdout
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.builders import NOW, collect_sorted_rows
from trackloom.analytics.network_shape import find_station_components
from trackloom.operators import keyed
from trackloom.operators.crawl_log import get_recent_pairs
from trackloom.operators.keyed import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    fan_out_join,
    first_per_key,
    prune_with_bloom_filter,
    skew_join,
)
from trackloom.operators.ordering import (
    MAX_GROUP_ROWS_KEY,
    GroupOrder,
    compute_exact_medians,
)
from trackloom.operators.pairs import lookup_pair_indices
from trackloom.operators.stations import join_shared_networks
from trackloom.queries import all_queries
from trackloom.schemas import LONG, record
from trackloom.session import (
    materialize,
    materialize_and_count,
    materialize_as_parquet,
    new_scratch_path,
    get_shared_folder,
    run_concurrently,
    temporary_tables,
)
from trackloom.settings import CrawlSettings
from trackloom.sources import tables
from trackloom.sources.datasets import Dataset
from trackloom.sources.folders import Folder

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
NO_COALESCING = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 16,
}


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def largest_task_share(df: DataFrame, computed_col: str) -> float:
    partition_sizes = collect_sorted_rows(
        df.groupBy(spark_partition_id()).agg(count(computed_col).alias("n")), "n"
    )
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("name", ["service_records", "page_fares", "stop_table_rows"])
def test_large_page_tables_are_parsed_once_in_the_jvm_and_before_any_shuffle(
    spark, tiny_dir, monkeypatch, name
):
    monkeypatch.setattr(tables, "_BYTES_PER_BUSY_CORE", 0)
    plan = get_query_plan(all_queries()[name](spark, tiny_dir), "formatted")
    assert "Python" not in plan
    assert plan.count("regexp_replace(html#") == 1
    assert not re.search(r"Exchange\nInput.*html#", plan)


@pytest.mark.parametrize(
    ("name", "n_allowed"),
    [
        *(
            (name, 0)
            for name in ("route_crawl", "route_crawl_offline", "page_store_scan")
        ),
        *(
            (name, 0)
            for name in ("train_stops_export", "train_stop_lists", "stop_fetch_plan")
        ),
        ("cache_reshard", 1),
    ],
)
def test_jobs_avoid_unnecessary_shuffles_of_raw_pages(
    spark, configure, tiny_dir, monkeypatch, name, n_allowed
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(tables, "_BYTES_PER_BUSY_CORE", 0)
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", -1)
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_query_plan(df, "formatted")) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_query_plan(df, "formatted")) or write(df)),
    )
    plans.append(get_query_plan(all_queries()[name](spark, tiny_dir), "formatted"))
    assert (
        len(plans) > 1
        and len(re.findall(r"Exchange\nInput.*(?:body|html)#", "".join(plans)))
        == n_allowed
    )


def test_page_resolve_prunes_the_body_column(spark, tiny_dir):
    assert "body" not in get_query_plan(
        all_queries()["page_resolve"](spark, tiny_dir), "formatted"
    )


def test_resume_window_filter_is_pushed_down_to_the_log_scan(spark, tiny_dir):
    plan = get_query_plan(
        get_recent_pairs(
            tables.read_table(spark, tiny_dir, "crawl_log"), CrawlSettings(NOW)
        ),
        "formatted",
    )
    assert "GreaterThan(logged_at,2024-01-24" in plan and "rows_written" not in plan


def test_first_per_key_deduplicates_before_the_shuffle(spark):
    plan = get_query_plan(
        first_per_key(spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], "id")
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_join_splits_a_hot_key_even_when_the_other_side_is_aggregated(
    spark, configure
):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    configure(NO_BROADCASTS | NO_COALESCING | small_partition_conf)
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)


def test_many_to_many_join_distributes_a_hot_key_across_tasks(spark, configure):
    configure(NO_COALESCING)
    skewed_df = spark.range(2000).selectExpr("0 AS key", "id")
    joined_df = fan_out_join(skewed_df, skewed_df.toDF("key", "other"), ["key"], "id")
    assert joined_df.count() == 2000**2
    assert largest_task_share(joined_df, "other") < 0.3


@pytest.mark.parametrize(
    "ids", ["id * 37 - 5000", "id * 20000", "if(id < 9, -id * 1000000000, id)"]
)
def test_splitting_a_skewed_group_balances_tasks_and_preserves_window_results(
    spark, configure, ids
):
    configure(NO_COALESCING)
    skewed_df = spark.range(40_000).selectExpr(
        "if(id % 4 = 0, id % 100, -1) AS key", f"{ids} AS id"
    )
    unsplit_order = GroupOrder(["key"], ["id"])
    split_order = GroupOrder.measured(skewed_df, ["key"], ["id"])
    assert not GroupOrder.measured(
        skewed_df.filter("key >= 0"), ["key"], ["id"]
    ).in_sections

    def apply_windows(order: GroupOrder) -> DataFrame:
        lag_lead_df = order.with_next(
            order.with_previous(order.with_total(skewed_df, "size", lit(1)), "id"), "id"
        )
        return order.with_running_totals(lag_lead_df, position=lit(1), total=col("id"))

    assert collect_sorted_rows(apply_windows(split_order)) == collect_sorted_rows(
        apply_windows(unsplit_order)
    )
    assert (
        largest_task_share(apply_windows(split_order), "total")
        < 0.2
        < 0.7
        < largest_task_share(apply_windows(unsplit_order), "total")
    )


@pytest.mark.parametrize("max_group_rows", [1, 1000])
def test_exact_medians(spark, configure, max_group_rows):
    configure({MAX_GROUP_ROWS_KEY: max_group_rows})
    rng = random.Random(1)
    groups = {
        key: rng.choices([0.5, 1.0, 1.0001, 7.0, 1e9], k=key) for key in range(1, 30)
    }
    values_df = spark.createDataFrame(
        [(key, v) for key, group in groups.items() for v in group],
        "key long, value double",
    )
    medians_df = compute_exact_medians(
        values_df.groupBy("key", "value").count(), ["key"], "value", "count"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, statistics.median(group)) for key, group in groups.items()
    ]


def test_hub_station_shared_by_all_networks_scales_linearly(spark):
    networks_df = spark.range(1, 200_001)
    stations_df = networks_df.selectExpr(
        "id AS network_id", "explode(array(0L, id)) AS station_id"
    )
    pairs_df = networks_df.selectExpr(
        "stack(3, 0L, id, id, 0L, id, id + 1) AS (start_id, end_id)"
    )
    assert join_shared_networks(pairs_df, stations_df).count() == 400_000
    components_df = find_station_components(
        pairs_df.filter("start_id = 0").toDF("start_station_id", "end_station_id"),
        stations_df,
    )
    assert collect_sorted_rows(components_df.drop("station_id").distinct()) == [
        (0, 200_001)
    ]


def test_pair_index_lookup_does_not_enumerate_all_pairs(spark):
    n = 300_000
    stations_df = spark.range(n).selectExpr(
        "id AS row_id", "1L AS network_id", "id AS station_id"
    )
    last_pair_df = spark.createDataFrame([(n - 1, n - 2)], "start_id long, end_id long")
    assert collect_sorted_rows(
        lookup_pair_indices(last_pair_df, stations_df), "pair_idx"
    ) == [n * (n - 1) - 1]


def test_broadcast_if_small_respects_the_row_limit(spark, configure):
    configure(NO_BROADCASTS)
    df = spark.range(5)
    assert "Broadcast" in get_query_plan(
        df.join(broadcast_if_small(df, BROADCAST_ROW_LIMIT), "id")
    )
    assert "Broadcast" not in get_query_plan(
        df.join(broadcast_if_small(df, BROADCAST_ROW_LIMIT + 1), "id")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, configure, monkeypatch
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", 0)
    df = spark.range(100_000).selectExpr(
        "nullif(id, 0) AS key", "string(id) AS payload"
    )
    keys_df = spark.range(0, 100_000, 100).selectExpr("int(nullif(id, 0)) AS key")
    pruned_df = prune_with_bloom_filter(df, keys_df, 1000, ["key"])
    assert (
        skew_join(pruned_df, keys_df, ["key"]).count()
        == 1000
        <= pruned_df.count()
        < 1100
    )
    assert not re.search(
        r"Exchange\nInput.*payload#", get_query_plan(pruned_df, "formatted")
    )
    undersized_filter_df = prune_with_bloom_filter(df, keys_df, 1, ["key"])
    assert skew_join(undersized_filter_df, keys_df, ["key"]).count() == 1000


def test_task_retries_do_not_drop_or_duplicate_rows(spark, folder):
    def fail_on_first_attempt(batches):
        for batch_idx, batch in enumerate(batches):
            if batch_idx == 2 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    df = spark.range(0, 100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    dataset = Dataset(spark, folder, record(id=LONG))
    assert (
        dataset.append(df).n_rows
        == dataset.read().count()
        == materialize_and_count(df)[1]
        == 100_000
    )


def test_temporary_tables_cleans_up_only_tables_created_in_its_scope(spark):
    outer_df, _ = materialize_as_parquet(spark.range(3))
    with temporary_tables():
        inner_df, _ = materialize_as_parquet(outer_df)
        materialized_df = materialize(inner_df)
    assert outer_df.count() == materialized_df.count() == 3
    assert inner_df.inputFiles() and not any(
        Folder(spark, path).exists() for path in inner_df.inputFiles()
    )


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_checkpoint_dir_is_used_for_scratch_data_and_required_on_a_cluster():
    def make_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(configured_session, "merge").startswith(
        "hdfs:///shared/merge-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))
