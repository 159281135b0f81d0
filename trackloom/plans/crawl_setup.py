"""Prepare a crawl: publish the requests for a fetcher and reshard the response cache."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from trackloom.functions.times import timestamp_ntz_literal
from trackloom.operators.crawl_log import get_pending_pairs
from trackloom.operators.keyed import prune_with_bloom_filter
from trackloom.operators.pairs import (
    assign_shards,
    lookup_pair_indices,
    generate_indexed_pairs,
    with_request_url,
)
from trackloom.operators.responses import CURRENT_TIER, get_latest_usable_responses
from trackloom.schemas import LONG, PAIR_KEY, TEXT, record
from trackloom.session import materialize_and_count
from trackloom.settings import CrawlSettings
from trackloom.sources.datasets import Dataset, WriteResult
from trackloom.sources.page_stores import open_shard_stores

logger = logging.getLogger(__name__)

REQUEST_SCHEMA = record(
    network_id=LONG, pair_idx=LONG, start_id=LONG, end_id=LONG, shard_tag=TEXT, url=TEXT
)


def publish_requests(
    stations: DataFrame, crawl_log: DataFrame, settings: CrawlSettings, folder: str
) -> Dataset:
    """Write the requests for all pending pairs, partitioned by shard."""
    planned_pairs = assign_shards(generate_indexed_pairs(stations), settings)
    requests = Dataset(
        stations.sparkSession,
        f"{folder}/requests",
        REQUEST_SCHEMA,
        partition_by="shard_tag",
    )
    pending_requests = with_request_url(
        get_pending_pairs(planned_pairs, crawl_log, settings), settings
    )
    write_result = _overwrite_selected_shards(
        requests, pending_requests, settings, settings.own_shard_tags
    )
    logger.info("Planned %d requests in %s", write_result.n_rows, write_result.folder)
    return requests


def reshard_cache(
    stations: DataFrame, page_store: DataFrame, settings: CrawlSettings, folder: str
) -> DataFrame:
    """Copy each planned pair's latest usable response to its shard's store, and return the copies' metadata.

    The copies form the cache for a run with these settings. Response bodies and source stores are not modified.
    """
    indexed_responses = lookup_pair_indices(
        get_latest_usable_responses(page_store), stations
    )
    responses, n_responses = materialize_and_count(
        assign_shards(indexed_responses, settings)
    )
    assignments = responses.select(
        "fetch_id", lit(CURRENT_TIER).alias("tier"), col("shard").alias("store_index")
    )
    candidates = prune_with_bloom_filter(
        page_store.drop("tier", "store_index"), assignments, n_responses, ["fetch_id"]
    )
    # Force a sort-merge join so Spark does not broadcast the bodies, which are far larger in memory than on disk.
    resharded = candidates.join(assignments.hint("merge"), "fetch_id")
    shard_stores = open_shard_stores(page_store.sparkSession, f"{folder}/cache")
    write_result = _overwrite_selected_shards(
        shard_stores, resharded, settings, settings.own_shards
    )
    logger.info("Kept %d responses in %s", write_result.n_rows, write_result.folder)

    is_expired = col("fetched_at") <= timestamp_ntz_literal(settings.unexpired_after)
    return responses.select(
        *PAIR_KEY, "shard", "fetch_id", "n_bytes", is_expired.alias("is_expired")
    )


def _overwrite_selected_shards(
    dataset: Dataset,
    df: DataFrame,
    settings: CrawlSettings,
    partitions: Sequence[object],
) -> WriteResult:
    """Overwrite the whole dataset when running all shards, or only ``partitions`` when running a single shard."""
    return (
        dataset.replace(df)
        if settings.shard_index is None
        else dataset.replace_partitions(df, partitions)
    )
