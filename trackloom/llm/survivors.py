"""Apply keep/drop decisions computed on narrow rows to the full documents, without shuffling the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, struct, xxhash64

from trackloom.operators.keyed import (
    first_per_key,
    prune_with_bloom_filter,
    anti_join_with_bloom_filter,
)
from trackloom.session import materialize_and_count


def row_fingerprint() -> Column:
    """Return a join key that identifies a document's row even if its doc_id is null or not unique."""
    return (
        struct("doc_id", xxhash64("text"))
        .cast("struct<doc_id:long,hash:long>")
        .alias("identity")
    )


def drop_by_fingerprint(docs_df: DataFrame, drop_df: DataFrame) -> DataFrame:
    """Return the full rows whose :func:`row_fingerprint` does not appear in ``drop_df``."""
    drop_keys_df, n_drop_keys = materialize_and_count(drop_df.select("identity"))
    return anti_join_with_bloom_filter(
        _with_fingerprint(docs_df), drop_keys_df, n_drop_keys, ["identity"]
    ).select("row.*")


def keep_by_fingerprint(
    docs_df: DataFrame, candidates_df: DataFrame, keep_df: DataFrame
) -> DataFrame:
    """Return one full row per :func:`row_fingerprint` in ``keep_df``. ``candidates_df`` must list every row's fingerprint."""
    flagged_df = candidates_df.selectExpr("identity", "false AS wins").union(
        keep_df.selectExpr("identity", "true")
    )
    key_stats_df = flagged_df.groupBy("identity").agg(
        count_if(~col("wins")).alias("n_rows"), bool_or("wins").alias("wins")
    )
    excluded_keys_df, n_excluded_keys = materialize_and_count(
        key_stats_df.filter("NOT wins OR n_rows > 1")
    )
    keyed_df = _with_fingerprint(docs_df)
    result_df = anti_join_with_bloom_filter(
        keyed_df, excluded_keys_df, n_excluded_keys, ["identity"]
    )
    duplicate_keys_df = excluded_keys_df.filter("wins").select("identity")
    if n_duplicate_keys := duplicate_keys_df.count():
        deduplicated_df = first_per_key(
            prune_with_bloom_filter(
                keyed_df, duplicate_keys_df, n_duplicate_keys, ["identity"]
            ),
            ["identity"],
            "identity.hash",
        )
        # Use an inner join: Spark would push a semi join below the deduplication and send all copies of a row to one task.
        result_df = result_df.unionByName(
            deduplicated_df.join(duplicate_keys_df.hint("merge"), "identity")
        )
    return result_df.select("row.*")


def _with_fingerprint(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(struct("*").alias("row"), row_fingerprint())
