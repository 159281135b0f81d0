"""Deterministic train/test splits and partitioning for reproducible training. Both depend only on ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


def is_test_pair(id_cols: Sequence[str]) -> Column:
    """Flag the 20% of pairs whose ids sum to a multiple of five. Both directions fall in the same split."""
    start, end = (col(name) % 5 for name in id_cols)
    return (start + end) % 5 == 0


def is_test_train() -> Column:
    """Flag the 20% of trains whose number ends in 0 or 5."""
    return col("train_no").rlike(r"[05]\z")


def repartition_deterministically(df: DataFrame, key: str) -> DataFrame:
    """Partition and sort by a unique key. Seeded samples, and thus models, need a stable layout to be reproducible."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key
    ).sortWithinPartitions(key)
