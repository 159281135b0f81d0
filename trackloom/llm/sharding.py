"""Shard assignment using consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A row maps to the first node at or after its key's hash;
if that node's shard is full, the row overflows clockwise to the next one with spare capacity. As a result, no shard
exceeds its capacity, and adding rows or a shard reassigns few existing rows.

All rows in an arc (the hash range preceding a node) probe the same sequence of nodes. Spark therefore counts rows per
arc, overflow is resolved from those counts alone, and a row's rank within its arc determines its shard and slot. Rows
can also be weighted, e.g. by bytes or tokens, in which case overflow is resolved from each arc's total weight.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    greatest,
    lit,
    struct,
    xxhash64,
)

from trackloom.llm.batches import lengths_to_offsets, share
from trackloom.llm.hashing import HASH_MULTIPLIER, mix64
from trackloom.operators.ordering import GroupOrder


class HashRing:
    """Consistent hash ring with sorted virtual node ``positions`` and the shard of each node in ``owners``.

    A node's position depends only on its shard and replica index, so adding a shard does not move existing nodes.
    Using more nodes per shard balances the arcs, which reduces overflow.
    """

    def __init__(self, n_shards: int, nodes_per_shard: int = 256) -> None:
        if n_shards < 1 or nodes_per_shard < 1:
            raise ValueError(
                "a ring needs at least one shard, and a shard at least one node"
            )
        shards, replicas = np.divmod(
            np.arange(n_shards * nodes_per_shard, dtype=np.uint64),
            np.uint64(nodes_per_shard),
        )
        positions = mix64(
            mix64(shards + HASH_MULTIPLIER) + replicas * HASH_MULTIPLIER
        ).view(np.int64)
        sort_order = np.argsort(positions, kind="stable")
        self.n_shards = n_shards
        self.positions = positions[sort_order]
        self.owners = shards[sort_order].astype(np.int32)

    def arcs_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of the first node at or after each hash."""
        return np.searchsorted(self.positions, hashes) % len(self.positions)

    def capacities(self, total_load: int, slack: float) -> list[int]:
        """Return each shard's capacity. With zero slack, capacities sum to ``total_load``, so every shard is filled."""
        if slack:
            return [math.ceil((1 + slack) * total_load / self.n_shards)] * self.n_shards
        return [
            (total_load + self.n_shards - 1 - shard) // self.n_shards
            for shard in range(self.n_shards)
        ]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: Column | str = "doc_id",
    slack: float = 0.0,
    weight: Column | str | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard. Both are zero-based, and slots are contiguous.

    The result is independent of input partitioning. Rows with the same key, including null, map to the same node and
    each get their own slot; if they do not fit in one shard, they overflow like any other rows. Existing ``shard`` and
    ``slot`` columns are replaced, all other columns are preserved, and empty input gives empty output. The input is
    evaluated more than once, so it must be deterministic. Only one count per virtual node is collected to the driver.

    Args:
        slack: Fraction by which a shard may exceed the mean load. With zero slack, loads differ by at most one row.
            Positive slack reduces overflow, so fewer rows are reassigned when rows or shards are added.
        weight: Integer load that a row adds to its shard; null or values below 1 count as 1. Rows are never split, so
            a shard may exceed its capacity by less than the weight of its last row, leaving others under capacity.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring_broadcast = share(df.sparkSession, ring)

    @arrow_udf("long")
    def lookup_arc(hashes: pa.Array) -> pa.Array:
        return pa.array(ring_broadcast.value.arcs_of(hashes.to_numpy()))

    load = lit(1) if weight is None else greatest(ceil(weight).cast("long"), lit(1))
    row_struct = struct("*").dropFields("shard", "slot")
    hashed_df = df.select(
        row_struct.alias("row"), xxhash64(key).alias("hash"), load.alias("load")
    )
    arc_df = hashed_df.withColumns(
        {"arc": lookup_arc("hash"), "content": xxhash64(col("row").cast("string"))}
    )
    arc_sizes, arc_loads = _aggregate_by_index(
        arc_df, "arc", len(ring.positions), count("*"), F.sum("load")
    )
    arc_order = GroupOrder.measured(
        arc_df, ["arc"], ["hash", "content"], at_most=arc_sizes.max()
    )
    placement = _Placement.of(ring, arc_loads, slack)
    if weight is not None:
        running_load_df = arc_order.with_running_totals(
            arc_df.drop("row"), through=col("load")
        )
        placement = placement.in_rows(
            arc_sizes, _count_rows_per_run(running_load_df, placement)
        )
    placement_broadcast = share(df.sparkSession, placement)

    @arrow_udf("shard int, slot long")
    def lookup_placement(arcs: pa.Array, ranks: pa.Array) -> pa.Array:
        return placement_broadcast.value.find(arcs.to_numpy(), ranks.to_numpy() - 1)

    ranked_df = arc_order.with_position(arc_df.drop("load"), "turn")
    return ranked_df.select(
        "row", lookup_placement("arc", "turn").alias("place")
    ).select("row.*", "place.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet to ``<path>/shard=<number>``. ``path`` must not already exist.

    Large shards are written by multiple tasks. Reading a shard's files in name order returns its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _aggregate_by_index(
    df: DataFrame, index_col: str, n_indices: int, *aggregates: Column
) -> np.ndarray:
    """Group by the zero-based ``index_col`` and return one dense array per aggregate, with 0 for missing indices."""
    indices, *agg_values = (
        column.to_numpy()
        for column in df.groupBy(index_col).agg(*aggregates).toArrow().columns
    )
    totals = np.zeros((len(aggregates), n_indices), np.int64)
    totals[:, indices] = agg_values
    return totals


def _count_rows_per_run(
    running_load_df: DataFrame, placement: _Placement
) -> np.ndarray:
    """Count the rows that start in each run, given the inclusive running load per arc in the ``through`` column."""
    placement_broadcast = share(running_load_df.sparkSession, placement)

    @arrow_udf("long")
    def lookup_run(arcs: pa.Array, load_offsets: pa.Array) -> pa.Array:
        return pa.array(
            placement_broadcast.value.runs_of(arcs.to_numpy(), load_offsets.to_numpy())
        )

    runs_df = running_load_df.select(
        lookup_run("arc", col("through") - col("load")).alias("run")
    )
    return _aggregate_by_index(runs_df, "run", len(placement.starts), count("*"))[0]


@dataclass(frozen=True)
class _Placement:
    """Allocation plan that concatenates all arc loads and splits them into contiguous runs, each assigned to one shard.

    Attributes:
        loads_before: The shard's load before each run. When load is measured in rows, this is the run's first slot.
    """

    arc_starts: np.ndarray
    starts: np.ndarray
    shards: np.ndarray
    loads_before: np.ndarray

    @classmethod
    def of(cls, ring: HashRing, arc_loads: np.ndarray, slack: float) -> _Placement:
        arc_starts = lengths_to_offsets(arc_loads)
        runs = sorted(
            _allocate_runs(
                ring, arc_starts.tolist(), ring.capacities(int(arc_loads.sum()), slack)
            )
        )
        return cls(arc_starts, *np.array(runs, np.int64).reshape(-1, 3).T.copy())

    def in_rows(self, arc_sizes: np.ndarray, run_sizes: np.ndarray) -> _Placement:
        """Convert the plan from weights to row counts, given the number of rows in each arc and each run."""
        fill_order = np.lexsort([self.loads_before, self.shards])
        shards = self.shards[fill_order]
        row_offsets = lengths_to_offsets(run_sizes[fill_order])[:-1]
        first_slots = np.empty_like(row_offsets)
        first_slots[fill_order] = (
            row_offsets - row_offsets[np.searchsorted(shards, shards)]
        )
        return _Placement(
            lengths_to_offsets(arc_sizes),
            lengths_to_offsets(run_sizes)[:-1],
            self.shards,
            first_slots,
        )

    def runs_of(self, arcs: np.ndarray, load_offsets: np.ndarray) -> np.ndarray:
        """Return each row's run index, given its arc and the load preceding it in that arc."""
        return (
            np.searchsorted(self.starts, self.arc_starts[arcs] + load_offsets, "right")
            - 1
        )

    def find(self, arcs: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
        """Return each row's shard and slot, given its arc and its zero-based position in that arc."""
        runs = self.runs_of(arcs, row_offsets)
        slots = (
            self.loads_before[runs]
            + self.arc_starts[arcs]
            + row_offsets
            - self.starts[runs]
        )
        return pa.StructArray.from_arrays(
            [self.shards[runs].astype(np.int32), slots], ["shard", "slot"]
        )


def _allocate_runs(
    ring: HashRing, arc_starts: list[int], capacities: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, shard, prior shard load) per run. All arcs probe their own node first, then the next, and so on.

    Each run either exhausts its arc or fills its shard, so the run count is at most the number of nodes plus shards.
    """
    owners = ring.owners.tolist()
    loads = [0] * ring.n_shards
    pending = deque(zip(range(len(owners)), arc_starts, arc_starts[1:]))
    while pending:
        node, start, end = pending.popleft()
        shard = owners[node]
        if n_allocated := min(end - start, capacities[shard] - loads[shard]):
            yield start, shard, loads[shard]
            loads[shard] += n_allocated
        if start + n_allocated < end:
            pending.append(((node + 1) % len(owners), start + n_allocated, end))
