"""Skew-tolerant window operations: row numbers, running totals, lag and lead over groups of any size.

A window function processes each group in a single task, which is the fastest plan unless a group is very large.
Group sizes are therefore checked first. If any group is too large, the rows are range-partitioned into sections of
roughly equal size, using bounds sampled from the data. Windows then run within each section, and one summary row
per section propagates results across section boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from trackloom.operators.keyed import skew_join
from trackloom.session import materialize, get_shuffle_partitions

# Spark config key for the largest group, in rows, that is processed in a single task.
MAX_GROUP_ROWS_KEY = "spark.trackloom.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 20_000


@dataclass(frozen=True)
class GroupOrder:
    """An ascending sort order within each group. The order must have no ties, and keys must not be null.

    Attributes:
        in_sections: Whether groups are range-partitioned into sections instead of each running in a single task.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    in_sections: bool = False

    @classmethod
    def measured(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        at_most: float = math.inf,
    ) -> GroupOrder:
        """Create an ordering that uses sections only if a group in ``df`` is too large for a single task.

        This triggers a count by key, unless ``at_most``, a known upper bound on group size, is within the limit.
        ``df`` can be any cheaper DataFrame whose groups are at least as large as the actual ones.
        """
        limit = int(
            df.sparkSession.conf.get(MAX_GROUP_ROWS_KEY, str(_DEFAULT_MAX_GROUP_ROWS))
        )
        all_groups_fit = (
            at_most <= limit
            or df.groupBy(*keys).count().filter(col("count") > limit).isEmpty()
        )
        return cls(keys, order, in_sections=not all_groups_fit)

    def with_total(
        self, df: DataFrame, name: str, amount: Column, also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Add the sum of ``amount`` over each group, optionally subdivided by the ``also_by`` columns."""
        keys = [*self.keys, *also_by]
        if not self.in_sections:
            return df.withColumn(name, F.sum(amount).over(Window.partitionBy(*keys)))
        return skew_join(
            df, df.groupBy(*keys).agg(F.sum(amount).alias(name)), keys, "left"
        )

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self.with_running_totals(df, **{name: lit(1)})

    def with_running_totals(self, df: DataFrame, **amounts: Column) -> DataFrame:
        """Add a per-group cumulative sum, including the current row, of each named amount. Amounts must not be null."""
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }
        if not self.in_sections:
            return df.withColumns(totals)

        preceding_sections = self._across().rowsBetween(Window.unboundedPreceding, -1)
        carry_df = self._with_carry(
            df,
            summary=struct(
                *(F.sum(amount).alias(name) for name, amount in amounts.items())
            ),
            carry=struct(
                *(
                    F.sum(f"_summary.{name}").over(preceding_sections).alias(name)
                    for name in amounts
                )
            ),
        )
        totals = {
            name: total + coalesce(f"_carry.{name}", lit(0))
            for name, total in totals.items()
        }
        return carry_df.withColumns(totals).drop("_section", "_carry")

    def with_previous(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with ``columns`` from the preceding row, or null for a group's first row."""
        return self._with_neighbour(df, "previous", struct(*columns), lag, max_by)

    def with_next(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add a ``next`` struct with ``columns`` from the following row, or null for a group's last row."""
        return self._with_neighbour(df, "next", struct(*columns), lead, min_by)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        values: Column,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> DataFrame:
        neighbour = offset_fn(values).over(self._inside())
        if not self.in_sections:
            return df.withColumn(name, neighbour)

        carry_df = self._with_carry(
            df,
            summary=boundary_agg(values, struct(*self.order)),
            carry=offset_fn("_summary").over(self._across()),
        )
        return carry_df.withColumn(name, coalesce(neighbour, "_carry")).drop(
            "_section", "_carry"
        )

    def _with_carry(self, df: DataFrame, summary: Column, carry: Column) -> DataFrame:
        """Add the range partition id ``_section``, and ``_carry``, computed from the other sections' ``_summary``."""
        section_keys = [*self.keys, "_section"]
        partitioned = df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *self.keys, *self.order
        )
        sectioned = materialize(
            partitioned.withColumn("_section", spark_partition_id())
        )
        summaries = sectioned.groupBy(*section_keys).agg(summary.alias("_summary"))
        # Use a left join: an inner join could broadcast the rows to the summaries' partitions, which hold whole groups.
        return sectioned.join(
            summaries.select(*section_keys, carry.alias("_carry")), section_keys, "left"
        )

    def _inside(self) -> WindowSpec:
        section_cols = ["_section"] if self.in_sections else []
        return Window.partitionBy(*self.keys, *section_cols).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_section")


def compute_exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a frequency table with one row per distinct value.

    Spark's built-in median holds all of a group's distinct values in the memory of a single task.
    """
    order = GroupOrder.measured(counts, keys, [value_col])
    ranked = order.with_running_totals(
        order.with_total(counts, "_size", col(count_col)), _through=col(count_col)
    )
    midpoint = col("_size") / 2
    median_rows = ranked.filter(
        (col("_through") >= midpoint) & (col("_through") - col(count_col) <= midpoint)
    )
    return median_rows.groupBy(*keys).agg(avg(value_col).alias("median"))
