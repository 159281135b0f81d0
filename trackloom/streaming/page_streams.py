"""Streaming jobs that update tables from incoming result pages and detail pages.

State from earlier pages is kept in Spark's state store or in a regularly compacted table, so a micro-batch never
rescans previous batches. Replaying a batch after a crash is idempotent. Fetch timestamps are never used; each job
documents how it handles out-of-order pages.

Where a stream has both a stateful and a stateless branch, it forks after a shuffle and keeps all columns on both
branches. Spark then reuses the exchange, so each page is read and parsed only once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Literal

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, lit, min_by, pmod, struct, xxhash64
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.types import ArrayType

from trackloom.analytics.fares import unpivot_fares
from trackloom.operators.extraction import (
    DEFAULT_RULES,
    PageRules,
    extract_services,
    with_fares,
    with_text,
)
from trackloom.operators.keyed import skew_join
from trackloom.operators.ordering import GroupOrder
from trackloom.operators.stations import with_station_names
from trackloom.operators.stop_pages import (
    get_latest_stop_lists,
    explode_stops,
    stop_list,
)
from trackloom.plans.service_tables import PAGE_ORDER, PAGE_SERVICE_SCHEMA
from trackloom.schemas import (
    DOUBLE,
    FLAG,
    LONG,
    SERVICE_KEY,
    SERVICE_PAIR_KEY,
    STOP_SCHEMA,
    STOP_LIST_TYPE,
    TEXT,
    record,
)
from trackloom.session import materialize, get_shuffle_partitions
from trackloom.sources.datasets import Dataset, KeyedTable
from trackloom.streaming.jobs import StreamJob, append_each_batch, for_each_batch

_TRAIN_STOPS_SCHEMA = record(train_no=TEXT, page_id=LONG, stops=STOP_LIST_TYPE)
_FARE_KEY = [*SERVICE_PAIR_KEY, "fare_class"]
_FARE_EVENT_SCHEMA = record(
    page_id=LONG,
    fare_class=TEXT,
    start_station_id=LONG,
    end_station_id=LONG,
    old_fare=DOUBLE,
    new_fare=DOUBLE,
)

# Number of hash buckets for the last known prices. Changing it invalidates existing checkpoints.
_NUM_PRICE_BUCKETS = 4096


def unseen_services(
    pages: DataFrame, folder: str, stations: DataFrame, rules: PageRules = DEFAULT_RULES
) -> StreamJob:
    """Append one row per train and pair, taken from the lowest ``page_id`` in the first batch that contains it.

    Out-of-order pages need no special handling: they add any trains that have not been seen yet.

    The state store holds only the keys seen so far. New keys are matched with the batch's rows from the stateless
    branch, so full service records are stored only in the table.
    """
    services = Dataset(pages.sparkSession, f"{folder}/services", PAGE_SERVICE_SCHEMA)
    extracted_df = extract_services(
        with_text(pages.select("page_id", *SERVICE_PAIR_KEY, "html")), rules
    )
    keyed_df = _deduplicate_within_batch(
        extracted_df, SERVICE_KEY, PAGE_ORDER, "first"
    ).repartition(*SERVICE_KEY)
    new_keys = keyed_df.dropDuplicates(SERVICE_KEY)

    def select_new_services(batch_df: DataFrame) -> DataFrame:
        first_row = min_by(struct(*extracted_df.columns), struct(*PAGE_ORDER))
        first_rows = batch_df.groupBy(*SERVICE_KEY).agg(
            first_row.alias("row"), bool_or("is_new").alias("is_new")
        )
        return with_station_names(first_rows.where("is_new").select("row.*"), stations)

    union_df = keyed_df.selectExpr("*", "false AS is_new").union(
        new_keys.selectExpr("*", "true AS is_new")
    )
    return StreamJob(
        [append_each_batch(union_df, select_new_services, services)], services.read
    )


def _deduplicate_within_batch(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep: Literal["first", "last"],
) -> DataFrame:
    """Keep one full row per key in each Arrow batch, so a stateful operator does not receive every row of a hot key."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            sort_indices = pc.sort_indices(
                batch, [(name, "ascending") for name in order_by]
            )
            indexed_keys = (
                batch.select(keys)
                .take(sort_indices)
                .append_column("index", sort_indices)
            )
            selected = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("index", keep)]
            )
            yield from batch.take(selected[f"index_{keep}"]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())


def stop_tables(pages: DataFrame, folder: str) -> StreamJob:
    """Maintain each train's stops from its latest detail page that has any, regardless of arrival order."""
    stop_lists = Dataset(
        pages.sparkSession, f"{folder}/stop_lists", _TRAIN_STOPS_SCHEMA
    )
    table = KeyedTable(stop_lists, lambda df: get_latest_stop_lists(df, "page_id"))

    def read_stops() -> DataFrame:
        return explode_stops(table.read()).select(
            "train_no", "stop_seq", "page_id", *STOP_SCHEMA.names
        )

    parsed_df = pages.select("train_no", "page_id", stop_list("html").alias("stops"))
    return StreamJob(
        [for_each_batch(parsed_df, table.upsert, f"{stop_lists.path}/_checkpoint")],
        read_stops,
    )


def fare_changes(
    pages: DataFrame, folder: str, rules: PageRules = DEFAULT_RULES
) -> StreamJob:
    """Append a change event whenever a page's price differs from the last known price for its pair and fare class.

    Emitted events cannot be retracted, so a price from a page older than one in an earlier batch produces no event.
    It is stored for :func:`read_late_prices` instead. Only the latest prices pass through the stateful operator.
    """
    price_log = _open_price_log(pages.sparkSession, folder)
    fares = unpivot_fares(
        with_fares(with_text(pages), rules), "page_id", *SERVICE_PAIR_KEY
    ).dropna()
    prices = fares.repartition(get_shuffle_partitions(pages.sparkSession))

    def detect_changes(batch_df: DataFrame) -> DataFrame:
        df = materialize(batch_df.distinct())
        known = df.where("is_known").selectExpr(
            *_FARE_KEY, "page_id AS known_page", "fare AS known_fare"
        )
        joined = skew_join(
            df.where("NOT is_known").withColumnRenamed("fare", "new_fare"),
            known,
            _FARE_KEY,
            "left",
        )
        in_order = joined.where("known_page IS NULL OR page_id > known_page")
        lagged = GroupOrder.measured(df, _FARE_KEY, ["page_id"]).with_previous(
            in_order, "new_fare"
        )
        changes = lagged.withColumn(
            "old_fare", coalesce("previous.new_fare", "known_fare")
        )
        late_prices = joined.where("page_id < known_page").withColumn(
            "is_late", lit(True)
        )
        return changes.where("old_fare != new_fare").unionByName(
            late_prices, allowMissingColumns=True
        )

    previous_df = _lookup_previous_prices(prices)
    # Keep prices on the right of the union. On the left it would get its own aliases, preventing exchange reuse.
    union_df = previous_df.selectExpr("*", "true AS is_known").unionByName(
        prices.selectExpr("*", "false AS is_known")
    )
    writer = append_each_batch(union_df, detect_changes, price_log)
    return StreamJob(
        [writer], lambda: price_log.read().where("is_late IS NULL").drop("is_late")
    )


def _lookup_previous_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price from earlier batches, if any, for each pair and fare class in the current batch.

    Passing a group to Python costs milliseconds regardless of its size, so state is keyed by a hash bucket of the pair
    to bound the number of groups per batch. A batch reads and rewrites only the buckets that its pairs hash to.
    """
    latest_df = _deduplicate_within_batch(
        prices, _FARE_KEY, ["page_id", "fare"], "last"
    ).select(*_FARE_KEY, "page_id", "fare")
    columns = latest_df.columns
    key_length = len(_FARE_KEY)

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        known = {row[:key_length]: row for row in zip(*(state.getOption or ()))}
        latest = {}
        for pdf in pdfs:
            for row in zip(*(pdf[name].tolist() for name in columns)):
                key = row[:key_length]
                latest[key] = max(row, latest.get(key) or known.get(key, row))
        state.update(tuple(zip(*(known | latest).values())))
        if previous_rows := [known[key] for key in latest if key in known]:
            yield pd.DataFrame(previous_rows, columns=columns)

    state_schema = record(
        **{field.name: ArrayType(field.dataType) for field in latest_df.schema}
    )
    buckets = latest_df.withColumn(
        "bucket", pmod(xxhash64(*SERVICE_PAIR_KEY), _NUM_PRICE_BUCKETS)
    ).groupBy("bucket")
    return buckets.applyInPandasWithState(
        update_state, latest_df.schema, state_schema, "append", "NoTimeout"
    )


def read_late_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prices that :func:`fare_changes` flagged as late, from out-of-order or redelivered pages."""
    return (
        _open_price_log(spark, folder)
        .read()
        .where("is_late")
        .selectExpr("page_id", *_FARE_KEY, "new_fare AS fare")
    )


def _open_price_log(spark: SparkSession, folder: str) -> Dataset:
    return Dataset(
        spark, f"{folder}/fare_events", record(_FARE_EVENT_SCHEMA, is_late=FLAG)
    )
