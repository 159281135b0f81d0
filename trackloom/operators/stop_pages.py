"""Extract train cards from result pages and stop tables from the detail pages they link to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    exists,
    get,
    isnotnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from trackloom.functions.cards import extract_cards
from trackloom.functions.markup import extract_cell_texts, extract_tables, visible_text
from trackloom.operators.keyed import (
    broadcast_if_small,
    first_per_key,
    prune_with_bloom_filter,
    skew_join,
)
from trackloom.schemas import PAIR_KEY, STOP_SCHEMA, STOP_LIST_TYPE
from trackloom.session import materialize, materialize_and_count

# Regex patterns that identify a stop table by its heading, and a header row by its cells.
STOP_TABLE_HEADING = "(?i)Arrival Time"
HEADER_ARRIVAL = r"(?i)\Aarrival"
HEADER_STATION = r"(?i)\Astation\z"


def train_cards(card_pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per card: (page_id, card_seq, train_no, href), plus ``extra_cols`` from its page."""
    cards = card_pages.select(
        "page_id", *extra_cols, posexplode(extract_cards("html")).alias("index", "card")
    )
    return cards.select(
        "page_id", _to_one_based("index").alias("card_seq"), "card.*", *extra_cols
    )


def extract_route_cards(card_pages: DataFrame, routes: DataFrame) -> DataFrame:
    """Extract the cards from the pages of the given (start_id, end_id) routes, ignoring duplicate routes.

    Pages are filtered and parsed map-side, so only the extracted cards are shuffled.
    """
    route_keys, n_routes = materialize_and_count(routes.select(*PAIR_KEY).distinct())
    cards = train_cards(
        prune_with_bloom_filter(card_pages, route_keys, n_routes, PAIR_KEY), *PAIR_KEY
    )
    return skew_join(cards, broadcast_if_small(route_keys, n_routes), PAIR_KEY).drop(
        *PAIR_KEY
    )


def stop_table_cells(html: Column | str) -> Column:
    """Return the rows of a page's first table as arrays of cell texts; empty if no table has the stop heading."""

    def has_stop_heading(table: Column) -> Column:
        # Matching the raw HTML first short-circuits the decoding for most tables.
        return table.rlike(STOP_TABLE_HEADING) | visible_text(table).rlike(
            STOP_TABLE_HEADING
        )

    def extract_rows(tables: Column) -> Column:
        return when(
            exists(tables, has_stop_heading), extract_cell_texts(tables[0])
        ).otherwise(array())

    # Bind the tables to a lambda variable so they are extracted once despite being referenced twice.
    return transform(array(extract_tables(html)), extract_rows)[0]


def stop_list(html: Column | str) -> Column:
    """Parse a detail page into an array of (arrival, departure, station) structs in table order."""

    def is_stop_row(cells: Column) -> Column:
        is_header = get(cells, 0).rlike(HEADER_ARRIVAL) | get(cells, 2).rlike(
            HEADER_STATION
        )
        return (size(cells) >= len(STOP_SCHEMA)) & ~is_header

    def to_stop_struct(cells: Column) -> Column:
        return struct(
            *(cells[index].alias(name) for index, name in enumerate(STOP_SCHEMA.names))
        )

    return transform(F.filter(stop_table_cells(html), is_stop_row), to_stop_struct)


def parse_stop_lists(stop_pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the parsed ``stops`` array and deduplicate by ``page_id``."""
    return (
        stop_pages.withColumn("stops", stop_list("html"))
        .drop("html")
        .dropDuplicates(["page_id"])
    )


def table_cells(stop_pages: DataFrame) -> DataFrame:
    """Return (page_id, row_seq, cells) for every row of each page's stop table, including headers and notes."""
    pages = stop_pages.select(
        "page_id", stop_table_cells("html").alias("rows")
    ).dropDuplicates(["page_id"])
    rows = pages.select("page_id", posexplode("rows").alias("index", "cells"))
    return rows.select("page_id", _to_one_based("index").alias("row_seq"), "cells")


def with_linked_stops(cards: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Add ``stops`` from the latest detail page for each card's ``href``, or an empty array if there is none.

    Pages are selected without reading their HTML. Only those pages are parsed, and only their stops are shuffled.
    """
    cards = materialize(cards)
    latest_pages = stop_pages.groupBy("href").agg(F.max("page_id").alias("page_id"))
    page_ids, n_pages = materialize_and_count(
        latest_pages.join(cards.select("href").distinct(), "href").select("page_id")
    )
    parsed = parse_stop_lists(
        prune_with_bloom_filter(stop_pages, page_ids, n_pages, ["page_id"])
    )
    # Use an inner join: Spark would push a semi join below the parsing step and shuffle the raw HTML.
    stop_lists = parsed.join(broadcast_if_small(page_ids, n_pages), "page_id")
    joined = skew_join(cards, stop_lists.select("href", "stops"), ["href"], "left")
    return joined.withColumn("stops", coalesce("stops", array().cast(STOP_LIST_TYPE)))


def find_links_to_fetch(cards: DataFrame, stop_pages: DataFrame) -> DataFrame:
    """Return the card links that have no stops yet, with the ``reason`` and the card and fetch counts."""
    links = (
        cards.filter(isnotnull("href")).groupBy("href").agg(count("*").alias("n_cards"))
    )
    fetch_counts = stop_pages.groupBy("href").agg(
        count_distinct("page_id").alias("n_fetches")
    )
    pending_links = (
        with_linked_stops(links, stop_pages)
        .filter("size(stops) = 0")
        .join(fetch_counts, "href", "left")
    )
    return pending_links.selectExpr(
        "href",
        "if(n_fetches IS NULL, 'never_fetched', 'no_stops') AS reason",
        "n_cards",
        "coalesce(n_fetches, 0) AS n_fetches",
    )


def get_latest_stop_lists(stop_lists: DataFrame, *order_by: str) -> DataFrame:
    """Return each train's last row by ``order_by`` among those with non-empty ``stops``."""
    has_stops = size("stops") > 0
    # Filter last: predicate pushdown would inline the parsing expression and parse each page twice.
    return first_per_key(
        stop_lists, ["train_no"], has_stops.desc(), *map(desc, order_by)
    ).filter(has_stops)


def explode_stops(stop_lists: DataFrame) -> DataFrame:
    """Explode the ``stops`` array into rows with ``stop_seq``, ``arrival``, ``departure`` and ``station``."""
    stops = stop_lists.select("*", posexplode("stops").alias("index", "stop"))
    return stops.select("*", _to_one_based("index").alias("stop_seq"), "stop.*").drop(
        "stops", "index", "stop"
    )


def _to_one_based(index_col: str) -> Column:
    return col(index_col).cast("long") + 1
