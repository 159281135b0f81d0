"""Build the station catalog and look up station names and network membership."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from trackloom.functions.markup import extract_dropdown_options
from trackloom.functions.text import to_integer
from trackloom.operators.keyed import broadcast_if_small, first_per_key, skew_join
from trackloom.operators.responses import has_success_status
from trackloom.schemas import PAIR_KEY

# The id of the search form's station dropdown, and the values and labels of its placeholder options.
STATION_SELECT_ID = "startStation"
PLACEHOLDER_VALUES = ("", "-1")
PLACEHOLDER_LABELS = ("", "--- Select ---")


def extract_form_options(
    form_pages: DataFrame, select_id: str = STATION_SELECT_ID
) -> DataFrame:
    """Extract all options of the given dropdown from each form, as (page_id, option_seq, value, label)."""
    options = form_pages.select(
        "page_id",
        posexplode(extract_dropdown_options("html", select_id)).alias(
            "index", "option"
        ),
    )
    return options.selectExpr("page_id", "index + 1L AS option_seq", "option.*")


def get_latest_form_options(
    form_pages: DataFrame, select_id: str = STATION_SELECT_ID
) -> DataFrame:
    """Return the ``page_id`` and ``options`` array of each network's latest successfully fetched form, if any."""

    def is_station(option: Column) -> Column:
        return ~(
            option["value"].isin(*PLACEHOLDER_VALUES)
            | option["label"].isin(*PLACEHOLDER_LABELS)
        )

    successful_pages = form_pages.filter(has_success_status())
    latest_pages = first_per_key(
        successful_pages, ["network_id"], desc("fetched_at"), desc("page_id")
    )
    options = F.filter(extract_dropdown_options("html", select_id), is_station)
    return latest_pages.select("network_id", "page_id", options.alias("options"))


def build_station_catalog(forms: DataFrame) -> DataFrame:
    """List the distinct stations from :func:`get_latest_form_options`, with ``pos`` ranked by name and id per network.

    A network's stations all come from one page, so they are sorted within that row's array, without a shuffle.
    """
    entries = transform(
        "options",
        lambda option: struct(
            option["label"].alias("name"), to_integer(option["value"]).alias("id")
        ),
    )
    sorted_entries = sort_array(
        F.filter(entries, lambda entry: entry["id"].isNotNull())
    )
    # Duplicates are adjacent after sorting; array_distinct would compare every pair of structs.
    distinct_entries = F.filter(
        "listed", lambda entry, index: ~entry.eqNullSafe(get("listed", index - 1))
    )
    exploded = forms.withColumn("listed", sorted_entries).select(
        "network_id", posexplode(distinct_entries)
    )
    return exploded.select(
        "network_id",
        col("col.id").alias("station_id"),
        col("col.name").alias("station_name"),
        (col("pos").cast("long") + 1).alias("pos"),
    )


def find_invalid_options(forms: DataFrame) -> DataFrame:
    """Find options from :func:`get_latest_form_options` whose value is not an integer."""
    invalid_options = F.filter(
        "options", lambda option: to_integer(option["value"]).isNull()
    )
    return forms.select("network_id", "page_id", inline(invalid_options))


def networks_without_form(form_pages: DataFrame) -> DataFrame:
    """Return networks whose form fetches all failed, with the number of attempts."""
    attempt_counts = form_pages.groupBy("network_id").agg(
        count("*").alias("n_pages"), count_if(has_success_status()).alias("n_good")
    )
    return attempt_counts.filter("n_good = 0").drop("n_good")


def catalog_drift(catalog: DataFrame, stations: DataFrame) -> DataFrame:
    """Find stations added, removed or renamed in a network's catalog since its station file was written."""
    join_keys = ["network_id", "station_id"]
    form_stations = catalog.groupBy(*join_keys).agg(
        F.max("station_name").alias("form_name")
    )
    file_stations = stations.groupBy(*join_keys).agg(
        max_by("station_name", "row_id").alias("file_name"),
        lit(True).alias("is_in_file"),
    )
    change = (
        when(col("is_in_file").isNull(), "added")
        .when(col("form_name").isNull(), "removed")
        .when(~col("form_name").eqNullSafe(col("file_name")), "renamed")
    )
    changes = form_stations.join(file_stations, join_keys, "full").select(
        *join_keys, change.alias("change"), "file_name", "form_name"
    )
    catalog_networks = catalog.select("network_id").distinct()
    return skew_join(
        changes.filter(col("change").isNotNull()),
        catalog_networks,
        ["network_id"],
        "left_semi",
    )


def get_station_names(stations: DataFrame) -> DataFrame:
    """Return one name per station id, taken from its highest ``row_id`` across all networks."""
    last_row = F.max(struct("row_id", "station_name"))
    return stations.groupBy("station_id").agg(
        last_row["station_name"].alias("station_name")
    )


def with_station_names(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up ``start_station_name`` and ``end_station_name`` by station id. Unknown ids get a null name."""
    names = get_station_names(stations)
    for prefix in ("start", "end"):
        id_col = f"{prefix}_station_id"
        name_col = f"{prefix}_station_name"
        df = skew_join(
            df.drop(name_col), names.toDF(id_col, name_col), [id_col], "left"
        )
    return df


def refresh_station_names(service_rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Refresh both station names and add a ``changed`` flag that is true if either was updated."""
    names = struct("start_station_name", "end_station_name")
    refreshed = with_station_names(service_rows.withColumn("stored", names), stations)
    return refreshed.withColumn("changed", names != col("stored")).drop("stored")


def get_network_members(stations: DataFrame) -> DataFrame:
    """Return the distinct (network_id, station_id) rows."""
    return stations.select("network_id", "station_id").distinct()


def count_networks_per_station(stations: DataFrame) -> DataFrame:
    """Count the networks that contain each ``station_id``, as ``n_networks``."""
    return (
        get_network_members(stations)
        .groupBy("station_id")
        .agg(count("*").alias("n_networks"))
    )


def join_shared_networks(
    pairs: DataFrame,
    stations: DataFrame,
    endpoint_cols: Sequence[str] = PAIR_KEY,
    n_stations: int | None = None,
) -> DataFrame:
    """Join each pair of distinct stations to every network that contains both, adding ``network_id``.

    A hub station belongs to every network, so probing all networks of a pair's start station would take quadratic
    time. Only the networks of the endpoint that belongs to fewer networks are probed. If ``n_stations``, an upper
    bound on the row count of ``stations``, is small, the lookups are broadcast and the pairs are not shuffled.
    """
    start_col, end_col = endpoint_cols
    members = get_network_members(stations)
    counts = count_networks_per_station(stations)
    if n_stations is not None:
        members = broadcast_if_small(members, n_stations)
        counts = broadcast_if_small(counts, n_stations)
    pairs = pairs.filter(col(start_col) != col(end_col))
    pairs = skew_join(pairs, counts.toDF(start_col, "_at_start"), [start_col])
    pairs = skew_join(pairs, counts.toDF(end_col, "_at_end"), [end_col])

    probe_from_start = col("_at_start") <= col("_at_end")
    pairs = pairs.withColumns(
        {
            "_rarer": when(probe_from_start, col(start_col)).otherwise(col(end_col)),
            "_commoner": when(probe_from_start, col(end_col)).otherwise(col(start_col)),
        }
    )
    candidates = skew_join(pairs, members.toDF("network_id", "_rarer"), ["_rarer"])
    matches = skew_join(
        candidates,
        members.toDF("network_id", "_commoner"),
        ["network_id", "_commoner"],
        "left_semi",
    )
    return matches.drop("_at_start", "_at_end", "_rarer", "_commoner")
