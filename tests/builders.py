"""Builders for small test inputs. All stations, trains and pages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from trackloom.schemas import TABLE_SCHEMAS

NOW = datetime(2024, 1, 31)

# Defaults for non-nullable columns. Omitted ids auto-increment from 1.
_DEFAULTS = {
    "network_id": 1,
    "run_id": 1,
    "shard_tag": "shard_0_of_1",
    "start_id": 1,
    "end_id": 2,
    "start_station_id": 1,
    "end_station_id": 2,
    "train_no": "1",
    "tier": "net",
    "code": 200,
    "href": "/stops",
    "fetched_at": NOW,
    "written_at": NOW,
    "logged_at": NOW,
}
_AUTO_INCREMENT_COLUMNS = (
    "row_id",
    "page_id",
    "log_id",
    "fetch_id",
    "station_id",
    "stop_seq",
)


def build_table_with_defaults(name: str, rows: Iterable[Mapping]) -> pa.Table:
    records = [
        _DEFAULTS | dict.fromkeys(_AUTO_INCREMENT_COLUMNS, number) | dict(row)
        for number, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[name]))


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_table_with_defaults(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if a single column is requested."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def time_ago(**duration: float) -> datetime:
    return NOW - timedelta(**duration)


def format_time(seconds: int) -> str:
    return f"{seconds // 3600 % 24:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def make_station_rows(*station_ids: int, network_id: int = 1) -> list[dict]:
    return [
        {"network_id": network_id, "station_id": id, "station_name": f"STATION {id}"}
        for id in station_ids
    ]


def ride(
    start: int,
    end: int,
    train_no: str = "1",
    leaves: str | None = None,
    arrives: str | None = None,
    **overrides,
) -> dict:
    """Build a service row."""
    times = {"start_departure_time": leaves, "dest_time": arrives}
    return {
        "start_station_id": start,
        "end_station_id": end,
        "train_no": train_no,
        **times,
        **overrides,
    }


def train_html(
    number: str,
    leaves: str = "06:55:00",
    origin: str = "NORTH GATE",
    labels: str = "Daily COAST RUNNER - EXPRESS TRAIN",
    trailer: str = "Available Classes: <b>2nd Class</b>, 3rd Class</td><td>Train ends at SOUTH BAY at 10:05:00",
) -> str:
    cells = [
        origin,
        "06:50:00",
        leaves,
        "MILL ROAD",
        "09:10:00",
        "SOUTH BAY",
        "10:05:00",
        labels,
    ]
    return f"<tr><td>{'</td><td>'.join(cells)}</td></tr>\n<tr><td>Train No:&nbsp;{number}</td><td>{trailer}</td></tr>"


def make_result_page(
    *trains: str,
    heading: str = "Direct Trains:",
    footer: str = "<h3>Ticket Prices</h3><p>2nd Class 500.00<p>3rd Class 260.00<p>Total Distance: 113.5 km",
) -> str:
    return f"<h3>{heading}</h3><table>{''.join(trains)}</table>{footer}"


def make_response(start: int, end: int, *train_numbers: str, **overrides) -> dict:
    """Build a stored response whose body lists the given trains."""
    return {
        "start_id": start,
        "end_id": end,
        "body": make_result_page(*map(train_html, train_numbers)).encode(),
        **overrides,
    }


def make_stop_page(*stations: str) -> str:
    rows = "".join(
        f"<tr><td>0{n}:00</td><td>0{n}:05</td><td>{name}</td></tr>"
        for n, name in enumerate(stations, 1)
    )
    return f"<table><tr><th>Arrival Time</th><th>Departure Time</th><th>Station</th></tr>{rows}</table>"


def make_card_page(*cards: tuple[str, str]) -> str:
    return "".join(
        f'<div><p>Train No: {number} <a href="{href}">Details</a></p></div>'
        for number, href in cards
    )


def make_station_dropdown(*options: tuple[str, str]) -> str:
    return '<select id="startStation">' + "".join(
        f'<option value="{value}">{label}' for value, label in options
    )
