"""Explicit schemas and key columns. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
TEXT, BYTES = StringType(), BinaryType()
DATE, LOCAL_TIME = DateType(), TimestampNTZType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Key columns for a station pair in crawl data, a station pair in service rows, and a service (one train on one pair).
PAIR_KEY = ["start_id", "end_id"]
SERVICE_PAIR_KEY = ["start_station_id", "end_station_id"]
SERVICE_KEY = ["train_no", *SERVICE_PAIR_KEY]

# Maps each fare class to its price column in service rows, highest class first.
PRICE_COLUMNS = {"1st": "price_1st_rs", "2nd": "price_2nd_rs", "3rd": "price_3rd_rs"}

SERVICE_SCHEMA = record(
    start_station_id=LONG,
    end_station_id=LONG,
    start_station_name=TEXT,
    end_station_name=TEXT,
    train_no=TEXT,
    available_classes=TEXT,
    train_ends_at=TEXT,
    train_ends_time=TEXT,
    your_station=TEXT,
    start_arrival_time=TEXT,
    start_departure_time=TEXT,
    dest_station=TEXT,
    dest_time=TEXT,
    end_arrival_time=TEXT,
    frequency=TEXT,
    train_name=TEXT,
    train_type=TEXT,
    price_1st_rs=DOUBLE,
    price_2nd_rs=DOUBLE,
    price_3rd_rs=DOUBLE,
    total_distance_km=DOUBLE,
)
SERVICE_COLUMNS = SERVICE_SCHEMA.fieldNames()

LOG_ENTRY_SCHEMA = record(
    logged_at=LOCAL_TIME, start_id=LONG, end_id=LONG, rows_written=LONG, source=TEXT
)
STOP_SCHEMA = record(arrival=TEXT, departure=TEXT, station=TEXT)
STOP_LIST_TYPE = ArrayType(STOP_SCHEMA)

TABLE_SCHEMAS = {
    "form_pages": record(
        page_id=LONG, network_id=LONG, fetched_at=LOCAL_TIME, code=LONG, html=TEXT
    ),
    "stations": record(
        row_id=LONG, network_id=LONG, station_id=LONG, station_name=TEXT
    ),
    "crawl_log": record(
        record(log_id=LONG, run_id=LONG, shard_tag=TEXT), LOG_ENTRY_SCHEMA
    ),
    "page_store": record(
        fetch_id=LONG,
        start_id=LONG,
        end_id=LONG,
        tier=TEXT,
        store_index=LONG,
        fetched_at=LOCAL_TIME,
        code=LONG,
        error_kind=TEXT,
        elapsed=DOUBLE,
        body=BYTES,
    ),
    "route_pages": record(
        page_id=LONG,
        start_station_id=LONG,
        end_station_id=LONG,
        fetched_at=LOCAL_TIME,
        html=TEXT,
    ),
    "service_rows": record(
        record(row_id=LONG, shard_tag=TEXT, written_at=LOCAL_TIME), SERVICE_SCHEMA
    ),
    "crawl_files": record(file_path=TEXT, content=TEXT),
    "stop_routes": record(start_id=LONG, end_id=LONG),
    "card_pages": record(
        page_id=LONG, start_id=LONG, end_id=LONG, fetched_at=LOCAL_TIME, html=TEXT
    ),
    "stop_pages": record(
        page_id=LONG, train_no=TEXT, href=TEXT, fetched_at=LOCAL_TIME, html=TEXT
    ),
    "stop_rows": record(
        record(visit_id=LONG, stop_seq=LONG, network_id=LONG, train_no=TEXT),
        STOP_SCHEMA,
    ),
    "networks": record(
        network_id=LONG,
        operator_name=TEXT,
        operator_url=TEXT,
        time_zone=TEXT,
        currency=TEXT,
    ),
    "station_locations": record(station_id=LONG, lat=DOUBLE, lon=DOUBLE),
    "public_holidays": record(network_id=LONG, holiday_date=DATE, holiday_name=TEXT),
}
