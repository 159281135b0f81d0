"""Synthetic input tables that exercise the edge cases their schemas allow.

Low-cardinality values produce ties, duplicates and skewed keys. Stations are shared between networks, ids are
sparse and exceed 32 bits, rows are unordered, and every nullable column contains frequent nulls.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from tests.builders import (
    NOW,
    make_card_page,
    make_result_page,
    make_stop_page,
    train_html,
)
from trackloom.schemas import SERVICE_COLUMNS

_HUB_STATION_IDS = [1, 2]
_STATION_IDS = [*_HUB_STATION_IDS, -7, 0, *range(3, 14), 2**40, 2**62]
_STATION_NAMES = [
    "MILL ROAD",
    "Mill  Road ",
    "NORTH GATE",
    "BAY",
    "ÉCLUSE",
    "écluse",
    'A "NEW", HALT',
    "HALT 01",
    " ",
    "",
]
_TRAIN_NUMBERS = [
    "42",
    "042",
    "0042",
    "7",
    "0",
    "000",
    "100",
    "9",
    "15",
    "20",
    "31",
    "12345678901234567890123",
]
_VALID_TIMES = [
    "00:00:00",
    "00:04:59",
    "05:59:59",
    "06:00:00",
    "06:05:00",
    "07:00:00",
    "12:00:00",
    "23:30:00",
    "23:59:59",
]
_INVALID_TIMES = ["24:00:00", "06:60:00", "06:05", "6:05:00", "06:05:00\n", "", "--"]
_AMOUNTS = [
    1.0,
    2.0,
    24.99,
    25.0,
    40.5,
    260.0,
    500.0,
    0.0,
    -3.0,
    100_000.0,
    math.inf,
    math.nan,
]
_DAYS = [
    "Daily",
    "DAILY",
    "Weekdays",
    "mon-fri",
    "Saturday",
    "Sunday",
    "Weekends",
    "Public Holidays",
    " Daily",
]
_SOURCES = [
    "net",
    "net",
    "cache-new",
    "cache-old",
    "skip-recent",
    "timeout",
    "timeout",
    "http",
    "error",
    "NET",
]
_AGES = [timedelta(days=days) for days in (-1, 0, 7, 7, 14, 20)]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, values: list) -> object:
        return None if self.random() < 0.12 else self.choice(values)

    def ids(self, n: int) -> list[int]:
        return self.sample(range(-40_000, 200_000), n)

    def moment(self) -> datetime:
        return (
            NOW
            - self.choice(_AGES)
            + timedelta(seconds=self.choice([-1, 0, 0, 1, 300, 301, 600, 4000]))
        )

    def pair(self, start_col: str, end_col: str) -> dict:
        station_ids = (
            (1, 3)
            if self.random() < 0.3
            else (self.choice([1, *_STATION_IDS]), self.choice([99, *_STATION_IDS]))
        )
        return dict(zip((start_col, end_col), station_ids))

    def time(self) -> str | None:
        return self.maybe(_VALID_TIMES * 4 + _INVALID_TIMES)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 3)
        return self.sample(rows, len(rows))

    def result_html(self) -> str | None:
        labels = [
            "Sundays",
            "daily Intercity EXPRESS TRAIN",
            "Mon-Fri - ",
            "MIXMIXEDED",
            "Saturday and Sunday STAR",
        ]
        trailers = [
            "",
            "Available Classes: Train ends at O'SHEA at 10:05:00",
            "x" * 580 + " Available Classes: 1st",
        ]
        notices = [
            "",
            "",
            "<!-- Train No: 5 -->",
            "<p>1 < 2 &amp;amp; &lt;b&gt; &#x1F686; ",
            "\U0001f686 words " * 130,
        ]
        fares = [
            "1st Class 1,200.00 3RD CLASS 40.",
            "1st Class 2nd Class 90",
            "3rd Class 1,2345.5",
            "3rd Class 41",
        ]
        trains = [
            self.choice(notices)
            + train_html(
                self.choice(_TRAIN_NUMBERS),
                self.choice(_VALID_TIMES),
                self.choice(_STATION_NAMES),
                self.choice(labels),
                **({"trailer": self.choice(trailers)} if self.random() < 0.4 else {}),
            )
            for _ in range(self.choice([0, 1, 1, 2, 3, 14]))
        ]
        heading = self.choice(["Ticket\n Prices", "Ticket Prices", "TICKET PRICES"])
        footer = f"<h3 title='a > b'>{heading}</h3>{self.choice(fares)} total distance:{self.choice(['5', '7.5 '])}KM"
        return self.maybe(
            [make_result_page(*trains, footer=footer)] * 6
            + ["", "train no:1Train No: 2"]
        )

    def stations(self) -> list[dict]:
        keys = [
            (network, id)
            for network in range(1, 12)
            for id in _HUB_STATION_IDS + self.choices(_STATION_IDS, k=network % 5)
        ]
        keys += [(12, 5), (12, 5)] + [
            (13, id) for id in self.choices(_STATION_IDS[4:12], k=22)
        ]
        return [
            {
                "row_id": row_id,
                "network_id": network,
                "station_id": id,
                "station_name": self.maybe(_STATION_NAMES),
            }
            for row_id, (network, id) in zip(self.ids(len(keys)), keys)
        ]

    def form_pages(self) -> list[dict]:
        def make_form_html() -> str:
            values = ["-1", "", " 7 ", "n/a", "1.5", "9" * 20, *map(str, _STATION_IDS)]
            labels = ["--- Select ---", "&nbsp;B &amp; B ", *_STATION_NAMES]
            options = (
                f'<option value="{self.choice(values)}">{self.choice(labels)}</option>'
                for _ in range(25)
            )
            return f'<select id="startStation">{"".join(options)}</select>'

        return [
            {
                "page_id": page_id,
                "network_id": self.randint(1, 15),
                "fetched_at": self.moment(),
                "code": self.maybe([200, 399, 400]),
                "html": self.maybe([make_form_html()]),
            }
            for page_id in self.ids(40)
        ]

    def crawl_log(self) -> list[dict]:
        return [
            {
                "log_id": log_id,
                "run_id": self.choice([1, 1, 2, 3]),
                "shard_tag": self.choice(
                    [
                        "shard_0_of_2",
                        "shard_1_of_2",
                        f"shard_{self.randrange(40)}_of_40",
                    ]
                ),
                "logged_at": self.maybe(
                    [self.moment() - timedelta(days=self.choice([0, 0, 9]))]
                ),
                **{
                    name: self.maybe([id])
                    for name, id in self.pair("start_id", "end_id").items()
                },
                "rows_written": self.maybe([0, 0, 1, 2, -1]),
                "source": self.maybe(_SOURCES),
            }
            for log_id in self.ids(600)
        ]

    def page_store(self) -> list[dict]:
        def make_body() -> bytes | None:
            html = self.result_html()
            return (
                None
                if html is None
                else html.encode(self.choice(["utf-8", "iso-8859-1"]), "replace")
            )

        return [
            {
                "fetch_id": fetch_id,
                **self.pair("start_id", "end_id"),
                "tier": self.choice(["old", "current", "current", "net", "net", "OLD"]),
                "store_index": self.maybe([-1, 0, 1, 3, 4]),
                "fetched_at": self.moment(),
                "code": self.maybe([200, 200, 399, 400]),
                "error_kind": self.choice([None] * 6 + ["read_timeout", "tls"]),
                "elapsed": self.maybe(_AMOUNTS),
                "body": make_body(),
            }
            for fetch_id in self.ids(600)
        ]

    def route_pages(self) -> list[dict]:
        pair_cols = ("start_station_id", "end_station_id")
        pages = [
            {
                "page_id": page_id,
                **self.pair(*pair_cols),
                "fetched_at": self.moment(),
                "html": self.result_html(),
            }
            for page_id in self.ids(150)
        ]
        return self.with_copies(pages)

    def service_rows(self) -> list[dict]:
        def make_value(column: str) -> object:
            if column.endswith("time"):
                return self.time()
            if column.endswith(("_rs", "_km")):
                return self.maybe(_AMOUNTS)
            return self.maybe(
                _DAYS
                if column == "frequency"
                else ["STAR train no: 5", *_STATION_NAMES]
            )

        variants = [
            {column: make_value(column) for column in SERVICE_COLUMNS}
            for _ in range(120)
        ]
        return [
            self.choice(variants[:2] * 40 + variants)
            | self.pair("start_station_id", "end_station_id")
            | {
                "row_id": row_id,
                "shard_tag": self.choice(["shard_0_of_2", "shard_1_of_2"]),
                "written_at": self.moment(),
                "train_no": self.choice(_TRAIN_NUMBERS),
            }
            for row_id in self.ids(400)
        ]

    def crawl_files(self) -> list[dict]:
        def make_csv(columns: dict[str, list[str]]) -> str | None:
            header = self.sample(
                list(columns), len(columns) - self.choice([0, 0, 0, 1])
            )
            lines = [",".join(header)]
            for _ in range(self.choice([0, 30, 30])):
                line = ",".join(self.choice(columns[name]) for name in header)
                truncated_line = line[: self.randrange(len(line) + 1)]
                lines.append(
                    self.choice([line] * 6 + ["", lines[0], f"{line},", truncated_line])
                )
            return self.maybe([self.choice(["\n", "\r\n"]).join(lines)] * 8 + [""])

        ids = ["1", "2", '"2"', "-3", str(2**40)] * 3 + ["", "x", "1.0", "9" * 20]
        texts = ["", " padded ", '"a, b"', '"a ""b"" c"', '""', 'a"b', "É\\"]
        timestamps = [
            "2024-01-30T23:59:59",
            "2024-02-30T00:00:00",
            "2024-01-30 10:00:00",
            "2024-01-30",
            "",
        ]
        log_columns = {
            "timestamp": timestamps,
            "start_id": ids,
            "end_id": ids,
            "rows_written": ids,
            "source": texts,
        }
        columns_by_file = {
            "stations.csv": {"station_id": ids, "station_name": texts},
            "completed_pairs.{tag}.csv": log_columns,
            "completed_pairs.csv": log_columns,
            "services.{tag}.partial.csv": {
                "start_station_id": ids,
                "end_station_id": ids,
                "train_no": [*_TRAIN_NUMBERS, "", "4 2", "-1"],
                "train_name": texts,
                "price_3rd_rs": ["", "free", "40", "40.5"],
                "remark": texts,
            },
            "services.{tag}.csv": {
                "start_station_id": ids,
                "end_station_id": ids,
                "train_no": _TRAIN_NUMBERS,
            },
        }
        return [
            {
                "file_path": f"net {tag}+%41/{name.format(tag=tag)}",
                "content": make_csv(columns),
            }
            for tag in (f"shard_{index}_of_16" for index in (0, 1, 2, 10, 11, 15))
            for name, columns in columns_by_file.items()
        ]

    def stop_routes(self) -> list[dict]:
        return [self.pair("start_id", "end_id") for _ in range(60)]

    def card_pages(self) -> list[dict]:
        def make_html() -> str:
            return make_card_page(
                *(
                    (self.choice(_TRAIN_NUMBERS), f"/{self.randrange(25)}")
                    for _ in range(self.randrange(4))
                )
            )

        return [
            {
                "page_id": id,
                **self.pair("start_id", "end_id"),
                "html": self.maybe([make_html()]),
            }
            for id in self.ids(40)
        ]

    def stop_pages(self) -> list[dict]:
        def make_html() -> str:
            legend = "<table><tr><td>R</td><td>request</td><td>stop</td></tr></table>"
            stops = make_stop_page(
                *self.choices([*_STATION_NAMES, "STATION"], k=self.randrange(5))
            )
            return self.choice(
                [
                    stops,
                    stops,
                    stops + legend,
                    legend + stops,
                    legend,
                    f"<!--{stops}-->{legend}",
                ]
            )

        pages = [
            {
                "page_id": id,
                "train_no": self.choice(_TRAIN_NUMBERS),
                "href": f"/{id % 20}",
                "html": self.maybe([make_html()]),
            }
            for id in self.ids(60)
        ]
        return self.with_copies(pages)

    def stop_rows(self) -> list[dict]:
        visits = [
            {
                "visit_id": visit_id,
                "network_id": self.choice([4, 13, 13, 50]),
                "train_no": self.choice(_TRAIN_NUMBERS[:-2]),
            }
            for visit_id in self.ids(30)
        ]
        stops = [
            visit
            | {
                "stop_seq": seq,
                "arrival": self.time(),
                "departure": self.time(),
                "station": self.maybe(_STATION_NAMES),
            }
            for visit in visits
            for seq in self.ids(self.choice([1, 5, 12]))
        ]
        return self.with_copies(stops)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    table_builders = [
        generator.form_pages,
        generator.stations,
        generator.crawl_log,
        generator.page_store,
        generator.route_pages,
        generator.service_rows,
        generator.crawl_files,
        generator.stop_routes,
        generator.card_pages,
        generator.stop_pages,
        generator.stop_rows,
    ]
    return {builder.__name__: builder() for builder in table_builders}
