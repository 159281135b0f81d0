"""The command line: ``python -m trackloom <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackloom.models.fare import learn_fares
from trackloom.models.pair_yield import learn_pair_yield
from trackloom.models.store import ModelStore
from trackloom.models.train_type import learn_train_types
from trackloom.operators.crawl_log import SUCCESS_SOURCES
from trackloom.operators.extraction import PageRules
from trackloom.operators.pair_counts import compute_shard_workload
from trackloom.plans.catalog import CatalogJob
from trackloom.plans.crawl_setup import publish_requests, reshard_cache
from trackloom.plans.refresh import TimetableRefresh
from trackloom.plans.route_crawl import RouteCrawl, rebuild_offline
from trackloom.plans.service_tables import (
    Recrawl,
    ValidationJob,
    current_services,
    publish_repaired_services,
    publish_page_services,
)
from trackloom.plans.shards import (
    ShardFinalizer,
    audit_files_by_pattern,
    merge_crawl,
    merge_shard_files,
)
from trackloom.plans.stop_export import OtherFiling, StopExport, latest_stop_tables
from trackloom.plans.stop_routes import selected_routes_dataset, publish_route_cover
from trackloom.plans.transit_feed import (
    FeedInputs,
    FeedSettings,
    build_feed,
    build_feed_manifest,
    publish_feed,
)
from trackloom.queries import all_queries
from trackloom.schemas import TABLE_SCHEMAS
from trackloom.session import build_session
from trackloom.settings import CrawlSettings
from trackloom.sources.crawl_files import read_log_files, read_station_table
from trackloom.sources.datasets import Commits, Dataset
from trackloom.sources.listing import NoFilesFound
from trackloom.sources.page_stores import read_previous_stores
from trackloom.sources.tables import read_optional_table, read_pages, read_table
from trackloom.sources.text_files import UnreadableFiles
from trackloom.streaming import log_streams, page_streams
from trackloom.streaming.jobs import read_parquet_stream

# Each streaming job, and the table whose rows arrive in its inbox.
STREAMS = {
    "services": (page_streams.unseen_services, "route_pages"),
    "fare-changes": (page_streams.fare_changes, "route_pages"),
    "stop-tables": (page_streams.stop_tables, "stop_pages"),
    "counters": (log_streams.live_counters, "crawl_log"),
    "pair-state": (log_streams.pair_state, "crawl_log"),
    "failure-windows": (log_streams.failure_windows, "crawl_log"),
    "shard-sessions": (log_streams.shard_sessions, "crawl_log"),
}

# Each model, and the tables that it learns from.
MODELS = {
    "fare": (learn_fares, ["service_rows"]),
    "train-type": (learn_train_types, ["service_rows"]),
    "pair-yield": (learn_pair_yield, ["stations", "crawl_log"]),
}

# The stored table that each kind of load updates.
UPSERTS = {"service_rows": current_services, "stop_rows": latest_stop_tables}


@dataclass(frozen=True)
class Commands:
    """One method per command. Its docstring is the command's help."""

    spark: SparkSession
    args: argparse.Namespace

    def catalog(self) -> None:
        """Publish each network's station catalog from its saved search form."""
        print(CatalogJob(self.spark, self.args.output).run(self._table("form_pages")))

    def plan(self) -> None:
        """Write the requests for all pairs that are due, one folder per shard."""
        crawl = RouteCrawl(
            self.spark, self.args.crawl or self.args.output, self.args.settings
        )
        publish_requests(
            self._stations(),
            crawl.history(self._history()),
            self.args.settings,
            self.args.output,
        )

    def workload(self) -> None:
        """Publish how many pairs each shard would be dealt and would have to fetch, without listing them."""
        crawl = RouteCrawl(
            self.spark, self.args.crawl or self.args.output, self.args.settings
        )
        counts = compute_shard_workload(
            self._stations(), crawl.history(self._history()), self.args.settings
        )
        report = Dataset(
            self.spark, f"{self.args.output}/workload", counts.schema, "csv"
        )
        report.replace(counts)
        report.read().orderBy("shard_tag").show(self.args.shards, truncate=False)

    def crawl(self) -> None:
        """Run the resumable route crawl over stored responses."""
        crawl = RouteCrawl(
            self.spark, self.args.output, self.args.settings, self._rules()
        )
        crawl.run(self._stations(), self._store(), self._history())
        crawl.report.read().orderBy("shard_tag").show(self.args.shards, truncate=False)

    def offline(self) -> None:
        """Rebuild the service table from cached pages alone."""
        rebuild_offline(
            self._stations(),
            self._store(),
            self.args.settings,
            self.args.output,
            self._rules(),
        )

    def reshard(self) -> None:
        """Fold all cached responses into one store per shard."""
        reshard_cache(
            self._stations(), self._store(), self.args.settings, self.args.output
        )

    def extract(self) -> None:
        """Publish the service table from result pages."""
        publish_page_services(
            self._pages("route_pages"),
            self._table("stations"),
            self.args.output,
            self._rules(),
        )

    def recrawl(self) -> None:
        """Add the trains on new result pages to the rows of earlier runs."""
        job = Recrawl(self._table("service_rows"), self.args.output, self._rules())
        job.append(self._pages("route_pages"), self._table("stations"))
        job.finalize()

    def finalize(self) -> None:
        """Turn each shard's appended rows into its final CSV."""
        job = ShardFinalizer(self.spark, self.args.output)
        job.run(self._table("service_rows"))
        job.unique_rows.read().orderBy("shard_tag").show(100, truncate=False)

    def merge(self) -> None:
        """Merge shard CSV files into one deduplicated service table."""
        if self.args.crawl:
            merge_crawl(
                self.spark, self.args.crawl, self.args.output, self.args.keep_last
            )
        else:
            merge_shard_files(
                self.spark,
                self.args.pattern,
                self.args.output,
                self.args.keep_last,
                self.args.account,
            )

    def account(self) -> None:
        """Publish, for every file that a pattern matches, how many lines a merge would reject, drop and keep."""
        counts = audit_files_by_pattern(
            self.spark, self.args.pattern, self.args.keep_last
        )
        report = Dataset(
            self.spark, f"{self.args.output}/merge_report", counts.schema, "csv"
        )
        report.replace(counts)
        report.read().orderBy("file_path").show(100, truncate=False)

    def validate(self) -> None:
        """Split service rows into clean and quarantined ones."""
        ValidationJob(self.spark, self.args.output).run(
            self._table("service_rows"), self._table("stations")
        )

    def repair(self) -> None:
        """Publish the service table with faulty times and labels taken from the same train's other rows."""
        publish_repaired_services(self._table("service_rows"), self.args.output)

    def upsert(self) -> None:
        """Apply a load of service rows or stop rows to the stored table of the newest ones."""
        UPSERTS[self.args.table](self.spark, self.args.output).upsert(
            self._table(self.args.table)
        )

    def cover(self) -> None:
        """Choose few routes that show every train without a stop table, for the stops command in the same folder."""
        publish_route_cover(
            self._table("service_rows"), self._table("stop_rows"), self.args.output
        )

    def stops(self) -> None:
        """Export the stop tables of the trains on the chosen routes."""
        export = StopExport(self.spark, self.args.output, self.args.shared_digits)
        export.run(self._routes(), self._pages("card_pages"), self._pages("stop_pages"))

    def refresh(self) -> None:
        """Run catalog, crawl, merge and stop export; repeat it with the same --now to resume."""
        TimetableRefresh(
            self.spark, self.args.input, self.args.output, self.args.settings
        ).run().show()

    def feed(self) -> None:
        """Publish the timetable as a GTFS-style feed."""
        args = self.args
        settings = FeedSettings(
            args.valid_from,
            agency_name=args.agency,
            time_zone=args.zone,
            currency=args.currency,
        )
        feed = build_feed(FeedInputs.read(self.spark, args.input), settings)
        build_feed_manifest(publish_feed(feed, args.output)).show()

    def stream(self) -> None:
        """Keep a table current from Parquet files that arrive in an inbox."""
        build, table = STREAMS[self.args.job]
        if build is page_streams.unseen_services:
            build = partial(build, stations=self._table("stations"))
        job = build(
            read_parquet_stream(
                self.spark, self.args.inbox, TABLE_SCHEMAS[table], self.args.max_files
            ),
            self.args.output,
        )
        if self.args.every is None:
            job.catch_up()
        else:
            job.start(self.args.every)
            self.spark.streams.awaitAnyTermination()

    def learn(self) -> None:
        """Fit and save a model, and publish its predictions."""
        learn, tables = MODELS[self.args.model]
        predictions = learn(
            *map(self._table, tables),
            ModelStore(self.spark, f"{self.args.output}/model"),
        )
        Dataset(
            self.spark, f"{self.args.output}/predictions", predictions.schema
        ).replace(predictions)

    def query(self) -> None:
        """Run a ready-made query, and show its first rows or store all of them as Parquet."""
        result = all_queries()[self.args.name](self.spark, self.args.input)
        if self.args.output:
            print(Dataset(self.spark, self.args.output, result.schema).replace(result))
        else:
            result.show(truncate=40)

    def folders(self) -> None:
        """Print the folders that make up a published dataset now, for tools other than Spark."""
        print(*Commits(self.spark, self.args.dataset).current_folders(), sep="\n")

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.input, name)

    def _pages(self, name: str) -> DataFrame:
        return read_pages(self.spark, self.args.input, name)

    def _stations(self) -> DataFrame:
        if self.args.station_files:
            return read_station_table(
                self.spark,
                self.args.station_files,
                f"{self.args.output}/rejected_station_lines",
            )
        catalog = CatalogJob(self.spark, self.args.catalog or self.args.output)
        if catalog.stations.version():
            return catalog.station_table()
        if self.args.catalog:
            raise NoFilesFound(f"no catalog has been published in {self.args.catalog}")
        return self._table("stations")

    def _routes(self) -> DataFrame:
        if self.args.route:
            return self.spark.createDataFrame(
                self.args.route, TABLE_SCHEMAS["stop_routes"]
            )
        cover = selected_routes_dataset(self.spark, self.args.output)
        return cover.read() if cover.version() else self._table("stop_routes")

    def _history(self) -> DataFrame:
        if not self.args.log_files:
            return read_optional_table(self.spark, self.args.input, "crawl_log")
        return read_log_files(
            self.spark, self.args.log_files, f"{self.args.output}/rejected_log_lines"
        )

    def _store(self) -> DataFrame:
        store = self._pages("page_store")
        if not self.args.earlier_cache:
            return store
        return store.unionByName(
            read_previous_stores(
                self.spark, self.args.earlier_cache, self.args.earlier_shards
            )
        )

    def _rules(self) -> PageRules:
        return PageRules(
            self.args.nearest_row, self.args.strict_fares, self.args.wide_names
        )


def _route(text: str) -> tuple[int, int]:
    start, _, end = text.partition(":")
    return int(start), int(end)


def _input(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder with the input tables")


def _output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder to publish into")


def _run_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the run's clock in local time (default: now)",
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=1,
        help="number of shards that the pairs are dealt out to",
    )
    parser.add_argument(
        "--earlier-shards",
        type=int,
        default=0,
        help="reuse the caches of a run with this many shards",
    )
    parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="let only successes make a pair count as done",
    )
    parser.add_argument(
        "--search-url",
        default=CrawlSettings.search_url,
        help="address of the site's search page",
    )


def _one_shard(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--shard-index", type=int, help="work on this shard only")


def _station_source(parser: argparse.ArgumentParser) -> None:
    described = "By default the catalog in the output folder, or without one the stations table."
    source = parser.add_argument_group(
        "stations", described
    ).add_mutually_exclusive_group()
    source.add_argument("--catalog", help="the output folder of the catalog command")
    source.add_argument("--station-files", help="pattern of station CSV files")


def _earlier_cache(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--earlier-cache",
        help="root of an earlier run's stores, as the reshard command writes them",
    )


def _log_files(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--log-files",
        help="pattern of resume log CSV files to use instead of the crawl_log table",
    )


def _keep_last(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--keep-last",
        action="store_true",
        help="let the last row of a key win, not the first",
    )


def _page_rules(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--nearest-row",
        action="store_true",
        help="never read a neighbouring train's row or trailer",
    )
    parser.add_argument(
        "--strict-fares",
        action="store_true",
        help="read fares below their heading, with commas",
    )
    parser.add_argument(
        "--wide-names",
        action="store_true",
        help="allow accents and digits in station names",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trackloom", description="Turn crawled timetable pages into tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared_options: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        added = commands.add_parser(command.__name__, help=summary, description=summary)
        added.set_defaults(command=command)
        for add_options in shared_options:
            add_options(added)
        return added

    add(Commands.catalog, _input, _output)
    for command in (Commands.plan, Commands.workload):
        plan = add(
            command,
            _input,
            _output,
            _run_settings,
            _one_shard,
            _station_source,
            _log_files,
        )
        plan.add_argument(
            "--crawl",
            help="the folder of a crawl whose log also counts (default: the output folder)",
        )
    crawl_sources = (_station_source, _earlier_cache)
    add(
        Commands.crawl,
        _input,
        _output,
        _run_settings,
        _one_shard,
        *crawl_sources,
        _log_files,
        _page_rules,
    )
    add(Commands.offline, _input, _output, _run_settings, *crawl_sources, _page_rules)
    add(Commands.reshard, _input, _output, _run_settings, _one_shard, *crawl_sources)
    add(Commands.extract, _input, _output, _page_rules)
    add(Commands.recrawl, _input, _output, _page_rules)
    add(Commands.finalize, _input, _output)
    add(Commands.validate, _input, _output)
    add(Commands.repair, _input, _output)
    add(Commands.cover, _input, _output)
    add(Commands.refresh, _input, _output, _run_settings)
    add(Commands.upsert, _input, _output).add_argument("table", choices=UPSERTS)
    add(Commands.learn, _input, _output).add_argument("model", choices=MODELS)

    any_pattern = "a shell pattern; ** stands for any number of folders"
    add(Commands.account, _output, _keep_last).add_argument("pattern", help=any_pattern)
    merge = add(Commands.merge, _output, _keep_last)
    merge.add_argument(
        "--account",
        action="store_true",
        help="also publish what became of each file's lines",
    )
    shards = merge.add_mutually_exclusive_group(required=True)
    shards.add_argument("pattern", nargs="?", help=any_pattern)
    shards.add_argument(
        "--crawl",
        help="instead of a pattern, the output folder of the crawl or finalize command",
    )

    stops = add(Commands.stops, _input, _output)
    by_default = "default: the routes that cover chose in the output folder, or else the table stop_routes"
    stops.add_argument(
        "--route", type=_route, action="append", metavar="START:END", help=by_default
    )
    stops.add_argument(
        "--shared-digits",
        type=int,
        help="for a new export; 0 gives every train its own folder",
    )

    feed = add(Commands.feed, _input, _output)
    feed.add_argument("--valid-from", type=date.fromisoformat, default=date.today())
    feed.add_argument("--agency", default=FeedSettings.agency_name)
    feed.add_argument("--zone", default=FeedSettings.time_zone)
    feed.add_argument(
        "--currency", help="for networks that name none (default: they get no fares)"
    )

    stream = add(Commands.stream, _output)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--input",
        default=".",
        help="folder with the stations table, for the services job",
    )
    stream.add_argument("--max-files", type=int, help="most files per batch")
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '60 seconds' (default: catch up and stop)",
    )

    query = add(Commands.query, _input)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("--output", help="folder to store the result in")

    add(Commands.folders).add_argument(
        "dataset", help="a folder that holds _commits, such as out/crawl/final"
    )
    return parser


def _build_crawl_settings(args: argparse.Namespace) -> CrawlSettings:
    return CrawlSettings(
        now=args.now or datetime.now().replace(microsecond=0),
        shards=args.shards,
        shard_index=getattr(args, "shard_index", None),
        earlier_shards=args.earlier_shards,
        done_sources=SUCCESS_SOURCES if args.retry_failed else None,
        search_url=args.search_url,
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is Commands.merge and args.account and args.crawl:
        parser.error("--account needs a file pattern")
    if "shards" in args:
        try:
            args.settings = _build_crawl_settings(args)
        except ValueError as error:
            parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("trackloom").setLevel(logging.INFO)
    try:
        args.command(Commands(SparkSession.getActiveSession() or build_session(), args))
    except (NoFilesFound, OtherFiling, UnreadableFiles) as error:
        print(f"trackloom: {error}", file=sys.stderr)
        return 1
    return 0
