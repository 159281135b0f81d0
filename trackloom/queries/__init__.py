"""Built-in queries. Each takes a Spark session and the input table directory, and returns a DataFrame.

They run the library's jobs with the settings in :mod:`trackloom.queries.defaults`. Jobs that publish data write
to a new directory under ``spark.checkpoint.dir``. To override the directory or the settings, call the job directly
or use the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackloom.queries import (
    crawl,
    files,
    pages,
    services,
    stations,
    stops,
    streams,
    timetable,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            stations,
            crawl,
            pages,
            files,
            services,
            stops,
            timetable,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
