"""Helpers for running streaming jobs, either live on an input directory or as a batched backfill of a stored table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trackloom.sources.datasets import Dataset
from trackloom.sources.tables import split_into_batches

# Each row group is read by a single task, and at Parquet's default size it can take minutes to parse.
_ROW_GROUP_BYTES = 4 * 2**20


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that keep a table up to date and resume from their checkpoints after a restart.

    Attributes:
        result: Reads the current contents of the table.
    """

    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, trigger_interval: str = "60 seconds") -> list[StreamingQuery]:
        """Start the queries, polling for new files every ``trigger_interval``."""
        return [
            writer.trigger(processingTime=trigger_interval).start()
            for writer in self.writers
        ]

    def catch_up(self) -> None:
        """Process all currently available files, then stop."""
        queries: list[StreamingQuery] = []
        try:
            queries.extend(
                writer.trigger(availableNow=True).start() for writer in self.writers
            )
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under ``path``, reading at most ``max_files`` per micro-batch."""
    rate_limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(path)
    )


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint: str,
    mode: str = "append",
) -> DataStreamWriter:
    """Call ``process_batch`` on each micro-batch. It must be idempotent, as a batch may be replayed after a crash."""
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(lambda batch_df, _: process_batch(batch_df))


def append_each_batch(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    dataset: Dataset,
    mode: str = "append",
) -> DataStreamWriter:
    """Transform each micro-batch and append it to ``dataset`` exactly once, without reading or listing earlier ones."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not dataset.append_batch(transform(batch_df), batch_id):
            # Streaming state only advances when the batch is evaluated, so force evaluation with a no-op write.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{dataset.path}/_checkpoint"
    )
    return writer.foreachBatch(write_batch)


def backfill(
    history: DataFrame,
    id_col: str,
    folder: str,
    build_job: Callable[[DataFrame, str], StreamJob],
    n_batches: int = 3,
) -> DataFrame:
    """Backfill a new job from a stored table and return its result.

    The table is written to ``<folder>/inbox`` in batches of ascending ``id_col``, and the job resumes from its
    checkpoint for each batch. It can then be started on the same directory to process live files.
    """
    input_dir, job = f"{folder}/inbox", None
    for batch_index, batch_df in enumerate(
        split_into_batches(history, id_col, n_batches)
    ):
        batch_df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{input_dir}/backfill-{batch_index}"
        )
        job = job or build_job(
            read_parquet_stream(history.sparkSession, input_dir, history.schema), folder
        )
        job.catch_up()
    return job.result()
