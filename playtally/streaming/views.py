"""Streaming views of the predictions, updated incrementally as new rows arrive."""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.missing import nullify_non_finite
from playtally.operators import live
from playtally.operators.cleaning import filter_valid_event_times
from playtally.operators.reconcile import latest_per_game
from playtally.schemas import LIVE_VIEW_SCHEMA, PREDICTION_SCHEMA
from playtally.sources.tables import create_file_stream_reader
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import Location
from playtally.storage.partitions import BatchPartitionedTable, PartitionedTable
from playtally.storage.tables import create_empty_df
from playtally.streaming.job import (
    StreamJob,
    for_each_batch,
    get_last_committed_batch_id,
    get_table_folder,
)

# Refresh interval of the live report.
REFRESH_SECONDS = 2


def maintain_live_view(predictions: DataFrame, folder: Location) -> StreamJob:
    """Publish the latest rows, row count and latest event time together after each micro-batch.

    Each batch writes its view to a separate partition, which also holds the job's entire state. A
    refresh reads only the previous view and the new batch, so its cost does not grow with history.
    """
    view_table = BatchPartitionedTable(get_table_folder(folder), LIVE_VIEW_SCHEMA)

    def refresh_view(batch_df: DataFrame, batch_id: int) -> None:
        view_table.write(
            live.update_live_view(view_table.read(batch_id - 1), batch_df), batch_id
        )

    def read_view() -> DataFrame:
        return view_table.read(get_last_committed_batch_id(folder))

    interval = f"{REFRESH_SECONDS} seconds"
    return for_each_batch(
        predictions, "append", refresh_view, folder, read_view, interval=interval
    )


def maintain_latest_per_game(
    predictions: DataFrame, folder: Location, n_buckets: int = 32
) -> StreamJob:
    """Upsert the latest prediction with a valid event time for each title and platform.

    The table has one row per key and is hash-partitioned by key, so ``n_buckets`` must not change
    once it exists. A batch rewrites only the buckets containing its keys. Rows are compared by
    event time, so late data and replayed batches are safe.
    """
    valid_df = filter_valid_event_times(
        predictions.filter(col("game_name").isNotNull())
    ).select(PREDICTION_SCHEMA.names)
    bucket = pmod(F.hash("game_name", "platform"), lit(n_buckets))
    bucketed_df = nullify_non_finite(valid_df).withColumn("bucket", bucket)
    table = PartitionedTable(get_table_folder(folder), bucketed_df.schema, "bucket")
    upsert = partial(table.upsert, combine=latest_per_game)
    return for_each_batch(
        bucketed_df, "append", upsert, folder, lambda: table.read().drop("bucket")
    )


class ReportWatcher:
    """Context manager that serves live reports on a table a stream is appending to.

    A single streaming query applies each new commit in full to a live view under ``folder``.
    Reports are empty until the table exists. Resetting the table also resets the view.
    """

    def __init__(
        self, table: CatalogTable, folder: Location, seconds: float = REFRESH_SECONDS
    ):
        self._table = table
        self._folder = folder
        self._seconds = seconds
        self._followed: str | None = None
        self._job: StreamJob | None = None
        self._query: StreamingQuery | None = None

    def __enter__(self) -> ReportWatcher:
        return self

    def __exit__(self, *_) -> None:
        self._stop()

    def __iter__(self) -> Iterator[DataFrame]:
        """Yield one report per refresh interval, indefinitely."""
        while True:
            next_refresh = time.monotonic() + self._seconds
            yield self.report()
            time.sleep(max(0.0, next_refresh - time.monotonic()))

    def report(self, *, catch_up: bool = False) -> DataFrame:
        """Return the latest report, first processing all pending commits if ``catch_up`` is set."""
        generation = self._table.generation()
        if generation is None:
            return live.build_view_report(
                create_empty_df(self._folder.spark, LIVE_VIEW_SCHEMA)
            )
        if generation.name != self._followed:
            self._follow(generation)
        if catch_up:
            self._query.processAllAvailable()
        if error := self._query.exception():
            raise error
        return live.build_view_report(self._job.read())

    def _follow(self, generation: Location) -> None:
        self._stop()
        spark, table = generation.spark, self._table
        if table.is_plain_files:
            stream_df = (
                create_file_stream_reader(spark, table.schema)
                .format(table.format)
                .load(generation.uri)
            )
        else:
            stream_df = spark.readStream.table(table.name)
        self._job = maintain_live_view(stream_df, self._folder / generation.name)
        self._query = self._job.start(f"{self._seconds} seconds")
        self._followed = generation.name

    def _stop(self) -> None:
        if self._query is not None:
            self._query.stop()
