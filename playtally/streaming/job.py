"""A streaming job that bundles a query, sink and checkpoint, with factories for common sinks."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playtally.errors import StorageError
from playtally.storage.catalog import SINK_METADATA_DIR, CatalogTable
from playtally.storage.folders import Location

DEFAULT_INTERVAL = "5 seconds"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Settings for state that grows with the feed: RocksDB stores it on disk instead of the heap.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only used for monitoring, and tracking it adds a read to every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# Use few partitions for state of a few thousand rows, since each writes a file per batch.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "16"}

# Serialize query startup so that one query cannot inherit another's session settings.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. Each run resumes from the checkpoint at ``progress``.

    ``read`` returns the current output. For plain file output, ``written`` is a path that exists
    once files have been written. ``settings`` are defaults for keys not set in the session.
    """

    writer: DataStreamWriter
    progress: Location
    written: Location | None
    read: Callable[[], DataFrame]
    interval: str = DEFAULT_INTERVAL
    settings: Mapping[str, str] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Run the query in the background with a processing-time trigger until stopped."""
        return self._start(
            self.writer.trigger(processingTime=interval or self.interval)
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query and return the output."""
        query = self._start(self.writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _require_matching_progress(self) -> None:
        """Raise if the output and checkpoint are inconsistent.

        A missing checkpoint would hide new batches, and missing output would lose old ones.
        """
        if self.written.exists():
            is_consistent = self.progress.exists()
        else:
            is_consistent = not (self.progress / "commits").names()
        if not is_consistent:
            raise StorageError(
                f"Of the output at {self.written.uri} and its progress at {self.progress.uri}, "
                "only one is left. Going on would lose records; restore it or reset both."
            )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        if self.written is not None:
            self._require_matching_progress()
        with _start_lock, _apply_default_settings(
            self.progress.spark, self.settings or {}
        ):
            return self._launch(writer.option("checkpointLocation", self.progress.uri))

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.start()


@dataclass(frozen=True, kw_only=True)
class _TableJob(StreamJob):
    table_name: str

    def _launch(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.toTable(self.table_name)


def get_table_folder(folder: Location) -> Location:
    """Return the output table location within a job's folder."""
    return folder / "table"


def get_last_committed_batch_id(folder: Location) -> int:
    """Return the last committed batch ID for the job in ``folder``, or -1 if there is none."""
    commit_files = (folder / "progress/commits").names()
    return max((int(name) for name in commit_files if name.isdigit()), default=-1)


def append_to_folder(
    df: DataFrame, folder: Location, settings: Mapping[str, str] | None = None
) -> StreamJob:
    """Create a job that appends a stream to Parquet files with exactly-once semantics."""
    output = get_table_folder(folder)
    return StreamJob(
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output.uri),
        progress=folder / "progress",
        written=output,
        read=lambda: folder.spark.read.schema(df.schema).parquet(output.uri),
        settings=settings,
    )


def get_checkpoint_location(table: CatalogTable, checkpoint_root: Location) -> Location:
    """Return the streaming checkpoint location for the table's current generation."""
    return checkpoint_root / table.open_for_stream().name


def append_to_table(
    df: DataFrame, table: CatalogTable, checkpoint_root: Location
) -> StreamJob:
    """Create a job that appends a stream to a catalog table with exactly-once semantics.

    Only columns in the table's schema are written. The table is created if it does not exist.
    """
    checkpoint = get_checkpoint_location(table, checkpoint_root)
    return _TableJob(
        df.select(table.schema.names)
        .writeStream.format(table.format)
        .outputMode("append"),
        progress=checkpoint,
        written=(
            table.root / checkpoint.name / SINK_METADATA_DIR
            if table.is_plain_files
            else None
        ),
        read=table.read,
        table_name=table.name,
    )


def for_each_batch(
    df: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], object],
    folder: Location,
    read: Callable[[], DataFrame],
    *,
    interval: str = DEFAULT_INTERVAL,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Create a job that calls ``process_batch`` on each micro-batch.

    The callback should write under ``get_table_folder(folder)`` and may receive the same batch
    more than once.
    """
    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return StreamJob(
        writer, folder / "progress", get_table_folder(folder), read, interval, settings
    )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set in the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
