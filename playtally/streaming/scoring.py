"""Streaming jobs that score live records with the saved model, which is reloaded on each start."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playtally.model.forest import SalesModel
from playtally.model.scoring import score_records
from playtally.storage.catalog import CatalogTable
from playtally.storage.commits import VersionedFolder
from playtally.storage.folders import Location
from playtally.storage.partitions import BatchPartitionedTable
from playtally.streaming.job import (
    StreamJob,
    append_to_table,
    for_each_batch,
    get_checkpoint_location,
    get_table_folder,
)

# Maximum number of rows printed to the console per batch.
CONSOLE_ROWS = 100


def score_to_table(
    records: DataFrame,
    model_location: Location,
    table: CatalogTable,
    checkpoint_root: Location,
    *,
    reset: bool = False,
) -> StreamJob:
    """Append each scorable record and its prediction to a table.

    The table's schema determines the output columns. For lineage, it may include ``model_version``
    and ``run_no``, which numbers this job's runs from 1. With ``reset``, both the table and the
    checkpoint are reset.
    """
    predictions = score_records(records, SalesModel.load(model_location))
    if reset:
        table.reset()
    if "run_no" in table.schema.names:
        runs_root = (
            checkpoint_root
            / f"{get_checkpoint_location(table, checkpoint_root).name}-runs"
        )
        predictions = predictions.withColumn("run_no", lit(_register_run(runs_root)))
    return append_to_table(predictions, table, checkpoint_root)


def score_to_console(
    records: DataFrame,
    model_location: Location,
    folder: Location,
    *,
    keep_rows: bool = False,
) -> StreamJob:
    """Print actual and predicted sales, with no delay between batches.

    Spark's console sink collects an entire batch on the driver just to print its first rows. This
    job fetches only the rows it prints. With ``keep_rows``, it also stores every row exactly once.
    """
    predictions = score_records(records, SalesModel.load(model_location)).select(
        "game_name",
        col("real_sales").alias("real"),
        col("ai_prediction").alias("ai_tahmin"),
        "transaction_time",
    )
    table = BatchPartitionedTable(get_table_folder(folder), predictions.schema)

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        if keep_rows:
            table.write(batch_df, batch_id)
            batch_df = table.read(batch_id)
        print(f"Batch {batch_id}")
        batch_df.show(CONSOLE_ROWS, truncate=False)

    job = for_each_batch(
        predictions, "append", print_batch, folder, table.read, interval="0 seconds"
    )
    return job if keep_rows else replace(job, written=None)


def _register_run(root: Location) -> int:
    runs = VersionedFolder(root)
    with runs.commit():
        pass
    return runs.newest().number
