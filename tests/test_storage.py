"""Output table writes are atomic, and a run never deletes files that it did not write."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from playtally.errors import InputNotFoundError, StorageError
from playtally.schemas import PREDICTION_SCHEMA
from playtally.session import start_session
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import resolve_job_folder, materialize, get_shared_folder
from playtally.storage.partitions import BatchPartitionedTable, PartitionedTable
from playtally.storage.tables import publish, get_published_table_name, read_published
from tests.support import create_df, prediction, collect_sorted_rows


def create_range_df(spark, *bounds):
    return spark.range(*bounds, numPartitions=1)


def predictions(spark, *game_names):
    return create_df(
        spark, PREDICTION_SCHEMA, [prediction(game_name=name) for name in game_names]
    )


def test_temporary_output_uses_shared_folder(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    materialize(create_range_df(spark, 3))
    assert shared_dir in resolve_job_folder(spark).uri
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_materialize_uses_updated_checkpoint_dir(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    start_session({"spark.checkpoint.dir": str(tmp_path)})
    try:
        materialize(create_range_df(spark, 3))
    finally:
        start_session({"spark.checkpoint.dir": original_dir})
    assert list(tmp_path.rglob("part-*"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_publish_replaces_table_without_affecting_existing_readers(spark, folder):
    with pytest.raises(InputNotFoundError):
        read_published(folder)
    previous_df = publish(create_range_df(spark, 3), folder)
    publish(create_range_df(spark, 10, 12), folder)
    assert collect_sorted_rows(read_published(folder)) == [(10,), (11,)]
    assert collect_sorted_rows(spark.table(get_published_table_name(folder))) == [
        (10,),
        (11,),
    ]
    assert previous_df.count() == 3


def test_failed_publish_preserves_existing_table(spark, folder):
    publish(create_range_df(spark, 3), folder)
    failing_col = when(col("id") < 99, col("id")).otherwise(
        raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish(
            spark.range(100, numPartitions=4).select(failing_col.alias("id")), folder
        )
    assert read_published(folder).count() == 3


def test_batch_write_is_idempotent(spark, folder):
    for batch_id in (0, 1, 1, 2):
        table = BatchPartitionedTable(folder, create_range_df(spark, 1).schema)
        table.write(create_range_df(spark, batch_id, batch_id + 1), batch_id)
        expected = [(n,) for n in range(batch_id + 1)]
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.read.parquet(folder.uri), "id")
            == expected
        )


def test_upsert_recovers_from_failure_and_preserves_files_from_previous_runs(
    spark, folder, tmp_path
):
    def upsert(batch_id, *bounds, combine=lambda df: df.distinct()):
        updates_df = create_range_df(spark, *bounds).withColumn("part", col("id") % 3)
        PartitionedTable(folder, updates_df.schema, "part").upsert(
            updates_df, batch_id, combine
        )

    def list_parquet_files():
        return {path.name for path in tmp_path.rglob("*.parquet")}

    upsert(0, 6)
    initial_files = list_parquet_files()
    with pytest.raises(Exception, match="made-up failure"):
        upsert(
            1,
            5,
            7,
            combine=lambda df: df.filter(raise_error("made-up failure").isNull()),
        )
    upsert(1, 5, 7)
    assert collect_sorted_rows(spark.read.parquet(folder.uri), "id") == [
        (n,) for n in range(7)
    ]
    assert initial_files < list_parquet_files()


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_catalog_table_reader_sees_subsequent_appends(spark, folder, table_format):
    def open_table():
        return CatalogTable(
            folder,
            f"appends_{table_format}.predictions",
            PREDICTION_SCHEMA,
            table_format,
        )

    reader = open_table()
    assert reader.read().isEmpty() and not spark.catalog.tableExists(reader.name)
    open_table().append(predictions(spark, "first"))
    assert reader.read().count() == 1
    open_table().append(predictions(spark, "second", None))
    assert collect_sorted_rows(reader.read(), "game_name") == [
        (None,),
        ("first",),
        ("second",),
    ]
    assert all(
        file.endswith(table_format) for file in spark.table(reader.name).inputFiles()
    )


def test_table_is_readable_after_catalog_entry_is_dropped(spark, folder):
    table = CatalogTable(folder)
    table.append(predictions(spark, "kept"))
    spark.sql(f"DROP TABLE {table.name}")
    assert CatalogTable(folder).read().count() == 1


def test_reset_truncates_table_for_all_readers(spark, folder):
    table = CatalogTable(folder)
    table.append(predictions(spark, "old"))
    table.reset()
    table.append(predictions(spark, "new"))
    assert collect_sorted_rows(spark.table(table.name), "game_name") == [("new",)]


def test_rejects_conflicting_table_name(spark, folder):
    CatalogTable(folder / "one", "contested.predictions").append(
        predictions(spark, "theirs")
    )
    with pytest.raises(StorageError, match="already exists"):
        CatalogTable(folder / "two", "contested.predictions").reset()
    assert spark.table("contested.predictions").count() == 1
