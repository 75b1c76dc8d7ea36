"""Partitioned Parquet tables that a stream updates by overwriting the affected partitions."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from playtally.storage.folders import Location
from playtally.storage.tables import create_empty_df


class PartitionedTable:
    """A table partitioned by a numeric or date column, readable with ``spark.read.parquet(root)``.

    Writes use dynamic partition overwrite and only replace files from the current run: partitions
    from earlier runs are first moved to the backup folder ``ROOT.replaced``. As with any plain
    Parquet table, a running scan fails if one of its partitions is overwritten.
    """

    def __init__(self, root: Location, schema: StructType, partition_col: str):
        self.root = root
        self.schema = schema
        self.column = partition_col
        self._replaced = Location(root.spark, f"{root.uri}.replaced")
        self._inherited = set(root.names())

    def read(self, values: Sequence | None = None) -> DataFrame:
        """Read the whole table, or only the partitions in ``values`` without listing the others."""
        folders = (
            [self.root]
            if values is None
            else [self.root / self._name(v) for v in values]
        )
        return self._scan(self.root, folders)

    def write(self, df: DataFrame, values: Sequence, batch_id: int) -> None:
        """Overwrite the partitions in ``df``. ``values`` must list their partition values."""
        self._set_aside(values, batch_id)
        writer = df.select(self.schema.names).write.partitionBy(self.column)
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.root.uri
        )

    def upsert(
        self,
        updates: DataFrame,
        batch_id: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Upsert a batch and return the affected partition values.

        ``combine`` selects the current row for each key from the existing and incoming rows, so
        replaying a batch after a failure is idempotent.
        """
        updates = updates.select(self.schema.names).persist()
        try:
            affected_partitions = updates.select(
                col(self.column).cast("string")
            ).distinct()
            values = [value for (value,) in affected_partitions.collect()]
            self._set_aside(values, batch_id)
            union_df = updates.union(self.read(values))
            backups = self._replaced / str(batch_id)
            for attempt in backups.names():
                union_df = union_df.union(
                    self._scan(backups / attempt, [backups / attempt])
                )
            self.write(
                combine(union_df).hint("rebalance", self.column), values, batch_id
            )
        finally:
            updates.unpersist()
        return values

    def _name(self, value: object) -> str:
        return f"{self.column}={value}"

    def _set_aside(self, values: Sequence, batch_id: int) -> None:
        backup_folder = self._replaced / f"{batch_id}/{uuid.uuid4().hex}"
        for partition_name in self._inherited.intersection(map(self._name, values)):
            backup_folder.make_folder()
            (self.root / partition_name).move_to(backup_folder / partition_name)
            self._inherited.remove(partition_name)

    def _scan(self, base: Location, folders: Sequence[Location]) -> DataFrame:
        paths = [folder.uri for folder in folders if folder.exists()]
        if not paths:
            return create_empty_df(base.spark, self.schema)
        reader = base.spark.read.schema(self.schema).option("basePath", base.uri)
        return reader.parquet(*paths).select(self.schema.names)


class BatchPartitionedTable:
    """A ``PartitionedTable`` that stores each micro-batch once, in its own partition."""

    def __init__(self, root: Location, schema: StructType):
        schema_with_batch_id = StructType(list(schema)).add("batch_id", "long")
        self._table = PartitionedTable(root, schema_with_batch_id, "batch_id")

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Replaying it after a failure overwrites the previous attempt."""
        self._table.write(
            df.withColumn("batch_id", lit(batch_id)), [batch_id], batch_id
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        return self._table.read(None if batch_id is None else [batch_id]).drop(
            "batch_id"
        )
