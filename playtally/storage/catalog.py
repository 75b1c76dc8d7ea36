"""An append-only table registered in the Spark catalog so other tools can query it by name."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtally.errors import StorageError
from playtally.schemas import PREDICTION_SCHEMA
from playtally.storage.commits import VersionedFolder
from playtally.storage.folders import Location
from playtally.storage.tables import create_empty_df, location_clause, get_namespace

# Plain file formats. Other formats, such as Iceberg, manage their own file layout and commits.
_FILE_FORMATS = ("parquet", "orc", "json")

# Directory where Spark's streaming file sink logs its committed files.
SINK_METADATA_DIR = "_spark_metadata"


class CatalogTable:
    """A catalog table that uses the six-column prediction schema by default.

    The table is stored in generations under ``root``, and ``reset`` starts a new, empty one.
    Streaming checkpoints are keyed by generation name, so the checkpoint and data are always reset
    together. Resetting only one of them would duplicate or lose records.
    """

    def __init__(
        self,
        root: Location,
        name: str | None = None,
        schema: StructType = PREDICTION_SCHEMA,
        table_format: str = "parquet",
    ):
        """``name`` is ``[catalog.]namespace.table``; by default it is derived from ``root``."""
        self.root = root
        self.name = name or f"{get_namespace(root)}.live"
        self.schema = schema
        self.format = table_format.lower()
        self.is_plain_files = self.format in _FILE_FORMATS
        self._spark = root.spark
        self._generations = VersionedFolder(root)

    def generation(self) -> Location | None:
        """Return the current generation's folder, or None if the table has not been created."""
        latest_commit = self._generations.newest()
        return self.root / latest_commit.name if latest_commit else None

    def create_if_absent(self) -> Location:
        """Create the namespace and table if needed, preserving data, and return the generation."""
        generation = self.generation() or self._start_generation()
        self._create_namespace()
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {self._definition(generation)}")
        if self.is_plain_files:
            self._point_at(generation)
        return generation

    def reset(self) -> None:
        """Start a new generation with no data or checkpoint. Old files remain on disk."""
        generation = self.create_if_absent()
        if not self.is_plain_files:
            self._spark.sql(f"REPLACE TABLE {self._definition(generation)}")
        self._start_generation()
        self.create_if_absent()

    def append(self, df: DataFrame) -> None:
        """Append rows in a single write.

        Formats such as Iceberg commit atomically. Plain files become visible one at a time as the
        write finishes, so a concurrent reader may see partial results.
        """
        if (self.create_if_absent() / SINK_METADATA_DIR).exists():
            raise self._mixed_writers_error()
        df.select(self.schema.names).write.insertInto(self.name)

    def open_for_stream(self) -> Location:
        """Like ``create_if_absent``, but raise if a streaming sink would hide existing rows."""
        generation = self.create_if_absent()
        if not (generation / SINK_METADATA_DIR).exists() and generation.names():
            raise self._mixed_writers_error()
        return generation

    def read(self) -> DataFrame:
        """Read the latest committed data from all writers; empty if the table does not exist."""
        if self.generation():
            self.create_if_absent()
        elif not self._spark.catalog.tableExists(self.name):
            return create_empty_df(self._spark, self.schema)
        self._spark.catalog.refreshTable(self.name)
        return self._spark.table(self.name)

    def _start_generation(self) -> Location:
        with self._generations.commit() as folder:
            folder.make_folder()
        return folder

    def _create_namespace(self) -> None:
        namespace = self.name.rpartition(".")[0]
        if namespace:
            self._spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} {self._placed(self.root)}"
            )

    def _definition(self, generation: Location) -> str:
        return f"{self.name} ({self.schema.toDDL()}) USING {self.format} {self._placed(generation)}"

    def _placed(self, folder: Location) -> str:
        return location_clause(folder) if self.is_plain_files else ""

    def _point_at(self, generation: Location) -> None:
        details = self._spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        location = next(
            row.data_type for row in reversed(details) if row.col_name == "Location"
        )
        location = Location(self._spark, location)
        if location.uri == generation.uri:
            return
        if location.uri != (self.root / location.name).uri:
            raise StorageError(
                f"Table {self.name} already exists at {location.uri}, not under {self.root.uri}."
            )
        self._spark.sql(f"ALTER TABLE {self.name} SET {self._placed(generation)}")

    def _mixed_writers_error(self) -> StorageError:
        return StorageError(
            f"A {self.format} table shows either a stream's rows or batch appends, not both. "
            f"Write to another table than {self.name}, or use a format such as Iceberg."
        )
