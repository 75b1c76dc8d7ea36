"""Helpers for paths on any Spark-supported file system and for the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from playtally.errors import StorageError

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Location:
    """A file or folder accessed through the Hadoop FileSystem API with the session's credentials.

    ``uri`` is absolute, so it resolves the same way regardless of a process's working directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._file_system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create this folder and its parents."""
        self._file_system.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        """Read the contents of a small file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to a new path in an existing folder on the same file system."""
        if not self._file_system.rename(self._path, target._path):
            raise StorageError(f"{self.uri} could not be moved to {target.uri}.")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in this run."""
        self._file_system.delete(self._path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is shared by all executors and survives executor loss.

    Clusters configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a
    temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir() or ""
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise StorageError(
                f"Set {_SHARED_FOLDER_SETTING} to a folder on shared storage."
            )
        folder = tempfile.mkdtemp(prefix="playtally-")
    # Spark only reads this setting when the SparkContext starts.
    if not f"{checkpoint_dir}/".startswith(
        f"{Location(spark, folder).uri.rstrip('/')}/"
    ):
        sc.setCheckpointDir(folder)
    return folder


def resolve_job_folder(spark: SparkSession, output: str | None = None) -> Location:
    """Return a job's output folder: ``output`` if given, else a new path in the shared folder."""
    return Location(
        spark, output or f"{get_shared_folder(spark)}/playtally-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so all later reads see identical rows."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
