"""Spark session setup for operators that run Python code on executors."""

import io
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import SparkSession

import playtally
from playtally.storage.folders import resolve_job_folder

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Distribute this package to executors and default the Arrow batch size to 8 MB.

    A batch size already set on the session is preserved, and documents are never split across
    batches. If the package was submitted as a zip file, the executors already have it.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
    package_dir = Path(playtally.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    with ZipFile(buffer := io.BytesIO(), "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = resolve_job_folder(spark)
    zip_location = folder / f"{folder.name}.zip"
    zip_location.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.uri)
    _prepared_contexts.add(spark.sparkContext)
