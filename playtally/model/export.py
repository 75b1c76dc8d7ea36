"""Export the sales model as a standard MLlib pipeline that can be used without this package."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql.functions import col

from playtally.errors import ModelNotFoundError
from playtally.model.categories import INDEX_COLUMNS
from playtally.model.forest import SalesModel
from playtally.schemas import CATEGORICAL_COLUMNS
from playtally.storage.commits import VersionedFolder
from playtally.storage.folders import Location


def to_pipeline_model(model: SalesModel) -> PipelineModel:
    """Chain the indexers, assembler and forest to compute ``prediction`` from the four raw inputs.

    MLlib's indexer holds its labels in memory, so they have to be collected to the driver.
    """

    def build_indexer(category: str, index_column: str) -> StringIndexerModel:
        sorted_labels_df = model.index.labels.filter(
            col("feature") == category
        ).orderBy("idx")
        labels = [row.label for row in sorted_labels_df.collect()]
        return StringIndexerModel.from_labels(
            labels, category, index_column, handleInvalid="keep"
        )

    assembler = VectorAssembler(
        inputCols=[*INDEX_COLUMNS, "release_year"], outputCol="features"
    )
    return PipelineModel(
        [
            *map(build_indexer, CATEGORICAL_COLUMNS, INDEX_COLUMNS),
            assembler,
            model.forest,
        ]
    )


def export_model(model: SalesModel, root: Location) -> str:
    """Save a new version of the export and return its path for ``PipelineModel.load``."""
    with VersionedFolder(root).commit() as folder:
        to_pipeline_model(model).write().session(root.spark).save(folder.uri)
    return folder.uri


def get_latest_export_path(root: Location) -> str:
    """Return the path of the latest committed export, or raise ``ModelNotFoundError``."""
    latest_version = VersionedFolder(root).newest()
    if latest_version is None:
        raise ModelNotFoundError(f"No sales model has been exported to {root.uri}.")
    return (root / latest_version.name).uri
