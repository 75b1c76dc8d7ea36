"""Training, scoring and reporting stages configured with shared storage locations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtally.model.forest import SalesModel
from playtally.operators import live
from playtally.operators.cleaning import get_complete_listings
from playtally.schemas import PREDICTION_SCHEMA
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import Location
from playtally.streaming.job import StreamJob
from playtally.streaming.scoring import score_to_table


@dataclass(frozen=True)
class Deployment:
    """Storage locations for the model, the predictions table and the streaming checkpoint.

    The stages share no other state, so each can run in a separate process.
    """

    model: Location
    table: CatalogTable
    progress: Location

    @classmethod
    def under(
        cls, base_dir: Location, schema: StructType = PREDICTION_SCHEMA
    ) -> Deployment:
        """Create a deployment with all locations under ``base_dir``."""
        table = CatalogTable(base_dir / "predictions", schema=schema)
        return cls(base_dir / "model", table, base_dir / "progress")

    def train(self, listings: DataFrame) -> None:
        """Fit the model on the complete listings and save it, overwriting any existing model."""
        SalesModel.fit(get_complete_listings(listings)).save(self.model)

    def score(self, records: DataFrame, *, reset: bool = False) -> StreamJob:
        """Build a job that scores a stream with the current saved model and appends to the table."""
        return score_to_table(
            records, self.model, self.table, self.progress, reset=reset
        )

    def report(self) -> DataFrame:
        """Build the live report from the table's current contents."""
        return live.report(self.table.read())

    def run(self, listings: DataFrame, records: DataFrame) -> DataFrame:
        """Train the model, score all available records and return the table's live view."""
        self.train(listings)
        return live.build_live_view(self.score(records).catch_up())
