"""Pipeline from CSV exports to predictions, in three idempotent stages that can run separately or together."""

from pyspark.sql import DataFrame, SparkSession

from heatwise.config import DEFAULT_PLANT, Plant
from heatwise.modeling.registry import ModelStore
from heatwise.modeling.tuning import Search
from heatwise.plans.loading import ingest_uploads
from heatwise.plans.preparation import prepare
from heatwise.plans.serving import answer_requests
from heatwise.plans.training import train_model
from heatwise.sources.readers import validate_stored_readings
from heatwise.sources.store import MeasurementStore
from heatwise.sources.table import Table

_INITIAL_LOAD = "initial"


class Deployment:
    """A directory containing a measurement store, a model trained on it and that model's responses.

    A stage is skipped once its output is complete. To load more data, retrain or serve additional
    requests, run the corresponding job directly against the subdirectories.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, plant: Plant = DEFAULT_PLANT
    ):
        self.plant = plant
        self.store = MeasurementStore(spark, f"{base_path}/store")
        self.quarantine = Table(spark, f"{base_path}/quarantine")
        self.prepared = Table(spark, f"{base_path}/prepared")
        self.models = ModelStore(spark, f"{base_path}/model")
        self.answers = Table(spark, f"{base_path}/answers")

    def load(self, uploads: DataFrame) -> None:
        """Ingest uploaded CSV files into the measurement store."""
        if _INITIAL_LOAD not in self.store.table.labels():
            ingest_uploads(
                uploads, self.store, self.quarantine, _INITIAL_LOAD, self.plant
            )

    def train(self, search: Search) -> None:
        """Prepare the stored readings, then tune and save a model."""
        if not self.prepared.exists():
            prepare(
                validate_stored_readings(self.store.read()).valid,
                self.prepared.path,
                self.plant,
            )
        if not self.models.versions():
            train_model(self.prepared.read(), self.models, search, self.plant)

    def serve(self, requests: DataFrame) -> DataFrame:
        """Score the requests with the saved model. Raises an error if no model has been saved."""
        if not self.answers.exists():
            return answer_requests(
                requests, self.store.read(), self.models, self.answers.path
            )
        return self.answers.read()

    def run(self, uploads: DataFrame, requests: DataFrame, search: Search) -> DataFrame:
        """Run all incomplete stages and return the responses."""
        self.load(uploads)
        self.train(search)
        return self.serve(requests)
