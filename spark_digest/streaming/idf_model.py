"""Incrementally train an IDF model from a stream of documents."""

from pyspark.sql import DataFrame, SparkSession

from spark_digest.jobs.model_updates import publish_version
from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.counting import count_lemmas
from spark_digest.operators.training import DEFAULT_OPTIONS, TrainingOptions
from spark_digest.sources.model_store import load_latest_model
from spark_digest.streaming.base import StreamJob


class IncrementalModelTrainer(StreamJob):
    """Publishes a complete model version after each batch of training documents."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lexicon: Lexicon,
        options: TrainingOptions = DEFAULT_OPTIONS,
    ) -> None:
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._options = options
        self.models_folder = f"{folder}/models"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = count_lemmas(batch_df, self._lexicon)
        version = f"batch-{batch_id:012d}"
        publish_version(
            counts, self._lexicon, self.models_folder, version, self._options
        )

    def model(self) -> IdfModel:
        """Load the latest published model."""
        return load_latest_model(self.spark, self.models_folder)

    def result(self) -> DataFrame:
        return self.model().terms
