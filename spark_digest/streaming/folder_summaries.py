"""Summarize each file that arrives in a watched folder."""

import time

from pyspark.sql import DataFrame, SparkSession

from spark_digest.jobs.folder_summaries import (
    FILE_SUMMARY_SCHEMA,
    digest_files,
    file_summaries,
)
from spark_digest.model import IdfModel
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO
from spark_digest.sources.folders import watch_documents
from spark_digest.sources.stored_table import StoredTable
from spark_digest.streaming.base import StreamJob


class FolderSummaries(StreamJob):
    """Appends a summary and keywords for each file in a ``watch_documents`` stream."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: IdfModel,
        reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    ) -> None:
        super().__init__(spark, folder)
        self._model = model
        self._reduction_ratio = reduction_ratio
        self._summaries = StoredTable(spark, f"{folder}/summaries", FILE_SUMMARY_SCHEMA)

    def watch(
        self, input_folder: str, poll_interval_seconds: float | None = None
    ) -> None:
        """Summarize new files once, or keep polling if ``poll_interval_seconds`` is set."""
        while True:
            self.run(
                watch_documents(self.spark, input_folder, f"{self.folder}/arrivals")
            )
            if poll_interval_seconds is None:
                return
            time.sleep(poll_interval_seconds)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        digests = digest_files(batch_df, self._model, self._reduction_ratio)
        self._summaries.append(file_summaries(digests), batch_id)

    def result(self) -> DataFrame:
        return self._summaries.read()
