"""The main job: produce a summary, keywords and scored sentences for each text file in a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.jobs.outputs import require_no_existing_output, write_outputs
from spark_digest.jobs.training import train_idf_model
from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO
from spark_digest.operators.summaries import SUMMARY_COLUMNS, digest, format_keywords
from spark_digest.operators.training import DEFAULT_OPTIONS, TrainingOptions
from spark_digest.sources.folders import read_documents
from spark_digest.sources.model_store import load_model

FILE_SUMMARY_SCHEMA = (
    "path string, n_sentences bigint, n_kept bigint, summary string, keywords string"
)


def digest_files(
    files: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Compute each file's digest, keyed by ``path`` rather than a hash to avoid collisions."""
    documents = files.select(F.col("path").alias("doc_id"), "text")
    return digest(documents, model, reduction_ratio, penalty).withColumnRenamed(
        "doc_id", "path"
    )


def file_summaries(digests: DataFrame) -> DataFrame:
    """Return one row per file with its summary and comma-separated keywords."""
    return digests.select("path", *SUMMARY_COLUMNS, format_keywords().alias("keywords"))


def summarize_folder(
    spark: SparkSession,
    input_folder: str,
    model: IdfModel | str,
    output_folder: str,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Summarize the ``.txt`` files in a folder, given a model or the path to a saved model.

    The Parquet tables ``summaries``, ``keywords`` and ``sentences`` are written to the output
    folder, all from one pass over the files. The job fails rather than overwrite existing output.

    Returns:
        The summaries as written.
    """
    if isinstance(model, str):
        model = load_model(spark, model)
    digests = digest_files(
        read_documents(spark, input_folder), model, reduction_ratio, penalty
    )
    return write_outputs(digests, "path", file_summaries, output_folder)


def train_and_summarize(
    spark: SparkSession,
    corpus_folder: str,
    input_folder: str,
    models_folder: str,
    output_folder: str,
    lexicon: Lexicon | None = None,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train on the corpus folder, save the model, and run :func:`summarize_folder` with it."""
    require_no_existing_output(spark, output_folder)
    model = train_idf_model(spark, corpus_folder, models_folder, lexicon, options).model
    return summarize_folder(
        spark, input_folder, model, output_folder, reduction_ratio, penalty
    )
