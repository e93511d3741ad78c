"""The main job for table input: compute each document's summary, keywords and scored sentences."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.jobs.outputs import require_no_existing_output, write_outputs
from spark_digest.jobs.training import train_on_lines, write_vocabulary_report
from spark_digest.model import IdfModel, Lexicon
from spark_digest.operators.scoring import DEFAULT_REDUCTION_RATIO
from spark_digest.operators.summaries import SUMMARY_COLUMNS, digest
from spark_digest.operators.training import DEFAULT_OPTIONS, TrainingOptions
from spark_digest.sources.model_store import load_model


def summarize_table(
    documents: DataFrame,
    model: IdfModel | str,
    output_folder: str,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
) -> DataFrame:
    """Summarize rows of ``doc_id`` and ``text``, given a model or the path of a saved model.

    Sentences are split according to the model's settings. The Parquet tables ``summaries``,
    ``keywords`` and ``sentences`` are written to the output folder and must not already exist.

    Returns:
        The written summaries, each with its ``keywords`` and the ``sentence_ids`` and ``scores``
        of all its scorable sentences, in rank order.
    """
    if isinstance(model, str):
        model = load_model(documents.sparkSession, model)
    digests = digest(documents, model, reduction_ratio, penalty)
    return write_outputs(digests, "doc_id", _with_rankings, output_folder)


def bootstrap_summarizer(
    corpus: DataFrame,
    documents: DataFrame,
    models_folder: str,
    output_folder: str,
    lexicon: Lexicon | None = None,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
    penalty: str = "aligned",
    options: TrainingOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Train a model on a raw text corpus, save it, and run :func:`summarize_table`.

    If the lexicon has no lemma dictionary, one is derived from the corpus. A vocabulary report is
    written to the ``vocabulary`` table in the output folder.
    """
    require_no_existing_output(corpus.sparkSession, output_folder)
    model = train_on_lines(corpus, models_folder, lexicon, options).model
    write_vocabulary_report(model, f"{output_folder}/vocabulary")
    return summarize_table(documents, model, output_folder, reduction_ratio, penalty)


def _with_rankings(digests: DataFrame) -> DataFrame:
    scored = F.col("scored_sentences")
    fields = (scored[name].alias(name) for name in ("rank", "sentence_id", "score"))
    sorted_by_rank = F.sort_array(F.arrays_zip(*fields))
    return digests.select(
        "doc_id",
        *SUMMARY_COLUMNS,
        F.col("keywords.lemma").alias("keywords"),
        sorted_by_rank.sentence_id.alias("sentence_ids"),
        sorted_by_rank.score.alias("scores"),
    )
