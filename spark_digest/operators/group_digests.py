"""Multi-document summarization, such as one summary per section and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.functions.numeric import rounded_sort_key, divide_or_zero
from spark_digest.model import IdfModel
from spark_digest.operators.scoring import penalize_length, compute_raw_scores
from spark_digest.operators.text import sentence_lemmas, split_sentences
from spark_digest.operators.weights import restrict_to_vocabulary
from spark_digest.plans.lineage import truncate_lineage
from spark_digest.plans.lookups import Lookup, with_group_value
from spark_digest.plans.ordering import top_rows
from spark_digest.plans.partitioning import (
    repartition_by_document,
    estimate_input_bytes,
    shuffle_join,
)

_SENTENCE_KEY = ("doc_id", "sentence_id")


def summarize_groups(
    documents: DataFrame, model: IdfModel, by: Sequence[str], n_sentences: int = 5
) -> DataFrame:
    """Return the top ``n_sentences`` per group, scoring each group as a single document.

    Sentences are deduplicated within each group, keeping the first. A skewed group may contain
    most of the corpus, so it is never collected into one task: its weights and maximum score are
    aggregated and joined back.

    Returns:
        The ``by`` columns, a 1-based ``rank``, the ``sentence`` with its ``doc_id`` and
        ``sentence_id``, and its ``score`` normalized by the group's maximum.
    """
    grouped = repartition_by_document(
        documents.select(F.struct(*by).alias("group"), "doc_id", "text")
    )
    input_bytes = estimate_input_bytes(documents)
    deduped = truncate_lineage(
        _deduplicate_sentences(split_sentences(grouped, model.lexicon.settings))
    )
    sentences = repartition_by_document(deduped, _SENTENCE_KEY, input_bytes)
    scores = truncate_lineage(_score_within_groups(sentences, model, input_bytes))

    group_max = scores.groupBy("group").agg(F.max("penalized").alias("best"))
    normalized = with_group_value(
        scores, group_max, ["group"], spread_by=_SENTENCE_KEY
    ).withColumn("score", divide_or_zero(F.col("penalized"), F.col("best")))
    selected = top_rows(
        normalized,
        [rounded_sort_key("score").desc(), *_SENTENCE_KEY],
        n_sentences,
        by=["group"],
    )
    return shuffle_join(selected, sentences.drop("group"), _SENTENCE_KEY).select(
        "group.*", "rank", *_SENTENCE_KEY, "sentence", "score"
    )


def _deduplicate_sentences(sentences: DataFrame) -> DataFrame:
    first_seen = sentences.groupBy("sentence", "group").agg(
        F.min(F.struct(*_SENTENCE_KEY)).alias("place")
    )
    return first_seen.select("group", "place.*", "sentence")


def _score_within_groups(
    sentences: DataFrame, model: IdfModel, input_bytes: int
) -> DataFrame:
    in_vocab = restrict_to_vocabulary(sentence_lemmas(sentences, model.lexicon), model)
    weights = in_vocab.groupBy("group", "lemma").agg(
        (F.count("*") * F.first("idf")).alias("tfidf")
    )
    lemmas = in_vocab.select("group", *_SENTENCE_KEY, "lemma").distinct()
    cells = Lookup.measured(truncate_lineage(weights), ["group", "lemma"]).join_to(
        lemmas, spread_by=_SENTENCE_KEY, size=input_bytes
    )
    cells = repartition_by_document(cells, _SENTENCE_KEY, input_bytes)
    scores = penalize_length(compute_raw_scores(cells, ["group", "doc_id"]))
    return scores.select("group", *_SENTENCE_KEY, "penalized")
