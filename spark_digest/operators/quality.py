"""Reference-free quality metrics for documents and their summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.keywords import collect_terms, top_terms_by_weight
from spark_digest.operators.matrix import sentence_lemma_weights
from spark_digest.operators.scoring import (
    DEFAULT_REDUCTION_RATIO,
    choose_sentences,
    kept_count,
    compute_raw_scores,
)
from spark_digest.operators.summaries import assemble_summaries
from spark_digest.operators.text import segment, sentence_lemmas, explode_sentences
from spark_digest.plans.partitioning import shuffle_join


def audit_documents(
    documents: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> DataFrame:
    """Report whether each document can be meaningfully summarized, and the reason if not.

    ``n_all`` counts its sentences and ``n_scorable`` those with an in-vocabulary lemma. ``status``
    is the first match among ``unreadable`` (null text), ``empty``, ``no_lemmas``,
    ``unknown_lemmas``, ``too_short`` (nothing would be selected) and ``zero_weights``, else ``ok``.
    """
    segmented = segment(documents, model.lexicon.settings, model.document_key)
    lemmas = sentence_lemmas(explode_sentences(segmented), model.lexicon)
    vocab_stats = (
        model.vocabulary.join_to(lemmas, "left")
        .groupBy("doc_id", "sentence_id")
        .agg(F.max("idf").alias("top_idf"))
        .groupBy("doc_id")
        .agg(F.count("top_idf").alias("n_scorable"), F.max("top_idf").alias("top_idf"))
    )
    sentence_counts = segmented.select(
        "doc_id", F.array_size("sentences").alias("n_all")
    )
    n_all = F.col("n_all")
    n_scorable = F.col("n_scorable")
    status = (
        F.when(n_all.isNull(), "unreadable")
        .when(n_all == 0, "empty")
        .when(n_scorable.isNull(), "no_lemmas")
        .when(n_scorable == 0, "unknown_lemmas")
        .when(kept_count(n_scorable, reduction_ratio) == 0, "too_short")
        .when(F.col("top_idf") == 0, "zero_weights")
        .otherwise("ok")
    )
    return shuffle_join(sentence_counts, vocab_stats, how="left").select(
        "doc_id",
        F.zeroifnull(n_all).cast("bigint").alias("n_all"),
        F.zeroifnull(n_scorable).alias("n_scorable"),
        status.alias("status"),
    )


def summary_coverage(
    documents: DataFrame,
    model: IdfModel,
    reduction_ratio: float = DEFAULT_REDUCTION_RATIO,
) -> DataFrame:
    """Compute compression and coverage metrics for each non-empty summary.

    ``char_share`` is the fraction of sentence characters retained, ``keyword_recall`` the fraction
    of the document's keywords in the summary, and ``cosine`` the similarity of the summary and
    document TF-IDF vectors, or null if either is all zeros.
    """
    summaries = _summaries_with_cells(documents, model, reduction_ratio)
    keywords = top_terms_by_weight(F.col("terms"), F.col("n_kept")).lemma
    n_matched_keywords = F.size(F.array_intersect(keywords, F.col("kept_cells.lemma")))
    metrics = summaries.select(
        "doc_id",
        "n_kept",
        (F.col("kept_length") / F.length(F.array_join("sentences", ""))).alias(
            "char_share"
        ),
        (n_matched_keywords / F.least("n_kept", F.size("terms"))).alias(
            "keyword_recall"
        ),
        _l2_norm(F.col("terms.tfidf")).alias("document_norm"),
        "kept_cells",
    )

    document_cols = [
        "doc_id",
        "n_kept",
        "char_share",
        "keyword_recall",
        "document_norm",
    ]
    weight = F.col("summary_weight")
    cosine = F.try_divide(
        F.sum(F.col("tfidf") * weight),
        F.col("document_norm") * F.sqrt(F.sum(weight * weight)),
    )
    return (
        metrics.select(*document_cols, F.inline("kept_cells"))
        .groupBy(*document_cols, "lemma", "tfidf")
        .agg(F.sum("weight").alias("summary_weight"))
        .groupBy(*document_cols)
        .agg(F.when(cosine > 1, 1.0).otherwise(cosine).alias("cosine"))
        .drop("document_norm")
    )


def _summaries_with_cells(
    documents: DataFrame, model: IdfModel, reduction_ratio: float
) -> DataFrame:
    """Return the non-empty summaries with their cells, length and source document's terms."""
    segmented = segment(documents, model.lexicon.settings, model.document_key)
    sentences = explode_sentences(segmented).withColumn("length", F.length("sentence"))
    cell = F.struct(
        "lemma", "tfidf", (F.col("occurrences") * F.col("idf")).alias("weight")
    )
    scores = compute_raw_scores(
        sentence_lemma_weights(sentences, model),
        length=F.first("length"),
        terms=collect_terms(),
        own_cells=F.collect_list(cell),
    )
    is_selected = F.col("kept")
    return assemble_summaries(
        segmented,
        choose_sentences(scores, reduction_ratio),
        terms=F.flatten(F.collect_list("terms")),
        kept_cells=F.flatten(F.collect_list(F.when(is_selected, F.col("own_cells")))),
        kept_length=F.sum(F.when(is_selected, F.col("length"))),
    ).filter(F.col("n_kept") > 0)


def _l2_norm(values: Column) -> Column:
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))
