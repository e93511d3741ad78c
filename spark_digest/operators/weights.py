"""Compute term frequencies and TF-IDF weights for documents using a fitted model."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.model import IdfModel
from spark_digest.operators.text import (
    document_words,
    lemmatize,
    remove_stop_words,
    sentence_words,
    split_sentences,
)
from spark_digest.plans.lookups import partial_broadcast_join
from spark_digest.plans.partitioning import repartition_by_document, shuffle_join


class CountVectorOptions(NamedTuple):
    """Count vector options: lemmas below ``min_tf`` are dropped; ``binary`` caps counts at 1."""

    min_tf: int = 1
    binary: bool = False


def restrict_to_vocabulary(lemmas: DataFrame, model: IdfModel) -> DataFrame:
    """Add ``vocab_id`` and ``idf`` to rows with a ``lemma``, dropping out-of-vocabulary lemmas."""
    return model.vocabulary.join_to(lemmas)


def filter_known_lemmas(words: DataFrame, model: IdfModel) -> DataFrame:
    """Keep rows whose ``word`` maps to an in-vocabulary lemma, and add that term's columns."""
    lexicon = model.lexicon
    if model.is_small:
        return restrict_to_vocabulary(
            lemmatize(remove_stop_words(words, lexicon), lexicon), model
        )
    join_key = [*model.scope, "word"]
    return partial_broadcast_join(
        words, model.known_words, join_key, "vocab_id", model.document_key
    )


def lemma_occurrences(documents: DataFrame, model: IdfModel) -> DataFrame:
    """Build a concordance: every occurrence of an in-vocabulary lemma, with its sentence."""
    settings = model.lexicon.settings
    sentences = split_sentences(documents.select(*model.document_key, "text"), settings)
    return filter_known_lemmas(sentence_words(sentences, settings), model).select(
        "doc_id", "sentence_id", "pos", "lemma", "vocab_id", "sentence"
    )


def term_frequencies(documents: DataFrame, model: IdfModel) -> DataFrame:
    """Return ``vocab_id``, ``idf`` and the count ``tf`` per document and in-vocabulary lemma."""
    partitioned = repartition_by_document(documents.select(*model.document_key, "text"))
    known_lemmas = filter_known_lemmas(
        document_words(partitioned, model.lexicon.settings), model
    )
    return known_lemmas.groupBy("doc_id", "lemma", "vocab_id", "idf").agg(
        F.count("*").alias("tf")
    )


def tfidf(frequencies: DataFrame) -> DataFrame:
    """Compute unnormalized ``tfidf = tf * idf`` from term frequencies.

    ``lemma_id`` is the 0-based index of a lemma within its document, in vocabulary order.
    """
    vocabulary_window = Window.partitionBy("doc_id").orderBy("vocab_id", "lemma")
    return frequencies.select(
        "doc_id",
        "lemma",
        "vocab_id",
        (F.row_number().over(vocabulary_window) - 1).alias("lemma_id"),
        "tf",
        (F.col("tf") * F.col("idf")).alias("tfidf"),
    )


def count_vectors(
    documents: DataFrame, model: IdfModel, variants: Mapping[str, CountVectorOptions]
) -> DataFrame:
    """Build a sparse count vector per document and named ``variant`` in a single pass.

    ``size`` is the number of known lemmas, ``indices`` holds ascending vocabulary IDs and
    ``counts`` their values. A document without a known lemma gets empty arrays.
    """
    entry = F.struct("vocab_id", "lemma", "tf")
    entries = (
        term_frequencies(documents, model)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    vectors = [_count_vector(name, options) for name, options in variants.items()]
    vocab_size = model.known_terms.agg(F.count("*").cast("int")).scalar()
    return (
        shuffle_join(documents.select("doc_id"), entries, how="left")
        .withColumn("entries", F.coalesce("entries", F.array()))
        .select("doc_id", F.inline(F.array(*vectors)))
        .select("doc_id", "variant", vocab_size.alias("size"), "indices", "counts")
    )


def _count_vector(name: str, options: CountVectorOptions) -> Column:
    terms = F.col("entries")
    if options.min_tf > 1:
        terms = F.filter(terms, lambda term: term.tf >= options.min_tf)
    counts = (
        F.array_repeat(F.lit(1).cast("bigint"), F.size(terms))
        if options.binary
        else terms.tf
    )
    return F.struct(
        F.lit(name).alias("variant"),
        terms.vocab_id.alias("indices"),
        counts.alias("counts"),
    )
