"""Build each document's lemma-by-sentence matrix, stored as *cells*, and its derived tables.

There is one cell per sentence and distinct in-vocabulary lemma in it. ``tf`` and ``tfidf`` are
computed per document, so a lemma has the same weight in every sentence that contains it. A
sentence with at least one cell is *scorable*.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spark_digest.functions.numeric import rounded_sort_key
from spark_digest.model import IdfModel
from spark_digest.operators.text import (
    segment,
    explode_sentences,
    sentence_words,
    with_sentence_text,
)
from spark_digest.operators.weights import filter_known_lemmas


def sentence_lemma_weights(sentences: DataFrame, model: IdfModel) -> DataFrame:
    """Compute the matrix cells for the given sentence rows, preserving their other columns.

    Each cell has ``lemma``, ``vocab_id``, ``idf``, ``tf``, ``tfidf``, the lemma's ``occurrences``
    in the sentence, and ``is_first``, which flags the lemma's first cell in the document. All are
    computed in one sorted pass over the occurrences, which avoids joining the weights back.
    """
    words = sentence_words(sentences, model.lexicon.settings).drop("sentence", "pos")
    in_vocab = filter_known_lemmas(words, model)
    window = Window.partitionBy(*model.document_key, "vocab_id", "lemma").orderBy(
        "sentence_id"
    )
    document_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sentence_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    prev_sentence_id = F.col("_previous")
    return (
        in_vocab.withColumns(
            {
                "tf": F.count("*").over(document_window),
                "occurrences": F.count("*").over(sentence_window),
                "_previous": F.lag("sentence_id").over(window),
            }
        )
        .filter(~prev_sentence_id.eqNullSafe(F.col("sentence_id")))
        .withColumns(
            {"tfidf": F.col("tf") * F.col("idf"), "is_first": prev_sentence_id.isNull()}
        )
        .drop("word", "_previous")
    )


def document_cells(documents: DataFrame, model: IdfModel) -> DataFrame:
    """Compute the matrix cells for raw documents, partitioned by document."""
    segmented = segment(documents, model.lexicon.settings, model.document_key)
    return sentence_lemma_weights(explode_sentences(segmented), model)


def assign_lemma_ids(cells: DataFrame) -> DataFrame:
    """Add ``lemma_id``, the 0-based matrix row index within each document, in vocabulary order."""
    vocabulary_order = Window.partitionBy("doc_id").orderBy("vocab_id", "lemma")
    return cells.withColumn("lemma_id", F.dense_rank().over(vocabulary_order) - 1)


def renumber_sentences(df: DataFrame) -> DataFrame:
    """Add ``dense_id``, the contiguous 0-based matrix column index of the sentences present."""
    sentence_order = Window.partitionBy("doc_id").orderBy("sentence_id")
    return df.withColumn("dense_id", F.dense_rank().over(sentence_order) - 1)


def add_lemma_sentence_counts(cells: DataFrame) -> DataFrame:
    """Add ``sentence_count`` (sentences containing the lemma) and ``tfidf_per_sentence``."""
    sentence_count = F.count("*").over(
        Window.partitionBy("doc_id", "vocab_id", "lemma")
    )
    return cells.withColumn("sentence_count", sentence_count).withColumn(
        "tfidf_per_sentence", F.col("tfidf") / F.col("sentence_count")
    )


def lemma_table(cells: DataFrame) -> DataFrame:
    """Return each document's distinct lemmas with sentence counts; rank 1 is the highest TF-IDF."""
    rank_window = Window.partitionBy("doc_id").orderBy(
        rounded_sort_key("tfidf").desc(), "lemma"
    )
    return assign_lemma_ids(add_lemma_sentence_counts(cells).filter("is_first")).select(
        "doc_id",
        "lemma",
        "lemma_id",
        "tfidf",
        "sentence_count",
        "tfidf_per_sentence",
        F.row_number().over(rank_window).alias("rank"),
    )


def sentence_lengths(cells: DataFrame) -> DataFrame:
    """Count each scorable sentence's distinct in-vocabulary lemmas, including zero-weight ones."""
    return cells.groupBy("doc_id", "sentence_id").agg(F.count("*").alias("n_lemmas"))


def sentence_table(documents: DataFrame, model: IdfModel) -> DataFrame:
    """Return the scorable sentences with their ``dense_id``, ``n_lemmas`` and text."""
    segmented = segment(documents, model.lexicon.settings, model.document_key)
    lengths = sentence_lengths(
        sentence_lemma_weights(explode_sentences(segmented), model)
    )
    return with_sentence_text(renumber_sentences(lengths), segmented).select(
        "doc_id", "sentence_id", "dense_id", "n_lemmas", "sentence"
    )


def lemma_sentence_matrix(cells: DataFrame) -> DataFrame:
    """Return a sparse row (``size``, column ``indices``, ``weights``) per document and lemma."""
    sparse_rows = (
        renumber_sentences(cells)
        .groupBy("doc_id", "vocab_id", "lemma", "tfidf")
        .agg(F.sort_array(F.collect_list("dense_id")).alias("indices"))
    )
    size = F.max(F.element_at("indices", -1)).over(Window.partitionBy("doc_id")) + 1
    return assign_lemma_ids(sparse_rows).select(
        "doc_id",
        "lemma_id",
        "lemma",
        size.alias("size"),
        "indices",
        F.array_repeat("tfidf", F.size("indices")).alias("weights"),
    )
