"""Text preprocessing: split documents into sentences, tokens, words and lemmas.

Documents are rows with a unique, non-null ``doc_id`` and a ``text``. The row-level operators
preserve any extra columns and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.functions import text
from spark_digest.model import DEFAULT_SETTINGS, Lexicon, TextSettings
from spark_digest.plans.partitioning import (
    DOCUMENT_KEY,
    repartition_by_document,
    shuffle_join,
)


def clean_whitespace(documents: DataFrame) -> DataFrame:
    """Collapse repeated whitespace in ``text`` and trim it."""
    return documents.withColumn("text", text.normalize_whitespace(F.col("text")))


def strip_markup(
    documents: DataFrame, settings: TextSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace markup tags in ``text`` with spaces and normalize whitespace."""
    return documents.withColumn("text", settings.clean(F.col("text")))


def split_sentences(
    documents: DataFrame, settings: TextSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Clean raw ``text`` and replace it with rows of ``sentence_id`` (0-based) and ``sentence``."""
    sentences = F.posexplode(settings.sentences(F.col("text")))
    return documents.select("*", sentences.alias("sentence_id", "sentence")).drop(
        "text"
    )


def segment(
    documents: DataFrame,
    settings: TextSettings = DEFAULT_SETTINGS,
    key: Sequence[str] = DOCUMENT_KEY,
) -> DataFrame:
    """Split each document into a ``sentences`` array and repartition by document key.

    This is the only shuffle in summarization. Scoring and the later sentence text lookup both
    reuse its output, so the text is scanned and split once. Null text yields a null array.
    """
    # Spark infers these not-null filters for one side of a join on the key. Applying them to both
    # sides keeps the two plans identical, which exchange reuse requires.
    for column in key:
        documents = documents.filter(F.col(column).isNotNull())
    sentences = settings.sentences(F.col("text"))
    return repartition_by_document(
        documents.select(*key, sentences.alias("sentences")), key
    )


def explode_sentences(segmented: DataFrame) -> DataFrame:
    """Explode the output of :func:`segment` into rows of ``sentence_id`` and ``sentence``."""
    # A plain posexplode makes Spark push a size filter below the shuffle, splitting the text twice.
    df = segmented.select(
        "*", F.posexplode_outer("sentences").alias("sentence_id", "sentence")
    )
    return df.filter(F.col("sentence_id").isNotNull()).drop("sentences")


def with_sentence_text(
    df: DataFrame, segmented: DataFrame, key: Sequence[str] = DOCUMENT_KEY
) -> DataFrame:
    """Add ``sentence`` to rows that are unique by document and ``sentence_id``.

    Joins on the document key only; adding ``sentence_id`` to the join key would shuffle both sides.
    """
    row_struct = F.struct(*(column for column in df.columns if column not in key))
    per_document = df.groupBy(*key).agg(F.collect_list(row_struct).alias("rows"))
    return shuffle_join(segmented, per_document, key).select(
        *key, F.inline(attach_text("rows"))
    )


def attach_text(entries: Column | str) -> Column:
    """Add a ``sentence`` field to each struct in an array, looked up in the row's ``sentences``."""
    return F.transform(
        entries,
        lambda entry: entry.withField(
            "sentence", F.get("sentences", entry.sentence_id)
        ),
    )


def tokenize(sentences: DataFrame) -> DataFrame:
    """Replace ``sentence`` with rows of ``pos`` (0-based) and unnormalized ``token``."""
    tokens = F.posexplode(text.token_array(F.col("sentence")))
    return sentences.select("*", tokens.alias("pos", "token")).drop("sentence")


def normalize_tokens(
    tokens: DataFrame, settings: TextSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each token's normalized ``word`` and drop tokens that normalize to an empty string."""
    # A filter on the word would be pushed below its projection, normalizing each token twice.
    non_empty_words = F.array_remove(F.array(settings.normalize(F.col("token"))), "")
    return tokens.withColumn("word", F.explode(non_empty_words))


def remove_stop_words(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Drop the rows whose ``word`` is on the stop list."""
    word = F.col("word")
    stop_key = word if lexicon.settings.lowercase else lexicon.stop_key(word)
    keyed = words.withColumn("stop_key", stop_key)
    return lexicon.stop_list.join_to(keyed, "anti").drop("stop_key")


def lemmatize(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add the ``lemma`` of each ``word``, defaulting to the word if it is not in the dictionary."""
    if lexicon.dictionary is None:
        return words.withColumn("lemma", F.col("word"))
    joined = lexicon.dictionary.join_to(words, "left")
    return joined.select(*words.columns, F.coalesce("lemma", "word").alias("lemma"))


def sentence_words(sentences: DataFrame, settings: TextSettings) -> DataFrame:
    """Explode each ``sentence`` into rows of ``pos`` and ``word``.

    Equivalent to :func:`tokenize` then :func:`normalize_tokens`, but normalizes once per sentence.
    """
    return _explode_words(sentences, settings.words(F.col("sentence")))


def document_words(documents: DataFrame, settings: TextSettings) -> DataFrame:
    """Replace raw ``text`` with rows of ``pos`` and ``word``, ignoring sentence boundaries.

    Each document also gets a trailing sentinel row with a null word. This preserves documents
    with no words and allows documents to be counted without a second scan.
    """
    words = settings.words(settings.clean(F.coalesce("text", F.lit(""))))
    return _explode_words(documents, _append_null_sentinel(words)).drop("text")


def sentence_lemmas(sentences: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Remove stop words from the output of :func:`sentence_words` and add ``lemma``."""
    return _content_lemmas(sentence_words(sentences, lexicon.settings), lexicon)


def document_lemmas(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Remove stop words from :func:`document_words` and add ``lemma`` (null for sentinel rows)."""
    return _content_lemmas(document_words(documents, lexicon.settings), lexicon)


def lemma_arrays(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Collect each document's ``lemmas`` in order, including duplicates; empty if it has none."""
    lemmas = document_lemmas(
        repartition_by_document(documents.select("doc_id", "text")), lexicon
    )
    return lemmas.groupBy("doc_id").agg(
        _collect_in_position_order("lemma").lemma.alias("lemmas")
    )


def annotate(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the output of every preprocessing step, to debug why a word is kept or dropped.

    One row per sentence, with the arrays ``tokens``, ``words``, ``content_words`` and ``lemmas``.
    """
    segmented = segment(documents, lexicon.settings)
    words = lexicon.settings.words(F.col("sentence"))
    content = (
        _content_lemmas(
            _explode_words(explode_sentences(segmented), _append_null_sentinel(words)),
            lexicon,
        )
        .groupBy("doc_id", "sentence_id")
        .agg(_collect_in_position_order("word", "lemma").alias("content"))
    )
    return with_sentence_text(content, segmented).select(
        "doc_id",
        "sentence_id",
        "sentence",
        text.token_array(F.col("sentence")).alias("tokens"),
        F.array_remove(words, "").alias("words"),
        F.col("content.word").alias("content_words"),
        F.col("content.lemma").alias("lemmas"),
    )


def _explode_words(df: DataFrame, words: Column) -> DataFrame:
    exploded = df.select("*", F.posexplode(words).alias("pos", "word"))
    return exploded.filter(~F.col("word").eqNullSafe(""))


def _content_lemmas(words: DataFrame, lexicon: Lexicon) -> DataFrame:
    return lemmatize(remove_stop_words(words, lexicon), lexicon)


def _append_null_sentinel(words: Column) -> Column:
    return F.array_append(words, F.lit(None).cast("string"))


def _collect_in_position_order(*columns: str) -> Column:
    """Collect a group's lemma rows as structs sorted by ``pos``, excluding the sentinel row."""
    entry = F.when(F.col("lemma").isNotNull(), F.struct("pos", *columns))
    return F.sort_array(F.collect_list(entry))
