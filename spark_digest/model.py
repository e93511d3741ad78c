"""Summarizer model components: text settings, stop words, a lemma dictionary and IDF weights."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.functions import text
from spark_digest.functions.numeric import is_valid_weight
from spark_digest.functions.quotations import quoted_sentence_array
from spark_digest.plans.concurrency import run_concurrently
from spark_digest.plans.lineage import stored
from spark_digest.plans.lookups import Lookup, fits_in_broadcast
from spark_digest.plans.partitioning import DOCUMENT_KEY, shuffle_join

SPLITTERS = ("plain", "quoted")


@dataclass(frozen=True)
class TextSettings:
    """Settings for text cleaning, sentence splitting and tokenization.

    Attributes:
        markup_patterns: regular expressions whose matches are replaced with spaces.
        abbreviations: words that never end a sentence, without their trailing period.
        word_characters: characters allowed in a word, as the body of a regex character class.
        lowercase: whether to lowercase words.
        case_sensitive_stop_words: whether stop word matching is case-sensitive.
        splitter: ``plain`` splits sentences on punctuation alone; ``quoted`` also keeps quotations
            intact and list numbers with their items.
    """

    markup_patterns: tuple[str, ...] = (text.TAG_PATTERN,)
    abbreviations: tuple[str, ...] = text.ABBREVIATIONS
    word_characters: str = text.ASCII_WORD_CHARACTERS
    lowercase: bool = True
    case_sensitive_stop_words: bool = False
    splitter: str = "plain"

    def __post_init__(self) -> None:
        if self.splitter not in SPLITTERS:
            raise ValueError(
                f"splitter must be one of {SPLITTERS}, not {self.splitter!r}"
            )

    def clean(self, raw: Column) -> Column:
        """Strip markup and normalize whitespace."""
        return text.clean(raw, self.markup_patterns)

    def sentences(self, raw: Column) -> Column:
        """Split raw text into an array of sentences."""
        if self.splitter == "quoted":
            return quoted_sentence_array(raw, self.markup_patterns, self.abbreviations)
        return text.sentence_array(self.clean(raw), self.abbreviations)

    def normalize(self, cleaned: Column) -> Column:
        """Strip non-word characters from each token and lowercase it if configured."""
        return text.normalize(cleaned, self.word_characters, self.lowercase)

    def words(self, cleaned: Column) -> Column:
        """Return one normalized word per token, or an empty string if it has no word characters."""
        return text.token_array(self.normalize(cleaned))


DEFAULT_SETTINGS = TextSettings()
UNICODE_SETTINGS = TextSettings(word_characters=text.UNICODE_WORD_CHARACTERS)


@dataclass(frozen=True)
class Lexicon:
    """The stop words, dictionary and settings used to lemmatize text.

    Attributes:
        stop_words: a DataFrame with a ``word`` column; duplicates are allowed.
        lemma_forms: columns ``form`` and ``lemma``, or None if every word is its own lemma.
            A form with multiple lemmas maps to the smallest; null lemmas are ignored.
        settings: text cleaning and tokenization settings.
    """

    stop_words: DataFrame
    lemma_forms: DataFrame | None = None
    settings: TextSettings = DEFAULT_SETTINGS

    @classmethod
    def english(
        cls, spark: SparkSession, lemma_forms: DataFrame | None = None
    ) -> "Lexicon":
        """Create a lexicon with Spark's default English stop words."""
        words = StopWordsRemover.loadDefaultStopWords("english")
        stop_words = spark.createDataFrame([(word,) for word in words], "word string")
        return cls(stop_words, lemma_forms)

    @cached_property
    def stop_list(self) -> Lookup:
        """The stop word lookup, keyed by ``stop_key``."""
        keys = self.stop_words.select(self.stop_key(F.col("word")).alias("stop_key"))
        return Lookup(keys, ["stop_key"], self.is_small or fits_in_broadcast(keys))

    @cached_property
    def dictionary(self) -> Lookup | None:
        """The lookup from ``word`` to ``lemma``, or None if there is no dictionary."""
        if self.lemma_forms is None:
            return None
        entries = (
            self.lemma_forms.filter(F.col("lemma").isNotNull())
            .groupBy(F.col("form").alias("word"))
            .agg(F.min("lemma").alias("lemma"))
        )
        return Lookup(entries, ["word"], self.is_small)

    def stop_key(self, word: Column) -> Column:
        """Return the join key used to match a word against the stop list."""
        return word if self.settings.case_sensitive_stop_words else F.lower(word)

    @cached_property
    def is_small(self) -> bool:
        """Whether the stop words and the dictionary are both small enough to broadcast."""
        if self.lemma_forms is None:
            return fits_in_broadcast(self.stop_words)
        return fits_in_broadcast(self.stop_words, self.lemma_forms)


@dataclass(frozen=True)
class IdfModel:
    """A vocabulary with IDF weights, and the lexicon that it was trained with.

    Attributes:
        terms: one row per ``lemma``, with its ``vocab_id`` and ``idf``.
        lexicon: stored with the weights to keep training and scoring consistent.
        scope: columns of ``terms`` that identify a submodel, such as a language. Documents are
            matched to a submodel on non-null values in these columns.
        counts: uncapped lemma counts of the training corpus, if needed for incremental updates.
    """

    terms: DataFrame
    lexicon: Lexicon
    scope: tuple[str, ...] = ()
    counts: DataFrame | None = None

    @property
    def document_key(self) -> tuple[str, ...]:
        """The columns that identify one document scored by one model."""
        return (*DOCUMENT_KEY, *self.scope)

    @cached_property
    def known_terms(self) -> DataFrame:
        """The terms used for scoring: those with a finite, non-negative weight."""
        valid_terms = self.terms.filter(is_valid_weight(F.col("idf")))
        return valid_terms.select(*self.scope, "lemma", "vocab_id", "idf")

    @cached_property
    def vocabulary(self) -> Lookup:
        """The lookup of known terms, keyed by scope and lemma."""
        return Lookup.measured(self.known_terms, [*self.scope, "lemma"])

    @cached_property
    def is_small(self) -> bool:
        """Whether the lexicon and vocabulary can be broadcast. Size checks run concurrently."""
        checks = [lambda: self.lexicon.is_small, lambda: self.vocabulary.is_small]
        return all(
            run_concurrently(lambda check: check(), checks, self.terms.sparkSession)
        )

    @cached_property
    def known_words(self) -> DataFrame:
        """A denormalized table mapping each ``word`` to its known term, excluding stop words."""
        lexicon = self.lexicon
        words = self.known_terms.withColumn("word", F.col("lemma"))
        if lexicon.dictionary is not None:
            forms = lexicon.dictionary.table
            inflected = shuffle_join(self.known_terms, forms, ["lemma"])
            words = shuffle_join(words, forms, ["word"], "anti").unionByName(inflected)
        keyed_words = words.withColumn("stop_key", lexicon.stop_key(F.col("word")))
        content_words = shuffle_join(
            keyed_words, lexicon.stop_list.table, ["stop_key"], "anti"
        )
        return stored(content_words.drop("stop_key"))
