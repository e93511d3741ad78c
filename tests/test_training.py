from dataclasses import replace

import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql import functions as F

from spark_digest.model import Lexicon
from spark_digest.operators import training
from spark_digest.operators.corpus_statistics import derive_lemma_forms
from spark_digest.operators.counting import merge_counts, count_lemmas
from spark_digest.operators.text import lemma_arrays
from spark_digest.operators.training import TrainingOptions
from spark_digest.plans.lookups import BROADCAST_LIMIT_SETTING
from tests.building import (
    WORKED_EXAMPLE,
    collect_column,
    make_documents,
    collect_sorted_rows,
    make_dataframe,
)


def test_worked_example_weights(model):
    expected = {
        "gas": 0.0,
        "rock": 0.223144,
        "dust": 0.510826,
        "comet": 0.916291,
        "ice": 0.510826,
        "moon": 0.916291,
        "orbit": 0.916291,
    }
    report = training.vocabulary_report(model).collect()
    assert [(row.vocab_id, row.lemma) for row in report] == list(enumerate(expected))
    assert {row.lemma: row.idf for row in report} == pytest.approx(expected, abs=1e-6)


def test_idf_weights_match_spark_ml(tables):
    options = TrainingOptions(min_df=2, max_df=0.05, min_doc_freq=3)
    model = training.fit_model(tables.training_lines, tables.lexicon, options)

    lemmas_df = lemma_arrays(tables.training_lines, tables.lexicon).checkpoint()
    vectorizer_model = CountVectorizer(
        inputCol="lemmas", outputCol="tf", minDF=2, maxDF=0.05
    ).fit(lemmas_df)
    idf_model = IDF(inputCol="tf", outputCol="tfidf", minDocFreq=3).fit(
        vectorizer_model.transform(lemmas_df)
    )
    expected = dict(zip(vectorizer_model.vocabulary, idf_model.idf))
    assert dict(collect_sorted_rows(model.terms, "lemma", "idf")) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (TrainingOptions(vocab_size=1), ["gas"]),
        (TrainingOptions(vocab_size=4), ["gas", "rock", "dust", "comet"]),
        (TrainingOptions(min_df=2, max_df=3), ["rock", "dust", "ice"]),
        (TrainingOptions(vocab_size=2, min_df=0.5, max_df=0.5), ["dust", "ice"]),
    ],
)
def test_doc_freq_bounds_apply_before_vocab_limit_and_ties_break_by_lemma(
    model, options, expected
):
    vocabulary = training.fit_vocabulary(model.counts, options)
    assert collect_column(vocabulary, "lemma", "vocab_id") == expected


def test_fractional_doc_freq_threshold_is_compared_exactly(spark):
    # 0.29 * 100 is just below 29 in double precision.
    rows = [(None, 100, 100), ("in", 29, 29), ("out", 30, 30)]
    counts = make_dataframe(
        spark, "lemma string, term_count bigint, doc_freq bigint", rows
    )
    vocabulary = training.fit_vocabulary(counts, TrainingOptions(max_df=0.29))
    assert collect_sorted_rows(vocabulary, "lemma") == [("in",)]


def test_document_count_includes_documents_without_lemmas(spark, lexicon):
    counts = count_lemmas(make_documents(spark, "ice ice", None, "", "It is"), lexicon)
    assert collect_sorted_rows(counts) == [(None, 4, 4), ("ice", 2, 1)]


def test_merged_partial_counts_match_full_corpus_counts(spark, lexicon, model):
    first_counts, remaining_counts = (
        count_lemmas(make_documents(spark, *texts), lexicon)
        for texts in (WORKED_EXAMPLE[:1], WORKED_EXAMPLE[1:])
    )
    assert collect_sorted_rows(
        merge_counts(first_counts.union(remaining_counts))
    ) == collect_sorted_rows(model.counts)


def test_map_side_counts_match_join_based_counts(tables, set_conf):
    lines = tables.training_lines
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    map_side_counts = collect_sorted_rows(
        count_lemmas(lines, tables.lexicon, ["genre"])
    )
    set_conf(BROADCAST_LIMIT_SETTING, "0")
    assert (
        collect_sorted_rows(count_lemmas(lines, replace(tables.lexicon), ["genre"]))
        == map_side_counts
    )


def test_vocab_limit_applies_per_scope(spark, lexicon):
    rows = [(0, "en", "ice ice rock"), (1, "en", "gas"), (2, None, "moon dust dust")]
    documents = make_dataframe(spark, "doc_id bigint, lang string, text string", rows)
    scoped_df = documents.withColumn("language", F.struct("lang"))
    models = training.fit_model(
        scoped_df, lexicon, TrainingOptions(vocab_size=1), ["language"]
    )
    assert collect_sorted_rows(
        models.terms, "language.lang", "lemma", "vocab_id", "idf"
    ) == [
        (None, "dust", 0, 0.0),
        ("en", "ice", 0, pytest.approx(0.405465)),
    ]


def test_trains_with_corpus_derived_lemma_dictionary(spark):
    corpus = make_documents(spark, "The comets are orbiting.", "A comet in orbit.")
    lemma_forms = derive_lemma_forms(corpus, Lexicon.english(spark))
    model = training.fit_model(corpus, Lexicon.english(spark, lemma_forms))
    assert collect_sorted_rows(model.terms, "lemma", "doc_freq") == [
        ("comet", 2),
        ("orbit", 2),
    ]


def test_empty_corpus_produces_empty_model(spark, lexicon):
    assert training.fit_model(make_documents(spark), lexicon).terms.isEmpty()


@pytest.mark.parametrize(
    "options", [{"vocab_size": 0}, {"min_df": -1}, {"max_df": -0.5}]
)
def test_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        TrainingOptions(**options)
