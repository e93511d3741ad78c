import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_digest import digest, fit_model, score_documents, summarize
from spark_digest.operators.quotations import split_quoted_sentences
from spark_digest.operators.shortening import summarize_to_length
from spark_digest.queries import summaries
from spark_digest.queries.steps_sql import BASE_MODEL, WITH_ARTICLES
from tests import brute_force
from tests.building import (
    WORKED_EXAMPLE,
    collect_column,
    make_documents,
    collect_sorted_rows,
)
from tests.comparing import run_sql

WORDS = st.sampled_from(
    ["comet", "comets", "dust", "Ice", "rock", "gas", "it", "unheard"]
)
SENTENCES = st.lists(WORDS, min_size=1, max_size=5).map(
    lambda words: " ".join(words) + "."
)


@pytest.mark.parametrize(
    ("penalty", "scores", "summary"),
    [
        ("aligned", [1.0, 0.292244, 0.873438, 0.212708], "Comet comet dust."),
        ("positional", [0.855448, 1.0, 0.186795, 0.181960], "Ice rock dust gas."),
    ],
)
def test_worked_example(spark, model, penalty, scores, summary):
    [actual] = digest(
        make_documents(spark, WORKED_EXAMPLE[0]), model, penalty=penalty
    ).collect()
    scored = actual.scored_sentences
    assert (actual.n_all, actual.n_sentences, actual.n_kept, actual.summary) == (
        5,
        4,
        1,
        summary,
    )
    assert [keyword.lemma for keyword in actual.keywords] == ["comet"]
    assert [(s.sentence_id, s.n_lemmas) for s in scored] == [
        (0, 2),
        (2, 4),
        (3, 1),
        (4, 2),
    ]
    assert [s.raw for s in scored] == pytest.approx(
        [2.098124, 1.226330, 0.916291, 0.446287]
    )
    assert [s.score for s in scored] == pytest.approx(scores, abs=1e-6)


def test_documents_without_scorable_sentences_get_empty_summary(spark, model):
    documents = make_documents(spark, None, "", "It is. It is.", "Unheard. Unseen.")
    actual = digest(documents, model).select(
        "n_sentences", "n_kept", "summary", "keywords"
    )
    assert collect_sorted_rows(actual) == [(0, 0, "", [])] * 4


def test_summary_sizes_have_no_minimum(spark, model):
    documents = make_documents(spark, *("Ice. " * n for n in (1, 2, 3, 4, 5, 41)))
    assert collect_column(summarize(documents, model), "n_kept") == [0, 1, 1, 1, 2, 14]


def test_summary_size_is_computed_in_double_precision(spark, model):
    assert collect_column(
        summarize(make_documents(spark, "Ice. " * 5), model, 0.9), "n_kept"
    ) == [0]


def test_ties_are_broken_by_sentence_order(spark, model):
    ranked = score_documents(
        make_documents(spark, "Ice rock. Rock ice. Ice rock."), model
    )
    assert collect_column(ranked, "rank", "sentence_id") == [1, 2, 3]


def test_zero_weights_give_zero_scores(spark, lexicon):
    single_document = make_documents(spark, "Ice rock. Gas. Moon dust.")
    ranked = score_documents(single_document, fit_model(single_document, lexicon))
    expected = [(0, 0.0, True), (1, 0.0, False), (2, 0.0, False)]
    assert collect_sorted_rows(ranked, "sentence_id", "score", "kept") == expected


@pytest.mark.parametrize(
    "options",
    [
        *({"reduction_ratio": ratio} for ratio in (-0.1, 1.5, math.nan)),
        {"penalty": "unheard"},
    ],
)
def test_invalid_options_raise_value_error(spark, model, options):
    with pytest.raises(ValueError):
        summarize(make_documents(spark, "Ice."), model, **options)


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(SENTENCES, max_size=12), min_size=20, max_size=30))
def test_higher_reduction_ratio_keeps_subset_in_document_order(spark, model, texts):
    documents = make_documents(spark, *map(" ".join, texts))
    long_summaries, short_summaries = (
        collect_sorted_rows(
            digest(documents, model, ratio), "doc_id", "kept_ids", "summary"
        )
        for ratio in (0.3, 0.7)
    )
    for sentences, (_, long_ids, summary), (_, short_ids, _) in zip(
        texts, long_summaries, short_summaries, strict=True
    ):
        assert set(short_ids) <= set(long_ids)
        assert summary == "\n".join(sentences[i] for i in sorted(long_ids))


def test_scores_are_independent_of_other_documents_and_partitioning(tables):
    model = tables.model()
    batch_scores = score_documents(tables.articles, model).filter("doc_id = 3")
    isolated_scores = score_documents(
        tables.articles.filter("doc_id = 3").repartition(3), model
    )
    assert (
        collect_sorted_rows(isolated_scores) == collect_sorted_rows(batch_scores) != []
    )


def test_summarize_to_length_matches_reference_implementation(spark, folder, tables):
    terms = run_sql(BASE_MODEL, folder).to_pydict()
    idf = dict(zip(terms["lemma"], terms["idf"]))
    scorable_sentences_sql = f"""{WITH_ARTICLES}
        SELECT doc_id, sentence, list(lemma) AS lemmas
        FROM known JOIN sentences USING (doc_id, sentence_id)
        GROUP BY doc_id, sentence_id, sentence ORDER BY sentence_id
    """
    sentences_by_doc = {
        doc_id: [] for (doc_id,) in collect_sorted_rows(tables.articles, "doc_id")
    }
    for row in run_sql(scorable_sentences_sql, folder).to_pylist():
        sentences_by_doc[row["doc_id"]].append((row["sentence"], row["lemmas"]))

    expected = []
    for doc_id, sentences in sentences_by_doc.items():
        n_passes, kept_sentences = brute_force.summarize_to_max_length(
            sentences, idf, 600
        )
        summary = "\n".join(kept_sentences)
        expected.append(
            (doc_id, n_passes, len(kept_sentences), summary, len(summary) <= 600)
        )
    assert {n_passes for _, n_passes, *_ in expected} >= {0, 1, 2}
    assert collect_sorted_rows(summaries.summarize_to_length(spark, folder)) == expected


def test_summarize_to_length_stops_at_one_sentence(spark, model):
    long_texts = [f"Comet dust. {filler * 8}" for filler in ("Gas. ", "Gas rock. ")]
    documents = make_documents(spark, *long_texts, "Ice rock gas.", "Ice. Gas.")
    assert collect_sorted_rows(summarize_to_length(documents, model, max_length=9)) == [
        (0, 2, 1, "Comet dust.", False),
        (1, 2, 1, "Gas rock.", True),
        (2, 0, 1, "Ice rock gas.", False),
        (3, 0, 2, "Ice.\nGas.", True),
    ]


def test_summarize_to_length_stops_when_ratio_removes_no_sentences(spark, model):
    actual = summarize_to_length(
        make_documents(spark, "Ice. Gas."), model, 3, reduction_ratio=0.1
    )
    assert collect_sorted_rows(actual) == [(0, 0, 2, "Ice.\nGas.", False)]


def test_briefing_summary_contains_intact_top_sentences_in_document_order(
    spark, folder, tables
):
    sentences = {
        row[:2]: row[2]
        for row in collect_sorted_rows(split_quoted_sentences(tables.briefings))
    }
    actual = summaries.summarize_table(spark, folder).collect()
    assert sorted((row.doc_id,) for row in actual) == collect_sorted_rows(
        tables.briefings, "doc_id"
    )
    for row in actual:
        top_sentence_ids = sorted(row.sentence_ids[: row.n_kept])
        assert row.summary == "\n".join(
            sentences[row.doc_id, sentence_id] for sentence_id in top_sentence_ids
        )
        assert (
            row.n_kept == brute_force.kept_count(len(row.scores)) >= len(row.keywords)
        )
        assert row.scores == pytest.approx(sorted(row.scores, reverse=True))
