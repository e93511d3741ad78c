import re
from random import Random

import pytest

from spark_digest.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from tests.building import make_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SHARED_TEXT,
    collect_by_doc_id,
    corpus,
    kept_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")
EDGE_CASE_ITEMS = [
    (1, SHARED_TEXT),
    (1, SHARED_TEXT),
    (2, None),
    (3, " ?! "),
    (None, "one WORD"),
]
EDGE_CASE_ITEMS += [(4, LONG_TEXT[-300:])]


def make_benchmark(spark, items):
    return make_dataframe(spark, "item_id bigint, text string", items)


def brute_force_contamination(texts: dict, items: list[tuple]) -> dict[int, tuple]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, words in ((item_id, tokenize(text)) for item_id, text in items)
        for start in range(max(len(words) - 12, bool(words)))
    ]
    result = {}
    for doc_id, text in texts.items():
        words, hit_positions, item_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start, word in enumerate(words):
                if word == ngram[0] and words[start : start + len(ngram)] == ngram:
                    hit_positions |= set(range(start, start + len(ngram)))
                    item_ids |= {item_id} - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result[doc_id] = (
            len(words),
            len(hit_positions),
            sorted(item_ids),
            is_contaminated,
        )
    return result


@pytest.mark.parametrize("automaton_bytes", [2**20, 900])
def test_contamination_matches_brute_force(spark, automaton_bytes):
    rng = Random(1)
    items = list(
        enumerate([*(prose(rng, n) for n in range(2, 50, 4)), "la " * 20, "an"])
    )
    texts = {0: "la, " * 12, 1: "La! " * 30}
    for doc_id in range(2, 150):
        excerpts = [rng.choice(items)[1].split()[rng.randrange(4) :] for _ in range(2)]
        prefix, suffix = (
            rng.choice([" ", ",\n"]).join(excerpt[:20]) for excerpt in excerpts
        )
        texts[doc_id] = (
            f"{prefix.title()} {prose(rng, rng.choice([0, 9, 600]))} {suffix}"
        )
    rule = ContaminationRule(automaton_bytes=automaton_bytes)
    result_df = find_contamination(
        corpus(spark, texts), make_benchmark(spark, items), rule
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_contamination(
        texts, items
    )


def test_question_and_answer_spans_index_into_original_text(spark):
    items = [("q1", "What is für 🚀?", "The red one")]
    benchmark_df = make_dataframe(
        spark, "item_id string, question string, answer string", items
    )
    text = "Ééé 😀 -- WHAT  is\tfür 🚀?! Well: the (red) ONE."
    rule = ContaminationRule(text_columns=("question", "answer"))
    [spans] = collect_by_doc_id(
        find_contamination(corpus(spark, {1: text}), benchmark_df, rule), "spans"
    ).values()
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT  is\tfür 🚀",
        "the (red) ONE",
    ]


def test_ngrams_do_not_cross_document_boundaries(spark):
    documents_df = make_dataframe(
        spark, "doc_id bigint, text string", [(1, "red"), (2, "sky")]
    ).coalesce(1)
    result_df = find_contamination(
        documents_df, make_benchmark(spark, [(1, "red sky")])
    )
    assert collect_by_doc_id(result_df, "n_hit") == {1: 0, 2: 0}


def test_five_percent_threshold_is_inclusive(spark):
    documents_df = corpus(spark, {19: "hit" + " x" * 19, 20: "hit" + " x" * 20})
    clean_df = drop_contaminated(documents_df, make_benchmark(spark, [(1, "hit")]))
    assert kept_ids(clean_df, documents_df) == [20]


@pytest.mark.parametrize("items", [EDGE_CASE_ITEMS, []])
def test_edge_case_documents(spark, items):
    result_df = find_contamination(
        make_edge_case_documents(spark), make_benchmark(spark, items)
    )
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_contamination(
        EDGE_CASE_TEXTS, items
    )


def test_empty_input(spark):
    assert (
        find_contamination(
            make_empty_documents(spark), make_benchmark(spark, EDGE_CASE_ITEMS)
        ).collect()
        == []
    )
