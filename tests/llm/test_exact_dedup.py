import re
from collections import defaultdict
from random import Random

import pytest

from spark_digest.llm.exact_dedup import find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

COLUMNS = ("keep_id", "group_size", "kept")


def brute_force_exact_dedup(texts: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[ \t-\r]", "", text or "")].append((-len(text or ""), doc_id))
    return {
        doc_id: (min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    }


@pytest.mark.parametrize("prefix_chars", [2, 64])
def test_duplicate_groups_match_full_text_comparison(spark, prefix_chars):
    rng = Random(2)
    base_text = prose(rng, 40)
    texts = [
        f"{base_text} a",
        f"{base_text} b",
        f"{base_text}\nb",
        f"a {base_text}",
        "a b",
        "😀😀",
        "A b",
    ]
    texts += [
        "".join(rng.choices("abé \t\x0b\x0c\r\n", k=rng.randint(0, 9)))
        for _ in base_text
    ]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = find_exact_duplicates(corpus(spark, texts), prefix_chars=prefix_chars)
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_exact_dedup(texts)


def test_supports_whitespace_sensitive_matching(spark):
    result_df = find_exact_duplicates(
        corpus(spark, {1: "a b", 2: "ab", 3: "a b"}), ignored=""
    )
    assert collect_by_doc_id(result_df, "keep_id") == {1: 1, 2: 2, 3: 1}


def test_edge_case_documents(spark):
    result_df = find_exact_duplicates(make_edge_case_documents(spark))
    assert collect_by_doc_id(result_df, *COLUMNS) == brute_force_exact_dedup(
        EDGE_CASE_TEXTS
    )


def test_empty_input(spark):
    assert find_exact_duplicates(make_empty_documents(spark)).collect() == []
