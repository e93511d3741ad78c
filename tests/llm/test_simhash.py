from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from spark_digest.llm.simhash import find_near_duplicates
from spark_digest.llm.trie_join import find_pairs_within_distance
from tests.building import collect_sorted_rows, make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    replace_random_words,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
        )
    )


def brute_force_simhash_clusters(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int]]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    roots = {}
    for root in sorted(fingerprints):
        queue = [root]
        for node in queue:
            if node not in roots:
                roots[node] = root
                queue += [
                    other
                    for other in fingerprints
                    if hamming_distance(fingerprints[node], fingerprints[other]) <= 2
                ]
    return {doc_id: (fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints}


@pytest.mark.parametrize(
    ("budget", "task_fingerprints"), [(0, 65_536), (3, 65_536), (2, 150)]
)
def test_trie_join_finds_each_pair_within_distance_once(
    spark, budget, task_fingerprints
):
    rng = Random(budget)
    centres = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = [rng.getrandbits(54) for _ in range(200)]
    for centre in centres * 20:
        fingerprints.append(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    fingerprints = list(map(to_signed_int64, fingerprints))
    df = make_dataframe(spark, "fingerprint bigint", zip(fingerprints))
    actual = sorted(
        map(
            sorted,
            collect_sorted_rows(
                find_pairs_within_distance(df, budget, task_fingerprints)
            ),
        )
    )
    pairs = combinations(sorted(set(fingerprints)), 2)
    assert actual == [list(pair) for pair in pairs if hamming_distance(*pair) <= budget]


def test_clusters_match_brute_force(spark):
    rng = Random(6)
    texts = ["A b", "a\tB ", "É", "é", "x " * 9, prose(rng, 900)]
    for _ in range(60):
        texts += [prose(rng, 30), replace_random_words(rng, texts[-1], 1)]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    expected = brute_force_simhash_clusters(texts)
    assert any(
        hamming_distance(doc_fingerprint, expected[root][0]) > 2
        for doc_fingerprint, root in expected.values()
    )
    result_df = find_near_duplicates(corpus(spark, texts))
    assert collect_by_doc_id(result_df, "fingerprint", "component_id") == expected


def test_edge_case_documents(spark):
    result_df = find_near_duplicates(make_edge_case_documents(spark))
    assert collect_by_doc_id(
        result_df, "fingerprint", "component_id"
    ) == brute_force_simhash_clusters(EDGE_CASE_TEXTS)


def test_empty_input(spark):
    assert find_near_duplicates(make_empty_documents(spark)).collect() == []
