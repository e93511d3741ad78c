from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import assume, given
from hypothesis import strategies as st

from spark_digest.llm import passage_search, passage_tiles
from spark_digest.llm.arrays import counts_to_offsets
from spark_digest.llm.compact_windows import find_wide_subtrees
from spark_digest.llm.passage_dedup import (
    find_similar_passages,
    remove_similar_passages,
)
from spark_digest.llm.passages import PassageRule, similar_passages
from spark_digest.llm.prefix_filter import choose_probes
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SHARED_TEXT,
    collect_by_doc_id,
    corpus,
    replace_random_words,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)


def similarity(left: list[str], right: list[str]) -> float:
    shingle_counts = [
        Counter(zip(*(words[i:] for i in range(5)))) for words in (left, right)
    ]
    return (shingle_counts[0] & shingle_counts[1]).total() / (
        shingle_counts[0] | shingle_counts[1]
    ).total()


def find_exact_duplicate_words(texts: dict[int, str]) -> set[tuple[int, int]]:
    """Return (doc_id, position) for each word in a 50-word window shared with an earlier document."""
    first_doc_ids, duplicates = {}, set()
    for doc_id, text in sorted(texts.items()):
        words = text.split()
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                duplicates |= {(doc_id, pos) for pos in range(start, start + 50)}
    return duplicates


def collect_verified_passage_words(
    spark, texts: dict[int, str], hot_records: int = 1024
) -> set[tuple[int, int]]:
    """Verify each reported passage against the texts and return its words as (doc_id, position)."""
    matches = find_similar_passages(
        corpus(spark, texts), hot_records=hot_records
    ).collect()
    for row in matches:
        target = texts[row.doc_id].split()[row.start : row.end]
        source = texts[row.source_id].split()[row.source_start : row.source_end]
        assert row.source_id < row.doc_id and min(len(target), len(source)) >= 50
        assert 0.8 <= row.similarity == pytest.approx(similarity(target, source))
    return {(row.doc_id, pos) for row in matches for pos in range(row.start, row.end)}


@given(st.lists(st.integers(1, 500), unique=True, max_size=60), st.integers(2, 12))
def test_wide_subtrees_match_recursive_cartesian_tree(numbers, min_width):
    values = np.array([0, *numbers, 0])

    def traverse(start: int, end: int) -> list[tuple[int, int, int]]:
        if end - start < min_width:
            return []
        root = start + values[start:end].argmin()
        return [*traverse(start, root), (root, start, end), *traverse(root + 1, end)]

    assert list(zip(*find_wide_subtrees(values, min_width))) == traverse(
        1, len(values) - 1
    )


def test_finds_similar_passage_within_dissimilar_span():
    target = np.arange(140)
    source = target.copy()
    source[30:35] += 1000
    source[60:100] += 1000
    source[101:139] += 1000
    [match] = similar_passages(target, source, 0, PassageRule())
    assert match[:4] == (0, 60, 0, 60)


@pytest.mark.parametrize("shift", [0, 500, -500])
def test_periodic_text_is_fully_matched_regardless_of_estimated_shift(shift):
    target = np.arange(200) % 3
    source = np.arange(1, 60) % 3
    matches = list(similar_passages(target, source, shift, PassageRule()))
    assert {pos for start, end, *_ in matches for pos in range(start, end)} == set(
        range(200)
    )


@given(st.randoms(use_true_random=True))
def test_every_similar_source_contains_a_probe_shingle(rng):
    target, source = list(range(rng.randint(50, 150))), []
    for word in target:
        source += rng.choices([[word], [], [-word - 1], [word, word]], [150, 1, 1, 1])[
            0
        ]
    source_shingles = set(zip(*(source[i:] for i in range(5))))
    shared_positions = [
        pos for pos in target if tuple(target[pos : pos + 5]) in source_shingles
    ]
    assume(
        similarity(target, source) >= 0.8
        and shared_positions[-1] - shared_positions[0] >= 45
    )
    positions = np.array(sorted({*shared_positions, *rng.sample(target[:-4], 30)}))
    probes = positions[
        choose_probes(
            positions,
            np.where(np.isin(positions, shared_positions), 1000, 2),
            PassageRule(),
        )
    ]
    assert set(probes) & set(shared_positions)


def test_frequent_line_below_min_length_is_not_probed():
    positions = np.r_[0:40, 90:130]
    assert not choose_probes(
        positions, np.full(len(positions), 10**9), PassageRule()
    ).any()


def test_matched_passage_is_reprobed_only_if_a_source_could_extend_it():
    def get_probes(positions: np.ndarray) -> list[int]:
        frequencies = np.where(positions < 200, 10**9, 2)
        distance_to_gap = (200 - positions).clip(min=0)
        return positions[
            choose_probes(positions, frequencies, PassageRule(), distance_to_gap)
        ].tolist()

    assert get_probes(np.r_[0:200]) == []
    assert get_probes(np.r_[0:201]) == [200]
    assert get_probes(np.r_[0:200, 230]) == [230]


@pytest.mark.parametrize("hot_records", [1024, 100])
def test_finds_all_exact_duplicate_passages_without_false_positives(spark, hot_records):
    rng = Random(3)
    frequent_passage = prose(rng, 70)
    short_passage = prose(rng, 49)
    passages = [frequent_passage] * 200 + [short_passage] * 100 + ["la " * 90] * 3
    passages += [prose(rng, rng.randint(50, 60)) for _ in range(30)] * 2
    texts = [
        f"{prose(rng, 40)} in{i} {passage} out{i} {prose(rng, 9)}"
        for i, passage in enumerate(passages)
    ]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    assert collect_verified_passage_words(
        spark, texts, hot_records
    ) == find_exact_duplicate_words(texts)


def test_finds_edited_passages_with_high_recall(spark):
    rng, texts = Random(4), {}
    for i in range(100):
        passage = prose(rng, 100)
        edited = replace_random_words(rng, passage, 2)
        assert similarity(passage.split(), edited.split()) >= 0.8
        texts[i], texts[100 + i] = (
            f"{prose(rng, 70)} {passage}",
            f"{edited} {prose(rng, 70)}",
        )
    counts = Counter(
        doc_id for doc_id, _ in collect_verified_passage_words(spark, texts)
    )
    assert min(counts) >= 100 and sum(count >= 90 for count in counts.values()) >= 97


def test_finds_chained_edits_regardless_of_distance_from_original(spark):
    rng, texts = Random(9), {0: prose(Random(10), 60)}
    for i in range(1, 60):
        words = texts[i - 1].split()
        words[rng.randrange(5, 55)] = f"new{i}"
        texts[i] = " ".join(words)
    assert {
        doc_id for doc_id, _ in collect_verified_passage_words(spark, texts)
    } == set(range(1, 60))


def test_finds_duplicates_among_templated_documents(spark):
    rng = Random(5)
    lines = [[prose(rng, 13) for _ in range(4)] for _ in range(4)]
    texts = {doc_id: " ".join(map(rng.choice, lines)) for doc_id in range(400)}
    actual = collect_verified_passage_words(spark, texts)
    exact_duplicates = find_exact_duplicate_words(texts)
    assert actual <= exact_duplicates
    assert {doc_id for doc_id, _ in actual} == {
        doc_id for doc_id, _ in exact_duplicates
    }


def test_removes_all_text_from_duplicate_with_boilerplate_header_and_footer(spark):
    rng, texts = Random(6), {}
    for i, length in enumerate([1, 3, 10, 20, 30, 45]):
        header, passage, footer = (
            prose(rng, length),
            prose(rng, 120),
            prose(rng, length),
        )
        for j, line in enumerate([header, footer] * 10):
            texts[20 * i + j] = f"{prose(rng, 50)} {line} {prose(rng, 50)}"
        texts[200 + i] = passage
        texts[300 + i] = texts[400 + i] = f"{header} {passage} {footer}"
    result = collect_by_doc_id(
        remove_similar_passages(corpus(spark, texts)), "text", "n_removed", "passages"
    )
    for doc_id in range(400, 406):
        text, n_removed, passages = result[doc_id]
        assert (text, n_removed) == ("", len(texts[doc_id].split()))
        assert doc_id - 100 in {passage.source_id for passage in passages}


def test_finds_all_exact_duplicate_words_in_overlapping_passages(spark):
    rng = Random(7)
    lines = [prose(rng, length) for length in (2, 6, 11, 17, 24, 33, 45, 60, 90)]
    texts = {doc_id: " ".join(rng.choices(lines, k=5)) for doc_id in range(120)}
    for doc_id in range(200, 220, 2):
        parts = [prose(rng, 14) for _ in range(4)]
        interleaved = " ".join(f"{part} {prose(rng, 60)}" for part in parts * 4)
        texts[doc_id], texts[doc_id + 1] = " ".join([interleaved, *parts]), " ".join(
            parts
        )
    assert not find_exact_duplicate_words(texts) - collect_verified_passage_words(
        spark, texts
    )


def test_source_below_min_length_does_not_match_periodic_text():
    assert (
        list(similar_passages(np.arange(100) % 2, np.arange(10) % 2, 0, PassageRule()))
        == []
    )


@pytest.mark.parametrize("seed", range(60))
def test_source_index_matches_pairwise_comparison(seed):
    rng, rule = Random(seed), PassageRule()
    lines = [rng.choices(range(rng.choice([1, 3, 999, 999])), k=30) for _ in range(6)]

    def make_variant() -> list[int]:
        words = sum(rng.sample(lines, 4) if seed % 2 else lines, [])
        edits = ([[word], [], [rng.randrange(10**6)], [word, word]] for word in words)
        return sum((rng.choices(edit, [50, 1, 1, 1])[0] for edit in edits), [])

    def compute_shingles(texts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        return rule.shingles(
            np.array(sum(texts, []), np.uint32), counts_to_offsets([*map(len, texts)])
        )

    def get_word_positions(matches) -> set[int]:
        return {pos for start, end, *_ in matches for pos in range(start, end + 4)}

    target, _ = compute_shingles([make_variant()])
    sources, offsets = compute_shingles([make_variant() for _ in range(30)])
    expected = already_matched = get_word_positions([(20, 70)])
    for source in np.split(sources, offsets[1:-1]):
        positions, source_positions = np.nonzero(target[:, None] == source)
        expected = expected | get_word_positions(
            similar_passages(
                target, source, min(source_positions - positions, default=0), rule
            )
        )
    index = passage_tiles.SourceIndex(sources, offsets, rule)
    positions = np.arange(len(target))
    in_gap = (positions < 20) | (positions >= 70)
    allowed_sources = np.ones(30, bool)
    new_matches = passage_tiles.find_additional_passages(
        index, target, positions, in_gap, allowed_sources
    )
    assert (
        already_matched | get_word_positions(match for _, match in new_matches)
        == expected
    )


def test_templated_documents_use_block_search_instead_of_pairwise_verification(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = passage_search.verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(passage_search, "verify", verify_spy)
    monkeypatch.setattr(passage_tiles, "SOURCE_SHINGLES", 2000)
    monkeypatch.setattr(passage_tiles, "SEEKER_SHINGLES", 1000)
    rng = Random(8)
    lines = [[prose(rng, 13) for _ in range(5)] for _ in range(4)]
    texts = {doc_id: " ".join(map(rng.choice, lines)) for doc_id in range(900)}
    assert collect_verified_passage_words(spark, texts) == find_exact_duplicate_words(
        texts
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_removes_passages_from_original_text(spark):
    reformatted = SHARED_TEXT.replace("a", "A").replace(" ", "  ")
    texts = {1: SHARED_TEXT, 2: f"Énd\tof it.\n{reformatted}\n\nNext"}
    result = collect_by_doc_id(
        remove_similar_passages(corpus(spark, texts)), "text", "n_removed"
    )
    assert result == {1: (SHARED_TEXT, 0), 2: ("Énd\tof it.\nNext", 80)}


def test_edge_case_documents(spark):
    result = collect_by_doc_id(
        remove_similar_passages(make_edge_case_documents(spark)), "text"
    )
    truncated_word = LONG_TEXT[-2000:].split(" ")[0]
    expected_changes = {0: "", 4: f"{truncated_word} ÉÉ \0 😀", 5: "", 2**63 - 1: ""}
    assert result == EDGE_CASE_TEXTS | expected_changes


def test_empty_input(spark):
    assert remove_similar_passages(make_empty_documents(spark)).collect() == []
