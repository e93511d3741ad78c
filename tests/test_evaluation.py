import math
import random
import time
from fractions import Fraction

import pytest

from spark_digest.evaluation.alignment import align_tool_summaries
from spark_digest.evaluation.significance import holm_bonferroni, overlap_significance
from spark_digest.plans.lookups import BROADCAST_LIMIT_SETTING
from spark_digest.sources.tables import SCHEMAS
from tests import brute_force
from tests.building import (
    collect_column,
    make_documents,
    collect_sorted_rows,
    make_dataframe,
)
from tests.odd_rows import MONDAY

OVERLAPS_SCHEMA = (
    "doc_id bigint, n bigint, n_gold bigint, n_kept bigint, overlap bigint"
)


def make_overlaps(spark, counts):
    return make_dataframe(
        spark, OVERLAPS_SCHEMA, [(i, *row) for i, row in enumerate(counts)]
    )


def exact_hypergeometric_tail(n: int, n_gold: int, n_kept: int, overlap: int) -> float:
    tail_overlaps = range(overlap, min(n_gold, n_kept) + 1)
    n_subsets = sum(
        math.comb(n_gold, i) * math.comb(n - n_gold, n_kept - i) for i in tail_overlaps
    )
    return float(Fraction(n_subsets, math.comb(n, n_kept)))


def test_overlap_significance_with_holm_correction(spark):
    counts = [(41, 14, 14, 7), (37, 12, 12, 7), (34, 11, 11, 6)]
    result_df = holm_bonferroni(overlap_significance(make_overlaps(spark, counts)))
    assert collect_sorted_rows(
        result_df, "doc_id", "p_value", "p_adjusted", "rejected"
    ) == [
        pytest.approx((0, 0.116825, 0.131244, False), abs=1e-6),
        pytest.approx((1, 0.026379, 0.079137, False), abs=1e-6),
        pytest.approx((2, 0.065622, 0.131244, False), abs=1e-6),
    ]


def test_p_values_match_exact_fractions_for_short_and_long_documents(spark):
    short_cases = [
        (n, n_gold, n_kept, overlap)
        for n in (1, 2, 7, 23)
        for n_gold in range(n + 1)
        for n_kept in range(n + 1)
        for overlap in range(min(n_gold, n_kept) + 2)
    ]
    long_cases = [(6000, 2500, 2000, overlap) for overlap in (1, 700, 833, 900, 1300)]
    counts = [*short_cases, *long_cases, (2_000_000, 30, 300, 3)]
    actual = collect_column(
        overlap_significance(make_overlaps(spark, counts)), "p_value"
    )
    assert actual == pytest.approx(
        [exact_hypergeometric_tail(*row) for row in counts], rel=1e-7, abs=0
    )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_holm_correction_matches_reference_with_ties_zeros_and_families(
    spark, set_conf, limit
):
    set_conf(BROADCAST_LIMIT_SETTING, str(limit))
    rng = random.Random(3)
    p_values = [0.0, 0.0, 1e-300, *[1.0] * 700, *[1e-5] * 30]
    p_values += [rng.random() ** 12 for _ in range(2000)]
    p_values += [1e-6 * (1 + i * 1e-5) for i in range(300)]
    rows = [(i, rng.choice(["a", "b", None]), p) for i, p in enumerate(p_values)]
    p_values_df = make_dataframe(
        spark, "doc_id bigint, tool string, p_value double", rows
    )
    actual = collect_sorted_rows(
        holm_bonferroni(p_values_df, family=["tool"]), "tool", "p_value", "p_adjusted"
    )
    assert len(actual) == len(rows)
    for family in ("a", "b", None):
        sorted_p_values, adjusted = zip(
            *(row[1:] for row in actual if row[0] == family)
        )
        assert list(adjusted) == brute_force.holm_adjust(sorted_p_values)


def test_rejects_hypothesis_when_adjusted_p_value_equals_alpha(spark):
    p_values_df = make_dataframe(
        spark, "doc_id bigint, p_value double", [(0, 0.025 + 1e-16), (1, 0.051)]
    )
    assert collect_column(holm_bonferroni(p_values_df), "rejected") == [True, False]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_filtered_alignment_matches_brute_force(spark, threshold):
    rng = random.Random(5)

    def make_word_sets(count: int) -> list[set[str]]:
        words = [f"w{i}" for i in range(14)]
        return [set(rng.sample(words, rng.randint(1, 9))) for _ in range(count)]

    sentences = make_word_sets(40)
    lines = make_word_sets(400)
    documents = make_documents(
        spark, " ".join(" ".join(words) + "." for words in sentences)
    )
    summary_row = (1, 0, "tool", MONDAY, "\n".join(map(" ".join, lines)))
    aligned_df = align_tool_summaries(
        make_dataframe(spark, SCHEMAS["tool_summaries"], [summary_row]),
        documents,
        threshold,
    )

    expected = []
    for line_no, line in enumerate(lines):
        similarities = [len(line & words) / len(line | words) for words in sentences]
        best = max(similarities)
        match = (similarities.index(best), best) if best >= threshold else (None, None)
        expected.append((line_no, *match))
    assert (
        collect_sorted_rows(aligned_df, "line_no", "sentence_id", "similarity")
        == expected
    )


def test_alignment_avoids_all_pairs_comparison_for_near_duplicate_sentences(spark):
    items = range(10_000)
    documents = make_documents(
        spark, " ".join(f"This is item {i} of our long list." for i in items)
    )
    summary_row = (
        1,
        0,
        "tool",
        MONDAY,
        "\n".join(f"This is item {i} of our list" for i in items),
    )
    start_time = time.monotonic()
    aligned_df = align_tool_summaries(
        make_dataframe(spark, SCHEMAS["tool_summaries"], [summary_row]), documents
    )
    assert collect_sorted_rows(aligned_df, "line_no", "sentence_id", "similarity") == [
        (i, i, 7 / 8) for i in items
    ]
    assert time.monotonic() - start_time < 90
