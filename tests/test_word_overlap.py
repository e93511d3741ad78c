import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spark_digest.evaluation.word_overlap import lcs_length
from spark_digest.queries import evaluation
from spark_digest.queries.summaries_sql import SUMMARIES
from tests.building import collect_sorted_rows
from tests.comparing import run_sql


def reference_lcs_length(left, right) -> int:
    """Return the longest common subsequence length using standard dynamic programming."""
    dp_row = np.zeros(len(right) + 1, int)
    for left_token in left:
        match_lengths = dp_row[:-1] + np.array(
            [left_token == right_token for right_token in right], int
        )
        dp_row[1:] = np.maximum.accumulate(np.maximum(dp_row[1:], match_lengths))
    return dp_row[-1]


def reference_overlap_metrics(*texts: str) -> tuple:
    stripped_texts = (re.sub("<[^>]*>", " ", text).encode() for text in texts)
    candidate, reference = token_lists = [
        re.sub(rb"[^\w\s]", b"", text).lower().split() for text in stripped_texts
    ]

    def compute_rouge_n(n: int) -> float:
        candidate_ngrams, reference_ngrams = (
            Counter(zip(*(tokens[i:] for i in range(n)))) for tokens in token_lists
        )
        return (
            2
            * (candidate_ngrams & reference_ngrams).total()
            / max((candidate_ngrams + reference_ngrams).total(), 1)
        )

    rouge_l = (
        2
        * reference_lcs_length(candidate, reference)
        / max(len(candidate + reference), 1)
    )
    return (
        len(candidate),
        len(reference),
        compute_rouge_n(1),
        compute_rouge_n(2),
        rouge_l,
    )


@settings(deadline=None)
@given(st.text("abc"), st.text("abcd"), st.integers(1, 9))
def test_blockwise_bit_parallel_lcs_matches_reference(left, right, block_size):
    assert lcs_length(left, right, block_size) == reference_lcs_length(left, right)


def test_evaluates_each_summary_against_latest_summary_per_tool(spark, folder):
    summaries = {
        row["doc_id"]: row["summary"] for row in run_sql(SUMMARIES, folder).to_pylist()
    }
    tool_summaries = pq.read_table(f"{folder}/tool_summaries.parquet").to_pylist()
    latest_tool_summaries = {
        (row["tool"], row["doc_id"]): row["summary"]
        for row in sorted(
            tool_summaries, key=lambda row: (row["fetched_at"], row["summary_id"])
        )
        if row["summary"] is not None and row["doc_id"] in summaries
    }
    expected = [
        (*key, *reference_overlap_metrics(summaries[key[1]], text))
        for key, text in sorted(latest_tool_summaries.items())
    ]
    actual = collect_sorted_rows(evaluation.evaluate_word_overlap(spark, folder))
    assert actual == list(map(pytest.approx, expected))
