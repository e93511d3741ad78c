"""Score summaries against other tools' free-text summaries using ROUGE (Lin, 2004).

Unigram, bigram and subsequence matching does not depend on sentence boundaries, so this also works
for abstractive summarizers.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.evaluation.alignment import get_latest_answers
from spark_digest.functions.numeric import divide_or_zero
from spark_digest.model import DEFAULT_SETTINGS, TextSettings
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)

_LCS_BLOCK_WORDS = 8192


def evaluate_word_overlap(
    summaries: DataFrame, answers: DataFrame, settings: TextSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ROUGE scores for each document's ``summary`` against each tool's latest answer.

    Both texts are compared in full, including stop words and repeated words. Each score is an
    F-measure: twice the matches divided by the total n-grams on both sides, or 0 if there are none.
    ``rouge_1`` matches unigrams, ``rouge_2`` bigrams, and ``rouge_l`` the words of the longest
    common subsequence.
    """
    words = F.array_remove(settings.words(settings.clean(F.col("summary"))), "")
    pairs = shuffle_join(
        summaries.select("doc_id", words.alias("ours")),
        get_latest_answers(answers).select("doc_id", "tool", words.alias("theirs")),
    )
    length_cols = {
        "n_words": F.size("ours").cast("bigint"),
        "n_tool_words": F.size("theirs").cast("bigint"),
        "n_in_order": F.arrow_udf(_lcs_lengths, "bigint")("ours", "theirs"),
    }
    group_cols = ["tool", "doc_id", *length_cols]
    ngrams = F.concat(
        *(_ngrams(words_col, n) for words_col in ("ours", "theirs") for n in (1, 2))
    )
    matches = (
        pairs.withColumns(length_cols)
        .select(*group_cols, F.inline_outer(ngrams))
        .groupBy(*group_cols, "n", "item")
        .agg(
            F.least(F.count_if("is_ours"), F.count_if(~F.col("is_ours"))).alias(
                "matches"
            )
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(F.when(F.col("n") == n, F.col("matches"))).alias(f"of_{n}")
                for n in (1, 2)
            )
        )
    )
    return matches.select(
        "tool",
        "doc_id",
        "n_words",
        "n_tool_words",
        _f_measure("of_1", 1).alias("rouge_1"),
        _f_measure("of_2", 2).alias("rouge_2"),
        _f_measure("n_in_order", 1).alias("rouge_l"),
    )


def _ngrams(words_col: str, n: int) -> Column:
    """Return an array with one struct per n-gram of ``words_col``."""

    def build_ngram(_: Column, start: Column) -> Column:
        ngram = F.array_join(F.slice(words_col, start + 1, n), " ").alias("item")
        return F.struct(
            F.lit(words_col == "ours").alias("is_ours"), F.lit(n).alias("n"), ngram
        )

    return F.transform(F.slice(words_col, n, F.size(words_col)), build_ngram)


def _f_measure(matches_col: str, n: int) -> Column:
    ngram_counts = (
        F.greatest(F.col(name) - n + 1, F.lit(0))
        for name in ("n_words", "n_tool_words")
    )
    return divide_or_zero(2 * F.col(matches_col), sum(ngram_counts))


def _lcs_lengths(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    pairs = zip(ours, theirs)
    return pa.array([lcs_length(a.as_py(), b.as_py()) for a, b in pairs], pa.int64())


def lcs_length(
    left: Sequence[Hashable],
    right: Sequence[Hashable],
    block_size: int = _LCS_BLOCK_WORDS,
) -> int:
    """Compute the longest common subsequence length using bit vectors (Crochemore et al., 2001).

    ``left`` is processed in blocks, with carry bits propagated between them, so memory use stays
    linear in the input length.
    """
    length, carries = 0, [0] * len(right)
    for start in range(0, len(left), block_size):
        block = left[start : start + block_size]
        match_masks = defaultdict(int)
        for bit, word in enumerate(block):
            match_masks[word] |= 1 << bit
        row = block_mask = (1 << len(block)) - 1
        for position, word in enumerate(right):
            matched = row & match_masks.get(word, 0)
            total = row + matched + carries[position]
            row, carries[position] = (
                total | (row - matched)
            ) & block_mask, total >> len(block)
        length += len(block) - row.bit_count()
    return length
