"""Test that each estimate is within its stated error bound of the exact value."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from spark_digest.operators.estimates import approx_frequent_lemmas
from spark_digest.queries import models, scores
from spark_digest.queries.steps_sql import WITH_ARTICLES, WITH_CORPUS, utc_day
from tests.building import make_documents, collect_sorted_rows
from tests.comparing import run_sql


@pytest.fixture(scope="module")
def larger_folder(data_folder):
    return str(data_folder / "sf0.01")


@pytest.mark.parametrize("source", ["folder", "larger_folder"])
def test_vocabulary_growth(spark, request, source):
    folder = request.getfixturevalue(source)
    daily_sql = f"""{WITH_CORPUS}
        SELECT {utc_day("loaded_at")} AS day, count(DISTINCT doc_id) AS n_lines,
            list_distinct(list(lemma)) AS lemmas
        FROM texts LEFT JOIN lemmas USING (doc_id) GROUP BY day ORDER BY day
    """
    expected, n_lines, seen = [], 0, set()
    for row in run_sql(daily_sql, folder).to_pylist():
        n_lines += row["n_lines"]
        seen.update(row["lemmas"])
        approx_sizes = (
            pytest.approx(len(lemmas), rel=0.05, abs=2)
            for lemmas in (row["lemmas"], seen)
        )
        expected.append((row["day"], n_lines, *approx_sizes))
    assert collect_sorted_rows(models.approx_vocabulary_size(spark, folder)) == expected


def assert_frequent_lemmas(rows: list[tuple], counts: Counter) -> None:
    total = counts.total()
    estimates = {lemma: estimate for lemma, estimate, _ in rows}
    assert {row[-1] for row in rows} == {total}
    assert {lemma for lemma, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for lemma, estimate in estimates.items():
        assert counts[lemma] >= 0.0005 * total
        assert abs(estimate - counts[lemma]) <= 0.0002 * total


def test_frequent_lemmas(spark, folder):
    lemmas = run_sql(f"{WITH_CORPUS} SELECT lemma FROM lemmas", folder)[
        "lemma"
    ].to_pylist()
    assert_frequent_lemmas(
        collect_sorted_rows(models.approx_frequent_lemmas(spark, folder)),
        Counter(lemmas),
    )


def test_frequent_lemmas_when_long_tail_exceeds_sketch_capacity(spark, lexicon):
    n_lines = 300_000
    text = F.format_string(
        "rare%d common%d", "id", F.floor(F.log2(F.col("id") + 1) * 2)
    )
    lines = spark.range(n_lines).select(F.col("id").alias("doc_id"), text.alias("text"))
    counts = Counter(
        word for line in lines.toArrow()["text"].to_pylist() for word in line.split()
    )
    assert_frequent_lemmas(
        collect_sorted_rows(approx_frequent_lemmas(lines, lexicon)), counts
    )


def test_frequent_lemmas_is_empty_without_occurrences(spark, lexicon):
    assert (
        approx_frequent_lemmas(make_documents(spark, "It is", None), lexicon).collect()
        == []
    )


def test_idf_from_sample(spark, larger_folder):
    exact = run_sql(f"{WITH_CORPUS} SELECT * FROM counts", larger_folder).to_pandas()
    exact_doc_freqs = dict(zip(exact.lemma, exact.doc_freq))
    n_lines = exact.n[0]
    rows = collect_sorted_rows(models.approx_idf_from_sample(spark, larger_folder))
    estimates = {lemma: doc_freq for lemma, _, doc_freq, _ in rows}

    common = {lemma: freq for lemma, freq in exact_doc_freqs.items() if freq >= 100}
    out_of_bounds = [
        abs(estimates.get(lemma, -math.inf) - freq) > 12 * freq**0.5
        for lemma, freq in common.items()
    ]
    assert common and sum(out_of_bounds) <= math.ceil(len(common) / 100)
    assert set(estimates) <= set(exact_doc_freqs)
    for _, n, doc_freq, idf in rows:
        assert n == n_lines and doc_freq % 10 == 0
        assert math.isclose(idf, math.log((n + 1) / (doc_freq + 1)))
    assert (
        collect_sorted_rows(models.approx_idf_from_sample(spark, larger_folder)) == rows
    )


def test_score_quantiles(spark, folder):
    section_sql = f"""{WITH_ARTICLES}
        SELECT section, list(score ORDER BY score) AS scores
        FROM ranked JOIN articles USING (doc_id) GROUP BY section
    """
    exact = {
        row["section"]: row["scores"]
        for row in run_sql(section_sql, folder).to_pylist()
    }
    rows = scores.approx_score_quantiles(spark, folder).collect()
    assert {row.section: row.n_sentences for row in rows} == {
        s: len(v) for s, v in exact.items()
    }
    for row in rows:
        for name, quantile in scores.SCORE_QUANTILES.items():
            ranks = (
                np.flatnonzero(np.isclose(exact[row.section], row[name], rtol=1e-12))
                + 1
            )
            assert (
                np.abs(ranks - quantile * row.n_sentences).min()
                <= 0.01 * row.n_sentences + 1
            )
