"""Tests that the data volume per task stays bounded as the input grows."""

import re

import pyarrow as pa
import pytest
from spark_digest.operators import counting
from spark_digest.plans.lookups import BROADCAST_LIMIT_SETTING
from spark_digest.plans.partitioning import PARTITION_BYTES_SETTING
from spark_digest.queries import matrices, models, summaries
from spark_digest.sources.tables import SCHEMAS
from tests.building import WORKED_EXAMPLE, collect_sorted_rows, make_dataframe


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    lemmas = ["comet", "dust", "ice", "rock", "gas", "moon"]
    texts = list(enumerate(WORKED_EXAMPLE))
    rows_by_table = {
        "articles": [(n, f"{n}.txt", "daily", "science", 0, text) for n, text in texts],
        "corpus_lines": [(n, "sky.txt", n, "science", 0, text) for n, text in texts],
        "model_terms": [("base", n, lemma, n + 1.0) for n, lemma in enumerate(lemmas)],
        "lemma_forms": [("comets", "comet")],
        "stop_words": [("it",)],
    }
    for name, rows in rows_by_table.items():
        make_dataframe(spark, SCHEMAS[name], rows).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


@pytest.fixture
def widths(spark, small_folder, set_conf, monkeypatch):
    """Size partitions at 1/12 of the articles table and record each repartition's count and keys."""
    total_bytes = sum(
        file.stat().st_size for file in small_folder.glob("articles.parquet/*.parquet")
    )
    set_conf(PARTITION_BYTES_SETTING, str(total_bytes // 12))
    dataframe_cls, calls = type(spark.range(0)), []
    original_repartition = dataframe_cls.repartition

    def record_repartition(df, num_partitions, *keys):
        calls.append((num_partitions, *keys))
        return original_repartition(df, num_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", record_repartition)
    return calls


@pytest.mark.parametrize(
    "query",
    [
        matrices.lemma_sentence_matrix,
        matrices.tfidf,
        matrices.sentence_lemma_weights,
        matrices.lemma_table,
        matrices.term_frequencies,
        models.vocabulary_size_sweep,
        summaries.summary_coverage,
    ],
)
def test_partition_count_scales_with_input_without_changing_results(
    spark, small_folder, widths, set_conf, query
):
    actual = collect_sorted_rows(query(spark, str(small_folder)))
    assert (16, "doc_id") in widths
    set_conf(PARTITION_BYTES_SETTING, str(2**30))
    assert actual and actual == collect_sorted_rows(query(spark, str(small_folder)))


def test_counting_splits_batches_into_bounded_slices():
    batch = pa.record_batch({"_words": ["comet dust " * 1000] * 1000 + [""]})
    slices = list(counting._slice_batch(batch))
    assert pa.concat_batches(slices) == batch
    assert max(batch_slice.nbytes for batch_slice in slices) < batch.nbytes / 5


def test_summarize_to_length_repartitions_after_checkpoints(
    spark, small_folder, widths
):
    result_df = summaries.summarize_to_length(spark, str(small_folder))
    assert collect_sorted_rows(result_df, "doc_id", "n_kept") == [
        (0, 3),
        (1, 1),
        (2, 1),
        (3, 1),
    ]
    assert widths[-2:] == [(16, "doc_id")] * 2


def test_group_weights_are_joined_in_small_partitions(
    spark, small_folder, widths, set_conf
):
    set_conf(BROADCAST_LIMIT_SETTING, "500")
    result_df = summaries.section_digest(spark, str(small_folder))
    expected = [(1, 0, 4), (2, 3, 0), (3, 1, 0), (4, 2, 0), (5, 0, 2)]
    assert collect_sorted_rows(result_df, "rank", "doc_id", "sentence_id") == expected
    assert {(16, "doc_id", "sentence_id"), (16, "group", "lemma", "_salt")} <= set(
        widths
    )
