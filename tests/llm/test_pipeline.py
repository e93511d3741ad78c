"""Test the pipeline on a synthetic corpus. All texts, including the toxic terms, are made up."""

from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.building import collect_sorted_rows, make_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SHARED_TEXT,
    corpus,
    kept_ids,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, TOXIC = range(200), range(200, 300)
MIN_DOC_ID = -(2**63)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    rng = Random(8)
    data_dir = tmp_path_factory.mktemp("planted")
    texts = {doc_id: prose(rng, 60) for doc_id in CLEAN}
    texts |= {
        doc_id: f"{prose(rng, 30)} grue zork grue {prose(rng, 30)}" for doc_id in TOXIC
    }
    texts[0] = prose(rng, 4000)
    texts |= {300: texts[1], 301: texts[2].replace(" ", "", 1), 302: f"{texts[0]} more"}
    texts |= {303: f"{prose(rng, 200)} {SHARED_TEXT}"}
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(290)]
    tables = {
        "documents": corpus(spark, texts),
        "labels": make_dataframe(spark, "doc_id bigint, toxic int", labels),
        "benchmark": make_dataframe(
            spark, "item_id bigint, text string", [(1, SHARED_TEXT)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_packs_only_clean_documents(spark, planted):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    packed_df = corpus_pipeline.run(spark, planted)
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert {doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")} == set(
        CLEAN
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("toxicity", [*sorted(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]), None]),
        ("exact_dedup", [MIN_DOC_ID, 2, 3, 4, 6]),
        ("near_dedup", [MIN_DOC_ID, 0, 3, 4, 6]),
        ("decontamination", [0, 1, 2, 3, 4, 6]),
    ],
)
def test_filters_leave_retained_edge_case_documents_unchanged(
    spark, planted, name, expected
):
    documents_df = make_edge_case_documents(spark)
    assert (
        kept_ids(STAGES[name](spark, documents_df, planted), documents_df) == expected
    )


def test_packing_emits_one_first_piece_per_edge_case_document(spark, planted):
    packed_df = corpus_pipeline.packing(spark, make_edge_case_documents(spark), planted)
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == list(
        zip(sorted(EDGE_CASE_TEXTS))
    )


@pytest.mark.parametrize("name", STAGES)
def test_empty_input(spark, planted, name):
    assert STAGES[name](spark, make_empty_documents(spark), planted).collect() == []


@pytest.mark.parametrize("name", ["exact_dedup", "packing"])
def test_task_retries_do_not_change_output(spark, planted, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    documents_df = spark.read.parquet(f"{planted}/documents.parquet")
    flaky_df = documents_df.mapInArrow(fail_first_attempt, documents_df.schema)
    stage = STAGES[name]
    assert collect_sorted_rows(stage(spark, flaky_df, planted)) == collect_sorted_rows(
        stage(spark, documents_df, planted)
    )
