import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spark_digest.llm.sharding import assign_shards, write_shards
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_empty_documents,
    make_edge_case_documents,
)

KEY_EXPRESSIONS = {
    "distinct": "xxhash64(id)",
    "small groups": "xxhash64(id % 5000)",
    "a third under one key": "if(id % 3 = 0, 0, xxhash64(id))",
    "all null": "bigint(NULL)",
}


def shard_by_text_hash(documents_df, n_shards: int):
    return assign_shards(
        documents_df, n_shards, F.xxhash64("text"), F.octet_length("text")
    )


@pytest.mark.parametrize("keys", KEY_EXPRESSIONS)
def test_shards_are_balanced_sorted_and_contiguous(spark, keys):
    size_expr = "if(id % 1000 = 0, 2000, 1 + id % 50) AS size"
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", f"{KEY_EXPRESSIONS[keys]} AS key", size_expr
    )
    result_pdf = assign_shards(df, 7, F.col("key"), F.col("size")).toPandas()
    result_pdf = result_pdf.sort_values(["shard", "slot"])
    by_shard = result_pdf.groupby("shard")

    assert list(result_pdf.doc_id) == list(
        result_pdf.sort_values(["key", "doc_id"]).doc_id
    )
    assert (
        sorted(result_pdf.doc_id) == list(range(20_000))
        and (result_pdf.slot == by_shard.cumcount()).all()
    )
    shard_sizes = by_shard["size"].sum()
    mean_size = result_pdf["size"].sum() / 7
    assert (
        list(shard_sizes.index) == list(range(7))
        and (abs(shard_sizes - mean_size) <= 0.02 * mean_size + 2000).all()
    )
    by_key = result_pdf.groupby("key", dropna=False)
    assert (by_key.shard.nunique()[by_key["size"].sum() < 0.005 * mean_size] == 1).all()


def test_write_shards_preserves_slot_order(spark, tmp_path):
    df = spark.range(300).toDF("doc_id")
    write_shards(
        assign_shards(df, 2, -F.col("doc_id"), F.lit(1)), str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert doc_ids == list(range(299, -1, -1))


def test_edge_case_documents(spark):
    documents_df = make_edge_case_documents(spark)
    result_df = shard_by_text_hash(documents_df, 4)
    assert (
        result_df.columns == documents_df.columns
        and collect_by_doc_id(result_df, "text") == EDGE_CASE_TEXTS
    )
    assignments = collect_sorted_rows(result_df, "shard", "slot")
    assert len(set(assignments)) == len(assignments)
    assert all(
        0 <= shard < 4 and (shard, max(slot - 1, 0)) in assignments
        for shard, slot in assignments
    )


def test_empty_input(spark):
    assert shard_by_text_hash(make_empty_documents(spark), 4).collect() == []
