import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spark_digest.llm import documents
from spark_digest.llm.arrays import counts_to_offsets
from spark_digest.llm.blocks import LOWER_ALPHANUMERIC, text_blocks
from spark_digest.llm.groups import component_roots, with_group_stats
from spark_digest.llm.hashing import hash_spans
from tests.building import collect_sorted_rows, make_dataframe


@settings(deadline=None)
@given(st.lists(st.binary(max_size=70)))
def test_hash_spans_matches_xxhash(parts):
    offsets = counts_to_offsets(list(map(len, parts)))
    hashes = hash_spans(
        np.frombuffer(b"".join(parts), np.uint8), offsets[:-1], offsets[1:]
    )
    assert hashes.tolist() == [xxhash.xxh64_intdigest(part, 42) for part in parts]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZ9é😀 .\0\n", max_size=12)), st.integers(1, 40))
def test_block_word_splitting_matches_regex(texts, block_size):
    actual = []
    for block in text_blocks(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], block_size
    ):
        words = block.words(LOWER_ALPHANUMERIC)
        spans = [words.original_span(i, i + 1) for i in range(len(words.origins))]
        raw_words = [block.data[start:end].tobytes() for start, end in spans]
        assert words.joined.tobytes() == b"".join(
            word.lower() + b" " for word in raw_words
        )
        actual += [
            raw_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ]
    assert actual == [
        re.findall(rb"[^ .\0\n]+", (text or "").encode()) for text in texts
    ]


def test_without_handles_bitmap_collisions(spark, monkeypatch):
    monkeypatch.setattr(documents, "BITMAP_WORDS", 4)
    df = spark.range(-500, 500).toDF("doc_id")
    filtered_df = documents.without(df, df.where("doc_id % 17 = 0"))
    assert collect_sorted_rows(filtered_df) == [
        (doc_id,) for doc_id in range(-500, 500) if doc_id % 17
    ]


def test_group_stats_spreads_skewed_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "32")
    set_conf("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, -1, id) AS key"
    )
    stats_df = with_group_stats(skewed_df, ["key"], first=F.col("doc_id"))
    stats_pdf = stats_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert stats_pdf.task.value_counts().max() < 30_000 / 8
    assert (stats_pdf.group_size == np.where(stats_pdf.key < 0, 10_000, 1)).all()
    assert (
        stats_pdf["first"] == np.where(stats_pdf.key < 0, 1, stats_pdf.doc_id)
    ).all()


@pytest.mark.parametrize("size", [0, 40])
def test_connected_components_of_shuffled_chain_and_star(spark, size):
    chain = Random(size).sample(range(size), size)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 100 + size)),
        (7, 7),
    ]
    roots_df = component_roots(make_dataframe(spark, "one bigint, other bigint", edges))
    expected = [(node, 0) for node in range(1, size)]
    expected += [(node, 100) for node in [*range(101, 100 + size), 200] if size]
    assert collect_sorted_rows(roots_df) == expected
