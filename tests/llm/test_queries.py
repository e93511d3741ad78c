"""Validate queries on the sample tables against SQL, brute-force results or held-out labels."""

import hashlib
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spark_digest.llm import queries, queries_sql
from tests.building import collect_sorted_rows
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_packing import WORD_TOKENIZER, load_encoders
from tests.llm.test_passage_dedup import find_exact_duplicate_words
from tests.llm.test_simhash import brute_force_simhash_clusters
from tests.llm.test_suffix_dedup import brute_force_substring_dedup
from tests.llm.test_token_counts import load_large_vocabulary, make_reference_counter

PII_PATTERN = (
    r"[\w.]+@[\w.]+\w|\d+(?:\.\d+){3}|\d{16}|\(\d{3}\) \d{3}-\d{4}|[0-9a-f]{40}"
)


@pytest.fixture(scope="module")
def sample(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    table = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    return dict(zip(*table.to_pydict().values()))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["exact_duplicates", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        assert_same_rows(query(spark, sample), pa.table(connection.sql(sql)))


def test_replaces_all_pii_and_leaves_clean_texts_unchanged(spark, sample, texts):
    actual = collect_by_doc_id(queries.surrogate_texts(spark, sample), "text")
    original_pii = set(re.findall(PII_PATTERN, "\n".join(texts.values())))
    surrogates = set(re.findall(PII_PATTERN, "\n".join(actual.values())))
    assert len(original_pii) == len(surrogates) > 20 and original_pii.isdisjoint(
        surrogates
    )
    changed_ids = {doc_id for doc_id, text in texts.items() if actual[doc_id] != text}
    assert changed_ids == {
        doc_id for doc_id, text in texts.items() if re.search(PII_PATTERN, text)
    }


def test_repeated_bytes(spark, sample, texts):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force_substring_dedup(
            texts, 100
        ).items()
    }
    result_df = queries.repeated_bytes(spark, sample)
    assert (
        collect_by_doc_id(result_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_similar_passages_include_exact_duplicates(spark, sample, texts):
    passages = collect_by_doc_id(queries.similar_passages(spark, sample), "passages")
    matched_words = {
        (doc_id, pos)
        for doc_id in passages
        for span in passages[doc_id]
        for pos in range(span.start, span.end)
    }
    assert (
        passages.keys() == texts.keys()
        and find_exact_duplicate_words(texts) <= matched_words
    )


def test_unigram_token_counts(spark, sample, texts):
    count_tokens = make_reference_counter(load_large_vocabulary())
    actual = collect_by_doc_id(queries.unigram_token_counts(spark, sample), "n_tokens")
    assert actual == {doc_id: count_tokens(text) for doc_id, text in texts.items()}


def test_toxicity_scores_predict_held_out_labels(spark, sample):
    held_out_df = queries.toxicity_scores(spark, sample).where("held_out")
    labeled_pdf = held_out_df.join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    ).toPandas()
    assert all(
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labeled_pdf.doc_id
    )
    toxic_scores, clean_scores = (
        labeled_pdf.score[labeled_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.9 and (
        labeled_pdf.predicted == labeled_pdf.toxic
    ).mean() > 0.9


def test_packed_sequences(spark, sample, texts):
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*load_encoders(WORD_TOKENIZER)[1](text), 1], "<u4")
        chunks = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected += [
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk)) for i, chunk in chunks
        ]
    packed_df = queries.packed_sequences(spark, sample)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    min_sequences = sum(row[3] for row in expected) / 4096
    assert (
        len(set(collect_sorted_rows(packed_df, "sequence_id")))
        < 1.01 * min_sequences + 1
    )


def test_simhash_components(spark, sample, texts):
    expected = brute_force_simhash_clusters(texts).items()
    actual = collect_by_doc_id(
        queries.simhash_components(spark, sample), "fingerprint", "component_id"
    )
    assert actual == {
        doc_id: (f"{fingerprint % 2**64:016x}", root)
        for doc_id, (fingerprint, root) in expected
    }


def test_balanced_shards(spark, sample, texts):
    result_pdf = queries.balanced_shards(spark, sample).toPandas().set_index("doc_id")
    assert result_pdf["size"].to_dict() == {
        doc_id: len(text.encode()) + 1 for doc_id, text in texts.items()
    }
    assert result_pdf.text_crc32.to_dict() == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 16
    assert (
        abs(shard_sizes - shard_sizes.mean())
        <= 0.02 * shard_sizes.mean() + result_pdf["size"].max()
    ).all()
