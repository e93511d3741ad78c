"""Queries that run each operator with standard settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text and any other columns), ``benchmark`` (item_id, text)
and ``labels`` (doc_id, toxic). Large outputs are reported as checksums.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_digest.llm.decontamination import find_contamination
from spark_digest.llm.documents import deduplicate_by_id, select_texts
from spark_digest.llm.exact_dedup import normalize_text, find_exact_duplicates
from spark_digest.llm.packing import PackingOptions, pack_pieces
from spark_digest.llm.passage_dedup import remove_similar_passages
from spark_digest.llm.sharding import assign_shards
from spark_digest.llm.simhash import find_near_duplicates
from spark_digest.llm.spans import total_length
from spark_digest.llm.suffix_dedup import remove_duplicate_substrings
from spark_digest.llm.surrogates import replace_entities
from spark_digest.llm.token_counts import UnigramVocabulary, count_tokens
from spark_digest.llm.tokenizing import tokenize_into_chunks
from spark_digest.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from spark_digest.llm.vocabularies import read_tokenizer_file
from spark_digest.plans.partitioning import shuffle_join
from spark_digest.sources.filesystem import escape_glob

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
N_SHARDS = 16

# Session config for the surrogate secret key, and the public demo key used when it is unset.
SURROGATE_KEY_SETTING = "spark.digest.surrogateSecret"
DEMO_SURROGATE_KEY = "public trial key"

# Keep Arrow batches small: both the executor and its Python worker hold multiple off-heap copies.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``.

    Also sets a small Arrow batch size for the session, unless one is already configured.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with their offsets."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    if key == DEMO_SURROGATE_KEY:
        log.warning(
            "%s is unset, so anyone can test guesses of real values",
            SURROGATE_KEY_SETTING,
        )
    replaced = replace_entities(read_table(spark, sf_dir, "documents"), key.encode())
    return replaced.withColumn("n_replaced", F.array_size("surrogates").cast("bigint"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap: words covered and items matched."""
    contamination = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that also occur earlier."""
    return remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        total_length(F.col("spans")).alias("n_removed"),
        F.array_size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
    )


def similar_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate passages of at least 50 words removed."""
    deduped = remove_similar_passages(read_table(spark, sf_dir, "documents"))
    sources = F.sort_array(F.array_distinct("passages.source_id"))
    return deduped.select(
        "doc_id", "n_removed", sources.alias("source_doc_ids"), "passages", "text"
    )


def unigram_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, optimally segmented with a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        read_tokenizer_file(COUNTING_TOKENIZER)
    )
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    scores = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    predicted = (F.col("score") >= DEFAULT_TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    documents = read_table(spark, sf_dir, "documents")
    checksum = F.sha2(normalize_text(F.col("text")), 256).alias("text_sha256")
    checksums = select_texts(deduplicate_by_id(documents)).select("doc_id", checksum)
    return shuffle_join(find_exact_duplicates(documents), checksums)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a sequence of at most 4,096 tokens."""
    return packing_plan(read_table(spark, sf_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token IDs with their CRC-32."""
    tokenizer = read_tokenizer_file(PACKING_TOKENIZER)
    chunks = tokenize_into_chunks(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(chunks, PackingOptions(SEQUENCE_TOKENS))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and component (Hamming distance <= 2)."""
    documents = read_table(spark, sf_dir, "documents")
    components = find_near_duplicates(documents, shingle_words=3, max_distance=2)
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, keeping identical texts adjacent."""
    records = select_texts(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    return assign_shards(
        records, N_SHARDS, key=F.col("text_hash"), size=F.col("size")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
