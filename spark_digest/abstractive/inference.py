"""Run text-to-text batch inference and compare abstractive summaries with extractive ones."""

from collections.abc import Callable, Iterator
from functools import cache, partial, reduce
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_digest.abstractive.generators import DEFAULT_TASK, Generator, InputLimit
from spark_digest.functions import text
from spark_digest.model import IdfModel
from spark_digest.operators.summaries import summarize
from spark_digest.operators.text import clean_whitespace, document_lemmas
from spark_digest.plans.lineage import Stage, truncate_lineage, stored
from spark_digest.plans.partitioning import repartition_by_document, shuffle_join
from spark_digest.plans.workers import register_module_by_value

register_module_by_value(__name__)

DEFAULT_OUTPUT_LENGTH = 600

# Chunk summaries are capped in length so that this many fit in the next pass's prompt.
_MIN_OUTPUTS_PER_PROMPT = 4


def batch_inference(
    documents: DataFrame,
    load_generator: Callable[[], Generator],
    task: str = DEFAULT_TASK,
    max_output_length: int = DEFAULT_OUTPUT_LENGTH,
    batch_size: int = 32,
) -> DataFrame:
    """Replace the ``text`` column with a ``prompt`` and the generated ``summary``.

    The prompt is the task prefix plus the full, whitespace-normalized text. Null or blank text
    skips inference and yields null in both columns. Each Spark task loads the model lazily, at
    most once.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be positive, not {batch_size}")

    @F.pandas_udf("string")
    def generate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        get_generator = cache(load_generator)
        for prompts in batches:
            valid_prompts, outputs = prompts.dropna(), []
            for start in range(0, len(valid_prompts), batch_size):
                batch = valid_prompts.iloc[start : start + batch_size].tolist()
                outputs.extend(get_generator()(batch, max_output_length))
                if len(outputs) != start + len(batch):
                    raise ValueError(
                        "The model must give exactly one answer for each prompt"
                    )
            yield pd.Series(outputs, valid_prompts.index, dtype=object).reindex(
                prompts.index
            )

    prompt = F.when(F.col("text") != "", F.concat(F.lit(f"{task} "), "text"))
    prompts = clean_whitespace(documents).withColumn("prompt", prompt).drop("text")
    # The model may use sampling, so Spark must not re-evaluate the UDF for a filter on its output.
    return prompts.withColumn("summary", generate.asNondeterministic()("prompt"))


def summarize_abstractive(
    documents: DataFrame,
    load_generator: Callable[[], Generator],
    limit: InputLimit,
    task: str = DEFAULT_TASK,
    max_output_length: int = DEFAULT_OUTPUT_LENGTH,
) -> DataFrame:
    """Generate an abstractive ``summary`` for each document, regardless of its length.

    A document whose prompt would exceed the model's input ``limit`` is split into chunks that are
    distributed across the cluster. Chunk summaries are concatenated and summarized again until one
    chunk remains, so the full text is processed without truncation. ``n_passes`` is the number of
    summarization passes; blank text yields a null summary and 0 passes.
    """
    infer = partial(batch_inference, load_generator=load_generator, task=task)
    chunk_summary_length = max(
        1, min(max_output_length, limit.max_tokens // _MIN_OUTPUTS_PER_PROMPT)
    )
    is_single_chunk = F.col("n_passages") == 1
    results = []
    prev_max_chunks = None
    pending = documents.select("doc_id", "text")
    while True:
        with Stage.write(
            _chunk_documents(pending, limit, task), most=F.max("n_passages")
        ) as stage:
            max_chunks = stage.totals["most"] or 1
            if prev_max_chunks is not None and max_chunks >= prev_max_chunks:
                raise ValueError(
                    "The model's answers exceed their limit, so texts never shrink"
                )
            chunks, prev_max_chunks = (
                repartition_by_document(stage.rows, ["doc_id", "passage_no"]),
                max_chunks,
            )
            final = infer(
                chunks.where(is_single_chunk), max_output_length=max_output_length
            )
            n_passes = F.when(F.col("summary").isNull(), 0).otherwise(len(results) + 1)
            results.append(
                stored(final.select("doc_id", n_passes.alias("n_passes"), "summary"))
            )
            if max_chunks == 1:
                return reduce(DataFrame.union, results)
            chunk_summaries = infer(
                chunks.where(~is_single_chunk), max_output_length=chunk_summary_length
            )
            pending = stored(_concat_chunk_summaries(chunk_summaries))


def _concat_chunk_summaries(chunk_summaries: DataFrame) -> DataFrame:
    """Concatenate each document's chunk summaries, in chunk order, into a new ``text`` column."""
    sorted_summaries = F.sort_array(
        F.collect_list(F.struct("passage_no", "summary"))
    ).summary
    return chunk_summaries.groupBy("doc_id").agg(
        F.array_join(sorted_summaries, " ").alias("text")
    )


def _chunk_documents(documents: DataFrame, limit: InputLimit, task: str) -> DataFrame:
    """Split each document into one or more similarly sized chunks whose prompts fit the limit."""

    @F.pandas_udf("array<string>")
    def chunk_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count_tokens = limit.load_counter()

        def split_to_fit(chunk: str) -> list[str]:
            n_parts = -(-count_tokens(f"{task} {chunk}") // limit.max_tokens)
            if n_parts <= 1:
                return [chunk]
            return [
                subchunk
                for part in _split_evenly(chunk, n_parts)
                for subchunk in split_to_fit(part)
            ]

        return (texts.map(split_to_fit) for texts in batches)

    chunks = chunk_texts.asNondeterministic()(
        text.normalize_whitespace(F.coalesce("text", F.lit("")))
    )
    return documents.select("doc_id", chunks.alias("passages")).select(
        "doc_id",
        F.size("passages").alias("n_passages"),
        F.posexplode("passages").alias("passage_no", "text"),
    )


def _split_evenly(chunk: str, n_parts: int) -> list[str]:
    """Split evenly on word boundaries, falling back to characters for a single word."""
    if len(chunk) < 2:
        raise ValueError(
            "The model's input limit leaves no room for text after the task prefix"
        )
    separator, units = (" ", chunk.split(" ")) if " " in chunk else ("", chunk)
    boundaries = sorted({len(units) * i // n_parts for i in range(n_parts + 1)})
    return [separator.join(units[start:end]) for start, end in pairwise(boundaries)]


def compare_with_abstractive(
    documents: DataFrame, model: IdfModel, abstractive_summaries: DataFrame
) -> DataFrame:
    """Join each document's ``extractive`` and ``abstractive`` summaries and score their agreement.

    ``abstractive_summaries`` has one ``summary`` per ``doc_id``. ``precision``, ``recall`` and
    ``f1`` are ROUGE-1 (Lin, 2004) over lemmas, with the abstractive summary as the reference.
    ``cosine`` is the similarity of the TF-IDF vectors. A metric is null when its denominator is 0.
    """
    pairs = truncate_lineage(
        shuffle_join(
            summarize(documents, model).select(
                "doc_id", F.col("summary").alias("extractive")
            ),
            abstractive_summaries.select(
                "doc_id", F.col("summary").alias("abstractive")
            ),
            how="left",
        )
    )
    texts = repartition_by_document(
        pairs.unpivot("doc_id", ["extractive", "abstractive"], "kind", "text")
    )
    lemmas = document_lemmas(texts, model.lexicon).where(F.col("lemma").isNotNull())
    counts = lemmas.groupBy("doc_id", "lemma").agg(
        F.count_if(F.col("kind") == "extractive").alias("ours"),
        F.count_if(F.col("kind") == "abstractive").alias("theirs"),
    )
    metrics = (
        model.vocabulary.join_to(counts, "left")
        .groupBy("doc_id")
        .agg(*_agreement_metrics())
    )
    return shuffle_join(pairs, metrics, how="left")


def _agreement_metrics() -> list[Column]:
    extractive_tf = F.col("ours")
    abstractive_tf = F.col("theirs")
    overlap = F.sum(F.least(extractive_tf, abstractive_tf))

    def tfidf_dot(left: Column, right: Column) -> Column:
        return F.sum(left * right * F.col("idf") * F.col("idf"))

    norm_product = F.sqrt(
        tfidf_dot(extractive_tf, extractive_tf)
        * tfidf_dot(abstractive_tf, abstractive_tf)
    )
    return [
        F.try_divide(overlap, F.sum(extractive_tf)).alias("precision"),
        F.try_divide(overlap, F.sum(abstractive_tf)).alias("recall"),
        (2 * overlap / F.sum(extractive_tf + abstractive_tf)).alias("f1"),
        F.try_divide(tfidf_dot(extractive_tf, abstractive_tf), norm_product).alias(
            "cosine"
        ),
    ]
