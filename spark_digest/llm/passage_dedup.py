"""Remove passages that are near duplicates of a passage in an earlier document.

Candidates are generated from compact windows (:mod:`compact_windows`) and verified against the
actual words (:mod:`passages`). Spans that share min-hashes but remain unmatched are then searched
exhaustively (:mod:`passage_search`), so comparing with group leaders first loses no candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_digest.llm.blocks import LOWER_NON_SPACE, text_blocks
from spark_digest.llm.compact_windows import find_candidate_spans
from spark_digest.llm.documents import deduplicate_by_id, select_texts, with_findings
from spark_digest.llm.passage_search import search_fragments
from spark_digest.llm.passages import (
    PassageRule,
    drop_nested_passages,
    verify,
    with_fragments,
)
from spark_digest.plans.lineage import Stage, stored


def find_similar_passages(
    documents: DataFrame, rule: PassageRule = PassageRule(), hot_records: int = 1024
) -> DataFrame:
    """Return the passages that have a near duplicate in a document with a smaller id.

    Each row has a ``doc_id``, the word range from ``start`` to ``end`` (exclusive), the same fields
    for one matching source, and their ``similarity``. Passages may overlap: the search continues
    while another source could cover a new word, but not for words that are already covered.
    Signatures with more than about ``hot_records`` windows are spread over many tasks.

    Null, empty and short texts have no passages, and long texts are searched in full. Duplicates
    within one document are not reported. Rows without an id are dropped, the rest are deduplicated
    by id, and other columns are ignored. An empty input returns no rows.
    """
    return Stage.build(
        partial(
            _find_passages,
            select_texts(deduplicate_by_id(documents)),
            rule,
            hot_records,
        )
    ).rows


def remove_similar_passages(
    documents: DataFrame, rule: PassageRule = PassageRule(), hot_records: int = 1024
) -> DataFrame:
    """Remove the passages found by :func:`find_similar_passages` and their trailing whitespace.

    Returns one row per document with ``doc_id``, its ``passages``, the remaining ``text`` (empty
    for a null text), and the number of words removed, ``n_removed``.
    """
    texts = select_texts(deduplicate_by_id(documents))
    with Stage.build(partial(_find_passages, texts, rule, hot_records)) as passages:
        sorted_passages = F.sort_array(
            F.collect_list(F.struct(*passages.rows.columns[1:]))
        )
        findings = stored(
            passages.rows.groupBy("doc_id").agg(sorted_passages.alias("passages"))
        )
    passages_or_empty = F.coalesce("passages", F.array()).alias("passages")

    def remove_passages(df: DataFrame) -> DataFrame:
        df = df.select("doc_id", passages_or_empty, "text")
        return df.mapInArrow(
            _remove_passages_from_batches, df.selectExpr("*", "0L AS n_removed").schema
        )

    n_removed = F.zeroifnull("n_removed").alias("n_removed")
    return with_findings(texts, findings, remove_passages).select(
        "doc_id", passages_or_empty, "text", n_removed
    )


def _find_passages(texts: DataFrame, rule: PassageRule, hot_records: int) -> DataFrame:
    has_leader = F.col("source_id") != F.col("doc_id")
    is_leader = F.col("source_id").isNull()
    with Stage.write(find_candidate_spans(texts, rule, hot_records)) as candidates:
        leaders = candidates.rows.filter(has_leader).select(
            "source_id", "source_start", "source_end"
        )
        leaders = leaders.distinct().toDF("doc_id", "start", "end")
        spans = candidates.rows.unionByName(leaders, allowMissingColumns=True)
        fragments = Stage.write(with_fragments(spans, texts, rule))
    with fragments:
        rows = fragments.rows
        passages = stored(verify(rows.filter(has_leader), rows.filter(is_leader), rule))
        shared_fragments = rows.filter(~has_leader).select(
            "doc_id", "start", "end", "text"
        )
        passages = search_fragments(shared_fragments, passages, rule, hot_records)
    word_ends = {
        name: F.col(name) + rule.shingle_words - 1 for name in ("end", "source_end")
    }
    return drop_nested_passages(passages).withColumns(word_ends)


def _remove_passages_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = block.rows["text"]
        n_removed = np.zeros(len(block.rows), np.int64)
        affected_rows = np.flatnonzero(block.rows["passages"].value_lengths())
        if len(affected_rows):
            words = block.words(LOWER_NON_SPACE)
            remaining = block.texts()
            for row in affected_rows:
                word_starts = (
                    words.origins[slice(*words.bounds[row : row + 2])]
                    - block.offsets[row]
                )
                passages = block.rows["passages"][row].as_py()
                remaining[row], n_removed[row] = _remove_passages_from_text(
                    remaining[row], word_starts, passages
                )
            texts = pa.array(remaining, pa.binary()).view(pa.string())
        rows = block.rows.drop_columns("text").append_column("text", texts)
        yield rows.append_column("n_removed", pa.array(n_removed))


def _remove_passages_from_text(
    text: bytes, word_starts: np.ndarray, passages: list[dict]
) -> tuple[bytes, int]:
    word_offsets = np.append(word_starts, len(text))
    is_removed = np.zeros(len(text), bool)
    for passage in passages:
        is_removed[word_offsets[passage["start"]] : word_offsets[passage["end"]]] = True
    return (
        np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
        is_removed[word_starts].sum(),
    )
