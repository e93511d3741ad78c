"""Detect benchmark contamination in a corpus with a single-pass Aho-Corasick scan.

Texts are normalised to lowercase alphanumeric words. The automaton contains every word n-gram of
every benchmark question and answer. Each word is encoded as one symbol, a few bits of its hash,
which makes the automaton several times smaller and faster than a character-level one. Matches are
verified against the actual words and mapped to offsets in the original text. No text is shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from spark_digest.llm.blocks import LOWER_ALPHANUMERIC, TextBlock, Words, text_blocks
from spark_digest.llm.documents import deduplicate_by_id, select_texts, without
from spark_digest.plans.lineage import Stage, stored

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS]))

Span = tuple[int, ...]


@dataclass(frozen=True)
class ContaminationRule:
    """Settings for benchmark n-gram matching and the contamination threshold.

    An n-gram is ``window_words`` consecutive words from one of an item's ``text_columns``, or the
    whole text if it is shorter. A document is contaminated if at least one in ``one_word_in`` of
    its words is covered by a matching n-gram.

    In each Python worker, an automaton uses about 100 times as much memory as its input text. A
    benchmark larger than ``automaton_bytes`` is split into shards of about that size, and the
    corpus is scanned once per shard. Sharding does not affect the result.
    """

    window_words: int = 13
    one_word_in: int = 20
    text_columns: Sequence[str] = ("text",)
    automaton_bytes: int = 2 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.window_words, self.one_word_in, self.automaton_bytes) < 1:
            raise ValueError(
                "window_words, one_word_in and automaton_bytes must be positive"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Find the spans in each document that match a benchmark n-gram.

    Returns ``doc_id``, ``n_words``, the matching ``item_ids``, ``spans``, ``n_hit`` and
    ``contaminated``. A span is a maximal run of matched words, with word offsets ``first_word``
    and ``end_word`` and character offsets ``start`` and ``end`` into the original text. Offsets
    are zero-based and end-exclusive.

    Documents with null or empty text are clean, and items with null or empty text match nothing.
    Long texts are not truncated. Documents with a null id are dropped and the rest are deduplicated
    by id. Each ``item_id`` is listed once; items with a null id still match but are not listed.
    Other columns are ignored. An empty benchmark leaves every document clean, and an empty corpus
    returns no rows.
    """
    return _compute_contamination(
        select_texts(deduplicate_by_id(documents)), benchmark, rule
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    results = _compute_contamination(select_texts(documents), benchmark, rule)
    return without(documents, stored(results.where("contaminated").select("doc_id")))


def _compute_contamination(
    texts: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    fields = F.array(*(F.col(name).cast("string") for name in rule.text_columns))
    items = benchmark.select("item_id", F.explode(fields).alias("text")).where(
        F.col("text") != ""
    )
    items = Stage.write(items.distinct(), size=F.sum(F.octet_length("text")))
    n_shards = (items.totals["size"] or 0) // rule.automaton_bytes + 1
    ids_type = pa.list_(to_arrow_type(items.rows.schema["item_id"].dataType))
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_words": pa.int64(),
            "item_ids": ids_type,
            "spans": _SPANS,
        }
    )

    def scan(shard: int) -> DataFrame:
        shard_items = items.rows.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        broadcast_items = texts.sparkSession.sparkContext.broadcast(
            shard_items.toArrow()
        )
        scan_fn = partial(_scan_batches, broadcast_items, rule.window_words, schema)
        return texts.mapInArrow(scan_fn, from_arrow_schema(schema))

    with items:
        hits = (
            scan(0)
            if n_shards == 1
            else _merge_scans([scan(shard) for shard in range(n_shards)])
        )
    zero = F.lit(0).cast("bigint")
    n_hit = F.aggregate(
        "spans", zero, lambda acc, span: acc + span.end_word - span.first_word
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        rule.one_word_in * F.col("n_hit") >= F.col("n_words")
    )
    return hits.withColumn("n_hit", n_hit).withColumn("contaminated", is_contaminated)


class _WindowMatcher:
    """Aho-Corasick automaton over benchmark n-grams, with an index from n-gram to item ids."""

    def __init__(self, items: pa.Table, width: int) -> None:
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self.item_ids: dict[bytes, list] = {}
        for block in text_blocks(items.to_batches()):
            words = block.words(LOWER_ALPHANUMERIC)
            symbols = _encode_words(words)
            joined = words.joined.tobytes()
            offsets = words.offsets.tolist()
            bounds = words.bounds.tolist()
            for item_id, start, end in zip(
                block.rows["item_id"].to_pylist(), bounds, bounds[1:]
            ):
                length = min(width, end - start)
                for first in range(start, end - length + 1) if length else ():
                    self.automaton.add_word(symbols[first : first + length])
                    ngram = joined[offsets[first] : offsets[first + length]]
                    self.item_ids.setdefault(ngram, []).append(item_id)
        self.automaton.make_automaton()

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, bytes]]:
        """Yield ``(row, first_word, end_word, ngram)`` for each verified match."""
        if not self.item_ids:
            return
        joined = words.joined.tobytes()
        offsets = words.offsets
        row_indices = words.owners
        for last, length in self.automaton.iter(_encode_words(words)):
            first = last + 1 - length
            ngram = joined[offsets[first] : offsets[last + 1]]
            if ngram in self.item_ids and row_indices[first] == row_indices[last]:
                yield row_indices[first], first, last + 1, ngram


def _encode_words(words: Words) -> str:
    return ((words.hashes() & 31) + ord("A")).astype(np.uint8).tobytes().decode("ascii")


def _scan_batches(
    items: Broadcast, width: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matcher = _WindowMatcher(items.value, width)
    for block in text_blocks(batches):
        words = block.words(LOWER_ALPHANUMERIC)
        spans_by_row = defaultdict(list)
        ngrams_by_row = defaultdict(set)
        for row, first, end, ngram in matcher.occurrences(words):
            spans_by_row[row].append((first, end))
            ngrams_by_row[row].add(ngram)
        item_ids = [[] for _ in words.counts]
        spans = [[] for _ in words.counts]
        for row, ngrams in ngrams_by_row.items():
            item_ids[row] = sorted(
                set().union(*map(matcher.item_ids.get, ngrams)) - {None}
            )
            spans[row] = _to_document_offsets(
                block, words, row, _merge_spans(spans_by_row[row])
            )
        yield pa.record_batch(
            [block.rows["doc_id"], words.counts, item_ids, spans], schema=schema
        )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. Each span holds one start/end pair per offset unit."""
    merged: list[list[int]] = []
    for span in sorted(spans):
        if merged and span[0] <= merged[-1][1]:
            merged[-1][1::2] = map(max, merged[-1][1::2], span[1::2])
        else:
            merged.append(list(span))
    return [tuple(span) for span in merged]


def _to_document_offsets(
    block: TextBlock, words: Words, row: int, spans: list[Span]
) -> list[Span]:
    """Convert block-relative word spans to document-relative word and character offsets."""
    char_offsets = block.characters_before(
        row, np.array([words.original_span(*span) for span in spans])
    )
    return list(
        map(
            tuple,
            np.hstack([np.array(spans) - words.bounds[row], char_offsets]).tolist(),
        )
    )


def _merge_scans(scans: list[DataFrame]) -> DataFrame:
    """Merge per-shard results into the equivalent of a single scan for the whole benchmark."""
    aggregated = (
        reduce(DataFrame.union, scans)
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
                "item_ids"
            ),
            F.flatten(F.collect_list("spans")).alias("spans"),
        )
    )

    def merge_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                _merge_spans(tuple(s.values()) for s in row)
                for row in batch["spans"].to_pylist()
            ]
            yield batch.drop_columns("spans").append_column(
                "spans", pa.array(spans, _SPANS)
            )

    return aggregated.mapInArrow(merge_batch_spans, scans[0].schema)
