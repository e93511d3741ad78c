"""Consistent, corpus-wide pseudonymization of PII with realistic surrogates.

The first scan detects entity mentions. A candidate surrogate is then generated for each distinct
entity from a secret key, and checked for collisions with other candidates, already assigned
surrogates and real values. Entities with a collision are retried, giving a one-to-one mapping
between entities and surrogates. A second scan substitutes the surrogates into the texts.
"""

from collections.abc import Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spark_digest.llm.blocks import text_blocks
from spark_digest.llm.documents import deduplicate_by_id, select_texts, with_findings
from spark_digest.llm.entities import find_mentions
from spark_digest.llm.lookalikes import SurrogateGenerator, match_format
from spark_digest.llm.names import GIVEN_NAMES
from spark_digest.plans.lineage import Stage, stored

# Only early attempts exclude real values, since they may occupy most of a format's value space.
MAX_ATTEMPTS_EXCLUDING_REAL_VALUES = 16
MAX_ATTEMPTS = 64

_ENTITY_KEY = ["kind", "role", "value"]
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_MENTION_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | _SPAN_FIELDS | dict.fromkeys(_ENTITY_KEY, pa.string())
)
_SURROGATES_TYPE = pa.list_(pa.struct(_SPAN_FIELDS | {"kind": pa.string()}))
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "surrogates": _SURROGATES_TYPE}
)


def replace_entities(
    documents: DataFrame,
    key: bytes,
    given_names: Mapping[str, str] = GIVEN_NAMES,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Replace names, email and IP addresses, numbers and secrets with surrogates of the same type.

    Names keep their script, gender and capitalization, and numbers keep their separators and check
    digit validity. Returns ``doc_id``, the new ``text`` and its ``surrogates``, each with ``kind``
    and character offsets. To use another detector, pass ``mentions`` with the output schema of
    :func:`find_entities`. The result is deterministic for a given corpus and key.

    Null texts become empty, texts without entities are unchanged, and long texts are processed in
    full. If two entities collide on a surrogate, the one that sorts first keeps it. Rows with a
    null ID are dropped, the rest are deduplicated by ID, and extra columns are ignored. Empty input
    returns no rows.
    """
    texts = select_texts(deduplicate_by_id(documents))
    with Stage.write(
        find_entities(texts, given_names) if mentions is None else mentions
    ) as mention_stage:
        assignments = _assign_surrogates(
            mention_stage.rows, SurrogateGenerator(key, given_names)
        )
        edit = F.struct("start", "end", "kind", "surrogate")
        edits = mention_stage.rows.join(
            _union_stages(assignments), _ENTITY_KEY
        ).groupBy("doc_id")
        edits = stored(edits.agg(F.sort_array(F.collect_list(edit)).alias("edits")))
    # The assignment tables contain raw PII, so they must not outlive the job.
    for stage in assignments:
        stage.discard()
    schema = from_arrow_schema(_RESULT_SCHEMA)
    edited = with_findings(
        texts, edits, lambda df: df.mapInArrow(_edit_batches, schema)
    )
    return edited.withColumn("surrogates", F.coalesce("surrogates", F.array()))


def find_entities(
    documents: DataFrame, given_names: Mapping[str, str] = GIVEN_NAMES
) -> DataFrame:
    """Return one row per mention, with ``doc_id`` and the fields of :class:`entities.Mention`.

    ``given_names`` maps lowercase names to their gender.
    """

    def detect_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = [
                (doc_id, *mention)
                for doc_id, text in zip(block.rows["doc_id"].to_pylist(), block.texts())
                for mention in find_mentions(text.decode(errors="replace"), given_names)
            ]
            if rows:
                yield pa.record_batch(list(zip(*rows)), schema=_MENTION_SCHEMA)

    return select_texts(documents).mapInArrow(
        detect_mentions, from_arrow_schema(_MENTION_SCHEMA)
    )


def _assign_surrogates(
    mentions: DataFrame, lookalikes: SurrogateGenerator
) -> list[Stage]:
    """Assign a unique ``surrogate`` to each distinct entity, returning one stage per attempt."""
    if not lookalikes.key:
        raise ValueError("The key must not be empty")
    assignments: list[Stage] = []
    with Stage.write(mentions.select(*_ENTITY_KEY).distinct()) as entities:
        for attempt in range(MAX_ATTEMPTS):
            unassigned = entities.rows
            if assignments:
                unassigned = unassigned.join(
                    _union_stages(assignments), _ENTITY_KEY, "anti"
                )
            candidates = unassigned.mapInArrow(
                partial(_generate_surrogate_batches, lookalikes, attempt),
                "kind string, role string, value string, surrogate string",
            )
            accepted = (
                candidates.where(F.col("surrogate") != F.col("value"))
                .groupBy("kind", "surrogate")
                .agg(F.min(F.struct("role", "value")).alias("entity"))
            )
            if assignments:
                accepted = accepted.join(
                    _union_stages(assignments), ["kind", "surrogate"], "anti"
                )
            if attempt < MAX_ATTEMPTS_EXCLUDING_REAL_VALUES:
                real_values = entities.rows.select(
                    "kind", F.col("value").alias("surrogate")
                )
                accepted = accepted.join(real_values, ["kind", "surrogate"], "anti")
            assignments.append(
                Stage.write(accepted.select("kind", "entity.*", "surrogate"))
            )
            if sum(stage.n_rows for stage in assignments) == entities.n_rows:
                return assignments
    raise ValueError(
        "Some format has too few free values to give each entity its own surrogate"
    )


def _union_stages(stages: list[Stage]) -> DataFrame:
    return reduce(DataFrame.union, [stage.rows for stage in stages])


def _generate_surrogate_batches(
    lookalikes: SurrogateGenerator, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = [
            lookalikes.draw(*entity, attempt)
            for entity in zip(*batch.to_pydict().values())
        ]
        yield batch.append_column("surrogate", pa.array(candidates, pa.string()))


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        texts = block.rows["text"]
        surrogates = [[]] * len(block.rows)
        if block.rows["edits"].null_count < len(block.rows):
            texts, surrogates = zip(
                *map(_apply_edits, block.texts(), block.rows["edits"].to_pylist())
            )
        yield pa.record_batch(
            [block.rows["doc_id"], texts, surrogates], schema=_RESULT_SCHEMA
        )


def _apply_edits(
    content: bytes, edits: list[dict] | None
) -> tuple[str, list[tuple[int, int, str]]]:
    """Apply sorted edits, skipping overlaps, and return the new text and its surrogate spans."""
    text = content.decode(errors="replace")
    parts = []
    surrogates = []
    cursor = 0
    output_length = 0
    for start, end, kind, surrogate in map(dict.values, edits or ()):
        if start >= cursor:
            replacement = match_format(text[start:end], kind, surrogate)
            parts += [text[cursor:start], replacement]
            output_length += start - cursor + len(replacement)
            surrogates.append((output_length - len(replacement), output_length, kind))
            cursor = end
    return "".join(parts) + text[cursor:], surrogates
