"""Count tokens with a unigram tokenizer (Kudo, 2018) without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a word, ordered by end position. A
Viterbi pass stores only the best score and its token count at each position, so no lattice or
backtracking is needed. Word counts are cached per task.

The counts match the ``tokenizers`` library's Unigram model on words split before each
``▁``, because the same rules apply:

- Scores are summed left to right in double precision.
- Ties are broken in favor of the path with the longest final piece.
- A character with no single-character piece may be unknown, scoring 10 below the minimum score.
- A run of unknown characters is one token, or one token per byte with byte fallback.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spark_digest.llm.blocks import text_blocks
from spark_digest.llm.documents import select_texts

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Per-task cache limits: number of words (about 100 bytes each) and maximum word length.
_CACHE_MAX_WORDS = 650_000
_CACHE_MAX_WORD_LENGTH = 64


def add_word_markers(text: str) -> str:
    """Prepend a word boundary marker to non-empty text and replace each space with one."""
    return (
        WORD_BOUNDARY_MARKER + text.replace(" ", WORD_BOUNDARY_MARKER) if text else ""
    )


@dataclass(frozen=True)
class UnigramVocabulary:
    """A tokenizer's non-special pieces, their scores and its text normalizer."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = add_word_markers

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "UnigramVocabulary":
        """Load the pieces, scores and normalizer from a serialized SentencePiece model.

        Segmentation always uses Viterbi. For a BPE model, the counts therefore reflect a unigram
        tokenizer with the same vocabulary rather than the BPE merges.
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}
        return cls(scores, any(map(processor.is_byte, ids)), processor.Normalize)


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8 text size) and ``n_tokens`` for each row.

    Produces one output row per input row without a shuffle, even for null or duplicate ids.
    Null or empty text has zero tokens, and long text is counted in linear time without truncation.
    Other columns are ignored. Empty input returns no rows.
    """
    if not vocabulary.scores:
        raise ValueError("The vocabulary has no pieces")
    count_partition = partial(_count_batches, vocabulary)
    return select_texts(documents).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


def make_token_counter(vocabulary: UnigramVocabulary) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text."""
    cache = _TokenCountCache(vocabulary)

    def count(text: str) -> int:
        prefix, *words = vocabulary.normalize(text).split(WORD_BOUNDARY_MARKER)
        return cache.viterbi(prefix) + sum(map(cache.__getitem__, words))

    return count


class _TokenCountCache(dict):
    """Token count cache, keyed by word without its boundary marker and cleared when full."""

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score, False))
        self.automaton.make_automaton()
        self.alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = (1, min(vocabulary.scores.values()) - UNKNOWN_PENALTY, True)
        self.byte_fallback = vocabulary.byte_fallback

    def __missing__(self, word: str) -> int:
        count = self.viterbi(WORD_BOUNDARY_MARKER + word)
        if len(self) >= _CACHE_MAX_WORDS:
            self.clear()
        if len(word) <= _CACHE_MAX_WORD_LENGTH:
            self[word] = count
        return count

    def viterbi(self, word: str) -> int:
        """Return the token count of a string's highest-scoring segmentation."""
        # Matches with the same end position come longest first, so a strict comparison breaks ties.
        matches = self.automaton.iter(word)
        if not self.alphabet.issuperset(word):
            unknown_matches = [
                (i, self.unknown) for i, c in enumerate(word) if c not in self.alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])

        # Index i holds the best path ending at character i; index -1 holds the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        last_unknown = -2
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], n_added = score, 1
                if is_unknown:
                    starts_run = last_unknown != end - 1
                    n_added = (
                        len(word[end].encode())
                        if self.byte_fallback
                        else int(starts_run)
                    )
                    last_unknown = end
                counts[end] = counts[end - length] + n_added
        return counts[len(word) - 1]


def _count_batches(
    vocabulary: UnigramVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = make_token_counter(vocabulary)
    for block in text_blocks(batches):
        texts = block.texts()
        n_tokens = [count(text.decode(errors="replace")) for text in texts]
        yield pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "n_bytes": list(map(len, texts)),
                "n_tokens": n_tokens,
            }
        )
