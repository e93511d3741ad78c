"""Represent a task's documents as byte blocks for vectorized tokenization."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spark_digest.llm.arrays import counts_to_offsets, counts_to_run_ids, slices_by_size
from spark_digest.llm.hashing import hash_spans, read_lanes

# Sized so that a block and its derived arrays fit in the CPU cache.
BLOCK_BYTES = 256 * 1024


def _build_translation_table(separators: bytes) -> bytes:
    """Build a translation table that maps separators to spaces and A-Z to a-z."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Translation tables for tokenization. All non-ASCII characters are treated as letters.
LOWER_NON_SPACE = _build_translation_table(string.whitespace.encode())
LOWER_ALPHANUMERIC = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The tokenized words of a block of documents.

    ``joined`` holds each word followed by one space. Word i starts at ``offsets[i]`` in ``joined``
    and at ``origins[i]`` in the block's original bytes. Document d contains the words in the range
    ``[bounds[d], bounds[d + 1])``.
    """

    joined: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each document."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's document within the block."""
        return counts_to_run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.joined, self.offsets[:-1], self.offsets[1:] - 1)

    def first_bytes(self) -> np.ndarray:
        """Return the eight bytes at each word's start offset as a little-endian integer."""
        return read_lanes(self.joined.tobytes())[self.offsets[:-1]]

    def original_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of words ``[start, end)`` in the original block."""
        last_length = self.offsets[end] - self.offsets[end - 1] - 1
        return int(self.origins[start]), int(self.origins[end - 1] + last_length)


@dataclass(frozen=True)
class TextBlock:
    """A batch of rows and their UTF-8 texts: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, column: str = "text") -> "TextBlock":
        """Create a zero-copy view of a text column. Nulls are treated as empty strings."""
        texts = rows[column].cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(rows, data, offsets - offsets[0])

    @property
    def ids(self) -> np.ndarray:
        """The ``doc_id`` column, which must not contain nulls."""
        return self.rows["doc_id"].to_numpy()

    def texts(self) -> list[bytes]:
        """Return each row's text as bytes."""
        content = self.data.tobytes()
        offsets = self.offsets.tolist()
        return [content[start:end] for start, end in zip(offsets, offsets[1:])]

    def slice(self, start: int, end: int) -> "TextBlock":
        """Return a block containing rows ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        data = self.data[offsets[0] : offsets[-1]]
        return TextBlock(
            self.rows.slice(start, end - start), data, offsets - offsets[0]
        )

    def words(self, translation_table: bytes) -> Words:
        """Tokenize the texts using one of this module's translation tables."""
        normalized = np.frombuffer(
            self.data.tobytes().translate(translation_table), np.uint8
        )
        padded = np.insert(normalized, self.offsets, ord(" "))
        in_word = padded != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = edges[0::2], edges[1::2]
        bounds = np.searchsorted(starts, self.offsets + np.arange(len(self.offsets)))
        joined = padded[1:][in_word[1:] | in_word[:-1]]
        original_offsets = starts - counts_to_run_ids(np.diff(bounds))
        return Words(
            joined, counts_to_offsets(ends - starts + 1), original_offsets, bounds
        )

    def characters_before(self, row: int, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets in the given row's text."""
        start, end = self.offsets[row : row + 2]
        continuation_offsets = np.flatnonzero((self.data[start:end] & 0xC0) == 0x80)
        return (
            positions - start - np.searchsorted(continuation_offsets, positions - start)
        )


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Split batches into blocks of up to ``max_bytes`` of text. Longer texts get a block each."""
    for batch in batches:
        block = TextBlock.of(batch)
        for start, end in slices_by_size(block.offsets, max_bytes):
            yield block.slice(start, end)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element i is ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
