"""Suffix sorting by prefix-free parsing (Boucher et al., 2019) for the texts in a single task.

A *trigger* is a fixed-width string selected by a rolling hash, independent of its position. A
*phrase* extends from one byte after the start of a trigger to the end of the next trigger. Phrase
suffixes that contain the closing trigger form a prefix-free set, so text suffixes can be compared
by their phrase suffixes, with ties broken by the sequence of phrases that follows.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from spark_digest.llm.arrays import counts_to_offsets, sliding_reduce, run_start_mask
from spark_digest.llm.blocks import binary_array

_GRAM_BYTES = 8
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits text into phrases such that every ``depth``-byte substring contains a full trigger.

    A string is a trigger if its first or last 8-byte n-gram has the minimum rolling hash (a closed
    syncmer; Edgar, 2021). Unlike the "hash divisible by p" rule, this bounds the gap between
    triggers, and therefore the phrase length, for any input.
    """

    depth: int

    def __post_init__(self) -> None:
        if self.depth < _GRAM_BYTES:
            raise ValueError(f"Repeats must be at least {_GRAM_BYTES} bytes long")

    @property
    def width(self) -> int:
        """Trigger length in bytes."""
        return (self.depth + _GRAM_BYTES + 1) // 2

    @property
    def mean_gap(self) -> float:
        """Expected distance between triggers in bytes."""
        return (self.width - _GRAM_BYTES + 1) / 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start position of each trigger."""
        hashes = data * np.uint32(_HASH_BASE)
        for half in (1, 2, 4):
            hashes = (
                hashes[:-half] * np.uint32(pow(_HASH_BASE, half, 2**32)) + hashes[half:]
            )
        min_hashes = sliding_reduce(np.minimum, hashes, self.width - _GRAM_BYTES + 1)
        first = hashes[: len(min_hashes)]
        last = hashes[self.width - _GRAM_BYTES :]
        return np.flatnonzero((min_hashes == first) | (min_hashes == last))

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each phrase's start, end and text index for the texts delimited by ``offsets``.

        The last phrase of a text has no closing trigger and stops at the end of the text.
        """
        triggers = self.triggers(data)
        text_ends = offsets[np.searchsorted(offsets, triggers, "right")]
        triggers = triggers[triggers + self.width <= text_ends]
        starts = np.sort(
            np.concatenate([offsets[:-1][np.diff(offsets) > 0], triggers + 1])
        )
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        next_starts = np.append(starts, len(data))[1:]
        return (
            starts,
            np.minimum(next_starts - 1 + self.width, offsets[text_ids + 1]),
            text_ids,
        )


def suffix_order(
    parser: PrefixFreeParser,
    data: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions``, truncated at text boundaries."""
    starts, ends, text_ids = parser.phrases(data, offsets)
    parse = _lexicographic_ranks(data, starts, ends, parser.depth)
    representatives = np.empty(parse.max() + 1, np.int64)
    representatives[parse] = np.arange(len(parse))

    # Build the dictionary's suffix array, sorting each suffix of each distinct phrase only once.
    phrase_idx = np.searchsorted(starts, positions, "right") - 1
    entries, entry_idx = np.unique(
        parse[phrase_idx] * parser.depth + positions - starts[phrase_idx],
        return_inverse=True,
    )
    source_idx = representatives[entries // parser.depth]
    entry_ranks = _lexicographic_ranks(
        data,
        starts[source_idx] + entries % parser.depth,
        ends[source_idx],
        parser.depth,
    )

    next_ranks = _shift_ranks(_suffix_ranks(parse, text_ids), text_ids, 1)
    return np.argsort(
        entry_ranks[entry_idx] * (len(parse) + 1) + next_ranks[phrase_idx]
    )


def starts_new_prefix(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of suffixes whose first ``length`` bytes differ from the previous suffix's."""
    return run_start_mask(
        sliding_window_view(data, length)[positions].view(f"V{length}").ravel()
    )


def _lexicographic_ranks(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the zero-based dense lexicographic rank of each ``data[start:end]``."""
    windows = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
    in_range = np.tri(max_length + 1, max_length, -1, bool)[ends - starts]
    strings = binary_array(windows[in_range], counts_to_offsets(ends - starts))
    return pc.rank(strings, tiebreaker="dense").cast(pa.int64()).to_numpy() - 1


def _suffix_ranks(parse: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Compute the parse's inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    ranks = parse
    step = 1
    max_phrases = np.bincount(text_ids).max()
    while step < max_phrases:
        pairs = ranks * (len(parse) + 1) + _shift_ranks(ranks, text_ids, step)
        ranks = np.unique(pairs, return_inverse=True)[1]
        step = 2 * step
    return ranks


def _shift_ranks(ranks: np.ndarray, text_ids: np.ndarray, step: int) -> np.ndarray:
    """Return 1 plus the rank ``step`` phrases ahead, or 0 past the end of the text."""
    shifted = np.zeros_like(ranks)
    shifted[:-step] = np.where(text_ids[step:] == text_ids[:-step], ranks[step:] + 1, 0)
    return shifted
