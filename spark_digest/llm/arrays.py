"""NumPy helpers for runs, ranges and sliding windows, used inside Spark tasks."""

from collections.abc import Callable, Iterator

import numpy as np


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_start_indices(mask: np.ndarray) -> np.ndarray:
    """Return the start index of each row's run, given a mask from :func:`run_start_mask`."""
    return np.flatnonzero(mask)[np.cumsum(mask) - 1]


def sliding_reduce(
    reducer: Callable[..., np.ndarray], values: np.ndarray, width: int
) -> np.ndarray:
    """Reduce each window of ``width`` values to its min, max or hash in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges of items totalling at most ``max_size``, or of a single oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + max_size, "right")) - 1,
        )
        yield start, end
        start = end
