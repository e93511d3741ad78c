"""Vectorised XXH64 over byte ranges. Results match Spark's ``xxhash64`` for the same bytes."""

import numpy as np
import xxhash

SEED = 42

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE_BYTES = 32


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned hash of each ``data[start:end]``.

    Short ranges are vectorised in NumPy, since a library call costs more than hashing a word.
    """
    content = data.tobytes()
    hashes = np.empty(len(starts), np.uint64)
    is_long = ends - starts >= _STRIPE_BYTES
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.array(
        [digest(content[a:b], SEED) for a, b in bounds], np.uint64
    )
    hashes[~is_long] = _hash_short(content, starts[~is_long], ends[~is_long])
    return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a uint64 bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 33)) * _P2
    values = (values ^ (values >> 29)) * _P3
    return values ^ (values >> 32)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Hash an ordered pair of unsigned 64-bit values."""
    return mix(first * _P1 + second)


def read_lanes(content: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padding past the end."""
    return np.ndarray(len(content) + 1, "<u8", content + bytes(8), strides=(1,))


def _hash_short(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    lanes = read_lanes(content)
    lengths = ends - starts
    state = lengths.astype(np.uint64) + _P5 + SEED
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[indices] + offset] * _P2, 31) * _P1
        state[indices] = _rotate_left(state[indices] ^ lane, 27) * _P1 + _P4
    indices = np.flatnonzero((lengths & 4) != 0)
    lane = lanes[ends[indices] - (lengths[indices] & 7)] & 0xFFFFFFFF
    state[indices] = _rotate_left(state[indices] ^ (lane * _P1), 23) * _P2 + _P3
    for remaining in (3, 2, 1):
        indices = np.flatnonzero((lengths & 3) >= remaining)
        lane = lanes[ends[indices] - remaining] & 0xFF
        state[indices] = _rotate_left(state[indices] ^ (lane * _P5), 11) * _P1
    return mix(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))
