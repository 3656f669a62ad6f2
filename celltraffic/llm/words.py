"""Words of whole texts as numpy arrays, for tasks that hash and count them by the million.

A batch of texts is handled as one run of UTF-8 bytes. Every word gets a 64-bit hash from running
sums over its bytes, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
# Bytes hashed at once, so that the running sums stay in a core's cache.
_HASHED_BYTES = 1 << 16

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20250602).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Words(NamedTuple):
    """Words of several texts in a row; text ``i`` has the words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    """Where each word starts in the bytes."""


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(29))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), bounds


def chunks(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts with about ``size`` bytes each; a longer text is a range of its own."""
    first, last = 0, len(bounds) - 1
    while first < last:
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield first, min(end, last)
        first = min(end, last)


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        step = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        full = np.full(n, step, np.uint64)
        full[0] = 1
        _powers[kind] = np.cumprod(full)
    return _powers[kind][:n]


def hash_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words are runs of anything but ASCII white space; A-Z count as a-z.

    ``bounds`` holds the start of each text in ``data`` and the end of the last one.
    """
    parts = [_hash_words(data, bounds[i:j + 1]) for i, j in chunks(bounds, _HASHED_BYTES)]
    if not parts:
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    counts = np.concatenate([np.diff(p.offsets) for p in parts])
    return Words(np.concatenate([p.hashes for p in parts]), np.concatenate([[0], np.cumsum(counts)]),
                 np.concatenate([p.starts for p in parts]))


def _hash_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    start, n = int(bounds[0]), int(bounds[-1] - bounds[0])
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), np.zeros(0, np.int64))
    text, edges = data[start:start + n], bounds - start
    is_word = ~_SPACES[text]
    edge = np.zeros(n + 1, bool)
    edge[edges] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~is_word[:-1] | edge[1:-1]
    after[:-1] = ~is_word[1:] | edge[1:-1]
    first = np.flatnonzero(is_word & before)
    end = np.flatnonzero(is_word & after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[text]] * _power("up", n), out=sums[1:])
    hashes = mix((sums[end] - sums[first]) * _power("down", n)[first])
    return Words(hashes, np.searchsorted(first, edges), first + start)
