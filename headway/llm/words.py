"""Words and word shingles of many texts at once, as hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from headway.llm.common import groups_of, text_buffer

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Texts whose words are hashed at once.
CHUNK_BYTES = 1 << 20


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x8EBC6AF09C88C6E3)
    return h ^ (h >> np.uint64(32))


# A number for each byte; those of A-Z equal those of a-z.
_LETTER = np.arange(256)
_LETTER[65:91] += 32
_LETTER = mixed((_LETTER + 1).astype(np.uint64) * np.uint64(_FACTOR))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for name, factor in (("up", _FACTOR), ("down", _INVERSE)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts ``data[at[i]:at[i + 1]]`` and how many words each text has."""
    counts = np.zeros(len(at) - 1, np.int64)
    if not len(data):
        return np.zeros(0, np.uint64), counts
    space = SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = space[1:] | space[:-1]
    edge[at] = True
    first = np.flatnonzero(edge[:-1] & ~space)
    cuts = np.flatnonzero(edge)
    end = cuts[np.searchsorted(cuts, first, side="right")]
    up, down = _powers_to(len(data) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * up[:len(data)])])
    hashed = mixed((total[end] - total[first]) * down[first] + (end - first).astype(np.uint64))
    counts += np.diff(np.searchsorted(first, at))
    return hashed, counts


def shingle_sets(column: pa.Array, size: int):
    """Distinct shingles of ``size`` words of each text, in order.

    A text with fewer words has all of them as one shingle; one without words
    has none. Yields ``(first row, hashes, offsets)`` for runs of rows.
    """
    data, at = text_buffer(column)
    for i, j in groups_of(at, np.diff(at), CHUNK_BYTES):
        words, counts = word_hashes(data[at[i]:at[j]], at[i:j + 1] - at[i])
        begin = np.concatenate([[0], np.cumsum(counts)])
        many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        offsets = np.concatenate([[0], np.cumsum(many)])
        text = np.repeat(np.arange(j - i), many)
        start = begin[text] + np.arange(len(text)) - offsets[text]
        hashed = np.zeros(len(text), np.uint64)
        for k in range(size):
            inside = k < counts[text]
            word = words[np.minimum(start + k, max(len(words) - 1, 0))] if len(words) else hashed
            hashed = np.where(inside, mixed(hashed + np.uint64(_FACTOR)) + word, hashed)
        hashed = mixed(hashed)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            hashed[a:b].sort()
        new = np.ones(len(hashed), bool)
        new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
        yield i, hashed[new], np.concatenate([[0], np.cumsum(np.bincount(text[new], minlength=j - i))]).astype(np.int64)
