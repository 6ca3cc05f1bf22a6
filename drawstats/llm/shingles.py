"""Sets of five-word shingles as 64-bit hashes, for whole batches of texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_RNG = np.random.default_rng(20260101)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A to Z count as a to z
_WORD_FACTORS = _RNG.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts in a row, and the number of words per text."""
    data = [t.encode() for t in texts]
    raw = np.frombuffer(b" ".join([b"", *data, b""]), np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    # A polynomial over the bytes of each word, from differences of one running sum.
    powers = np.ones(len(raw), np.uint64)
    powers[1:] = np.uint64(_BASE)
    np.multiply.accumulate(powers, out=powers)
    running = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * powers, out=running[1:])
    # Bring each word to the same power: divide by that of its first byte.
    inverse = np.ones(len(raw), np.uint64)
    inverse[1:] = np.uint64(pow(_BASE, -1, 2**64))
    np.multiply.accumulate(inverse, out=inverse)
    words = mixed((running[ends] - running[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    bounds = np.cumsum([1 + len(d) for d in data])
    return words, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole sequence as the only shingle;
    one without words has none.
    """
    words, counts = word_hashes(texts)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        total += padded[k:k + len(words)] * factor
    total, sets, start = mixed(total), [], 0
    for count in counts.tolist():
        if count >= WORDS:
            own = np.sort(total[start:start + count - WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif count:
            with np.errstate(over="ignore"):
                short = (words[start:start + count] * _WORD_FACTORS[:count]).sum(keepdims=True) + np.uint64(count)
            sets.append(mixed(short))
        else:
            sets.append(np.zeros(0, np.uint64))
        start += count
    return sets
