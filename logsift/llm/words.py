"""Word hashes of many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Lower-case form of each byte inside a word, 0 for bytes that part words: ASCII other than letters and digits.
WORD_BYTES = np.array([b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
WORD_BYTES[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes of text handled together. A longer text is handled alone.
TEXT_AT_ONCE = 1 << 20


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    for _ in range(bits):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 2**64))])
    return powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any stretch of `values` (see `stretch_hashes`), one more than there are values."""
    powers = _powers(_BASE, max(21, int(len(values)).bit_length()))[: len(values)]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers)])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from `starts` up to `ends`; equal content gives equal hashes anywhere."""
    inverse = _powers(_INVERSE, max(21, int(len(sums)).bit_length()))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def text_groups(texts: Iterator[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of bounded total length, each with the number of its first text."""
    first, held, size = 0, [], 0
    for text in texts:
        if held and size + len(text) > TEXT_AT_ONCE:
            yield first, held
            first, held, size = first + len(held), [], 0
        held.append(text)
        size += len(text)
    if held:
        yield first, held
