"""Word shingles of whole texts as sets of 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

import functools

import numpy as np

# A word ends at a space or one of the characters from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)
MIX = np.uint64(0xFF51AFD7ED558CCD)
HALF = np.uint64(32)


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, up to ``size``."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> HALF)) * MIX
    return values ^ (values >> HALF)


def word_hashes(text: str | None, ignored: bytes = b"") -> np.ndarray:
    """Hash of every word of the text; A-Z count as a-z, ``ignored`` bytes as nothing."""
    codes = np.frombuffer((text or "").encode("utf-8", "replace").lower().translate(None, ignored), dtype=np.uint8)
    inside = np.concatenate(([False], ~IS_SPACE[codes], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Sums of weighted bytes up to each place; a word's share, shifted to the start, is its hash.
    powers, inverse = _powers(1 << max(16, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[codes] * powers[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, in text order."""
    count = len(hashes) - width + 1
    runs = hashes[:count].copy()
    for i in range(1, width):
        runs *= STEP
        runs += hashes[i : count + i]
    return mixed(runs)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, sorted."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Distinct shingles of a text, sorted; a text with fewer words is one shingle, one without words none."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    if len(hashes) < width:
        # The length goes into the hash, as it stands for a whole sequence.
        return rolled(hashes, len(hashes)) + np.uint64(len(hashes))
    return distinct(rolled(hashes, width))
