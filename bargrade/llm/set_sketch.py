"""SetSketch registers of word shingles: mergeable, and alike for alike sets.

Each register keeps the smallest of one hash function over a set, rounded down to a power of
``BASE``. The registers of a union are the larger ones of its parts, and two sets agree in a
register about as often as they overlap.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

BANDS = 40
ROWS = 6
REGISTERS = BANDS * ROWS
BASE = 1.001
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(11)
FACTORS = _random.integers(0, 1 << 32, (REGISTERS, 1), np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (REGISTERS, 1), np.uint32)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift in (30, 27):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct 64-bit hashes of ``size`` neighbouring words, sorted. A shorter text is one shingle.

    ASCII letters are lower-cased and ASCII white space separates words.
    """
    words = (text or "").encode().translate(LOWER).split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for i in range(size):
        joined = joined * MULTIPLIER + hashes[i:len(hashes) - size + i + 1]
    return np.unique(_mixed(joined))


def digest(hashes: np.ndarray) -> bytes:
    """A 128-bit key of a whole set."""
    return xxh3_128_digest(hashes.tobytes())


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set of hashes; an empty set has only zeros."""
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    for at in range(0, len(hashes), 2048):
        part = (hashes[at:at + 2048] >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, (FACTORS * part + SHIFTS).min(axis=1))
    return (np.log(2.0 ** 32 / (least + 1.0)) / np.log(BASE)).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One signed 64-bit key for each band of registers."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in sketch.reshape(BANDS, ROWS).T:
        keys = _mixed(keys * MULTIPLIER + column)
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, from rows of registers and the sets' sizes.

    With shares ``u`` and ``v`` of the two sizes, the first register is larger with probability
    ``p(u - v * J)`` and smaller with ``p(v - u * J)``. The likelihood is compared at steps of a hundredth.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + size_b))[:, None]
    at = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9)

    first, second = chance(u - (1 - u) * at), chance(1 - u - u * at)
    equal = np.maximum(1 - first - second, 1e-9)
    likelihood = larger * np.log(first) + smaller * np.log(second) + (REGISTERS - larger - smaller) * np.log(equal)
    return np.take_along_axis(at, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]
