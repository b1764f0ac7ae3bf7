"""Sets of hashed word shingles, and what can be told from compact sketches of them."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

WIDTH = 5
BRIEF_WORDS = 16  # a power of two
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)  # odd numbers, one for each place


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * FACTORS[0]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a whole text. A-Z are lower-cased
    and words end at ASCII white space. With fewer words, the sequence is one shingle; a text
    without words, or null, has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    if not words:
        return hashes
    if len(words) < WIDTH:
        return mix((hashes * FACTORS[:len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    count = len(words) - WIDTH + 1
    return np.unique(mix(sum(hashes[place:place + count] * FACTORS[place] for place in range(WIDTH))))


def set_digest(shingles: np.ndarray) -> bytes:
    """24 bytes that equal sets share: their size, sum and mixed parity."""
    return np.array([len(shingles), shingles.sum(), np.bitwise_xor.reduce(mix(shingles))], dtype=np.uint64).tobytes()


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit for each of about as many cells as there are shingles: whether an odd number
    of them fall into it."""
    cells = 1 << max(6, int(len(shingles)).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def brief_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch of the same few bits for every set: ``BRIEF_WORDS`` 64-bit words. The
    bits in which two differ are a lower bound on how many shingles are in one set only."""
    cells = 64 * BRIEF_WORDS
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.int64)


def least_difference(a: bytes, b: bytes) -> int:
    """A lower bound, from two sketches, on how many shingles are in one set only."""
    a, b = sorted((np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())
