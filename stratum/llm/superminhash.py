"""Word shingles as 64-bit sets, and their SuperMinHash signatures.

SuperMinHash gives every element a pseudo-random permutation of the signature's
slots.  The element's rank in a slot is ``step + fraction``: its integer part is
the step at which the permutation reaches that slot, so the ranks of one element
are correlated (no two are in the same unit interval) and the share of equal
slots estimates the Jaccard similarity with less variance than independent
MinHashes.  Steps run in ascending order over all elements at once and stop as
soon as every slot is filled: later steps only hold larger ranks.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_GOLDEN = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser (splitmix64) over an unsigned array."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U)
    out[0] = 1
    return np.multiply.accumulate(out)


_BASE = 0x5851F42D4C957F2D
_BYTE_VALUE = mix(np.arange(1, 257, dtype=_U) * _GOLDEN)
_UP, _DOWN = _powers(_BASE, 1 << 14), _powers(pow(_BASE, -1, 1 << 64), 1 << 14)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse for texts of n bytes."""
    if n <= len(_UP):
        return _UP, _DOWN
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the text's words (runs without ASCII white space), A-Z lower-cased, in order."""
    if not text:
        return np.empty(0, _U)
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_BLANK[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    up, down = _grown(len(data) + 1)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(_U) * _GOLDEN)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; fewer words form one shingle, no word none."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - width + 1)
    total = np.zeros(n, _U)
    for k in range(min(width, len(words))):
        total = mix(total + words[k : k + n] + _GOLDEN)
    return np.unique(total)


def signature(elements: np.ndarray, slots: int = 128) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of 64-bit hashes; slots is a power of two."""
    bits = slots.bit_length() - 1
    out = np.full(slots, np.iinfo(_U).max, _U)
    # The permutation of one element: an odd factor, a shift and an offset, all modulo slots.
    keys = mix(elements + _U(0x2545F4914F6CDD1D))
    mask, half = _U(slots - 1), _U((bits + 1) // 2)
    odd1, odd2 = keys | _U(1), (keys >> _U(16)) | _U(1)
    add1, add2 = keys >> _U(32), keys >> _U(48)
    # As many steps at a time as fill all slots on average.
    block = max(1, min(slots, round(slots * np.log(slots) / len(elements))))
    for first in range(0, slots, block):
        step = np.arange(first, min(slots, first + block), dtype=_U)[:, None]
        slot = (step * odd1 + add1) & mask
        slot ^= slot >> half
        slot = (slot * odd2 + add2) & mask
        fraction = mix(elements + (step + _U(1)) * _GOLDEN) >> _U(bits + 1)
        np.minimum.at(out, slot.ravel().astype(np.intp), (fraction | (step << _U(63 - bits))).ravel())
        if int(out.max()) >> 63 == 0:
            break
    return out


def band_keys(sig: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` slots; equal keys mean equal bands."""
    bands = sig.reshape(-1, rows)
    key = np.arange(1, len(bands) + 1, dtype=_U) * _GOLDEN
    for k in range(rows):
        key = mix(key + bands[:, k])
    return key.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted distinct arrays."""
    both = len(a) + len(b) - len(np.union1d(a, b))
    return both, len(a) + len(b) - both
