"""Hashed word shingles of whole texts, computed over a batch of texts at once.

Words are runs of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
All texts of a batch are joined into one byte buffer; a running polynomial sum
over it gives every word's 64-bit hash without a Python loop over words, so a
task shingles tens of megabytes of text a second in memory proportional to the
batch.
"""

from __future__ import annotations

import numpy as np

_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Bytes hashed at a time; the powers of the base are kept for this many.
BLOCK_BYTES = 1 << 15

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[str, np.ndarray] = {}


def _power_tables() -> tuple[np.ndarray, np.ndarray]:
    if not _powers:
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(BLOCK_BYTES + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs get unrelated outputs."""
    v = values ^ (values >> np.uint64(30))
    v = v * _MIX_A
    v ^= v >> np.uint64(27)
    v = v * _MIX_B
    return v ^ (v >> np.uint64(31))


def word_hashes(texts: list[str | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and where each text's words
    start (one more entry than texts). A null text has no words. ``lower``
    folds A-Z only."""
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    joined = b" ".join(encoded) + b" "
    if lower:
        joined = joined.lower()  # of bytes: A-Z alone
    data = np.frombuffer(joined, dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space != np.concatenate(([True], space[:-1])))
    starts, ends = edges[0::2], edges[1::2]
    hashes = _hash_spans(data, starts, ends)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    bounds = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return hashes, bounds


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; spans are sorted and do not overlap."""
    up, down = _power_tables()
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right")))
        if int(ends[j - 1]) - at > BLOCK_BYTES:  # one word longer than a block: fold its pieces
            total = np.uint64(0)
            for piece in range(at, int(ends[i]), BLOCK_BYTES):
                stop = min(piece + BLOCK_BYTES, int(ends[i]))
                part = _hash_spans(data, np.array([piece]), np.array([stop]))
                total = mix(np.array([total], dtype=np.uint64) * _STEP + part)[0]
            out[i] = total
            i += 1
            continue
        block = data[at : int(ends[j - 1])].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(block * up[: len(block)], dtype=np.uint64)))
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * _STEP)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words. A shorter, non-empty
    sequence is one shingle as a whole; none gives none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        total *= _STEP
        total += words[k : len(words) - size + 1 + k]
    return mix(total + np.uint64(size))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    return values[np.concatenate(([True], values[1:] != values[:-1]))]


def shingle_sets(texts: list[str | None], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, bounds = word_hashes(texts)
    whole = shingle_hashes(words, size)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = whole[a : b - size + 1] if b - a >= size else shingle_hashes(words[a:b], size)
        sets.append(sorted_distinct(own))
    return sets
