"""Word shingles and MinHash signatures of whole texts, computed in numpy.

A word is a maximal run of bytes other than space and \\t \\n \\v \\f \\r, with
A-Z lower-cased. A text's shingles are its distinct runs of ``width``
consecutive words (the whole word sequence where it has fewer), each as a
64-bit hash of the words joined by single spaces. A null or wordless text has
none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
PIECE_WORDS = 1 << 15  # words hashed at a time, so that a very long text needs no more memory

STEP = 1 << 15  # bytes whose powers of the radix are kept; later ones are products of two powers

_RADIX = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20240229).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    table = np.full(count, base & (1 << 64) - 1, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_INVERSE = pow(_RADIX, -1, 1 << 64)
_UP, _DOWN = _powers(_RADIX, STEP), _powers(_INVERSE, STEP)


def words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(FOLD).split() if text else []


def _mix(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x7FB5D329728EA185)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x81DADEF4BC2DD44D)
    h ^= h >> np.uint64(33)
    return h


def span_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from starts[i] to ends[i], for every i.

    One running sum of byte values times powers of a radix gives the hash of
    any span as a difference, scaled back by the span's start.
    """
    steps = len(text) // STEP + 1
    far_up, far_down = _powers(pow(_RADIX, STEP, 1 << 64), steps), _powers(pow(_INVERSE, STEP, 1 << 64), steps)
    sums = np.zeros(len(text) + 1, np.uint64)
    for n, at in enumerate(range(0, len(text), STEP)):
        values = _BYTE[text[at:at + STEP]]
        values *= _UP[:len(values)]
        sums[at + 1:at + 1 + len(values)] = np.cumsum(values) * far_up[n] + sums[at]
    hashes = (sums[ends] - sums[starts]) * _DOWN[starts & STEP - 1]
    if steps > 1:
        hashes *= far_down[starts // STEP]
    return _mix(hashes)


def _hash_runs(tokens: list[bytes], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash of tokens first[i]..last[i] joined by spaces, for every i."""
    text = np.frombuffer(b" ".join(tokens) + b" ", np.uint8)
    ends = np.flatnonzero(text == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return span_hashes(text, starts[first], ends[last])


def shingle_sets(texts, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order."""
    tokens: list[bytes] = []
    spans: list[tuple[int, int]] = []

    def flush() -> Iterator[np.ndarray]:
        if not spans:
            return
        counts = np.array([max(1, n - width + 1) if n else 0 for _, n in spans])
        begin = np.array([a for a, _ in spans])
        stop = np.array([a + n for a, n in spans])
        ends = np.cumsum(counts)
        first = np.repeat(begin - (ends - counts), counts) + np.arange(ends[-1])
        last = np.minimum(first + width, np.repeat(stop, counts)) - 1
        hashes = _hash_runs(tokens, first, last) if len(first) else np.zeros(0, np.uint64)
        for a, b in zip(ends - counts, ends):
            yield np.unique(hashes[a:b])

    for text in texts:
        own = words(text)
        if len(own) > PIECE_WORDS:
            yield from flush()
            tokens, spans = [], []
            yield _long_set(own, width)
            continue
        spans.append((len(tokens), len(own)))
        tokens += own
        if len(tokens) > PIECE_WORDS:
            yield from flush()
            tokens, spans = [], []
    yield from flush()


def _long_set(own: list[bytes], width: int) -> np.ndarray:
    found = []
    for at in range(0, len(own) - width + 1, PIECE_WORDS):
        piece = own[at:at + PIECE_WORDS + width - 1]
        first = np.arange(len(piece) - width + 1)
        found.append(np.unique(_hash_runs(piece, first, first + width - 1)))
    return np.unique(np.concatenate(found))


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` minimum hashes per set; every set must have a shingle."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 63, coordinates, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(sets), coordinates), np.uint64)
    if not sets:
        return out
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    joined = np.concatenate(sets)
    scratch = np.empty_like(joined)
    for k, factor in enumerate(factors):
        # a multiplication alone keeps order among low values, so the high half is folded in first
        np.multiply(joined ^ (joined >> np.uint64(k % 23 + 9)), factor, out=scratch)
        out[:, k] = np.minimum.reduceat(scratch, starts)
    return out
