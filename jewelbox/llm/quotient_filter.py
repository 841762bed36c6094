"""Counting quotient filters of word-id sequences.

A sequence of 2 to 4 ids is packed into two halves of equal width, which an
invertible permutation scrambles. The leading bits choose a block, the next
ones (the quotient) are stored only as how many keys share them, and all
remaining bits are stored in full, so that every key can be read back and
counts are exact. The keys of a filter are sorted, so filters merge in order.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np

U = np.uint64
ROUNDS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]


class Counts(NamedTuple):
    """Scrambled keys in order, as two halves, with their counts."""

    left: np.ndarray
    right: np.ndarray
    count: np.ndarray


def _scramble(half: np.ndarray, factor: int, bits: int) -> np.ndarray:
    h = (half + U(1)) * U(factor)
    h ^= h >> U(32)
    h *= U(0x9FB21C651E98DF25)
    return h >> U(64 - bits)


def permute(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Scramble halves of ``bits`` bits (up to 64) reversibly."""
    for n, factor in enumerate(ROUNDS):
        if n % 2:
            right = right ^ _scramble(left, factor, bits)
        else:
            left = left ^ _scramble(right, factor, bits)
    return left, right


def restore(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The halves that ``permute`` scrambled."""
    for n, factor in reversed([*enumerate(ROUNDS)]):
        if n % 2:
            right = right ^ _scramble(left, factor, bits)
        else:
            left = left ^ _scramble(right, factor, bits)
    return left, right


def counted(left: np.ndarray, right: np.ndarray, count: np.ndarray, bits: int) -> Counts:
    """Sort scrambled keys and add up the counts of equal ones."""
    if not len(left):
        return Counts(left, right, count)
    if 2 * bits <= 64:
        key = left << U(bits) | right
        order = np.argsort(key, kind="stable")
        key = key[order]
        new = np.concatenate(([True], key[1:] != key[:-1]))
    else:
        order = np.lexsort((right, left))
        a, b = left[order], right[order]
        new = np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
    first = np.flatnonzero(new)
    return Counts(left[order[first]], right[order[first]], np.add.reduceat(count[order], first))


def merged(filters: list[Counts], bits: int) -> Counts:
    return counted(*(np.concatenate(part) for part in zip(*filters)), bits)


def _bytes_of(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of each value, in as few whole bytes as hold them."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)])


def _from_bytes(stored: np.ndarray) -> np.ndarray:
    wide = np.zeros((len(stored), 8), np.uint8)
    wide[:, :stored.shape[1]] = stored
    return wide.view("<u8").ravel()


def _narrow(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max())))


def store(part: Counts, bits: int, block_bits: int) -> bytes:
    """Write the keys of one block: quotients as run lengths, the remainders in full."""
    rest = bits - block_bits
    quotient_bits = min(rest, max(1, len(part.left).bit_length() - 1))
    low = rest - quotient_bits
    inside = part.left & U((1 << rest) - 1)
    runs = np.bincount((inside >> U(low)).astype(np.int64), minlength=1 << quotient_bits)
    return pickle.dumps((low, _narrow(runs), _bytes_of(inside & U((1 << low) - 1), low), _bytes_of(part.right, bits),
                         _narrow(part.count)))


def load(stored: bytes, bits: int, block_bits: int, block: int) -> Counts:
    """Read back what ``store`` wrote."""
    low, runs, lows, right, count = pickle.loads(stored)
    quotient = np.repeat(np.arange(len(runs), dtype=U), runs)
    left = U(block) << U(bits - block_bits) | quotient << U(low) | _from_bytes(lows)
    return Counts(left, _from_bytes(right), count.astype(np.int64))


def blocks(whole: Counts, bits: int, block_bits: int):
    """Cut a filter by block: (block, its part) for each one with keys."""
    of = (whole.left >> U(bits - block_bits)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1]))) if len(of) else []
    for a, b in zip(first, [*first[1:], len(of)]):
        yield int(of[a]), Counts(*(x[a:b] for x in whole))
