"""Fuzzy keys from the binary Golay code.

The code's 4,096 words are spread over all 23-bit vectors so that each vector
lies within three bits of exactly one of them, whose number it decodes to. Take
every vector within one bit of ``x``: they decode to one number or to six. Two
vectors that differ in at most two bits always have such a number in common, as
the vector halfway between them is within one bit of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, the code's generator polynomial.
GENERATOR = 0b101011100011
LENGTH, CHECK_BITS = 23, 11


def remainders(vectors: np.ndarray) -> np.ndarray:
    """What polynomial division by the generator leaves of each 23-bit vector: zero for code words."""
    left = vectors.astype(np.uint32)
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        left = np.where(left >> bit & 1, left ^ np.uint32(GENERATOR << bit - CHECK_BITS), left)
    return left


@cache
def errors() -> np.ndarray:
    """For each remainder, the only pattern of at most three bits that has it."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(LENGTH), n)], np.uint32)
    table = np.zeros(1 << CHECK_BITS, np.uint32)
    table[remainders(patterns)] = patterns
    return table


def decode(vectors: np.ndarray) -> np.ndarray:
    """The number (0 to 4095) of the code word nearest to each vector."""
    return (vectors.astype(np.uint32) ^ errors()[remainders(vectors)]) >> CHECK_BITS


def fuzzy_numbers(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers of all vectors within one of the lowest ``bits`` bits of each vector.

    Returns flat arrays: the index into ``vectors``, and a number.
    """
    flips = np.concatenate([np.zeros(1, np.uint32), np.uint32(1) << np.arange(bits, dtype=np.uint32)])
    numbers = np.sort(decode(vectors.astype(np.uint32)[:, None] ^ flips), axis=1)
    first = np.ones(numbers.shape, bool)
    first[:, 1:] = numbers[:, 1:] != numbers[:, :-1]
    return np.nonzero(first)[0], numbers[first]
