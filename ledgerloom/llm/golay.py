"""Fuzzy hashing with the perfect binary Golay code: 64-bit values within Hamming distance 3 always share a key.

Every 23-bit word is within distance 3 of exactly one of the 4,096 codewords, and within distance 4 of either one
or six. Two words that differ in at most two bits share one of these nearby codewords: the one that an intermediate
word decodes to.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

_LENGTH, _CHECK_BITS = 23, 11

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its six error patterns of weight at most 4. A single pattern is repeated six times."""
    patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_LENGTH), weight)
    ]
    cosets = [[] for _ in range(1 << _CHECK_BITS)]
    for pattern, syndrome in zip(patterns, _compute_syndromes(np.array(patterns))):
        cosets[syndrome].append(pattern)
    return np.array([coset * (6 // len(coset)) for coset in cosets], dtype=np.int32)


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of codewords within distance 4 of each 23-bit word, repeated to give six per row."""
    return (words[:, None] ^ _ERROR_PATTERNS[_compute_syndromes(words)]) >> _CHECK_BITS


def generate_search_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of search keys and their source values, with about 70 keys per 64-bit value.

    Each value is split into two 23-bit segments and two 9-bit tails. A decoded segment tolerates two differing bits.
    Each hash table covers one distribution of three differing bits and uses at least 33 bits in its keys.
    """
    first = values & 0x7FFFFF
    second = values >> 23 & 0x7FFFFF
    first_codewords = find_nearby_codewords(first)
    second_codewords = find_nearby_codewords(second)
    first = first[:, None]
    second = second[:, None]
    tails = values[:, None] >> 46 & 0x3FFFF
    tables = [
        # One segment matches exactly and the other differs in at most two bits.
        (first, second_codewords),
        (second, first_codewords),
        # All three differing bits are in one segment.
        (first, tails),
        (second, tails),
        # Both segments differ, so each differs in at most two bits and one tail matches exactly.
        (first_codewords << 9 | tails & 0x1FF, second_codewords),
        (first_codewords << 9 | tails >> 9, second_codewords),
    ]
    keys = np.hstack(
        [
            ((high[:, :, None] << 18 | low[:, None, :]) << 3 | table_id).reshape(
                len(values), -1
            )
            for table_id, (high, low) in enumerate(tables)
        ]
    )
    keys.sort()
    is_first_occurrence = np.diff(keys, prepend=-1) != 0
    return keys[is_first_occurrence], np.repeat(values, is_first_occurrence.sum(axis=1))
