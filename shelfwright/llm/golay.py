"""Fuzzy hashing of 64-bit fingerprints with the binary Golay code (Berkovich and El-Qawasmeh, 2000).

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords. A
word's one-bit neighbours decode to the same codeword or, if the word is at distance exactly 3, possibly to
one of five others. Each fingerprint segment therefore has one primary index and up to five neighbour indices.

Two segments that differ in at most two bits are both within one bit of some word, so they share an index.

A 12-bit index is not selective enough for billions of fingerprints. Each fingerprint is therefore split into
six blocks, so that four bit errors leave at least two blocks intact. Each pair of blocks forms an exact-match
key prefix, combined with the indices of another segment made of the blocks that follow the pair. For any
placement of the errors, some intact pair is followed by a segment with at most two errors. Unrelated
fingerprints share a key with a probability of about one in ten million.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
LENGTH, CHECK_BITS, INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, a generator polynomial of the [23, 12, 7] code.
GENERATOR_POLYNOMIAL = 0b110001110101
# Bit offset and width of each block.
BLOCKS = ((0, 11), (11, 11), (22, 10), (32, 11), (43, 11), (54, 10))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute the remainder of each word, read as a polynomial, modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Build six XOR correction masks per syndrome: one for the nearest codeword, then five for its neighbours."""
    error_positions = [
        bits for weight in range(4) for bits in combinations(range(LENGTH), weight)
    ]
    error_patterns = [sum(1 << bit for bit in bits) for bits in error_positions]
    primary = np.empty(1 << CHECK_BITS, np.int64)
    primary[_compute_syndromes(np.array(error_patterns))] = error_patterns
    bit_flips = 1 << np.arange(LENGTH)
    corrections = (
        bit_flips
        ^ primary[np.arange(len(primary))[:, None] ^ _compute_syndromes(bit_flips)]
    )
    neighbours = [
        sorted(set(masks) - {nearest}) or [nearest] * 5
        for nearest, masks in zip(primary, corrections.tolist())
    ]
    return np.column_stack([primary, neighbours])


_CORRECTION_TABLE = _build_correction_table()


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Return six indices per 23-bit word: the primary index, then five neighbours or five copies of the primary."""
    return (words[:, None] ^ _CORRECTION_TABLE[_compute_syndromes(words)]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate 15 to 90 blocking keys per fingerprint, as parallel arrays of fingerprint positions and keys.

    Fingerprints that differ in at most ``MAX_DISTANCE`` bits always share a key.
    """
    key_columns = []
    for table, exact_blocks in enumerate(combinations(range(len(BLOCKS)), 2)):
        prefix = (
            table << LENGTH | _extract_segment(fingerprints, exact_blocks)
        ) << INDEX_BITS
        key_columns.append(
            prefix[:, None]
            | codeword_indices(
                _extract_segment(fingerprints, _next_free_blocks(exact_blocks))
            )
        )
    keys = np.hstack(key_columns)
    is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
    return np.nonzero(is_distinct)[0], keys[is_distinct]


def _extract_segment(fingerprints: np.ndarray, blocks: tuple[int, int]) -> np.ndarray:
    """Concatenate two blocks into the low bits of a 23-bit word."""
    words = np.zeros_like(fingerprints)
    for offset, width in (BLOCKS[block] for block in blocks):
        words = words << width | fingerprints >> offset & (1 << width) - 1
    return words


def _next_free_blocks(blocks: tuple[int, int]) -> tuple[int, int]:
    """Return the next unused block after each of the two given blocks, wrapping around."""
    used = list(blocks)
    for block in blocks:
        search_order = [(block + step) % len(BLOCKS) for step in range(len(BLOCKS))]
        used.append(
            next(candidate for candidate in search_order if candidate not in used)
        )
    return used[2], used[3]
