"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Gaps between sorted random hashes are geometrically distributed, for which this code is close to optimal:
about log2(mean gap) + 1.5 bits per value. A message contains the count, the remainder bit width, all
remainders, and then all quotients in unary. Storing the two separately allows vectorized decoding in NumPy.
"""

from __future__ import annotations

import math
import struct

import numpy as np

_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress non-negative integers sorted in ascending order."""
    gaps = np.diff(values, prepend=0)
    width = int(math.log2(max(gaps.sum() / max(len(gaps), 1), 1)))
    remainders = (gaps[:, None] >> np.arange(width) & 1).astype(np.uint8)
    unary_lengths = (gaps >> width) + 1
    unary = np.zeros(unary_lengths.sum(), np.uint8)
    unary[np.cumsum(unary_lengths) - 1] = 1
    bits = np.concatenate([remainders.ravel(), unary])
    return struct.pack(_HEADER_FORMAT, len(gaps), width) + np.packbits(bits).tobytes()


def decode(message: bytes) -> np.ndarray:
    """Decompress a message produced by ``encode`` into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, message)
    bits = np.unpackbits(
        np.frombuffer(message, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
    )
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum(quotients << width | remainders)
