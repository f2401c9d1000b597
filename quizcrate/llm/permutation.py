"""A keyed permutation of ``range(n)`` that any task can evaluate for any index, without a lookup table or a sort."""

import hashlib

import numpy as np

from quizcrate.llm.arrays import mix64

_FEISTEL_ROUNDS = 8


def permute(indexes: np.ndarray, n: int, key: str) -> np.ndarray:
    """Map each index in ``range(n)`` to its permuted position.

    A Feistel network permutes the range up to the next power of four. Out-of-range values are permuted again until
    they are below ``n`` (cycle walking), which keeps the mapping bijective (Black and Rogaway, "Ciphers with Arbitrary
    Finite Domains", 2002).
    """
    half_bits = max(((n - 1).bit_length() + 1) // 2, 1)
    mask = (1 << half_bits) - 1
    subkeys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    values = np.array(indexes, np.uint64)
    pending = np.arange(len(indexes))
    if (values >= n).any():
        raise ValueError(f"indexes must be below {n}")
    while pending.size:
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (mix64(right + subkey) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= n]
    return values.astype(np.int64)
