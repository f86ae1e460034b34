"""Hashed byte n-grams of Arrow text columns."""

from __future__ import annotations

import numpy as np

FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35), np.uint32(0x27D4EB2F),
           np.uint32(0x165667B1), np.uint32(0xD3A2646D))


def letter_bytes(keep_marks: bool) -> np.ndarray:
    """A byte table that lower-cases A-Z and turns bytes outside letters into spaces.

    Bytes of non-ASCII characters stay. With ``keep_marks`` digits and punctuation stay as well.
    """
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:33] = 32
    if not keep_marks:
        table[33:65] = 32
        table[91:97] = 32
        table[123:128] = 32
    return table


def gram_codes(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Hash of the ``size`` bytes that start at every position of ``data`` into ``bits`` bits."""
    n = max(0, len(data) - size + 1)
    wide = data.astype(np.uint32) + np.uint32(size)
    code = np.zeros(n, np.uint32)
    for i in range(size):
        code += wide[i:i + n] * FACTORS[i]
        code ^= code >> np.uint32(15)
    return (code * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - bits)
