"""Letter sequences of texts as numbers, for models over short runs of characters."""

from __future__ import annotations

import numpy as np

BLANK = 32


def letter_codes(text: str | None) -> np.ndarray:
    """Code points in lower case, with a blank for every mark and digit of ASCII and a
    blank at both ends."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    plain = (codes < 97) | ((codes > 122) & (codes < 128))
    return np.where(plain, np.uint32(BLANK), codes)


def slots(codes: np.ndarray, length: int, bits: int) -> np.ndarray:
    """For each run of ``length`` codes, its slot among ``2**bits``."""
    count = max(0, len(codes) - length + 1)
    mixed = np.zeros(count, dtype=np.uint32)
    for k in range(length):
        mixed = (mixed ^ codes[k:k + count]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    return (mixed & np.uint32(2 ** bits - 1)).astype(np.int64)
