"""Character features of many words at once."""

from __future__ import annotations

import numpy as np

#: Longer words are represented by their first and last characters.
LENGTH = 24


def matrix(words: list[str]) -> np.ndarray:
    """Code points of ``^word$``, one row per word, 0 beyond its end."""
    half = LENGTH // 2 - 1
    marked = [f"^{w}$" if len(w) <= LENGTH - 2 else f"^{w[:half]}{w[-half:]}$" for w in words]
    return np.array(marked, f"U{LENGTH}").view(np.uint32).reshape(len(words), LENGTH) if words else np.zeros((0, LENGTH), np.uint32)


def subsequences(chars: np.ndarray, steps: tuple[int, ...], bits: int) -> np.ndarray:
    """Hashes from 1 of the characters at each place and at the given distances from it; 0: none."""
    width = LENGTH - max(steps, default=0)
    found = np.full((len(chars), width), len(steps) + 1, np.uint32)
    whole = np.ones(found.shape, bool)
    for step in (0, *steps):
        own = chars[:, step : step + width]
        found = (found ^ own) * np.uint32(0x01000193)
        found ^= found >> np.uint32(15)
        whole &= own != 0
    return np.where(whole, 1 + (found * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)) % np.uint32((1 << bits) - 1), 0)
