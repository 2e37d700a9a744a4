"""Hashed word n-grams of whole texts, computed in numpy for a batch of documents at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shardwise.llm.arrow import rows_of, text_bytes



def byte_table(separators: bytes) -> np.ndarray:
    """What each byte counts as: separators 0, others one more than themselves, A-Z as lower case."""
    table = np.arange(1, 257, dtype=np.uint16).astype(np.uint8)  # UTF-8 has no byte 255
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words end at ASCII white space only.
BLANKS = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words also end at ASCII punctuation and control characters.
PUNCTUATION = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finalizer of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts, and how many words each text has.

    Every byte, together with its place in the word, stands for a random number; a word's hash is
    their sum, taken from running sums over the whole batch.
    """
    data, offsets = text_bytes(texts)
    data = table[data]
    inside = data != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    starts[firsts] = inside[firsts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    place = np.arange(1, len(data) + 1, dtype=np.uint64) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)])).astype(np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(place << np.uint64(8) | data), out=sums[1:])
    hashes = mix(sums[ends] - sums[starts])
    return hashes, np.diff(np.searchsorted(starts, offsets))


def grams(hashes: np.ndarray, counts: np.ndarray, width: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-grams of each text in ascending order, and how many each text has.

    A text with fewer words is one gram of all its words if ``whole``, else it has none.
    """
    texts = rows_of(counts)
    ends = np.cumsum(counts)
    place = np.arange(len(hashes))
    first = np.where(place + width <= ends[texts], True, (place == (ends - counts)[texts]) & whole) if len(hashes) else np.zeros(0, bool)
    at = np.flatnonzero(first)
    found = np.zeros(len(at), np.uint64)
    for i in range(width):
        inside = at + i < ends[texts[at]]
        found = np.where(inside, mix(found + hashes[np.minimum(at + i, len(hashes) - 1)]), found) if len(at) else found
    texts = texts[at]
    bounds = np.searchsorted(texts, np.arange(len(counts) + 1)).tolist()
    for a, b in zip(bounds, bounds[1:]):
        found[a:b].sort()
    distinct = np.ones(len(found), bool)
    distinct[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
    return found[distinct], np.bincount(texts[distinct], minlength=len(counts))
