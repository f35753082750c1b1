"""Words and word shingles as 64-bit hashes, inside Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  ``bytes.split`` cuts UTF-8 text at exactly
these six, so no regular expression is needed.
"""

from __future__ import annotations

import numpy as np
import xxhash

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of UTF-8 ``data``, in order."""
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of ``width`` consecutive words.

    Fewer words than ``width`` make a single window of all of them; no words
    make none.
    """
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = hashes[:n].copy()
    for step in range(1, width):
        out = out * _MULTIPLIER + hashes[step : step + n]
    out ^= out >> np.uint64(32)
    out *= _MIX
    return out ^ (out >> np.uint64(29))
