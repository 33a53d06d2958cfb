"""Sets of word shingles as sorted 63-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

CACHED_WORDS = 250_000
_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3],
    np.uint64,
)  # odd multipliers, one for each word of a shingle


class Shingler:
    """Distinct runs of ``size`` words of UTF-8 texts; A-Z count as a-z, words end at white space.

    A text of fewer words has its whole sequence as its only shingle, one without
    words has none.
    """

    def __init__(self, size: int):
        if not 1 <= size <= len(_FACTORS):
            raise ValueError(f"shingles have 1 to {len(_FACTORS)} words")
        self.size = size
        self._hashes: dict[bytes, int] = {}

    def shingles(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if not words:
            return np.empty(0, np.int64)
        if len(words) < self.size:
            return np.array([xxh3_64_intdigest(b" ".join(words), len(words)) >> 1], np.int64)
        known = self._hashes
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = xxh3_64_intdigest(word) >> 1
        found = np.fromiter(map(known.__getitem__, words), np.int64, len(words)).view(np.uint64)
        last = len(words) - self.size + 1
        total = found[:last] * _FACTORS[0]
        for i in range(1, self.size):
            total += (found[i : i + last] ^ (found[i : i + last] >> np.uint64(29))) * _FACTORS[i]
        total ^= total >> np.uint64(32)
        total *= _FACTORS[0]
        total ^= total >> np.uint64(29)
        return np.unique(total >> np.uint64(1)).astype(np.int64)

