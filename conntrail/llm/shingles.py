"""Word shingles of texts as numbers, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_CACHED_WORDS = 1_000_000  # per Python worker; only speed depends on it


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so nothing is lost)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hash of a word, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, words: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words.

    Words are separated by space and the ASCII controls of white space; A-Z
    count as a-z. A shorter text is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.array([known[word] for word in found], np.uint64)
    width = min(words, len(hashes))
    with np.errstate(over="ignore"):
        total = np.full(len(hashes) - width + 1, width, np.uint64)
        for k in range(width):
            total = mix(total) + hashes[k : len(hashes) - width + 1 + k]
    return np.unique(mix(total))
