"""Words of whole texts and their 64-bit hashes as numpy arrays.

Texts arrive as UTF-8 bytes, where `bytes.split` knows exactly the six ASCII
white-space characters and `bytes.lower` changes exactly A-Z. `spaced` words
are what lies between white space; `plain` words are runs of ASCII digits,
ASCII letters and characters outside ASCII. A missing text has no words.
"""

from __future__ import annotations

import numpy as np
import xxhash

_KEEP = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(0x80, 0x100))
_PLAIN = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte in _KEEP else 0x20 for byte in range(256)
)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: bytes | None, lower: bool = False) -> list[bytes]:
    text = text or b""
    return (text.lower() if lower else text).split()


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z only) words without ASCII punctuation."""
    return (text or b"").translate(_PLAIN).split()


class WordHashes(dict):
    """Word -> 64-bit hash, remembering up to `room` words."""

    def __init__(self, room: int = 300_000):
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.room:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return values ^ (values >> np.uint64(29))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair of hashes."""
    return mix(left * _STEP + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of `width` neighbouring word hashes, built by
    doubling: a run of 2k words is two neighbouring runs of k words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    runs, size, total, covered = hashes, 1, None, 0
    while True:
        if width & size:
            part = runs[covered : covered + count]
            total = part if total is None else join_hashes(total, part)
            covered += size
        if covered == width:
            return total
        runs = join_hashes(runs[:-size], runs[size:])
        size *= 2
