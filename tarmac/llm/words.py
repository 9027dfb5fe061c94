"""Words of UTF-8 text as bytes, and 64-bit hashes of word runs.

Texts travel to Python as binary columns, so no text is decoded. Only A-Z are
lower-cased; every byte above 0x7F belongs to a word.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: bytes | None) -> list[bytes]:
    """Lower-cased words between white space (space and 0x09-0x0D); none for null."""
    return text.translate(LOWER).split() if text else []


def require_stable_hash() -> None:
    """Fail when this worker's ``hash`` of bytes differs from the other workers'.

    Spark starts its Python workers with PYTHONHASHSEED set, so all of them
    hash alike; this guards against an environment that removes it.
    """
    if "PYTHONHASHSEED" not in os.environ:
        raise RuntimeError("PYTHONHASHSEED must be set so that all workers hash words alike")


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits can serve as hashes."""
    values = values ^ (values >> np.uint64(31))
    values *= _MIX
    return values ^ (values >> np.uint64(29))


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``length`` words.

    A text with fewer words, but at least one, is a single run of all of them.
    """
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    length = min(length, len(hashes))
    last = len(hashes) - length + 1
    runs = hashes[:last].copy()
    for k in range(1, length):
        runs *= _MULTIPLIER
        runs += hashes[k:last + k]
    runs = np.sort(mix(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


# Entries a worker's memo of encoded segments may hold before it starts afresh.
MEMO_ENTRIES = 500_000

# A run of spaces and newlines with the run of other characters after it. Both
# tokenizer families below never join a character to white space that follows
# it, so such segments encode alike alone and in place.
SEGMENT = re.compile(rb"[ \n]*[^ \n]+|[ \n]+")
