"""Texts as flat arrays of letters and words, for scoring many words at once with numpy."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

# First and last code points of the scripts told apart, by their Unicode blocks.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xAA, 0xAA), (0xBA, 0xBA), (0xC0, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x531, 0x58F)],
    "hebrew": [(0x591, 0x5F4)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}
SCRIPT_NAMES = ["none", *SCRIPTS, "other"]
CHUNK_CHARS = 1 << 18


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its script (0 for what is no letter) and its lower-case code point."""
    script = np.zeros(0x110000, np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    named = np.zeros(0x110000, np.uint8)
    for k, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            named[first:last + 1] = k
    for c in range(0x110000):
        char = chr(c)
        kind = unicodedata.category(char)[0]
        # Vowel signs and accents of the named scripts belong to their words.
        if kind == "L" or kind == "M" and named[c]:
            script[c] = named[c] or len(SCRIPT_NAMES) - 1
        if len(small := char.lower()) == 1:
            lower[c] = ord(small)
    return script, lower


class Grid(NamedTuple):
    """Words of several texts laid end to end.

    ``codes`` has lower-case letters and 0 for everything else; ``starts`` and ``ends`` bound the
    words in it, ``offsets`` tells where each text begins, and ``first_word`` the index of each
    text's first word, with one entry more at the end.
    """
    codes: np.ndarray
    script: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    first_word: np.ndarray


def grid(texts: Sequence[str]) -> Grid:
    """Lay out texts; a word is a run of letters."""
    script_of, lower = _tables()
    raw = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    script = script_of[raw]
    letter = script > 0
    codes = np.where(letter, lower[raw], 0).astype(np.uint32)
    edge = np.flatnonzero(np.diff(letter, prepend=False))
    starts, ends = edge[::2], edge[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return Grid(codes, script, starts, ends, offsets, np.searchsorted(starts, offsets))


def chunks(texts: Sequence[str | None]) -> Iterator[list[str]]:
    """Split texts into lists of about ``CHUNK_CHARS`` characters, which bounds the arrays'
    memory; a longer text has a list of its own. Null counts as empty."""
    part, size = [], 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > CHUNK_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield part


def gram_buckets(codes: np.ndarray, before: int, after: int, bits: int) -> np.ndarray:
    """For every position the hash bucket of the characters around it, ``before`` and ``after``
    many. What lies beyond the ends of its word counts as blank."""
    n = len(codes)
    mixed = codes.astype(np.uint64)
    for step in range(1, before + 1):
        seen = np.zeros(n, np.uint64)
        seen[step:] = codes[:-step] if step < n else 0
        if step > 1:
            seen *= alive_left
        alive_left = seen > 0
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + seen
    for step in range(1, after + 1):
        seen = np.zeros(n, np.uint64)
        seen[:n - step] = codes[step:] if step < n else 0
        if step > 1:
            seen *= alive_right
        alive_right = seen > 0
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + seen
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)
