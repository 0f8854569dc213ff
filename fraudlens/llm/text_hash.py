"""Vectorised word hashing: 64-bit hashes of the words and word shingles of many texts at once.

A batch of texts is joined into one byte buffer, word borders are found with NumPy, and each word is
hashed eight bytes at a time, so the cost is a few array passes per batch and no Python call per word.
The memory needed is a small multiple of one slice of text (:data:`SLICE_BYTES`, or one text if longer).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SLICE_BYTES = 1 << 20

_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(29)


def byte_table(separators: bytes, lower: bool) -> bytes:
    """A ``bytes.translate`` table that turns separators into spaces and, if asked, A-Z into a-z."""
    return bytes(32 if c in separators else (_UPPER_TO_LOWER.get(c, c) if lower else c) for c in range(256))


#: White space ends a word; A-Z count as a-z.
SPACED = byte_table(bytes([32, *range(9, 14)]), lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> _SHIFT)) * _M2
    return h ^ (h >> np.uint64(32))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``data[starts[i]:ends[i]]`` for every i; ``data`` must end with at least eight spare bytes."""
    wide = np.ndarray(shape=(len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) * _M1)
    live, done = np.arange(len(starts)), 0
    while live.size:
        left = np.minimum(length[live] - done, 8).astype(np.uint64)
        piece = wide[starts[live] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        out[live] = mix((out[live] ^ piece) * _M1)
        done += 8
        live = live[length[live] > done]
    return out


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-space bytes; ``data`` must end with a space."""
    word = data != 32
    edge = np.flatnonzero(word[1:] != word[:-1]) + 1
    if word[0]:
        edge = np.concatenate(([0], edge))
    return edge[0::2], edge[1::2]


def slices(texts: list[bytes | None]) -> Iterator[tuple[int, int]]:
    """Cut a list of texts into runs of about :data:`SLICE_BYTES`."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"") + 1
        if size >= SLICE_BYTES:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def hashed_words(texts: list[bytes | None], table: bytes = SPACED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per slice of texts: index of its first text, word hashes, and each text's first word (one more entry at the end)."""
    for first, last in slices(texts):
        part = [t or b"" for t in texts[first:last]]
        data = np.frombuffer(b" ".join(part).translate(table) + b" " * 9, dtype=np.uint8)
        starts, ends = word_bounds(data)
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in part])))
        yield first, hash_words(data, starts, ends), np.searchsorted(starts, begins)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of ``width`` consecutive words (fewer words than that: one hash of them all)."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        out = mix((out ^ words[k:k + n]) * _M1)
    return out


def shingle_sets(texts: list[bytes | None], width: int) -> Iterator[np.ndarray]:
    """For every text its distinct shingle hashes in ascending order; none for a text without words."""
    for _, words, begins in hashed_words(texts):
        for a, b in zip(begins[:-1], begins[1:]):
            found = np.sort(shingle_hashes(words[a:b], width))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found
