"""A compact n-gram trie over NumPy buffers: Elias-Fano sequences for its successors and pointers, two-byte probabilities.

Every method takes and returns whole arrays, so a block of text is looked up in a few passes.
"""

from __future__ import annotations

import mmap

import numpy as np

#: Log10 probabilities are kept in steps of 1/4096, down to -16.
STEPS = 4096


def quantised(log10: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-log10 * STEPS), 0, 0xFFFF).astype(np.uint16)


class EliasFano:
    """A non-decreasing sequence of integers below 2^63: low bytes as they are, what is above them as unary gaps."""

    def __init__(self, buffer: bytes | memoryview):
        self.size, self.low, words = np.frombuffer(buffer, np.int64, 3).tolist()
        self.bits = np.frombuffer(buffer, np.uint64, words, 24)
        self.lows = np.frombuffer(buffer, np.uint8, self.size * self.low, 24 + 8 * words).reshape(self.size, self.low)
        self._ones = self._zeros = None

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        gap = int(values[-1]) // len(values) if len(values) else 0
        low = (gap.bit_length() + 5) // 8
        high = (values >> np.uint64(8 * low)).astype(np.int64) + np.arange(len(values))
        flags = np.zeros(64 * (1 + (int(high[-1]) + 1 if len(high) else 0) // 64), np.uint8)
        flags[high] = 1
        lows = values.view(np.uint8).reshape(-1, 8)[:, :low]
        head = np.array([len(values), low, len(flags) // 64], np.int64)
        return head.tobytes() + np.packbits(flags, bitorder="little").tobytes() + lows.tobytes()

    def values(self) -> np.ndarray:
        """The whole sequence."""
        places = np.flatnonzero(np.unpackbits(self.bits.view(np.uint8), bitorder="little"))
        return ((places - np.arange(self.size)).astype(np.uint64) << np.uint64(8 * self.low)) | self._low(slice(None))

    def _low(self, at) -> np.ndarray:
        rows = self.lows[at]
        out = np.zeros(len(rows), np.uint64)
        for i in range(self.low):
            out |= rows[:, i].astype(np.uint64) << np.uint64(8 * i)
        return out

    def _place(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Where the 0-based ``rank``-th set (or unset) bit lies."""
        if self._ones is None:
            self._ones = np.concatenate(([0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)))
            self._zeros = np.arange(len(self._ones)) * 64 - self._ones
        before = self._ones if ones else self._zeros
        word = np.searchsorted(before, rank, side="right") - 1
        left, bits, at = rank - before[word], self.bits[word], word * 64
        if not ones:
            bits = ~bits
        for step in (32, 16, 8, 4, 2, 1):
            here = np.bitwise_count(bits & np.uint64((1 << step) - 1))
            beyond = left >= here
            left -= here * beyond
            bits = bits >> (beyond * np.uint64(step))
            at += beyond * step
        return at

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        high = (self._place(at, True) - at).astype(np.uint64)
        return ((high << np.uint64(8 * self.low)) | self._low(at)).astype(np.int64)

    def successor(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first value not below each wanted one, and whether it equals it."""
        high, rest = wanted >> (8 * self.low), wanted.astype(np.uint64) & np.uint64((1 << 8 * self.low) - 1)
        high = np.minimum(high, 64 * len(self.bits) - self.size - 1)
        end = self._place(high, False) - high
        first = np.where(high > 0, self._place(np.maximum(high - 1, 0), False) - high + 1, 0)
        stop = end
        for _ in range(int((end - first).max(initial=0)).bit_length()):
            middle = (first + stop) >> 1
            open_ = first < stop
            below = open_ & (self._low(np.minimum(middle, self.size - 1)) < rest)
            first = np.where(below, middle + 1, first)
            stop = np.where(open_ & ~below, middle, stop)
        return first, (first < end) & (self._low(np.minimum(first, self.size - 1)) == rest)


def _mapped(parts: list[bytes]) -> list[memoryview]:
    """The parts side by side in one memory map that no file backs; it goes when the last part does."""
    area = mmap.mmap(-1, max(sum(len(p) + 7 & ~7 for p in parts), 1))
    views, at = [], 0
    for part in parts:
        area[at:at + len(part)] = part
        views.append(memoryview(area)[at:at + len(part)])
        at += len(part) + 7 & ~7
    return views


class Level:
    """The n-grams of one order, by context and word: successors, pointers into them, probabilities, back-off weights."""

    def __init__(self, context: np.ndarray, word: np.ndarray, n_contexts: int, log10: np.ndarray, back_off: np.ndarray):
        pointers = np.searchsorted(context, np.arange(n_contexts + 1))
        last = word[pointers[1:][pointers[1:] > pointers[:-1]] - 1] + 1
        run = np.cumsum(np.concatenate(([True], context[1:] != context[:-1]))[:len(context)]) - 1
        summed = np.concatenate(([0], np.cumsum(last)))[run] + word + 1
        words, pointed, probabilities, weights = _mapped([EliasFano.encode(summed), EliasFano.encode(pointers),
                                                          quantised(log10).tobytes(), quantised(back_off).tobytes()])
        self.words, self.pointers = EliasFano(words), EliasFano(pointed)
        self.probabilities, self.weights = np.frombuffer(probabilities, np.uint16), np.frombuffer(weights, np.uint16)

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node of each word after its context, or -1.

        Word numbers count on from the last successor of the context before, so they ascend through the level, and the
        search for a word starts from where its context's range begins.
        """
        if not self.words.size:
            return np.full(len(word), -1)
        first = self.pointers.get(context)
        base = np.where(first > 0, self.words.get(np.maximum(first - 1, 0)), 0)
        node, equal = self.words.successor(base + word + 1)
        return np.where(equal & (node < self.pointers.get(context + 1)), node, -1)


class NgramTrie:
    """Probabilities of words after up to ``order - 1`` others, by the longest known context."""

    def __init__(self, log10: np.ndarray, back_off: np.ndarray):
        """Start with single words, numbered from 0, and their weights as contexts."""
        self.words, self.weights, self.levels = quantised(log10), quantised(back_off), []

    def add(self, context: np.ndarray, word: np.ndarray, log10: np.ndarray, back_off: np.ndarray) -> None:
        """Add the n-grams of the next order, sorted by context (a node of the order before) and word."""
        n_contexts = len(self.levels[-1].weights) if self.levels else len(self.words)
        self.levels.append(Level(context, word, n_contexts, log10, back_off))

    def log10(self, words: np.ndarray, reach: np.ndarray) -> np.ndarray:
        """The log10 probability of each word of a text after those before it; ``reach`` says how many of them count."""
        total, nodes, weights = self.words[words].astype(np.int64), words, self.weights
        for depth, level in enumerate(self.levels, 1):
            before = np.concatenate(([-1], nodes[:-1]))
            known = np.flatnonzero((reach >= depth) & (before >= 0))
            context, nodes = before[known], np.full(len(words), -1)
            node = level.find(context, words[known])
            nodes[known] = node
            total[known] = np.where(node >= 0, level.probabilities[node] if len(level.probabilities) else 0,
                                    total[known] + weights[context])
            weights = level.weights
        return total / -STEPS
