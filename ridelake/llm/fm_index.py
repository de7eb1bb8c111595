"""A compressed full-text index over words: the Burrows-Wheeler transform of a text
in a wavelet tree, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class Bits:
    """Packed bits that tell how many of the first i are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, i: np.ndarray) -> np.ndarray:
        word = i >> 6
        mask = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletTree:
    """A sequence of numbers below ``2 ** levels``, one bit of each a level, highest first.
    On each level the numbers whose bit was 0 on the one above come first."""

    def __init__(self, values: np.ndarray, levels: int):
        self.levels = []
        for shift in reversed(range(levels)):
            bit = (values >> shift) & 1
            self.levels.append((shift, Bits(bit), int(len(bit) - bit.sum())))
            values = np.concatenate([values[bit == 0], values[bit == 1]])

    def rank(self, value: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each (value, start, end): where the value's uses before ``start`` and before ``end``
        stand on the last level. Their difference is the number of uses in between."""
        for shift, bits, zeros in self.levels:
            one = (value >> shift) & 1 == 1
            a, b = bits.rank(start), bits.rank(end)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return start, end


class FmIndex:
    """Index of ``text``, an array of numbers from 1; 0 separates its parts.

    ``order`` holds the places of the text in the order of what follows them,
    for ``depth`` numbers at least; patterns can be that long."""

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        rank, width = text.astype(np.int64), 1
        while width < depth:
            later = np.zeros_like(rank)
            later[:-width] = rank[width:]
            rank = np.unique(rank * (int(rank.max()) + 1) + later, return_inverse=True)[1]
            width *= 2
        self.order = np.argsort(rank, kind="stable")
        levels = max(1, int(text.max()).bit_length())
        before = text[self.order - 1]
        self.tree = WaveletTree(before, levels)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        # Where the uses of each number begin on the tree's last level.
        every = np.arange(len(self.first) - 1)
        self.base = self.tree.rank(every, np.zeros_like(every), np.zeros_like(every))[0]

    def extend(self, number: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of ``order`` for patterns with ``number`` put before them."""
        start, end = self.tree.rank(number, start, end)
        shift = self.first[number] - self.base[number]
        return start + shift, end + shift

    def shared(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(which, start, end): those of the text's own windows at ``starts`` that occur elsewhere
        too, and their ranges of ``order``. A window is given up once it matches itself alone, or
        beforehand if one of its numbers has no other use."""
        once = np.concatenate([[0], np.cumsum((self.first[1:] - self.first[:-1])[self.text] == 1)])
        which = np.flatnonzero(once[starts + length] == once[starts])
        last = self.text[starts[which] + length - 1]
        start, end = self.first[last], self.first[last + 1]
        for i in reversed(range(length - 1)):
            start, end = self.extend(self.text[starts[which] + i], start, end)
            more = np.flatnonzero(end - start > 1)
            which, start, end = which[more], start[more], end[more]
        return which, start, end
