"""Sorted integers in little more than the bits that their gaps carry, searchable without unpacking."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Keep = Callable[[np.ndarray], np.ndarray]


class EliasFano:
    """A sorted sequence: low bits as they are, high bits in unary, with a count of zeros per 64 bits.

    ``keep`` gets every array that is made and returns the one to work on, such
    as a view of a memory-mapped file.
    """

    def __init__(self, values: np.ndarray, keep: Keep = lambda array: array):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.shift = np.uint64(max(0, (top // max(1, self.size)).bit_length() - 1))
        self.low = keep((values & ((np.uint64(1) << self.shift) - np.uint64(1))).astype(np.uint32 if self.shift <= 32 else np.uint64))
        high = (values >> self.shift).astype(np.int64)
        bits = np.zeros(-(-(self.size + (top >> int(self.shift)) + 2) // 64) * 64, np.uint8)
        bits[high + np.arange(self.size)] = 1
        self.largest = top >> int(self.shift)
        self.words = keep(np.packbits(bits, bitorder="little").view(np.uint64))
        self.zeros = keep(np.concatenate(([0], np.cumsum(64 - np.bitwise_count(self.words).astype(np.int64)))))

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits: the ones before the zero that ends the part before."""
        rank = high - 1  # of that zero, from 0
        word = np.searchsorted(self.zeros, rank, side="right") - 1
        word = np.maximum(word, 0)
        left = rank - self.zeros[word]
        free, at = ~self.words[word], np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the word until the zero stands alone
            part = free & np.uint64((1 << width) - 1)
            n = np.bitwise_count(part).astype(np.int64)
            further = left >= n
            left = np.where(further, left - n, left)
            at += np.where(further, width, 0)
            free = np.where(further, free >> np.uint64(width), part)
        return np.where(high > 0, word * 64 + at - rank, 0)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Position of the first value not below each wanted one."""
        wanted = wanted.astype(np.uint64)
        high = np.minimum(wanted >> self.shift, np.uint64(self.largest + 1)).astype(np.int64)
        begin, end = self._below(high), self._below(np.minimum(high + 1, self.largest + 1))
        over = high > self.largest
        begin = np.where(over, self.size, begin)
        end = np.where(over, self.size, end)
        low = wanted & ((np.uint64(1) << self.shift) - np.uint64(1))
        while (open_ := begin < end).any():  # binary search among equal high bits
            middle = (begin + end) // 2
            less = open_ & (self.low[np.minimum(middle, self.size - 1)] < low)
            begin, end = np.where(less, middle + 1, begin), np.where(open_ & ~less, middle, end)
        return begin

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each wanted value, and whether it is there."""
        at = self.successor(wanted)
        return at, self.successor(wanted.astype(np.uint64) + np.uint64(1)) > at

    def get(self, at: np.ndarray) -> np.ndarray:
        """Values at some positions, by the place of their ones."""
        ones = np.arange(len(self.zeros)) * 64 - self.zeros
        word = np.searchsorted(ones, at, side="right") - 1
        left, bits, place = at - ones[word], self.words[word], np.zeros(len(at), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = bits & np.uint64((1 << width) - 1)
            n = np.bitwise_count(part).astype(np.int64)
            further = left >= n
            left = np.where(further, left - n, left)
            place += np.where(further, width, 0)
            bits = np.where(further, bits >> np.uint64(width), part)
        return ((word * 64 + place - at).astype(np.uint64) << self.shift) | self.low[at].astype(np.uint64)
