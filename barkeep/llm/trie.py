"""One level of an n-gram trie in compact flat arrays."""

from __future__ import annotations

import numpy as np

#: Steps of a probability code for each power of ten; code 0 means absent.
STEPS = 4500


class Monotone:
    """Rising 64-bit integers in Elias-Fano form.

    The low bytes of every value lie side by side. The rest of each value is written in unary as the distance from
    the one before it: a one for every value and a zero for every step, about two bits a value.
    """

    def __init__(self, values: np.ndarray):
        values = np.ascontiguousarray(values, "<u8")
        top = int(values[-1]) if len(values) else 0
        low_bits = (top // max(len(values), 1)).bit_length()
        self.low_bytes = min(-(-low_bits // 8), 7)
        self.low, done = [], 0  # parts of four, two and one bytes
        for width in (4, 2, 1):
            if self.low_bytes & width:
                self.low.append((np.uint64(8 * done), (values >> np.uint64(8 * done)).astype(f"<u{width}")))
                done += width
        high = (values >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if len(values) else 0
        unary = np.zeros(-(-(self.buckets + len(values) + 1) // 64) * 64, bool)
        unary[high + np.arange(len(values))] = True
        self.words = np.packbits(unary, bitorder="little").view("<u8")
        zeros = 64 - np.bitwise_count(self.words).astype(np.int64)
        self.zeros_before = np.concatenate([[0], np.cumsum(zeros)[:-1]])

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Places of the wanted values, -1 for those that are absent."""
        wanted = np.ascontiguousarray(wanted, "<u8")
        if not self.buckets:
            return np.full(len(wanted), -1)
        bucket = (wanted >> np.uint64(8 * self.low_bytes)).astype(np.int64)
        inside = bucket < self.buckets
        bucket = np.where(inside, bucket, 0)
        low = wanted & np.uint64((1 << 8 * self.low_bytes) - 1)
        at, end = self._first(bucket), self._first(bucket + 1)
        last = end.copy()
        searching = np.flatnonzero(at < last)
        while searching.size:
            middle = (at[searching] + last[searching]) >> 1
            smaller = self._low(middle) < low[searching]
            at[searching] = np.where(smaller, middle + 1, at[searching])
            last[searching] = np.where(smaller, last[searching], middle)
            searching = searching[at[searching] < last[searching]]
        hit = inside & (at < end)
        hit[hit] = self._low(at[hit]) == low[hit]
        return np.where(hit, at, -1)

    def _low(self, places: np.ndarray) -> np.ndarray:
        out = np.zeros(len(places), np.uint64)
        for shift, part in self.low:
            out |= part[places].astype(np.uint64) << shift
        return out

    def _first(self, bucket: np.ndarray) -> np.ndarray:
        """The place of the first value at or above each bucket: ones before the zero that opens it."""
        zero = np.maximum(bucket - 1, 0)
        word = np.searchsorted(self.zeros_before, zero, "right") - 1
        left = zero - self.zeros_before[word]
        gaps, place = ~self.words[word], np.zeros(len(zero), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(gaps & np.uint64((1 << width) - 1)).astype(np.int64)
            beyond = left >= count
            left -= count * beyond
            gaps >>= (width * beyond).astype(np.uint64)
            place += width * beyond
        return np.where(bucket == 0, 0, word * 64 + place - zero)


class Level:
    """Contexts and the words that follow them, with quantised probabilities.

    A successor is stored as its context's place and its word in one number, so the numbers rise from context to
    context, and the same sequence leads from a context to its successors and finds a word among them.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, probabilities: np.ndarray):
        """Takes distinct pairs in the order of (context, word)."""
        new = np.concatenate([[True], contexts[1:] != contexts[:-1]])[: len(contexts)]
        self.contexts = Monotone(contexts[new])
        self.successors = Monotone((np.cumsum(new) - 1).astype(np.uint64) << np.uint64(32) | words.astype(np.uint64))
        self.codes = quantised(probabilities)

    def find(self, places: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Probability codes of words after contexts at the given places in `contexts`, 0 for what is absent."""
        known = places >= 0
        found = self.successors.find(places[known].astype(np.uint64) << np.uint64(32) | words[known].astype(np.uint64))
        codes = np.zeros(len(places), np.uint16)
        codes[known] = np.where(found >= 0, self.codes[found] if len(self.codes) else 0, 0)
        return codes


def quantised(probabilities: np.ndarray) -> np.ndarray:
    """Codes from 1, for 1.0, to 65,535, within 0.03 % of the probability down to 10^-14."""
    return np.clip(np.rint(-np.log10(probabilities) * STEPS) + 1, 1, 65535).astype(np.uint16)


def probability(codes: np.ndarray) -> np.ndarray:
    """The probabilities that codes stand for, 0 for code 0."""
    return np.where(codes > 0, 10.0 ** ((1.0 - codes) / STEPS), 0.0)
