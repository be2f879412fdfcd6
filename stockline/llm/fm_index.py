"""A compressed full-text index over integer symbols: Burrows-Wheeler transform in a wavelet matrix.

Searches run for many patterns at once: each step extends every pattern by
one symbol to the left with two rank queries.
"""

from __future__ import annotations

import numpy as np

#: What a backward search looks for: a long match, the symbols all windows share, the symbols where a match broke off.
MATCH, COMMON, BREAK = 0, 1, 2


class WaveletMatrix:
    """Rank queries over symbols, one packed bit vector per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, levels: int):
        self.levels = []
        n = len(symbols)
        for level in range(levels - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            packed = np.zeros((n >> 6) + 1, np.uint64)
            packed.view(np.uint8)[:(n + 7) >> 3] = np.packbits(bits, bitorder="little")
            ones = np.cumsum(np.bitwise_count(packed), dtype=np.int32)
            before = np.concatenate([[0], ones[:-1]]).astype(np.int32)
            self.levels.append((level, packed, before, np.int32(n - ones[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where each position lands after all levels; its distance from where 0 lands is the symbol's rank."""
        at = positions.astype(np.int32)
        for level, packed, before, zeros in self.levels:
            word = at >> 6
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & low).astype(np.int32)
            at = np.where(symbols >> level & 1, ones + zeros, at - ones)
        return at


class FMIndex:
    """Finds patterns of up to ``depth`` symbols in a text of integers from 0 on, zero not among a pattern's."""

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        self.order = _sorted_starts(text, depth)
        sigma = int(text.max()) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=sigma))]).astype(np.int32)
        self.matrix = WaveletMatrix(text[(self.order - 1) % n], max(1, int(sigma - 1).bit_length()))
        every = np.arange(sigma, dtype=np.int32)
        self.shift = self.first[:-1] - self.matrix.descend(every, np.zeros(sigma, np.int32))

    def extend(self, symbols: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the intervals of the sorted starts once each pattern gets a symbol in front."""
        both = self.matrix.descend(np.concatenate([symbols, symbols]), np.concatenate([lows, highs]))
        shift = self.shift[symbols]
        return both[:len(symbols)] + shift, both[len(symbols):] + shift


class RangeMinimum:
    """Smallest value of any stretch of an array, from the minima of all stretches with a power of two in length."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << len(self.levels)) <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:len(values) - step + 1], last[step >> 1:]))
        self.starts = np.cumsum([0] + [len(x) for x in self.levels[:-1]])
        self.flat = np.concatenate(self.levels)
        self.levels = []

    def __call__(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        level = np.frexp((highs - lows).astype(np.float64))[1] - 1
        base = self.starts[level]
        return np.minimum(self.flat[base + lows], self.flat[base + highs - (1 << level)])


def earlier_matches(segments: list[np.ndarray], owners: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of ``least`` symbols or more that also occur in a segment with a smaller owner.

    All segments (symbols from 1 on) are indexed together.  From the end of
    each one, its longest match in a smaller owner's segments is found by
    backward search; then the search goes on from the next end that could
    add something.  Two short searches save long ones: what all windows of a
    segment share must have a match, or the segment is done; and where a
    match broke off, the few symbols from there on are looked up, and if they
    have no match, all windows that hold them are passed over.  Returns
    (segment, start, stop) of every such stretch.
    """
    sizes = np.array([len(s) for s in segments])
    text = np.zeros(int(sizes.sum()) + len(sizes), np.int64)  # a zero ends each segment
    begins = np.cumsum(sizes + 1) - (sizes + 1)
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    text[inside] = np.concatenate(segments)
    index = FMIndex(text, int(sizes.max()))
    ranked = np.unique(owners, return_inverse=True)[1].astype(np.int32)
    smallest = RangeMinimum(np.repeat(ranked, sizes + 1)[index.order])
    live = np.flatnonzero((sizes >= least) & (ranked > 0))
    ends = begins[live] + sizes[live]  # of the last window in question
    common = 2 * least - sizes[live]  # symbols that all windows share
    kind = np.where(common > 0, COMMON, MATCH)
    tips = np.where(common > 0, begins[live] + least, ends)  # where the present search began
    length, found = np.zeros(len(live), np.int64), []
    lows, highs = np.zeros(len(live), np.int32), np.full(len(live), len(text), np.int32)
    while len(live):
        first = begins[live]
        at = tips - length - 1
        low, high = index.extend(text[np.maximum(at, 0)], lows, highs)
        more = (at >= first) & (smallest(low, np.maximum(high, low + 1)) < ranked[live])
        length += more
        broke = ~more
        matched = broke & (kind == MATCH)
        long = matched & (length >= least)
        if long.any():
            found.append(np.stack([live[long], (ends - length - first)[long], (ends - first)[long]]))
        passed_over = broke & (kind == BREAK) & (at >= first) & (at >= ends - least)
        going = ~(broke & (kind == COMMON))
        ends = np.where(long, ends - length + least - 1, np.where(passed_over, tips - 1, ends - (matched & ~long)))
        look = matched & ~long & (at + 4 <= ends)
        anew = broke | ((kind == COMMON) & (length == common))
        kind = np.where(look, BREAK, np.where(anew, MATCH, kind))
        tips = np.where(look, at + 4, np.where(anew, ends, tips))
        length[anew] = 0
        lows, highs = np.where(anew, 0, low), np.where(anew, len(text), high)
        going &= ends - first >= least
        if not going.all():
            live, ends, common, kind, tips, length, lows, highs = (
                x[going] for x in (live, ends, common, kind, tips, length, lows, highs))
    return tuple(np.concatenate(found, axis=1)) if found else (np.empty(0, np.int64),) * 3


def _sorted_starts(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the text's rotations, sorted by their first ``depth`` symbols at least (by doubling)."""
    n = len(text)
    rank, known = text.astype(np.int64), 1
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -known) if known < depth else None
        if key is None:
            return np.argsort(rank, kind="stable").astype(np.int32)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        known *= 2
        if rank[order[-1]] == n - 1:
            return order.astype(np.int32)
