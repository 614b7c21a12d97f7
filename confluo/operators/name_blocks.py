"""Similar names of two lists, found by comparing whole arrays of them.

Two names that score at least t are at most (100 - t) * (their letters) / 100
inserts and deletes apart. Each name gets ``WORDS`` times 64 bits: its first A,
its second A and so on each flip one of them, so two names are at least as many
edits apart as any of these words differ. That turns nearly all pairs away for
one exclusive-or each; the others get their exact longest common subsequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words of 64 bits for each name.
WORDS = 2
#: Left names taken together, and pairs compared at once.
TOGETHER, AT_ONCE = 1024, 1 << 17
#: Letters in one number of a subsequence search; the bits above them take the carry.
LIMB = 62
#: From this many edits on, 64 bits say little and the letters are counted.
MANY_EDITS = 12


def _letters(names: list[str]) -> np.ndarray:
    return np.frombuffer("".join(names).encode("utf-32-le", "surrogatepass"), np.uint32)


class NameBlock:
    """Names in order of length, with their letters as numbers of ``alphabet`` and their bits."""

    def __init__(self, names: list[str], alphabet: np.ndarray):
        self.names = sorted(names, key=len)
        self.lengths = np.array([len(n) for n in self.names], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.searchsorted(alphabet, _letters(self.names)).astype(np.int32)
        self.size = len(alphabet)
        self.bits = self._bits()

    def _bits(self) -> list[np.ndarray]:
        key = np.sort(np.repeat(np.arange(len(self.names)), self.lengths) * self.size + self.letters)
        first = np.flatnonzero(np.diff(key, prepend=-1))
        time = np.arange(len(key)) - np.repeat(first, np.diff(np.append(first, len(key))))
        mixed = (key % self.size * 1_000_003 + time + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        places = [mixed >> np.uint64(58 - 6 * k) & np.uint64(63) for k in range(WORDS)]
        return [np.bitwise_xor.reduceat(np.uint64(1) << p, self.starts) for p in places]

    def _placed(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each letter of these names: the name, the place in it and the letter."""
        lengths, first = self.lengths[start:end], self.starts[start]
        owner = np.repeat(np.arange(end - start), lengths)
        return owner, np.arange(len(owner)) - (self.starts[start:end] - first)[owner], self.letters[first:first + len(owner)]

    def table(self, start: int, end: int) -> np.ndarray:
        """The letters of these names, a row for each place; ``size`` where a name has ended."""
        made = np.full((int(self.lengths[end - 1]), end - start), self.size, np.int32)
        owner, place, letters = self._placed(start, end)
        made[place, owner] = letters
        return made

    def masks(self, start: int, end: int) -> np.ndarray:
        """For each ``LIMB`` places, each name and letter, the places where the name has the letter, as bits."""
        made = np.zeros((-(-int(self.lengths[end - 1]) // LIMB), end - start, self.size + 1), np.uint64)
        owner, place, letters = self._placed(start, end)
        np.bitwise_or.at(made, (place // LIMB, owner, letters), np.uint64(1) << (place % LIMB).astype(np.uint64))
        return made

    def counts(self, start: int, end: int) -> np.ndarray:
        """How often each of these names has each letter."""
        owner, _, letters = self._placed(start, end)
        return np.bincount(owner * self.size + letters, minlength=(end - start) * self.size) \
            .reshape(end - start, self.size).astype(np.int32)


def _common(masks: np.ndarray, row: np.ndarray, others: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The longest common subsequences of many pairs, each as ``functions.similarity.lcs_length`` finds it."""
    full, limb = np.uint64((1 << LIMB) - 1), np.uint64(LIMB)
    rest = [np.full(len(row), full) for _ in masks]
    at, flat = row * masks.shape[2], [m.ravel() for m in masks]
    for letters in others:
        place, carry = at + letters[column], None
        for k, mask in enumerate(flat):
            hit = rest[k] & mask[place]
            added = rest[k] + hit if carry is None else rest[k] + hit + carry
            carry = added >> limb if k + 1 < len(flat) else None
            rest[k] = (added | (rest[k] - hit)) & full
    return sum(LIMB - np.bitwise_count(r).astype(np.int64) for r in rest)


def _near(left: NameBlock, right: NameBlock, start: int, end: int, low: int, high: int,
          threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the pairs whose letters allow them to be similar, counted from ``start`` and ``low``; in parts."""
    most = np.minimum((100 - threshold) * (left.lengths[end - 1] + right.lengths[low:high]) // 100, 64).astype(np.uint8)
    counts = (left.counts(start, end), right.counts(low, high)) if most[-1] >= MANY_EDITS else None
    step = max(1, AT_ONCE // (high - low))
    found, size = [], 0
    for k in range(start, end, step):
        upto = min(k + step, end)
        near = np.bitwise_count(left.bits[0][k:upto, None] ^ right.bits[0][None, low:high]) <= most
        row, column = np.divmod(np.flatnonzero(near), high - low)
        limit = (100 - threshold) * (left.lengths[k + row] + right.lengths[low + column]) // 100
        stay = np.abs(left.lengths[k + row] - right.lengths[low + column]) <= limit
        for mine, theirs in zip(left.bits[1:], right.bits[1:]):
            stay &= np.bitwise_count(mine[k + row] ^ theirs[low + column]) <= limit
        row, column, limit = row[stay] + (k - start), column[stay], limit[stay]
        if counts:
            stay = np.abs(counts[0][row] - counts[1][column]).sum(1) <= limit
            row, column = row[stay], column[stay]
        found.append((row, column))
        size += len(row)
        if size >= AT_ONCE or upto == end:
            yield tuple(np.concatenate(c) for c in zip(*found))
            found, size = [], 0


def similar_names(left: list[str], right: list[str], threshold: int) -> Iterator[tuple[str, str, int]]:
    """All (left name, right name, longest common subsequence) that score at least ``threshold``; no name is empty."""
    if not left or not right:
        return
    alphabet = np.unique(np.concatenate((_letters(left), _letters(right))))
    mine, theirs = NameBlock(left, alphabet), NameBlock(right, alphabet)
    start = 0
    while start < len(left):
        shortest = int(mine.lengths[start])
        end = min(start + TOGETHER, int(np.searchsorted(mine.lengths, shortest + shortest // 16, "right")))
        low = int(np.searchsorted(theirs.lengths, -(-threshold * shortest // (200 - threshold))))
        high = int(np.searchsorted(theirs.lengths, (200 - threshold) * mine.lengths[end - 1] // threshold, "right"))
        if low < high:
            masks, others = mine.masks(start, end), theirs.table(low, high)
            for row, column in _near(mine, theirs, start, end, low, high, threshold):
                common = _common(masks, row, others, column)
                both = mine.lengths[start + row] + theirs.lengths[low + column]
                for k in np.flatnonzero(200 * common >= threshold * both).tolist():
                    yield mine.names[start + row[k]], theirs.names[low + column[k]], int(common[k])
        start = end
