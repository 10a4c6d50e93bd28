"""Merging the symbols of many words side by side with numpy.

Each row has one word: a symbol for each character at first, in columns 1 to WIDTH. A merged pair
stays in the left one's column. The best pair of a row is the cheapest, the leftmost of equal ones.
"""

from __future__ import annotations

import numpy as np

WIDTH = 20  # characters of the longest word that has a row
PLAIN_ROWS = 4096  # words merged at once where all are known beforehand
_COLUMNS = np.arange(WIDTH + 2)


class Pairs:
    """Which symbols merge into which. `pieces` has the cost and the number of each piece. `none` is no piece's
    number; a character that is no piece has the number `none` + 1 + its code.
    """

    def __init__(self, pieces: dict[str, tuple[float, int]], none: int):
        self.none = none
        self.cost = np.full(none + 1, np.inf, np.float32)
        self.character = np.arange(none + 1, none + 1 + 0x110000, dtype=np.int32)
        right: dict[int, dict[int, int]] = {}
        for text, (cost, i) in pieces.items():
            self.cost[i] = cost
            if len(text) == 1:
                self.character[ord(text)] = i
            for cut in range(1, len(text)):
                a, b = (pieces[x][1] if x in pieces else none + 1 + ord(x) if len(x) == 1 else none for x in (text[:cut], text[cut:]))
                if none not in (a, b):
                    right.setdefault(a, {})[b] = i
        # A sparse table: the row of each left piece begins where its entries meet only free places.
        size = 8 * sum(map(len, right.values())) + 1
        symbols = none + 1 + 0x110000
        self.begin = np.zeros(symbols, np.int32)
        self.left = np.full(size + symbols, -1, np.int32)
        self.merged = np.full(size + symbols, none, np.int32)
        rng = np.random.default_rng(0)
        for a, row in sorted(right.items(), key=lambda x: -len(x[1])):
            columns = np.fromiter(row, np.int64, len(row))
            begin = int(rng.integers(size))
            while (self.left[begin + columns] >= 0).any():
                begin = int(rng.integers(size))
            self.begin[a] = begin
            self.left[begin + columns] = a
            self.merged[begin + columns] = np.fromiter(row.values(), np.int32, len(row))

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        at = self.begin.take(left) + right
        return np.where(self.left.take(at) == left, self.merged.take(at), self.none)

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A row of symbols for each word, and which words are too long for one."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.full((len(words), WIDTH + 2), self.none, np.int32)
        short = np.flatnonzero(lengths <= WIDTH)
        text = "".join([words[i] for i in short.tolist()])
        found = self.character[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        row = np.repeat(short, lengths[short])
        column = np.arange(len(row)) - np.repeat(np.cumsum(lengths[short]) - lengths[short], lengths[short])
        rows[row, column + 1] = found
        return rows, lengths > WIDTH


class Rows:
    """Words that are being merged."""

    def __init__(self, pairs: Pairs, size: int):
        self.pairs = pairs
        self.symbols = np.full((size, WIDTH + 2), pairs.none, np.int32)
        self.merged = np.full((size, WIDTH + 2), pairs.none, np.int32)
        self.costs = np.full((size, WIDTH + 2), np.inf, np.float32)
        self.before = np.zeros((size, WIDTH + 2), np.int32)
        self.after = np.zeros((size, WIDTH + 2), np.int32)

    def put(self, rows: np.ndarray, symbols: np.ndarray, merged: np.ndarray) -> None:
        """Begin with other words; `merged` has what each symbol and the next merge into."""
        self.symbols[rows], self.merged[rows], self.costs[rows] = symbols, merged, self.pairs.cost.take(merged)
        places = rows[:, None] * (WIDTH + 2) + _COLUMNS
        self.before[rows], self.after[rows] = places - 1, places + 1

    def best(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the best pair of each row is, and whether there is one."""
        places = rows * (WIDTH + 2) + self.costs.take(rows, 0).argmin(1)
        return places, self.costs.take(places) < np.inf

    def skip(self, places: np.ndarray) -> None:
        self.costs.ravel()[places] = np.inf

    def merge(self, places: np.ndarray) -> None:
        symbols, merged, costs, before, after = (x.ravel() for x in (self.symbols, self.merged, self.costs, self.before, self.after))
        gone, left = after.take(places), before.take(places)
        right = after.take(gone)
        symbols[places] = new = merged.take(places)
        symbols[gone], costs[gone] = self.pairs.none, np.inf
        after[places], before[right] = right, places
        changed = np.concatenate([places, left])
        merged[changed] = found = self.pairs.merge(np.concatenate([new, symbols.take(left)]), np.concatenate([symbols.take(right), new]))
        costs[changed] = self.pairs.cost.take(found)


def merge_plainly(pairs: Pairs, symbols: np.ndarray, merged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each word when nothing more merges, and the number of merges."""
    result, merges = symbols.copy(), np.zeros(len(symbols), np.int64)
    rows = Rows(pairs, min(PLAIN_ROWS, len(symbols)))
    for first in range(0, len(symbols), PLAIN_ROWS):
        active = np.arange(min(PLAIN_ROWS, len(symbols) - first))
        rows.put(active, symbols[first : first + PLAIN_ROWS], merged[first : first + PLAIN_ROWS])
        every = active
        while len(active):
            places, found = rows.best(active)
            active = active[found]
            rows.merge(places[found])
            merges[first + active] += 1
        result[first + every] = rows.symbols[every]
    return result, merges
