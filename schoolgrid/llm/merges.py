"""Byte-pair merging of many words at once with numpy.

Words lie one after another in flat arrays.  Every round finds the best pair of
each word, merges its leftmost occurrences and compacts the arrays, until no
word has a pair left.

Such a round passes over all symbols.  That suits words of a few letters, which
are done after a few rounds.  A very long word needs thousands of rounds, so
there the places of each pair are kept in lists, and a round touches only the
places where it merges.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np

NONE = np.int64(1) << 40
# Words with more symbols than this are merged by lists of places.
LONG_WORD = 1_000


class MergeTable:
    """Which neighbouring symbols merge, into what, and in which order.

    merges yields (left, right, merged, order): symbol numbers, and the order
    in which pairs are taken (lowest first).
    """

    def __init__(self, merges: Iterable[tuple[int, int, int, int]], n_symbols: int):
        left, right, merged, order = np.array(sorted(merges), dtype=np.int64).reshape(-1, 4).T
        self.width = n_symbols
        # Probing a sparse table costs one memory access where a binary search costs many.
        # The few keys that fall on a taken slot go to the next, smaller table.
        self.slots = []
        keys, rows = left * n_symbols + right, np.arange(len(left))
        bits = max(8, int(len(keys) * 16).bit_length())
        while len(keys):
            at = self._slot(keys, bits)
            _, first = np.unique(at, return_index=True)
            table_key, table_row = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)
            table_key[at[first]], table_row[at[first]] = keys[first], rows[first]
            self.slots.append((bits, table_key, table_row))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, rows, bits = keys[rest], rows[rest], max(8, bits - 4)
        self.merged, self.order = merged, order
        # A merge whose product can grow further at an earlier order than its own must be made
        # one occurrence at a time: the growth may take a neighbouring occurrence's symbol.
        first_growth = np.full(n_symbols, NONE)
        np.minimum.at(first_growth, left, order)
        np.minimum.at(first_growth, right, order)
        self.single = first_growth[merged] < order
        # First symbols that any symbol is made of, at most.
        size = np.ones(n_symbols, np.int64)
        while (size[left] + size[right] > size[merged]).any():
            np.maximum.at(size, merged, size[left] + size[right])
        self.longest = int(size.max())

    @staticmethod
    def _slot(keys: np.ndarray, bits: int) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The row of each pair in this table, or -1."""
        keys = left * self.width + right
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for bits, table_key, table_row in self.slots:
            at = self._slot(keys[open_], bits)
            hit = table_key[at] == keys[open_]
            out[open_[hit]] = table_row[at[hit]]
            # Only a slot taken by another key can have sent this one to the next table.
            open_ = open_[~hit & (table_key[at] >= 0)]
            if not len(open_):
                break
        return out


def merge_words(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge every word to its end; returns the remaining symbols, word after word, and their counts.

    symbols: the words' first symbols, one word after another; lengths: symbols per word, at least 1.
    """
    long = lengths > LONG_WORD
    if not long.any():
        return _merge_short(symbols, lengths, table)
    in_long = np.repeat(long, lengths)
    counts = np.empty(len(lengths), np.int64)
    short_sym, counts[~long] = _merge_short(symbols[~in_long], lengths[~long], table)
    long_sym, counts[long] = _merge_long(symbols[in_long], lengths[long], table)
    out = np.empty(counts.sum(), np.int64)
    from_long = np.repeat(long, counts)
    out[~from_long], out[from_long] = short_sym, long_sym
    return out, counts


def _every_second(touches: np.ndarray) -> np.ndarray:
    """Of touching occurrences (as in "aaaa") every second one, from the left; touches: whether each touches the one before."""
    place = np.arange(len(touches))
    return (place - np.maximum.accumulate(np.where(touches, 0, place))) % 2 == 0


def _merge_long(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge words by lists of the places where each pair begins, best pair of all words first."""
    n = len(symbols)
    word = np.repeat(np.arange(len(lengths)), lengths)
    # A last, empty place ends the final word; merged symbols stay at the place of their left part.
    sym = np.r_[symbols.astype(np.int64), -1]
    word_at, after, before = np.r_[word, -1], np.r_[np.arange(1, n + 1), n], np.r_[n, np.arange(n)]
    row, alive = np.full(n + 1, -1, np.int64), np.ones(n + 1, bool)
    alive[n] = False
    places: dict[int, list[np.ndarray]] = {}
    later: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def note(at: np.ndarray) -> None:
        """Look up the pairs that begin at these places, and list the places by the order of their pair."""
        follower = after[at]
        inside = word_at[at] == word_at[follower]
        row[at] = -1
        at = at[inside]
        row[at] = table.find(sym[at], sym[follower[inside]])
        at = at[row[at] >= 0]
        order = table.order[row[at]]
        by_order = np.argsort(order, kind="stable")
        at, order = at[by_order], order[by_order]
        cuts = np.flatnonzero(order[1:] != order[:-1]) + 1
        for some, k in zip(np.split(at, cuts), order[np.r_[0, cuts]].tolist() if len(at) else ()):
            if k not in places:
                places[k] = []
                heapq.heappush(waiting, k)
            places[k].append(some)

    note(np.arange(n))
    while waiting:
        best = heapq.heappop(waiting)
        turns = later.pop(best, None) or [np.unique(np.concatenate(places.pop(best)))]
        at = turns.pop()
        at = at[alive[at] & (row[at] >= 0)]
        at = at[table.order[row[at]] == best]
        if len(at) > 1 and not turns and table.single[row[at]].any():
            # What one occurrence grows into may take symbols of the next, unless they lie far apart.
            # So those close together take turns, and the growth of each comes before the next turn.
            near = np.r_[False, (np.diff(at) <= 2 * table.longest) & (word_at[at[1:]] == word_at[at[:-1]])]
            place = np.arange(len(at))
            turn = place - np.maximum.accumulate(np.where(near, 0, place))
            by_turn = np.argsort(turn, kind="stable")
            turns = np.split(at[by_turn], np.cumsum(np.bincount(turn))[:-1])[::-1]
            at = turns.pop()
        if turns:
            later[best] = turns
            heapq.heappush(waiting, best)
        if not len(at):
            continue
        at = at[_every_second(np.r_[False, after[at[:-1]] == at[1:]])]
        gone = after[at]
        sym[at] = table.merged[row[at]]
        alive[gone] = False
        after[at] = after[gone]
        before[after[at]] = at
        left = before[at]
        note(np.unique(np.r_[at, left[left < n]]))
    stay = np.flatnonzero(alive)
    return sym[stay], np.bincount(word_at[stay], minlength=len(lengths))


def _merge_short(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge words in rounds over all their symbols."""
    n_words = len(lengths)
    word = np.repeat(np.arange(n_words), lengths)
    sym = symbols.astype(np.int64)
    done_word, done_sym = [word[:0]], [sym[:0]]

    def pairs(at: np.ndarray) -> np.ndarray:
        """Table rows of the pairs that begin at these places; -1 at a word's end."""
        out = np.full(len(at), -1, np.int64)
        inside = at + 1 < len(sym)
        inside[inside] = word[at[inside]] == word[at[inside] + 1]
        out[inside] = table.find(sym[at[inside]], sym[at[inside] + 1])
        return out

    row = pairs(np.arange(len(sym)))
    while len(sym):
        order = np.where(row >= 0, table.order[row], NONE)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(sym)])
        best = np.repeat(np.minimum.reduceat(order, starts), sizes)
        open_ = best < NONE
        if not open_.all():
            done_word.append(word[~open_])
            done_sym.append(sym[~open_])
            sym, word, row, order, best = sym[open_], word[open_], row[open_], order[open_], best[open_]
            if not len(sym):
                break
        at = np.flatnonzero(order == best)
        new_word = np.r_[True, word[at[1:]] != word[at[:-1]]]
        keep = new_word | ~table.single[row[at]]
        at, new_word = at[keep], new_word[keep]
        touches = np.r_[False, np.diff(at) == 1] & ~new_word
        if touches.any():
            at = at[_every_second(touches)]
        sym[at] = table.merged[row[at]]
        stay = np.ones(len(sym), bool)
        stay[at + 1] = False
        moved = (np.cumsum(stay) - 1)[at]
        sym, word, row = sym[stay], word[stay], row[stay]
        touched = np.zeros(len(sym), bool)
        touched[moved] = touched[moved[moved > 0] - 1] = True
        changed = np.flatnonzero(touched)
        row[changed] = pairs(changed)
    word, sym = np.concatenate(done_word), np.concatenate(done_sym)
    return sym[np.argsort(word, kind="stable")], np.bincount(word, minlength=n_words)
