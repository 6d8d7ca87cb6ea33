"""Stretches of text that repeat the same words over and over."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import mixed

REPEATS = 3
LEAST_WORDS = 24
RUNS = "array<struct<start:long,length:long,period:long>>"


class _LastSeen:
    """Suffix automaton of a growing sequence that knows where each substring last ended.

    Suffix links form a tree, kept as a link-cut tree.  The states on a path
    that was visited together ended at the same place last; such a path is a
    splay tree over the lengths of its states, and its root holds that place.
    """

    def __init__(self) -> None:
        # State 0 is none, state 1 the empty substring.
        self.next: list[dict[int, int]] = [{}, {}]
        self.length, self.link = [0, 0], [0, 0]
        self.up, self.left, self.right, self.seen = [0, 0], [0, 0], [0, 0], [-1, -1]
        self.whole = 1

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        for values, value in (
            (self.next, following), (self.length, length), (self.link, link),
            (self.up, 0), (self.left, 0), (self.right, 0), (self.seen, -1),
        ):
            values.append(value)
        return len(self.length) - 1

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (p := up[x]) and (left[p] == x or right[p] == x):
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            # Turn the parent first if all three lie on one side.
            for y in ((p, x) if (left[g] == p) == (left[p] == x) else (x, x)) if inner else (x,):
                p = up[y]
                g = up[p]
                if left[p] == y:
                    child = left[p] = right[y]
                    right[y] = p
                else:
                    child = right[p] = left[y]
                    left[y] = p
                if child:
                    up[child] = p
                if left[g] == p:
                    left[g] = y
                elif right[g] == p:
                    right[g] = y
                up[p], up[y] = y, g
                self.seen[y] = self.seen[p]

    def append(self, word: int) -> list[tuple[int, int]]:
        """Add a word; for the suffixes that were there before: where they ended last, and the length of the longest."""
        place = self.length[self.whole]
        new = self._state(place + 1, 0, {})
        p = self.whole
        while p and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if not p:
            parent = 1
        else:
            parent = self.next[p][word]
            if self.length[parent] != self.length[p] + 1:
                parent = self._split(parent, p, word)
        self.link[new] = self.up[new] = parent
        self.whole = new
        return self._visit(new, place)

    def _split(self, state: int, p: int, word: int) -> int:
        """Give the shorter substrings of a state one of their own, just above it on its path."""
        upper = self._state(self.length[p] + 1, self.link[state], self.next[state].copy())
        self._splay(state)
        self.left[upper] = self.left[state]
        if self.left[state]:
            self.up[self.left[state]] = upper
        self.left[state], self.up[upper] = upper, state
        self.link[state] = upper
        while p and self.next[p].get(word) == state:
            self.next[p][word] = upper
            p = self.link[p]
        return upper

    def _visit(self, new: int, place: int) -> list[tuple[int, int]]:
        """Make one path from the root to a new state, and note the place on it."""
        found, below, x = [], new, self.up[new]
        while x:
            self._splay(x)
            if self.length[x] and self.seen[x] >= 0:
                found.append((self.seen[x], self.length[x]))
            if self.right[x]:
                self.seen[self.right[x]] = self.seen[x]
            self.right[x] = below
            below, x = x, self.up[x]
        self.seen[below] = place
        return found


def runs(words: list[int], repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each longest stretch that repeats itself.

    When a suffix was seen before at a distance no longer than itself, the last
    words are a square of that period, which is followed to both ends.  Runs
    have ``least`` words and ``repeats`` periods or more; ``repeats`` is 2 at least.
    """
    found, ends, seen = [], {}, _LastSeen()
    for place, word in enumerate(words):
        for before, length in seen.append(word):
            period = place - before
            if length < period or ends.get(period, -1) >= place:
                continue
            start, end = before - length + 1, place + 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            ends[period] = end - 1
            if end - start >= max(least, repeats * period):
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_parts(hashes: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Parts of a text outside of which there is no run: where every word is in a longer phrase that comes again.

    A run less one period is such a phrase, and it has at least
    ``least * (repeats - 1) / repeats`` words.
    """
    size = max(1, -(-least * (repeats - 1) // repeats))
    n = len(hashes) - size + 1
    if n < 2:
        return []
    phrases = np.zeros(n, np.uint64)
    for i in range(size):
        phrases = mixed(phrases * np.uint64(3) + hashes[i : i + n])
    order = np.argsort(phrases, kind="stable")
    same = phrases[order[1:]] == phrases[order[:-1]]
    if not same.any():
        return []
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(hashes) + 1, np.int64)
    change[:n] += again
    change[size : size + n] -= again
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def text_runs(text: bytes, repeats: int = REPEATS, least: int = LEAST_WORDS) -> tuple[list[tuple[int, int, int]], bytes]:
    """The runs of a text, and its words without those that only repeat a run's first period."""
    words = text.split()
    hashes = mixed(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    found = []
    for lo, hi in repeating_parts(hashes, repeats, least):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(w, len(numbers)) for w in words[lo:hi]]
        found += [(start + lo, length, period) for start, length, period in runs(part, repeats, least)]
    if found:
        keep = np.ones(len(words), bool)
        for start, length, period in found:
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return found, b" ".join(words)


def _texts_runs(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.cast(pa.large_string()).cast(pa.large_binary()):
        found, collapsed = text_runs(text.as_py() or b"")
        rows.append({"runs": [{"start": s, "length": n, "period": p} for s, n, p in found], "collapsed": collapsed.decode()})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))


def periodic_runs(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``runs`` and ``collapsed`` to texts; columns of these names are replaced.

    Words are separated by ASCII white space and compared as they are.  A run
    is a stretch of at least 24 words that repeats its first ``period`` words
    three times or more, the last time perhaps in part, and that no
    neighbouring word continues.  ``runs`` lists them by ``start``, the number
    of the first word, then ``period``.  ``collapsed`` holds the words, joined
    by single spaces, without those that a run repeats after its first period.
    Null and empty texts have no runs and an empty ``collapsed``.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed")]
    found = F.arrow_udf(_texts_runs, f"struct<runs:{RUNS},collapsed:string>")(F.col(f"`{column}`").cast("string"))
    # A generator makes the result once for both columns.
    return docs.select(*keep, F.inline(F.array(found)))
