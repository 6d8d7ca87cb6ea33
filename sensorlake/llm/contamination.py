"""Benchmark items that leaked into documents, by edit distance between word sequences."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, text_column, text_slices
from sensorlake.llm.words import mixed, words

# Share of an item's words that may be inserted, removed or replaced.
MAX_EDITS = 0.2
# Share of copies with the most edits allowed that the search is to find; copies without edits are always found.
RECALL = 0.99
SAMPLED = 3
GRAM = 3
ITEMS_PER_BLOCK = 50_000
FOUND = "doc_id long, item_id long, start_word long, edits long"


def _grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on."""
    found = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for i in range(n):
        found = mixed(found * np.uint64(3) + hashes[i : i + len(found)])
    return found


def random_walks(windows: np.ndarray, seed: int, steps: int) -> np.ndarray:
    """Stretch rows of words so that edits become replacements, and take the first ``steps`` places.

    Each step copies the current word and moves on or stays by a random bit
    that only the step and the word decide; two rows fall back into step soon
    after an edit (the embedding of Chakraborty, Goldenberg and Koucky).
    """
    rows, size = windows.shape
    padded = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], 1)
    at, found = np.zeros(rows, np.int64), np.empty((rows, steps), np.uint64)
    for step, odd in enumerate(np.random.default_rng(seed).integers(0, 1 << 63, steps, np.uint64) * np.uint64(2) + np.uint64(1)):
        found[:, step] = padded[np.arange(rows), at]
        at = np.minimum(at + (found[:, step] * odd >> np.uint64(63)).astype(np.int64), size)
    return found


def repetitions(size: int) -> int:
    """How often to sample windows of ``size`` words to reach the wanted recall.

    Walks stay out of step longer the more edits a copy has.  One sampling
    meets one in 2.4 + 0.08 * ``size`` copies that have the most edits
    allowed, as measured on items of 5 to 200 words.
    """
    return int(np.ceil(np.log(1 - RECALL) / np.log(1 - 1 / (2.4 + 0.08 * size))))


def window_keys(windows: np.ndarray, repetition: int) -> np.ndarray:
    """Hash of a few sampled places of the stretched rows; similar rows often agree."""
    # A walk moves on at every other step, so it seldom ends before these.
    places = np.random.default_rng(repetition).integers(0, -(-3 * windows.shape[1] // 2), SAMPLED)
    keys = np.zeros(len(windows), np.uint64)
    for column in random_walks(windows, repetition, places.max() + 1)[:, places].T:
        keys = mixed(keys * np.uint64(3) + column)
    return keys


def least_edits(item: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Smallest edit distance between an item and any part of each region."""
    width = np.arange(regions.shape[1] + 1)
    row = np.zeros((len(regions), len(width)), np.int64)
    for i, word in enumerate(item):
        below = row + 1
        below[:, 1:] = np.minimum(below[:, 1:], row[:, :-1] + (regions != word))
        below[:, 0] = i + 1
        row = np.minimum.accumulate(below - width, 1) + width
    return row.min(1)


class Items:
    """Benchmark items of one block, by their number of words."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, _, _, bounds = words(text_column(pa.array(texts, pa.string())))
        self.sizes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        rows: dict[int, list[tuple[int, np.ndarray]]] = {}
        for i, a, b in zip(ids, bounds, bounds[1:]):
            if b > a:
                rows.setdefault(int(b - a), []).append((i, hashes[a:b]))
        for size, found in rows.items():
            self.sizes[size] = np.array([x[0] for x in found]), np.array([x[1] for x in found])
        keys = {size: [window_keys(w, r) for r in range(repetitions(size))] for size, (_, w) in self.sizes.items()}
        self.order = {size: [np.argsort(x) for x in found] for size, found in keys.items()}
        self.keys = {size: [np.sort(x) for x in found] for size, found in keys.items()}
        self.grams = {n: np.zeros(1 << 22, bool) for n in {self.gram(size) for size in self.sizes}}
        self.own: dict[int, np.ndarray] = {}
        for size, (_, w) in self.sizes.items():
            n = self.gram(size)
            self.own[size] = np.unique(np.concatenate([_grams(row, n) for row in w]))
            self.grams[n][self.own[size] >> np.uint64(42)] = True

    @staticmethod
    def gram(size: int) -> int:
        """Words in a row of which an allowed copy of an item of this size keeps some."""
        edits = int(size * MAX_EDITS)
        return max(1, min(GRAM, size, size // (edits + 1)))

    def find(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, first word and edits of each match."""
        if not len(hashes):
            return
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        hits = {}
        for n, seen in self.grams.items():
            grams = _grams(hashes, n)
            places = np.flatnonzero(seen[grams >> np.uint64(42)])
            hits[n] = places, grams[places]
        for size, (ids, items) in self.sizes.items():
            edits, n = int(size * MAX_EDITS), self.gram(size)
            places, grams = hits[n]
            places = places[np.isin(grams, self.own[size])]
            starts = np.unique(np.maximum(places[:, None] - np.arange(size + edits), 0))
            shared = np.searchsorted(places, starts + size + edits) - np.searchsorted(places, starts)
            starts = starts[shared >= max(1, size + 1 - n * (edits + 1))]
            matches: dict[tuple[int, int], Counter[int]] = {}
            for at in range(0, len(starts), 20_000):
                part = starts[at : at + 20_000]
                windows = self._read(hashes, part[:, None] + np.arange(size), 0, bounds[row[part] + 1][:, None])
                for r, known in enumerate(self.keys[size]):
                    keys = window_keys(windows, r)
                    lo, hi = np.searchsorted(known, keys), np.searchsorted(known, keys, "right")
                    for i in np.flatnonzero(hi > lo):
                        for item in self.order[size][r][lo[i] : hi[i]]:
                            matches.setdefault((int(row[part[i]]), int(item)), Counter())[int(part[i])] += 1
            for (text, item), found in matches.items():
                first = np.array(sorted(found))
                best = None
                # Starts close to each other belong to one passage.
                for group in np.split(first, np.flatnonzero(np.diff(first) > size) + 1):
                    places = np.arange(group[0] - edits, group[-1] + size + edits)
                    region = self._read(hashes, places[None], bounds[text], bounds[text + 1])
                    distance = int(least_edits(items[item], region)[0])
                    if distance <= edits and (best is None or distance < best[0]):
                        best = distance, max(group.tolist(), key=lambda x: found[x])
                if best:
                    yield text, int(ids[item]), int(best[1] - bounds[text]), best[0]

    @staticmethod
    def _read(hashes: np.ndarray, places: np.ndarray, first: int, end: np.ndarray | int) -> np.ndarray:
        """The words at some places, 0 outside a text."""
        return np.where((places >= first) & (places < end), hashes[np.clip(places, 0, len(hashes) - 1)], np.uint64(0))


def _known_items(benchmark: DataFrame) -> Iterator[Broadcast[Items]]:
    """The benchmark in blocks of bounded size."""
    spark = benchmark.sparkSession
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = -(-rows.count() // ITEMS_PER_BLOCK)
    for block in range(blocks):
        found = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield spark.sparkContext.broadcast(Items([r[0] for r in found], [r[1] for r in found]))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``start_word``, ``edits``.

    A passage matches an item if at most a fifth of the item's words are
    inserted, removed or replaced; case and punctuation do not count, and items
    under five words must stand unchanged.  Windows of an item's size are
    stretched by random walks that turn edits into replacements, and hashed at
    a few random places, as often as the wanted recall needs at that size;
    windows that agree with an item there are compared with it exactly.
    Windows that share too few word runs with the benchmark to match are
    passed over before.  Each document and item give one row, the closest
    match.  Null or empty texts match nothing.

    The benchmark is read in blocks of fixed size, and all documents are
    scanned for each block.
    """
    found = docs.sparkSession.createDataFrame([], FOUND)
    for known in _known_items(benchmark):

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            items = known.value
            for batch in batches:
                for at, part in text_slices(text_column(batch.column(1))):
                    hashes, _, _, bounds = words(part)
                    matches = list(items.find(hashes, bounds))
                    if matches:
                        text, item, start, edits = (np.array(x) for x in zip(*matches))
                        yield pa.RecordBatch.from_arrays(
                            [batch.column(0).take(pa.array(at + text)), pa.array(item), pa.array(start), pa.array(edits)],
                            ["doc_id", "item_id", "start_word", "edits"],
                        )

        found = found.unionByName(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND))
    return found


def _holds_none(text: Column | str, known: Broadcast[Items]) -> Column:
    """Whether a text holds none of the items."""

    def of(texts: pa.Array) -> pa.Array:
        clean = np.ones(len(texts), bool)
        for at, part in text_slices(text_column(texts)):
            hashes, _, _, bounds = words(part)
            clean[[at + match[0] for match in known.value.find(hashes, bounds)]] = False
        return pa.array(clean)

    return F.arrow_udf(of, "boolean")(text)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that hold no benchmark item, as ``leaks`` finds them; each row is judged by its own text."""
    for known in _known_items(benchmark):
        docs = docs.where(_holds_none(F.col("text").cast("string"), known))
    return docs


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
