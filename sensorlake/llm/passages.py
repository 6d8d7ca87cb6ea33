"""Passages that stand, word for word or nearly so, in several documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_shuffles, read_table, stored, text_column, text_slices
from sensorlake.llm.components import components
from sensorlake.llm.words import mixed, words

SHINGLE = 5
PASSAGE_WORDS = 50
WIDTH = PASSAGE_WORDS - SHINGLE + 1
SIMILARITY = 0.8
# Shingles that two windows of that similarity have in common.
LEAST = int(np.ceil(2 * WIDTH * SIMILARITY / (1 + SIMILARITY) - 1e-9))
# Of a window, at least so many stand in the other one even if that repeats itself and has fewer distinct ones.
LEAST_AGAIN = int(np.ceil(WIDTH * SIMILARITY - 1e-9))
SLACK = WIDTH // 4
# Min-hashes are used two by two: subsequences meet if both agree.  Five chances find 99 % or
# more of the copies of a passage of 50 words that are just similar enough.
HASHES = 10
# Shingles that occur again are marked in a table of about a bit a shingle, of 128 MB at most.
# Beyond that more of them share a bit, which leaves more runs to compare and loses none.
TABLE_BITS = 20, 30
CHUNK_BITS = 18
BYTES_PER_WORD = 6
# Two runs are compared by 32 bits of each shingle: hundreds of them, not all of the corpus.
PART = np.dtype(np.uint32)
WINDOW = "key long, doc long, place long, lo long, hi long, other long, other_place long"


def shingles(hashes: np.ndarray) -> np.ndarray:
    found = np.zeros(max(0, len(hashes) - SHINGLE + 1), np.uint64)
    for i in range(SHINGLE):
        found = mixed(found * np.uint64(3) + hashes[i : i + len(found)])
    return found


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of at least ``width`` hashes, grouped by the place of their least one.

    Returns arrays ``a``, ``c``, ``b``: the hash at ``c`` is the first least one of every
    subsequence that begins in a..c and ends in c..b.  These are the nodes of
    the sequence's Cartesian tree that span ``width`` or more.  Every such node
    is the least of some run of just ``width`` hashes, and so are its
    ancestors, so the tree is built from those places alone.  The last bits of
    a hash, as many as a place needs, do not count.
    """
    n = len(values) - width + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    bits = np.uint64(len(values).bit_length())
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max)
    blocks.ravel()[: len(values)] = values >> bits << bits | np.arange(len(values), dtype=np.uint64)
    # A run of ``width`` is the end of one block and the start of the next.
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()[:n]
    least = np.minimum(ahead, np.minimum.accumulate(blocks, 1).ravel()[width - 1 : width - 1 + n])
    # One place's runs follow each other.
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    places = (least & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    sought, size = least.tolist(), len(places)
    before, after, stack = [-1] * size, [size] * size, []
    for i, value in enumerate(sought):
        while stack and sought[stack[-1]] > value:
            after[stack.pop()] = i
        if stack:
            before[i] = stack[-1]
        stack.append(i)
    ends = np.concatenate([places, [len(values), -1]])
    return ends[np.array(before)] + 1, places, ends[np.array(after)] - 1


def signatures(
    values: np.ndarray, width: int, begins: np.ndarray = np.zeros(1, np.int64)
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Key, place, first and last start of the runs of ``width`` shingles that share two min-hashes.

    ``values`` may join several texts, which begin at ``begins``; no run reaches from one into the next.
    """
    limits = np.append(begins[1:], len(values)) - width
    for r in range(0, HASHES, 2):
        spans = []
        for seed in (r, r + 1):
            hashes = mixed(values ^ np.uint64(0x9E3779B97F4A7C15 * (seed + 1) & (1 << 64) - 1))
            a, c, b = compact_windows(hashes, width)
            # Where runs of ``width`` with this minimum begin.
            lo, hi = np.maximum(a, c - width + 1), np.minimum(c, b - width + 1)
            order = np.argsort(lo)
            spans.append((lo[order], hi[order], c[order], hashes[c[order]]))
        (lo, _, c, x), (lo2, _, _, y) = spans
        starts = np.union1d(lo, lo2)
        i, j = np.searchsorted(lo, starts, "right") - 1, np.searchsorted(lo2, starts, "right") - 1
        ends = np.append(starts[1:], len(values) - width + 1) - 1
        keys, places = mixed(x[i] * np.uint64(3) + y[j] + np.uint64(r)), c[i]
        text = np.searchsorted(begins, places, "right") - 1
        starts, ends = np.maximum(starts, begins[text]), np.minimum(ends, limits[text])
        inside = starts <= ends
        keys, places, text, starts, ends = (v[inside] for v in (keys, places, text, starts, ends))
        # Text that repeats itself has one key at place after place: a single run.
        new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (text[1:] != text[:-1])]))
        yield keys[new], places[new], starts[new], ends[np.append(new[1:], len(keys)) - 1]


def _packed(places: np.ndarray, size: int) -> list[tuple[int, bytes]]:
    """Sorted places in a table of ``size`` bits, chunk by chunk: how many lie in each 256 bits, then their last bytes."""
    rows, edges = [], np.searchsorted(places, np.arange(0, size + 1, 1 << CHUNK_BITS))
    for chunk, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if lo < hi:
            inside = places[lo:hi] - (chunk << CHUNK_BITS)
            counts = np.bincount(inside >> 8, minlength=1 << CHUNK_BITS - 8).astype(np.uint16)
            rows.append((chunk, counts.tobytes() + (inside & 255).astype(np.uint8).tobytes()))
    return rows


def _unpacked(data: bytes) -> np.ndarray:
    blocks = 1 << CHUNK_BITS - 8
    counts = np.frombuffer(data, np.uint16, blocks)
    return np.repeat(np.arange(blocks) << 8, counts) + np.frombuffer(data, np.uint8, offset=2 * blocks)


def repeated_shingles(docs: DataFrame) -> np.ndarray:
    """A table of bits, set where a shingle with that hash occurs more than once in all texts."""
    total = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    bits = min(max(int(total // BYTES_PER_WORD).bit_length(), TABLE_BITS[0]), TABLE_BITS[1])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again, held, count = [], [], [], 0

        def settle() -> None:
            nonlocal held, count
            if held:
                values, times = np.unique(np.concatenate(held), return_counts=True)
                once.append(values)
                again.append(values[times > 1])
                held, count = [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            settle()
            # No place is sent more than twice.
            values, times = np.unique(np.concatenate([*once, *again]), return_counts=True) if once else (np.zeros(0, np.int64),) * 2
            once.clear()
            again.clear()
            for part in (values, values[times > 1]):
                if rows := _packed(part.astype(np.int64), 1 << bits):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["chunk", "places"])

        for batch in batches:
            for _, texts in text_slices(text_column(batch.column(0))):
                hashes, _, _, bounds = words(texts)
                # Shingles that run from one text into the next only mark more.
                held.append((shingles(hashes) >> np.uint64(64 - bits)).astype(np.uint32))
                count += len(held[-1])
                if count > 8_000_000:
                    yield from packed()
        yield from packed()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, counts = None, np.zeros(1 << CHUNK_BITS, np.uint8)

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([now]), pa.array([np.packbits(counts > 1).tobytes()])], ["chunk", "bits"])

        for batch in batches:
            for chunk, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if chunk != now:
                    if now is not None:
                        yield row()
                    now, counts = chunk, np.zeros(1 << CHUNK_BITS, np.uint8)
                found = _unpacked(data)
                counts[found] = np.minimum(counts[found] + 1, 2)
        if now is not None:
            yield row()

    sent = docs.select(F.col("text").cast("string")).mapInArrow(places, "chunk long, places binary")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = np.zeros(1 << bits - 3, np.uint8)
    for chunk in sent.repartition(parts, "chunk").sortWithinPartitions("chunk").mapInArrow(marked, "chunk long, bits binary").toLocalIterator():
        at = chunk.chunk << CHUNK_BITS - 3
        table[at : at + (1 << CHUNK_BITS - 3)] = np.frombuffer(chunk.bits, np.uint8)
    return table


def matchable(values: np.ndarray, table: np.ndarray, allowed: np.ndarray | bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Beginnings and ends of parts whose runs of ``WIDTH`` shingles may match another text: enough of theirs occur again.

    ``allowed`` tells at which shingles a run may begin.
    """
    if len(values) < WIDTH:
        return (np.zeros(0, np.int64),) * 2
    place = values >> np.uint64(64 - (len(table).bit_length() + 2))
    again = table[(place >> np.uint64(3)).astype(np.int64)] >> (7 - (place & np.uint64(7))).astype(np.uint8) & 1
    common = np.concatenate([[0], np.cumsum(again, dtype=np.int64)])
    good = np.concatenate([[False], (common[WIDTH:] - common[:-WIDTH] >= LEAST_AGAIN) & allowed, [False]])
    edges = np.flatnonzero(good[1:] != good[:-1])
    return edges[::2], edges[1::2] + WIDTH - 1


def _met(docs: DataFrame) -> DataFrame:
    """Runs of shingles of which the key is met elsewhere too, each with the first run under its key.

    Within a slice of text, runs come with the first run there, and only that one with the first of all.
    """
    table = docs.sparkSession.sparkContext.broadcast(repeated_shingles(docs))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(text_column(batch.column(1))):
                hashes, _, _, bounds = words(texts)
                if len(hashes) < PASSAGE_WORDS:
                    continue
                values, text = shingles(hashes), np.repeat(np.arange(len(texts)), np.diff(bounds))
                ids = batch.column(0).slice(at, len(texts))
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                # A run lies within one text.
                whole = (text[: len(values) - WIDTH + 1] == text[PASSAGE_WORDS - 1 :]) & known[text[: len(values) - WIDTH + 1]]
                first, last = matchable(values, table.value, whole)
                if not len(first):
                    continue
                begins = np.cumsum(last - first) - (last - first)
                joined = np.concatenate([values[a:b] for a, b in zip(first, last)])
                # From places in the joined parts to places in their texts.
                shift, docs_of = first - begins - bounds[text[first]], ids.fill_null(0).to_numpy()[text[first]]
                found = []
                for key, place, lo, hi in signatures(joined, WIDTH, begins):
                    part = np.searchsorted(begins, place, "right") - 1
                    found.append((key, docs_of[part], *(x + shift[part] for x in (place, lo, hi))))
                key, doc, place, lo, hi = (np.concatenate(x) for x in zip(*found))
                # Rows with a key already met here go to the first of them, not to the key's task.
                _, first, which = np.unique(key, return_index=True, return_inverse=True)
                first = first[which]
                again = first != np.arange(len(key))
                task = np.where(again, mixed(doc.astype(np.uint64) + key), key).view(np.int64)
                other, other_place = pa.array(doc[first], mask=~again), pa.array(place[first], mask=~again)
                columns = [*map(pa.array, (task, key.view(np.int64), doc, place, lo, hi)), other, other_place]
                yield pa.RecordBatch.from_arrays(columns, ["task", "key", "doc", "place", "lo", "hi", "other", "other_place"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            task, key, doc, place, lo, hi = (batch.column(i).to_numpy() for i in range(6))
            linked = batch.column(6).is_valid().to_numpy(zero_copy_only=False)
            other, other_place = (batch.column(i).fill_null(0).to_numpy().copy() for i in (6, 7))
            own = np.flatnonzero(~linked)
            if len(own):
                new = np.concatenate([[last is None or key[own[0]] != last[0]], key[own[1:]] != key[own[:-1]]])
                head = np.maximum.accumulate(np.where(new, np.arange(len(own)), -1))
                inside = head >= 0
                other[own] = np.where(inside, doc[own[head]], last[1] if last else 0)
                other_place[own] = np.where(inside, place[own[head]], last[2] if last else 0)
                last = key[own[-1]], other[own[-1]], other_place[own[-1]]
            apart = (other != doc) | (other_place != place)
            columns = [pa.array(x[apart]) for x in (key, doc, place, lo, hi, other, other_place)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "place", "lo", "hi", "other", "other_place"])

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(windows, f"task long, {WINDOW}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return found.repartition(parts, "task").sortWithinPartitions("task", "doc", "lo").mapInArrow(meet, WINDOW)


def _cut(texts: pa.Array, lo: pa.Array, hi: pa.Array) -> pa.Array:
    """The shingles of each text's runs that begin in ``lo`` to ``hi``, and a few around them."""
    # A text comes once for each of its runs, and is hashed once.
    coded = text_column(texts).dictionary_encode()
    codes = coded.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    rows_of = np.searchsorted(codes[order], np.arange(len(coded.dictionary) + 1))
    lo, hi, rows = lo.to_numpy(), hi.to_numpy(), [b""] * len(texts)
    for at, part in text_slices(coded.dictionary):
        hashes, _, _, bounds = words(part)
        for text in range(len(part)):
            values = shingles(hashes[bounds[text] : bounds[text + 1]])
            for i in order[rows_of[at + text] : rows_of[at + text + 1]]:
                # An insertion may move the other side's words.
                rows[i] = values[max(0, lo[i] - SLACK) : max(0, hi[i] + WIDTH + SLACK)].astype(PART).tobytes()
    return pa.array(rows, pa.binary())


def _with_parts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the shingles of each run of ``doc_id``, ``lo``, ``hi`` as ``part``."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return runs.join(texts, "doc_id").withColumn("part", F.arrow_udf(_cut, "binary")("text", "lo", "hi")).drop("text")


def _compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to ``id``, ``doc``, ``other``, ``shift``, ``lo``, ``hi`` where matching windows of ``doc`` begin.

    Each unbroken run of them is a row, from ``first`` to ``last``.
    """
    sides = pairs.select("id", F.lit(0).alias("side"), F.col("doc").alias("doc_id"), "lo", "hi").unionByName(
        pairs.select("id", F.lit(1).alias("side"), F.col("other").alias("doc_id"), F.expr("lo - shift").alias("lo"), F.expr("hi - shift").alias("hi"))
    )

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        rows = []
        for a, b in zip(left, right):
            a, b = np.frombuffer(a.as_py(), PART), np.frombuffer(b.as_py(), PART)
            common = np.concatenate([[0], np.cumsum(np.isin(a, b))])
            good = np.flatnonzero(common[WIDTH:] - common[:-WIDTH] >= LEAST) if len(a) >= WIDTH else ()
            # A window that does not match ends a passage.
            runs = np.split(good, np.flatnonzero(np.diff(good) > 1) + 1) if len(good) else ()
            rows.append([{"first": int(x[0]), "last": int(x[-1])} for x in runs])
        return pa.array(rows, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    both = _with_parts(docs, sides).groupBy("id").agg(
        F.max(F.when(F.col("side") == 0, F.col("part"))).alias("a"), F.max(F.when(F.col("side") == 1, F.col("part"))).alias("b")
    )
    found = both.select("id", F.explode(F.arrow_udf(compare, "array<struct<first:long,last:long>>")("a", "b")).alias("match"))
    begin = F.greatest(F.lit(0), F.col("lo") - SLACK)
    return pairs.join(found, "id").select(
        "doc", "other", "shift", (begin + F.col("match.first")).alias("first"), (begin + F.col("match.last")).alias("last")
    )


def _pairs(met: DataFrame, job: str) -> DataFrame:
    """Pairs of documents at one shift, and from where to where their runs begin."""
    grouped = met.where("doc != other").groupBy("doc", "other", F.expr("place - other_place").alias("shift")).agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return stored(grouped.withColumn("id", F.monotonically_increasing_id()), job)


def link_group(docs: np.ndarray, parts: list[bytes]) -> list[tuple[int, int]]:
    """Rows of one key to link so that all of them with a matching window are connected.

    Each row is compared with all before it; of the rows it matches, one of
    each class that is not yet connected gets a link.
    """
    links, distinct, same = [], {}, []
    for i, part in enumerate(parts):
        if (first := distinct.setdefault(part, i)) == i:
            same.append(i)
        elif len(part) >= PART.itemsize * WIDTH and docs[i] != docs[first]:
            links.append((i, first))
    rows = [np.frombuffer(parts[i], PART) for i in same]
    ends = np.cumsum([len(x) for x in rows])
    # Numbers in place of hashes, so that membership is looked up and not sorted for.
    values, group = np.unique(np.concatenate(rows), return_inverse=True)[1], np.arange(len(rows))
    owner = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    inside = np.zeros(len(values), bool)
    for i in range(1, len(rows)):
        before, own = int(ends[i - 1]), values[ends[i - 1] : ends[i]]
        inside[own] = True
        common = np.concatenate([[0], np.cumsum(inside[values[:before]])])
        inside[own] = False
        good = np.flatnonzero(common[WIDTH:] - common[:-WIDTH] >= LEAST)
        # A window lies within one row.
        for j in np.unique(owner[good[owner[good] == owner[good + WIDTH - 1]]]).tolist():
            if group[i] != group[j] and docs[same[i]] != docs[same[j]]:
                links.append((same[i], same[j]))
                group[group == group[i]] = group[j]
    return links


def _regrouped(docs: DataFrame, met: DataFrame, matches: DataFrame) -> DataFrame:
    """Under keys where a run does not match the first one, the runs that match each other."""
    shift = F.expr("place - other_place")
    known = matches.select("doc", "other", "shift", "first", "last")
    tried = met.where("doc != other").withColumn("shift", shift)
    near = (tried["lo"] < known["last"] + WIDTH) & (known["first"] < tried["hi"] + WIDTH)
    failed = tried.join(known, (tried["doc"] == known["doc"]) & (tried["other"] == known["other"]) & (tried["shift"] == known["shift"]) & near, "left_anti")
    rows = met.join(failed.select("key").distinct(), "key", "left_semi")
    # Both sides of a row in one pass; rows of a key stay where the join has put them.
    sides = F.array(
        F.struct(F.col("doc").alias("doc_id"), "place", "lo", "hi"),
        F.struct(
            F.col("other").alias("doc_id"), F.col("other_place").alias("place"),
            F.greatest(F.lit(0), F.col("other_place") - WIDTH + 1).alias("lo"), F.col("other_place").alias("hi"),
        ),
    )
    runs = rows.select("key", F.inline(sides)).groupBy("key", "doc_id", "place").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    runs = stored(runs, "passage_groups")
    free_shuffles(docs.sparkSession)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[pa.Table]:
            held: list[pa.RecordBatch] = []
            for batch in batches:
                keys = batch.column(0).to_numpy()
                cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
                for a, b in zip(cuts, cuts[1:]):
                    if held and a < b and held[0].column(0)[0].as_py() != keys[a]:
                        yield pa.Table.from_batches(held)
                        held = []
                    if a < b:
                        held.append(batch.slice(a, b - a))
            if held:
                yield pa.Table.from_batches(held)

        for rows in groups():
            doc = rows["doc_id"].to_numpy()
            if len(links := link_group(doc, rows["part"].to_pylist())):
                i, j = np.array(links).T
                key, place, lo, hi = (rows[x].to_numpy() for x in ("key", "place", "lo", "hi"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[i], doc[i], place[i], lo[i], hi[i], doc[j], place[j])], ["key", "doc", "place", "lo", "hi", "other", "other_place"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = _with_parts(docs, runs).select("key", "doc_id", "place", "lo", "hi", "part")
    return cut.repartition(parts, "key").sortWithinPartitions("key", "doc_id", "place").mapInArrow(link, WINDOW)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that a document shares with another one.

    Returns ``doc_id``, ``other_id``, ``start_word``, ``n_words`` and
    ``component_id``, the smallest document reachable by such links.  Passages
    match if the sets of their five-word shingles have a similarity of 0.8 or
    more; case and punctuation do not count.  Text between two passages that
    does not match belongs to neither.  Runs of shingles that share two
    min-hashes are compared exactly with the first of them; where one does not
    match it, all of them are compared with each other.  Links connect all that
    match, so a document need not be listed with each of its likes.  Shorter and null texts and rows without a
    ``doc_id`` have no passages; a ``doc_id`` must not repeat.
    """
    spark = docs.sparkSession
    met = stored(_met(docs), "passage_runs")
    free_shuffles(spark)
    matches = stored(_compared(docs, _pairs(met, "passage_pairs")), "passage_matches")
    free_shuffles(spark)
    pairs = _pairs(_regrouped(docs, met, matches), "passage_more_pairs")
    free_shuffles(spark)
    more = _compared(docs, pairs)
    links = stored(
        matches.unionByName(more).distinct().select(
            F.col("doc").alias("doc_id"), F.col("other").alias("other_id"), F.col("first").alias("start_word"),
            (F.col("last") - F.col("first") + PASSAGE_WORDS).alias("n_words"),
        ),
        "passage_links",
    )
    groups = components(links.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    return links.join(groups.select(F.col("node").alias("doc_id"), F.col("root").alias("component_id")), "doc_id")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages that the documents share."""
    return repeated_passages(read_table(spark, base, "documents"))
