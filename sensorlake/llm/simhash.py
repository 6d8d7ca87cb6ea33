"""Near-duplicate documents by SimHash fingerprints, compared exactly."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, stored
from sensorlake.llm.components import components
from sensorlake.llm.tiles import by_tile, forest, tile_pairs

# Bits of a fingerprint are counted in three parts; two fingerprints differ in
# at least as many bits as their counts do, summed over the parts.
PARTS = ((0, 21), (21, 21), (42, 22))
HOMES = 16_384
SLICE = 1 << 20


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time."""
    at = 0
    while at < len(text):
        end = at + SLICE
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[at:end].split()
        at = end


def _fingerprint(text: str | None, shingle: int) -> int:
    from xxhash import xxh64_intdigest

    ones, total, held = np.zeros(64, np.int64), 0, []
    for words in _words((text or "").encode("utf-8", "surrogatepass").lower()):
        held += words
        runs = map(b" ".join, zip(*(held[i:] for i in range(shingle)))) if shingle > 1 else held
        hashes = np.array([xxh64_intdigest(x, 42) for x in runs], "<u8")
        if len(hashes):
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            total += len(hashes)
            held = held[len(hashes) :]
    if not total and held:
        total, ones = 1, np.unpackbits(np.array([xxh64_intdigest(b" ".join(held), 42)], "<u8").view(np.uint8), bitorder="little")
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """64-bit SimHash of a text's word shingles, as a signed long.

    Letters A to Z are lower-cased and words stand between ASCII white space.
    A bit is set if more than half of all shingles, repeats included, have it
    in their XXH64 hash.  A text of fewer words is one shingle; one without
    words, or null, has the fingerprint 0.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(x.as_py(), shingle) for x in texts), pa.int64())

    return F.arrow_udf(of, "long")(text)


def fingerprint_groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """The smallest fingerprint reachable from each one in steps of at most ``max_bits`` bits.

    Takes distinct values in ``fingerprint`` and returns ``node`` and ``root``
    for those that link with another.  Fingerprints meet in tiles of equal
    population counts; a tile is compared with another only if their counts
    allow a distance within ``max_bits``.  Large tiles are split by a hash.
    """
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", a).bitwiseAND((1 << n) - 1)).cast("long") for a, n in PARTS]
    cell = sum(((c + 32) * (1 << 8 * i) for i, c in enumerate(counts)), F.lit(0))
    prints = prints.select("fingerprint", cell.alias("cell"))
    # At most 22 * 22 * 23 combinations of counts exist.
    blocks = F.broadcast(prints.groupBy("cell").agg(F.ceil(F.count("*") / HOMES).alias("blocks")))
    steps = [
        sum(d * (1 << 8 * i) for i, d in enumerate(step))
        for step in product(range(-max_bits, max_bits + 1), repeat=len(PARTS))
        if sum(map(abs, step)) <= max_bits
    ]
    own = F.pmod(F.xxhash64("fingerprint"), "blocks")
    rows = (
        prints.join(blocks, "cell")
        .select("fingerprint", F.col("cell").alias("from"), own.alias("own"))
        .select("*", F.explode(F.array(*[F.lit(x).cast("long") for x in steps if x >= 0])).alias("step"))
        .withColumn("cell", F.col("from") + F.col("step"))
        .join(blocks, "cell")
        .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        .where("step > 0 OR block >= own")
        .select(
            (F.col("cell") * (1 << 32) + F.col("block")).alias("tile"),
            F.expr("step = 0 AND block = own").alias("home"),
            "fingerprint",
        )
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for homes, others in tile_pairs(batches):
            a = homes["fingerprint"].to_numpy()
            b = a if others is None else others.column("fingerprint").to_numpy()
            nodes = a if others is None else np.concatenate([a, b])

            def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                step = max(1, 500_000 // len(a))
                for at in range(0, len(b), step):
                    x, y = np.nonzero(np.bitwise_count((b[at : at + step, None] ^ a).view(np.uint64)) <= max_bits)
                    yield x + at + (len(nodes) - len(b)), y

            roots = forest(nodes, near())
            apart = roots != nodes
            yield pa.RecordBatch.from_arrays([pa.array(nodes[apart]), pa.array(roots[apart])], ["a", "b"])

    return components(by_tile(rows).mapInArrow(links, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of each document: ``key``, ``fingerprint``, ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest key reachable by links, the document's own
    included.  Texts without words link with each other and with whatever is
    near the fingerprint 0.  A repeated key gives a row each time, and a null
    key counts as larger than all others.
    """
    prints = stored(docs.select(F.col(key).alias("key"), simhash(text, shingle).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct_fingerprints")
    roots = fingerprint_groups(distinct, max_bits).select(F.col("node").alias("fingerprint"), "root")
    groups = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(least, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``."""
    name = free_name(docs.columns, "kept")
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id <=> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept[name]), "left_semi")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
