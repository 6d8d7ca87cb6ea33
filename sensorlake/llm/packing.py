"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, stored, text_column, text_slices
from sensorlake.llm.tokens import default_tokenizer, encoder

# Rows may carry their token ids, so both numbers bound what one task ranks.
ROWS_PER_BUCKET = 200_000
TOKENS_PER_BUCKET = 16_000_000
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's token ids into pieces of ``capacity`` and a rest.

    ``end_id`` closes every document, so an empty or null text gives one id.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), text_column(batch.column(1))
            for row, part in text_slices(texts):
                ids, bounds = encoder(tokenizer).encode(part)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                tokens = np.diff(bounds)
                n = -(-tokens // capacity)
                doc = np.repeat(np.arange(len(part)), n)
                start = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * capacity
                length = np.minimum(capacity, tokens[doc] - start)
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int64) * 4
                blobs = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(row + doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), blobs],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Lengths that share a sequence, and how many sequences hold just these.

    Takes the lengths longest first and adds each to the shortest packs with
    room for it; a pack stands for all sequences with the same lengths, so the
    work depends on the number of lengths and not of pieces.
    """
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(histogram, reverse=True):
        left, grown = histogram[length], []
        for used in sorted(x for x in packs if x + length <= capacity):
            for pattern, count in list(packs[used].items()):
                if not left:
                    break
                # One sequence may take several pieces of this length.
                fit = (capacity - used) // length
                take = min(count, left // fit) if left >= fit else 0
                if take:
                    grown.append((used + fit * length, pattern + (length,) * fit, take))
                    left -= fit * take
                    packs[used][pattern] -= take
                if left and count > take and left < fit:
                    grown.append((used + left * length, pattern + (length,) * left, 1))
                    packs[used][pattern] -= 1
                    left = 0
                if not packs[used][pattern]:
                    del packs[used][pattern]
        for used, pattern, count in grown:
            packs[used][pattern] += count
        fit = capacity // length
        if left >= fit:
            packs[fit * length][(length,) * fit] += left // fit
        if left % fit:
            packs[left % fit * length][(length,) * (left % fit)] += 1
    return [(pattern, count) for used in sorted(packs) for pattern, count in sorted(packs[used].items())]


def pack(pieces: DataFrame, capacity: int, key: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` has a ``length`` from 1 to ``capacity``, must be a stored table
    and keeps its other columns; earlier columns of the two new names are
    replaced.  The histogram of lengths goes to the driver, ``capacity`` numbers
    at most; packing patterns made from it come back as a table of rank ranges,
    and each piece finds its place by its rank among the pieces of its length.
    Pieces with equal keys take any order.  An empty table stays empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    bucket, rank, base, low, high, first_id = (free_name(pieces.columns, x) for x in ("bucket", "rank", "base", "low", "high", "first_id"))
    total, tokens = pieces.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    buckets = max(1, -(-total // ROWS_PER_BUCKET), -(-tokens // TOKENS_PER_BUCKET))
    pieces = pieces.withColumn(bucket, F.pmod(F.xxhash64(*key), F.lit(buckets)))
    counts = stored(pieces.groupBy("length", bucket).agg(F.count("*").alias("pieces")), "piece_lengths")
    histogram = {int(r[0]): int(r[1]) for r in counts.groupBy("length").agg(F.sum("pieces")).collect()}
    ranks, first, slots = defaultdict(int), 0, []
    for pattern, count in packing_patterns(histogram, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, ranks[length], ranks[length] + count, first, offset))
            ranks[length] += count
            offset += length
        first += count
    slots = spark.createDataFrame(slots, f"length long, {low} long, {high} long, {first_id} long, offset long")
    before = Window.partitionBy("length").orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", bucket, F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias(base))
    order = Window.partitionBy("length", bucket).orderBy(*key)
    return (
        pieces.withColumn(rank, F.row_number().over(order) - 1)
        .join(bases, ["length", bucket])
        .withColumn(rank, F.col(rank) + F.col(base))
        .join(F.broadcast(slots), "length")
        .where((F.col(rank) >= F.col(low)) & (F.col(rank) < F.col(high)))
        .withColumn("sequence_id", F.col(first_id) + F.col(rank) - F.col(low))
        .drop(bucket, rank, base, low, high, first_id)
    )


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None, capacity: int = 1024) -> DataFrame:
    """Place of every piece of every document in sequences of ``capacity`` tokens."""
    pieces = token_pieces(read_table(spark, base, "documents"), tokenizer or default_tokenizer(), 0, capacity)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_pieces")
    return pack(pieces, capacity).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
