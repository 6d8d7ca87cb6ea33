"""Token ids of documents in binary files with compact document boundaries.

A file holds, in this order and little-endian: all ids in a row; the low bits
and then the high bits of the boundaries, where each document ends; the
documents' keys as signed 64-bit integers; how many keys at the start are null,
the number of documents, of ids, bytes per id, low bits per boundary and bytes
of high bits as six unsigned 64-bit integers; ``IDS2``.  Files that end in
``IDS1`` lack the first of these numbers and have no null keys.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, stored, text_column, text_slices
from sensorlake.llm.tokens import default_tokenizer, encoder
from sensorlake.session import new_run_dir

MAGIC = b"IDS2"
NO_NULLS = b"IDS1"
FOOTER = 6 * 8 + len(MAGIC)
FILES = pa.schema([("file", pa.string()), ("first", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())])
READ_IDS = 4_000_000
# A remembered place for every so many ones of the high bits.
SAMPLE = 256


class Boundaries:
    """A growing sequence of integers in Elias-Fano code.

    Each value's low bits stand side by side; its high bits are counted out in
    a bit string with a one for each value, about two bits a value.
    """

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.low, self.high = count, low_bits, low, high
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])
        self.samples = np.searchsorted(ones, np.arange(0, count, SAMPLE), "right") - 1
        self.before = ones[self.samples]

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        count = len(values)
        low_bits = max(0, int(values[-1] // count).bit_length() - 1) if count else 0
        bits = values[:, None] >> np.arange(low_bits) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + count if count else 0, np.uint8)
        high[(values >> low_bits) + np.arange(count)] = 1
        return cls(count, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def select(self, first: int, end: int) -> np.ndarray:
        """The values from number ``first`` up to ``end``."""
        if first >= end:
            return np.zeros(0, np.int64)
        at, seen = int(self.samples[first // SAMPLE]), int(self.before[first // SAMPLE])
        stop = int(self.samples[(end - 1) // SAMPLE + 1]) + 1 if (end - 1) // SAMPLE + 1 < len(self.samples) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[at:stop], bitorder="little"))[first - seen : end - seen] + at * 8
        start = first * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : -(-end * self.low_bits // 8)], bitorder="little")[start % 8 :][: (end - first) * self.low_bits]
        low = bits.reshape(end - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ones - np.arange(first, end) << self.low_bits | low


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of ``doc_id``, ``text`` to files below ``path``; returns the list of files.

    ``path`` is a new folder that every machine sees.  Files follow each other in ascending
    ``doc_id`` order, ``start`` being the ids in all files before.  Every text
    ends with ``end_id``; a null text counts as empty.  Rows without a ``doc_id`` come first.  A file is
    written under a name of its own for each attempt, and only files on the list count.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, total, nulls, keys, ends, out = f"{path}/{uuid.uuid4().hex}.ids", 0, 0, [], [], None
        for batch in batches:
            for at, texts in text_slices(text_column(batch.column(1))):
                if out is None:
                    system, file = fs.FileSystem.from_uri(name)
                    system.create_dir(file.rpartition("/")[0], recursive=True)
                    width = 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
                    out = system.open_output_stream(file)
                ids, bounds = encoder(tokenizer).encode(texts)
                out.write(np.insert(ids, bounds[1:], end_id).astype(f"<u{width}").tobytes())
                ends.append(total + bounds[1:] + np.arange(1, len(bounds)))
                part = batch.column(0).slice(at, len(texts))
                nulls += part.null_count
                keys.append(part.fill_null(0).to_numpy())
                total = int(ends[-1][-1])
        if out is None:
            return
        keys, code = np.concatenate(keys), Boundaries.encode(np.concatenate(ends))
        out.write(code.low.tobytes() + code.high.tobytes() + keys.astype("<i8").tobytes())
        out.write(np.array([nulls, len(keys), total, width, code.low_bits, len(code.high)], "<u8").tobytes() + MAGIC)
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "first": None if nulls else int(keys[0]), "n_docs": len(keys), "n_ids": total}], FILES)

    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    files = stored(
        ordered.sortWithinPartitions("doc_id").mapInArrow(write, "file string, first long, n_docs long, n_ids long"), "id_files"
    )
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class IdFile:
    """Reads documents from one file; only boundaries and keys are held in memory."""

    def __init__(self, path: str):
        system, file = fs.FileSystem.from_uri(path)
        self.source = system.open_input_file(file)
        size = self.source.size()
        footer = self.source.read_at(FOOTER, size - FOOTER)
        if footer[-len(MAGIC) :] not in (MAGIC, NO_NULLS):
            raise ValueError(f"{path} is not a file of token ids")
        self.n_nulls, self.n_docs, self.n_ids, self.width, low_bits, high = map(int, np.frombuffer(footer, "<u8", 6))
        size -= FOOTER
        if footer[-len(MAGIC) :] == NO_NULLS:
            self.n_nulls, size = 0, size + 8
        low, at = -(-self.n_docs * low_bits // 8), self.n_ids * self.width
        rest = np.frombuffer(self.source.read_at(size - at, at), np.uint8)
        self.ends = Boundaries(self.n_docs, low_bits, rest[:low], rest[low : low + high])
        self.keys = rest[low + high :].view("<i8") if (low + high) % 8 == 0 else np.frombuffer(rest[low + high :].tobytes(), "<i8")

    def documents(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents from number ``first`` up to ``end``, and where each begins in the file."""
        bounds = np.concatenate([[0] if first == 0 else [], self.ends.select(max(0, first - 1), end)]).astype(np.int64)
        data = self.source.read_at(int(bounds[-1] - bounds[0]) * self.width, int(bounds[0]) * self.width)
        return np.frombuffer(data, f"<u{self.width}"), bounds


def read_ids(files: DataFrame) -> DataFrame:
    """Read every document of the listed files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before, in all files; ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = IdFile(name)
                step = max(1, READ_IDS * file.n_docs // max(1, file.n_ids))
                for first in range(0, file.n_docs, step):
                    end = min(file.n_docs, first + step)
                    ids, bounds = file.documents(first, end)
                    offsets = pa.py_buffer((bounds - bounds[0]) * 4)
                    blobs = pa.Array.from_buffers(pa.large_binary(), end - first, [None, offsets, pa.py_buffer(ids.astype("<u4"))])
                    columns = [pa.array(file.keys[first:end], mask=np.arange(first, end) < file.n_nulls), pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), blobs.cast(pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    listed = files.select("file", "start").repartition(max(1, files.count()), "file")
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def document_ids(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token ids and read them back: place, number and checksum of each one's ids."""
    docs = read_table(spark, base, "documents")
    files = write_ids(docs, new_run_dir(spark, "token_ids"), tokenizer or default_tokenizer(), end_id)
    return read_ids(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
