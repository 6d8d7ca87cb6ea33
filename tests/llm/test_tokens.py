from __future__ import annotations

import zlib

import numpy as np
import pytest

from sensorlake.llm.idfiles import Boundaries, IdFile, read_ids, write_ids
from sensorlake.llm.packing import pack, packing_patterns, token_pieces
from sensorlake.llm.tokens import token_count
from sensorlake.session import new_run_dir

TEXTS = [
    None, "", " ", "  ", "a", "a  b", " a \n b\n\n", "one two 　three", "tail   ", "<|endoftext|> x <|endoftext|>",
    "it's 12,345 o'clock  \t now", "same text", "same text", "word " * 5000, "x" * 3000, "naïve façade 日本語 \U0001f600!",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, x, i, "-") for i, x in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, LENGTH2 long, found string")


@pytest.fixture(scope="module")
def expected(tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    return [library.encode(x or "", add_special_tokens=False).ids for x in TEXTS]


def test_counts_equal_the_library(docs, tokenizer, expected):
    rows = docs.select("doc_id", token_count("text", tokenizer).alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {i: len(x) for i, x in enumerate(expected)}
    assert docs.limit(0).select(token_count("text", tokenizer)).count() == 0


def test_files_round_trip(spark, docs, tokenizer, expected):
    files = write_ids(docs.repartition(3), new_run_dir(spark, "ids"), tokenizer, 2)
    rows = sorted(read_ids(files).collect())
    start = 0
    for row, ids in zip(rows, expected, strict=True):
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, [*ids, 2])
        start += row.n_tokens
    assert read_ids(write_ids(docs.limit(0), new_run_dir(spark, "ids"), tokenizer, 2)).count() == 0


def test_files_keep_rows_without_a_key(spark, tokenizer, scratch):
    rows = [(None, "one two"), (0, "three"), (None, None), (-5, "four")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    files = write_ids(docs, new_run_dir(spark, "ids"), tokenizer, 2)
    found = sorted(read_ids(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, -5, 0]
    assert sorted(r.n_tokens == 1 for r in found[:2]) == [False, True]
    # The same file as it was written before null keys were counted.
    name = files.first()["file"]
    data = open(name.removeprefix("file:"), "rb").read()
    with open(f"{scratch}/old.ids", "wb") as out:
        out.write(data[:-52] + data[-44:-4] + b"IDS1")
    assert IdFile(f"{scratch}/old.ids").keys.tolist() == IdFile(name).keys.tolist()


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 1000])
def test_boundaries_select(count):
    values = np.cumsum(np.random.default_rng(count).integers(0, 5000, count))
    code = Boundaries.encode(values)
    for first, end in ((0, count), (count // 2, count), (count - 1, count), (0, 1), (count // 3, count // 2)):
        assert code.select(first, end).tolist() == values[first:end].tolist()


def test_packing_keeps_every_id_once(docs, tokenizer, expected, spark):
    pieces = token_pieces(docs, tokenizer, 0, 64)
    path = new_run_dir(spark, "pieces")
    pieces.write.parquet(path)
    rows = pack(spark.read.parquet(path), 64).collect()
    whole: dict[int, bytes] = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert row.start * 4 == len(whole.get(row.doc_id, b"")) and row.length * 4 == len(row.ids)
        whole[row.doc_id] = whole.get(row.doc_id, b"") + row.ids
    assert {k: zlib.crc32(v) for k, v in whole.items()} == {
        i: zlib.crc32(np.array([*x, 0], "<u4").tobytes()) for i, x in enumerate(expected)
    }
    used: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used.get(row.sequence_id, 0)
        used[row.sequence_id] = row.offset + row.length
    assert max(used.values()) <= 64


def test_packing_keeps_columns_of_any_name(spark):
    rows = [(i % 7, i, 1 + i % 5, "a", "b", i) for i in range(100)] + [(None, 0, 8, None, None, None)]
    path = new_run_dir(spark, "pieces")
    spark.createDataFrame(rows, "doc_id long, start long, length long, offset string, rank string, _bucket long").write.parquet(path)
    found = pack(spark.read.parquet(path), 8)
    assert sorted(found.columns) == ["_bucket", "doc_id", "length", "offset", "rank", "sequence_id", "start"]
    places = {(r.sequence_id, x) for r in found.collect() for x in range(r.offset, r.offset + r.length)}
    assert len(places) == sum(r[2] for r in rows) and max(x for _, x in places) < 8
    assert sorted(str(r._bucket) for r in found.collect()) == sorted(str(r[5]) for r in rows)
    assert pack(spark.read.parquet(path).limit(0), 8).count() == 0


def test_patterns_hold_the_histogram():
    random = np.random.default_rng(3)
    histogram = {int(x): int(n) for x, n in zip(random.choice(np.arange(1, 101), 60, False), random.integers(1, 500, 60))}
    found: dict[int, int] = {}
    for pattern, count in packing_patterns(histogram, 100):
        assert sum(pattern) <= 100 and count > 0
        for length in pattern:
            found[length] = found.get(length, 0) + count
    assert found == histogram
    assert packing_patterns({}, 100) == []
