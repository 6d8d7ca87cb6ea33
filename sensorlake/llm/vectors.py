"""Near-duplicate vectors by an exact range join around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, stored
from sensorlake.llm.components import components
from sensorlake.llm.tiles import by_tile, forest, tile_pairs

HOMES = 8_192
VISITORS = 1_000_000
MOST_PIVOTS = 1_024
SLACK = 1e-9


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of unit length in double precision, from vectors of one size."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Links and group of each vector: ``key``, ``n_links``, ``component_id``, ``kept``.

    Two vectors link if their cosine is at least ``min_cosine`` (above 0).
    Equal vectors are joined as one with a count.  Each vector is at home with its nearest
    pivot; by the triangle inequality a partner within the radius that lives
    with another pivot is at most twice the radius farther from it than from
    its own, so the vector visits just those cells, and cells are joined apart
    from each other.  Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, nor do vectors of different lengths.
    A vector without a key links with nothing either, and is kept.  Other keys
    must be unique.  An empty table gives an empty table.
    """
    spark, radius = vectors.sparkSession, float(np.sqrt(2 - 2 * min_cosine))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.col("key").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0),
        F.lit(False),
    )
    distinct = stored(
        rows.where(sound).groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies")), "distinct_vectors"
    )
    total = distinct.count()
    wanted = min(MOST_PIVOTS, -(-total // HOMES))
    pivots = [r[0] for r in distinct.orderBy(F.xxhash64("node"), "node").limit(wanted).select("vector").collect()]

    def distances(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = units.shape[1]
        centres = np.array([(x + [0.0] * size)[:size] for x in pivots])
        norms = np.sqrt((centres * centres).sum(1, keepdims=True))
        centres = centres / np.where(norms > 0, norms, 1)
        far = np.sqrt(np.maximum(0, 1 + (centres * centres).sum(1) - 2 * units @ centres.T))
        return far, far.argmin(1)

    def by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = batch.column("vector").value_lengths().to_numpy()
        for size in np.unique(sizes):
            yield batch.filter(pa.array(sizes == size))

    def at_home(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                home = distances(_unit(part.column("vector")))[1]
                size = part.column("vector").value_lengths().cast(pa.int64())
                yield pa.RecordBatch.from_arrays([size, pa.array(home)], ["size", "cell"])

    cells = distinct.mapInArrow(at_home, "size long, cell long").groupBy("size", "cell").count().collect()
    blocks = {(r[0], r[1]): -(-r[2] // HOMES) for r in cells}
    first = dict(zip(blocks, np.cumsum([0, *blocks.values()]).tolist()))
    shares = -(-total // VISITORS)

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_size(batch):
                far, home = distances(_unit(part.column("vector")))
                size = part.column("vector").value_lengths()[0].as_py()
                spread = part.column("node").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                near = far - far[np.arange(len(far)), home][:, None] <= 2 * radius + SLACK
                for cell in range(len(pivots)):
                    n = blocks.get((size, cell), 0)
                    own = spread % np.uint64(max(1, n))
                    for block in range(n):
                        is_home = (home == cell) & (own == block)
                        guest = (home > cell) & near[:, cell] | (home == cell) & (own < block)
                        for share in range(shares):
                            here = np.flatnonzero(is_home | guest & (spread // np.uint64(64) % np.uint64(shares) == share))
                            tile = (first[size, cell] + block) * shares + share
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(here), tile)), pa.array(is_home[here]), pa.array(np.full(len(here), share == 0)), *part.take(pa.array(here)).select(["node", "copies", "vector"]).columns],
                                ["tile", "home", "once", "node", "copies", "vector"],
                            )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for homes, others in tile_pairs(batches):
            if others is None and not homes["once"][0].as_py():
                continue
            a, nodes, copies = _unit(homes["vector"]), homes["node"].to_numpy(), homes["copies"].to_numpy()
            b, before = a, 0
            if others is not None:
                b, before = _unit(others.column("vector")), len(a)
                nodes = np.concatenate([nodes, others.column("node").to_numpy()])
                copies = np.concatenate([copies, others.column("copies").to_numpy()])
            found = np.zeros(len(nodes), np.int64)

            def near() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                step = max(1, 1_000_000 // len(a))
                for at in range(0, len(b), step):
                    x, y = np.nonzero(b[at : at + step] @ a.T >= min_cosine)
                    x += at + before
                    x, y = x[x != y], y[x != y]
                    found[:] += np.bincount(x, copies[y], len(nodes)).astype(np.int64)
                    if before:
                        found[:] += np.bincount(y, copies[x], len(nodes)).astype(np.int64)
                    yield x, y

            roots = forest(nodes, near())
            some = found > 0
            yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(roots[some]), pa.array(found[some])], ["a", "b", "links"])

    schema = "tile long, home boolean, once boolean, node long, copies long, vector array<double>"
    found = stored(by_tile(distinct.mapInArrow(visits, schema)).mapInArrow(links, "a long, b long, links long"), "vector_links")
    groups = (
        distinct.join(found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node", "left")
        .join(components(found.select("a", "b")), "node", "left")
        .select("vector", F.expr("coalesce(links, 0) + copies - 1").alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    )
    return (
        rows.withColumn("vector", F.when(sound, F.col("vector")))
        .join(groups, "vector", "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "key").alias("component_id"),
        )
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
    )


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate group of every embedding at a cosine of 0.95."""
    return linked_vectors(read_table(spark, base, "embeddings"))
