"""Joins that compare rows tile by tile: the rows at home in a tile with each other and with its visitors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.common import merge_labels


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring each ``tile`` together, the rows with ``home`` first."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "tile").sortWithinPartitions("tile", rows.home.desc())


def tile_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch | None]]:
    """Each tile's home rows with None, then with every run of its visitors.

    Only the home rows of one tile and one run of visitors are held at a time.
    """
    now, parts, homes = None, [], None
    for batch in batches:
        tile = batch.column("tile").to_numpy()
        home = batch.column("home").to_numpy(zero_copy_only=False)
        new = np.flatnonzero((tile[1:] != tile[:-1]) | (home[1:] != home[:-1])) + 1
        for lo, hi in zip([0, *new], [*new, len(tile)]):
            if hi == lo:
                continue
            if tile[lo] != now:
                if parts and homes is None:
                    yield pa.Table.from_batches(parts), None
                now, parts, homes = tile[lo], [], None
            if home[lo]:
                parts.append(batch.slice(lo, hi - lo))
            elif parts:
                if homes is None:
                    homes = pa.Table.from_batches(parts)
                    yield homes, None
                yield homes, batch.slice(lo, hi - lo)
    if parts and homes is None:
        yield pa.Table.from_batches(parts), None


def forest(nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each row the smallest node that the pairs connect it with."""
    order = np.argsort(nodes, kind="stable")
    rank = np.empty(len(nodes), np.int64)
    rank[order] = np.arange(len(nodes))
    labels = np.arange(len(nodes))
    for left, right in pairs:
        labels = merge_labels(labels, rank[left], rank[right])
    return nodes[order[labels[rank]]]
