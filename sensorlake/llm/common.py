"""Helpers shared by the text and vector operators."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import configure, new_run_dir

SLICE_BYTES = 4_000_000


def small_batches(spark: SparkSession) -> None:
    """Send Python few rows at a time: documents are long, and a worker holds a whole batch."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    small_batches(spark)
    return configure(spark).read.parquet(f"{base}/{name}.parquet")


def stored(df: DataFrame, job: str, compression: str = "snappy") -> DataFrame:
    """Write a table to the shared folder and read it back, so later passes survive lost executors."""
    small_batches(df.sparkSession)
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let the executors delete the shuffle files of finished jobs now, before the next large shuffle.

    Spark deletes them once the driver's garbage collector finds that no plan
    refers to them, which may be long after.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def free_name(taken: list[str], name: str) -> str:
    """``name`` with underscores in front until no column is called so, whatever its case."""
    lower = {x.lower() for x in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def text_column(column: pa.Array) -> pa.Array:
    """Texts with 64-bit offsets and null as the empty text."""
    return column.cast(pa.large_string()).fill_null("")


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``size`` bytes each, with the row each run starts at."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the classes of linked items; a label is the smallest item of its class."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (nearer := labels[labels] != labels).any():
            labels[nearer] = labels[labels[nearer]]
