"""Toxicity of texts by an online logistic regression over hashed word patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, stored, text_column, text_slices
from sensorlake.llm.words import mixed, words

BITS = 20
TRAINING_ROWS = 24_000
PASSES = 3
# Step size, and the strengths of the L1 and L2 penalties.
ALPHA, L1, L2 = 0.3, 6.0, 0.1
ALWAYS = (1 << BITS) - 1


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed patterns of each row: words, pairs of neighbours, and pairs with one word between."""
    hashes, _, _, bounds = words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    found = [(row, hashes)]
    for gap, factor in ((1, 3), (2, 5)):
        if len(hashes) > gap:
            same = row[gap:] == row[:-gap]
            pairs = mixed(hashes[:-gap] * np.uint64(factor) + hashes[gap:])
            found.append((row[gap:][same], pairs[same]))
    return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found]) >> np.uint64(64 - BITS)


def _unique(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(row.astype(np.uint64) << np.uint64(BITS) | feature.astype(np.uint64))
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64(ALWAYS)).astype(np.int64)


class FollowTheLeader:
    """FTRL-proximal logistic regression with a learning rate for each weight."""

    def __init__(self):
        self.z, self.n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        pulled = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -pulled / ((1 + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, features: np.ndarray, label: int) -> None:
        now = self.weights(features)
        step = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - label
        before = self.n[features]
        self.n[features] = before + step * step
        self.z[features] += step - (np.sqrt(self.n[features]) - np.sqrt(before)) / ALPHA * now


def train(examples: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Learn weights from ``key``, ``text`` and ``label`` (0 or 1): the features with weights, and these.

    At most ``rows`` examples are used, those whose keys hash lowest, so memory
    and time are bounded; without examples there are no weights, and all texts
    score one half.  Examples without a label are left out.
    """

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(text_column(batch.column(2))):
                row, feature = _features(texts)
                every = np.arange(len(texts))
                row, feature = _unique(np.append(row, every), np.append(feature, np.full(len(texts), ALWAYS, np.uint64)))
                bounds = np.searchsorted(row, np.arange(len(texts) + 1))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(feature.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), batch.column(1).slice(at, len(texts)), lists], ["place", "label", "features"]
                )

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = FollowTheLeader(), []
        for batch in batches:
            lists = batch.column("features")
            ends = np.cumsum(lists.value_lengths().to_numpy())
            seen += zip(np.split(lists.flatten().to_numpy(), ends[:-1]), batch.column("label").to_pylist())
        for _ in range(PASSES):
            for features, label in seen:
                model.learn(features, label)
        weights = model.weights(slice(None))
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    place = F.xxhash64(F.col("key").cast("string")).alias("place")
    chosen = examples.where("label IS NOT NULL").select(place, F.col("label").cast("int"), "text")
    chosen = chosen.mapInArrow(featurize, "place long, label int, features array<int>").orderBy("place").limit(rows)
    found = chosen.repartition(1).sortWithinPartitions("place").mapInArrow(fit, "feature long, weight double").toPandas()
    return found.feature.to_numpy(np.int64), found.weight.to_numpy(np.float64)


def score(text: Column | str, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """Probability that a text is toxic; a null text counts as empty."""
    features, weights = model

    def of(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS)
        table[features] = weights
        sums = [np.zeros(0)]
        for _, part in text_slices(text_column(texts)):
            row, feature = _features(part)
            heavy = table[feature] != 0
            row, feature = _unique(row[heavy], feature[heavy])
            other = feature != ALWAYS
            sums.append(np.bincount(row[other], table[feature[other]], len(part)) + table[ALWAYS])
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums), -30, 30))))

    return F.arrow_udf(of, "double")(text)


def labelled(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Training examples from labels outside the held-out fifth, at most ``rows`` of them."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .select(F.col("doc_id").alias("key"), F.col("toxic").alias("label"))
        .orderBy(F.xxhash64(F.col("key").cast("string")), "label")
        .limit(rows)
    )
    # The limit above bounds what is broadcast.
    return docs.select(F.col("doc_id").alias("key"), "text").join(F.broadcast(stored(chosen, "toxicity_labels")), "key")


def held_out(key: str) -> Column:
    """Whether a document is kept from training, to measure the classifier."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below ``threshold``."""
    name = free_name(docs.columns, "score")
    return docs.withColumn(name, score("text", model)).where(F.col(name) < threshold).drop(name)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, by a model learnt from the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = train(labelled(docs, read_table(spark, base, "labels")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
