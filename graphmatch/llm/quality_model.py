"""A quality classifier: logistic regression on hashed word n-grams.

Texts are cut into words and runs of symbols; every one of them and every
adjacent pair is hashed to a weight.  A text's score is the logistic function
of the mean of its weights' sparse dot product.  The weights are learned with
follow-the-regularised-leader updates (McMahan et al., "Ad Click Prediction",
KDD 2013), which adapt the step of each weight and keep rare ones at zero.

Learning uses a bounded number of labelled rows, so it takes the same time and
memory for any corpus; scoring runs where the texts are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmatch.llm.batches import free_name, map_rows
from graphmatch.session import persist

BITS = 18
#: Labelled rows that the model learns from, at most.
MAX_ROWS = 20_000
_TOKENS = re.compile(r"\w+|[^\w\s]+").findall


class _Hashes(dict):
    """Hash of each token, remembered."""

    def __missing__(self, token: str) -> int:
        value = crc32(token.encode("utf-8", "surrogatepass"))
        if len(self) < 300_000 and len(token) < 40:
            self[token] = value
        return value


_hashes = _Hashes()


def features(text: str | None, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct weight numbers of a text's n-grams, and their values (of unit length)."""
    tokens = _TOKENS(text or "")
    one = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    two = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
    two[one[:-1] == one[1:]] = 1  # a word said twice running is the same n-gram for every word
    mixed = np.concatenate([one, two]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)
    slots, n = np.unique(mixed, return_counts=True)
    values = np.sqrt(n)
    return slots.astype(np.int32), (values / np.sqrt(max(1, n.sum()))).astype(np.float32)


@dataclass
class FtrlModel:
    """Weights of a logistic regression and the state that they follow from."""

    bits: int = BITS
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.1

    def __post_init__(self):
        self.z, self.n = np.zeros(1 + (1 << self.bits)), np.zeros(1 + (1 << self.bits))

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """One update; the last weight is the intercept."""
        slots, values = np.append(slots, 1 << self.bits), np.append(values, 1.0)
        w, n = self.weights(slots), self.n[slots]
        gradient = (1 / (1 + np.exp(-float(w @ values))) - label) * values
        grown = n + gradient**2
        self.z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = grown


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, epochs: int = 3, bits: int = BITS) -> np.ndarray:
    """Weights learned from the texts of ``docs (doc_id, text)`` that ``labels (doc_id, label)`` names.

    At most ``max_rows`` labels are used, chosen by a hash of ``doc_id``, so that
    the choice does not depend on how the table is stored.  Labels without an id or
    value are left out.  Without any, all weights are zero and every score is 0.5.
    """
    usable = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    chosen = persist(usable.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [features(t.as_py(), bits) for t in batch["text"]]
            return pa.record_batch(
                {
                    "place": batch["place"],
                    "label": batch["label"],
                    "slots": pa.array([f[0].tobytes() for f in found], pa.binary()),
                    "values": pa.array([f[1].tobytes() for f in found], pa.binary()),
                }
            )

        return apply

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        model = FtrlModel(bits)
        for _ in range(epochs):
            for _, label, slots, values in rows:
                model.learn(np.frombuffer(slots, np.int32), np.frombuffer(values, np.float32), label)
        yield pa.record_batch({"weights": pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())})

    ready = sample.select(F.xxhash64("doc_id", F.lit(7)).alias("place"), F.col("text").cast("string"), F.col("label").cast("int"))
    coded = persist(map_rows(ready, make, "place bigint, label int, slots binary, values binary"))
    found = coded.repartition(1).mapInArrow(fit, "weights binary").collect()
    return np.frombuffer(found[0][0], np.float32) if found else np.zeros(1 + (1 << bits), np.float32)


def score_texts(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, 0 to 1: how likely a text is of good quality.

    All columns are kept; an existing ``score`` is replaced.  A null or empty
    text scores the intercept alone.
    """
    bits = (len(weights) - 1).bit_length() - 1
    docs = docs.drop("score")
    text = free_name(docs, "scored_text")

    def make():
        def apply(batch: pa.RecordBatch) -> pa.RecordBatch:
            dots = np.empty(batch.num_rows)
            for i, t in enumerate(batch[text]):
                slots, values = features(t.as_py(), bits)
                dots[i] = weights[slots].astype(np.float64) @ values + weights[-1]
            columns = {name: batch[name] for name in batch.schema.names if name != text}
            return pa.record_batch({**columns, "score": 1 / (1 + np.exp(-dots))})

        return apply

    schema = docs.withColumn("score", F.lit(0.0)).schema
    return map_rows(docs.withColumn(text, F.col("text").cast("string")), make, schema)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is left out of learning, to measure the model on; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights learned from the documents whose quality ``labels (doc_id, quality)`` gives, but for held-out ones."""
    marks = labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return train(docs, marks, max_rows)
