"""Text quality from supervised subword embeddings.

Words, and triples of characters, are hashed into `BUCKETS` learned vectors; a
word that repeats the one before it also counts as a mark of its own.  A text
is the average of its vectors, and a softmax layer on that average gives the
chance of each label.  Vectors and layer are trained together by stochastic
gradient descent in numpy, on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.samples import labelled_sample
from paymart.llm.text_arrays import BYTE_BASE, BYTE_CODES, characters, find_words, stretch_hashes, sums_by_text, text_pieces

BUCKETS = 1 << 16
#: Most labelled rows that the classifier is fitted on.
SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    layer: np.ndarray  # one column for each of the labels 0 and 1
    bias: np.ndarray

    def evidence(self) -> np.ndarray:
        """What each bucket adds to the score of label 1 against label 0."""
        return (self.vectors @ (self.layer[:, 1] - self.layer[:, 0])).astype(np.float32)


def _features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the texts' words, repeat marks and character triples, each with offsets by text."""
    starts, ends, before = find_words(data, offsets)
    hashes = stretch_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[before[:-1][before[:-1] < len(hashes)]] = False
    codes, places = characters(data, offsets)
    # Before its first character a text is blank, whatever text lies there.
    padded = np.concatenate([np.zeros(2, np.uint32), codes])
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    heads = places[:-1][np.diff(places) > 0]
    one[heads], two[heads] = 0, 0
    two[heads[heads + 1 < len(codes)] + 1] = 0
    triples = codes * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77) + two * np.uint32(0xC2B2AE3D)
    triples = ((triples ^ (triples >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    half = BUCKETS // 2
    return [(1 + (hashes % np.uint64(half - 1)).astype(np.int64), before), (np.where(again, 0, 1 + (hashes % np.uint64(half - 1)).astype(np.int64)), before), (half + (triples % half).astype(np.int64), places)]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shares of the buckets in labelled texts, for training."""
    for batch in batches:
        for first, end, data, offsets in text_pieces(batch.column(1)):
            parts = _features(data, offsets)
            rows = []
            for i in range(end - first):
                found, counts = np.unique(np.concatenate([x[at[i] : at[i + 1]] for x, at in parts]), return_counts=True)
                rows.append((batch.column(0)[first + i].as_py(), found.astype(np.int32).tobytes(), (counts / max(counts.sum(), 1)).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int32(), pa.binary(), pa.binary()], strict=True)], names=["label", "places", "shares"])


def train_quality_model(documents: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id", text_column: str = "text", rows: int = SAMPLE_ROWS, width: int = 8, epochs: int = 8, rate: float = 2.0) -> QualityModel:
    """Fit the classifier on about `rows` of the documents that `labels` marks as good (1) or not (0).

    Both tables name documents by `id_column`.  The labels are sampled before
    they meet the texts, so only the few chosen ids travel, to every task, and
    no text is shuffled.  The sample keeps the labels' shares, so scores are
    probabilities among texts like these.  An id with several labels counts
    once, with the lowest.  Rows without label are left out; null texts count
    as empty.  Without any labelled document every text scores one half.
    """
    marks = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    chosen = labelled_sample(marks, "label", 0, total=rows).groupBy("doc_id").agg(F.min("label").alias("label"))
    texts = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = texts.join(F.broadcast(chosen), "doc_id").select("label", "text").mapInArrow(_gather, "label int, places binary, shares binary").toPandas().sort_values(["label", "places", "shares"])
    random = np.random.default_rng(5)
    vectors, layer = random.uniform(-1, 1, (BUCKETS, width)) / width, np.zeros((width, 2))
    label = found["label"].to_numpy()
    bias = np.log(np.bincount(label, minlength=2)[:2] + 1.0)
    places = [np.frombuffer(x, np.int32) for x in found["places"]]
    shares = [np.frombuffer(x, np.float32) for x in found["shares"]]
    layer += random.normal(0, 0.1, layer.shape)
    steps = epochs * max(len(label), 1)
    for step, i in enumerate(i for _ in range(epochs) for i in random.permutation(len(label))):
        pace = rate * (1 - step / steps)
        mean = shares[i] @ vectors[places[i]]
        scores = mean @ layer + bias
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label[i]] -= 1
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        bias -= 0.01 * pace * error
        vectors[places[i]] -= pace * len(places[i]) ** 0.5 * shares[i][:, None] * back
    return QualityModel(vectors, layer, bias)


def _scorer(evidence: np.ndarray, bias: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                parts = _features(data, offsets)
                total = sum(sums_by_text(evidence[x], at) for x, at in parts)
                mean = total / np.maximum(sum(np.diff(at) for _, at in parts), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(1 / (1 + np.exp(-np.clip(mean + bias, -500, 500))))], names=["doc_id", "score"])

    return run


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Chance that each whole text is a good one: doc_id and score (0 to 1).

    A null or empty text gets the share of good texts in the training rows.
    Only the text is looked at; repeated rows are scored alike.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scorer(model.evidence(), float(model.bias[1] - model.bias[0])), schema)
