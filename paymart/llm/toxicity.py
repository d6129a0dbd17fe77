"""Toxicity of texts, learnt from confirmed toxic ones and unlabelled text.

Most toxic texts of a corpus carry no label, so unlabelled text can't stand for
harmless text.  Non-negative positive-unlabelled learning corrects for that:
with the share of toxic texts (the class prior) known, the loss on harmless
texts is the loss on unlabelled ones less what their toxic part adds.  When a
batch makes that difference negative, the classifier has begun to learn single
texts by heart, and the step goes the other way.

Words and word beginnings are hashed into `BUCKETS` places.  On a bounded sample
Spark counts the texts that hold each, and those clearly more frequent in toxic
texts become the classifier's features: their shares of a text's words.  A
linear classifier on them is trained in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.text_arrays import ALPHANUMERIC, BYTE_BASE, LOWER_BYTE_CODES, find_words, stretch_hashes, sums_by_text, text_pieces
from paymart.session import work_dir

BUCKETS = 1 << 18
#: Most toxic and most unlabelled texts that the classifier is fitted on.
SAMPLE_TOXIC, SAMPLE_UNLABELLED = 5_000, 10_000
#: Characters of a word's beginning.
HEAD = 4
#: How many standard deviations above chance a feature stands in toxic texts, and most features in use.
CLEARLY, FEATURES = 5.0, 512


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # of a bucket that makes up the whole text
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and of its beginning, and the number of words before each text."""
    starts, ends, before = find_words(data, offsets, ALPHANUMERIC)
    codes = LOWER_BYTE_CODES[data]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    head = characters[np.minimum(np.searchsorted(characters, starts) + HEAD, len(characters) - 1)]
    words = stretch_hashes(codes, starts, ends, BYTE_BASE) % np.uint64(BUCKETS // 2)
    heads = stretch_hashes(codes, starts, np.minimum(head, ends), BYTE_BASE) % np.uint64(BUCKETS // 2)
    return np.stack([words, heads + np.uint64(BUCKETS // 2)]).astype(np.int64), before


def _shares(features: np.ndarray, before: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of one text and their shares."""
    found, counts = np.unique(features[:, before[i] : before[i + 1]], return_counts=True)
    return found, counts / max(counts.sum(), 1)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bucket the toxic and the unlabelled texts that hold it, and the sum of its shares."""
    total = np.zeros((3, BUCKETS))
    for batch in batches:
        toxic = batch.column(0).to_numpy()
        for first, end, data, offsets in text_pieces(batch.column(1)):
            features, before = _features(data, offsets)
            for i in range(end - first):
                found, shares = _shares(features, before, i)
                total[1 - toxic[first + i], found] += 1
                total[2, found] += shares
    full = np.flatnonzero(total[2])
    yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(pa.array(x[full]) for x in total)], names=["bucket", "toxic", "other", "share"])


def _gather(buckets: np.ndarray, usual: np.ndarray):
    """The features of each text, as multiples of their usual shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                features, before = _features(data, offsets)
                rows = np.zeros((end - first, len(buckets)), np.float32)
                for i in range(end - first):
                    found, shares = _shares(features, before, i)
                    _, mine, own = np.intersect1d(buckets, found, assume_unique=True, return_indices=True)
                    rows[i, mine] = shares[own] / usual[mine]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array([x.tobytes() for x in rows], pa.binary())], names=["toxic", "features"])

    return run


def _sampled(rows: DataFrame, at_most: int, seed: str) -> DataFrame:
    """About `at_most` of the rows, chosen by a hash of their id."""
    total = rows.count()
    return rows if total <= at_most else rows.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < 1_000_000 * at_most // total)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int = 20, batch: int = 256, rate: float = 0.2) -> tuple[np.ndarray, float]:
    """Minimise the non-negative risk of a linear classifier under sigmoid loss: weights and bias.

    Rows are texts, columns features.  The risk is prior * loss of toxic texts
    taken as harmless + max(0, loss of unlabelled texts taken as toxic
    - prior * loss of toxic texts taken as toxic).
    """
    random = np.random.default_rng(13)
    toxic, unlabelled = (np.column_stack([x, np.ones(len(x), x.dtype)]) for x in (toxic, unlabelled))
    weights = np.append(np.zeros(toxic.shape[1] - 1), -1.0)
    seen = np.full(len(weights), 1e-8)
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(unlabelled)), -(-len(unlabelled) // batch)):
            some, other = toxic[random.integers(0, len(toxic), min(len(toxic), batch))], unlabelled[rows]
            called, called_other = _sigmoid(some @ weights), _sigmoid(other @ weights)
            slope = (called * (1 - called)) @ some / len(some)
            slope_other = (called_other * (1 - called_other)) @ other / len(other)
            if called_other.mean() >= prior * called.mean():
                step = slope_other - 2 * prior * slope
            else:
                step = prior * slope - slope_other
            seen += step * step
            weights -= rate * step / np.sqrt(seen)
    return weights[:-1], float(weights[-1])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, prior: float | None = None, label_column: str = "toxic", id_column: str = "doc_id", text_column: str = "text", toxic_rows: int = SAMPLE_TOXIC, unlabelled_rows: int = SAMPLE_UNLABELLED) -> ToxicityModel:
    """Fit the classifier on confirmed toxic documents (label 1) and on a sample of all documents.

    `prior` is the share of toxic texts among all documents; by default it is
    their share among the labelled rows.  Labels of 0 serve for nothing else.
    An id with several labels counts as toxic if one of them says so; equal texts
    count once.  Rows without label or id are left out; a null text counts as
    empty.  Without any toxic example every text scores the prior, or one half
    if there is no label at all.
    """
    spark = documents.sparkSession
    marks = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("toxic")).where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = marks.agg(F.avg("toxic")).first()[0]
        prior = 0.5 if prior is None else min(max(prior, 0.001), 0.9)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).where("doc_id is not null")
    confirmed = texts.join(F.broadcast(_sampled(marks.where("toxic = 1"), toxic_rows, "toxic")), "doc_id").select("toxic", "text")
    folder = work_dir(spark, "toxicity")
    confirmed.union(_sampled(texts, unlabelled_rows, "unlabelled").select(F.lit(0), "text")).dropDuplicates().write.parquet(folder)
    sample = spark.read.parquet(folder)
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}

    counted = sample.mapInArrow(_count_texts, "bucket int, toxic double, other double, share double").groupBy("bucket").agg(*(F.sum(x).alias(x) for x in ("toxic", "other", "share")))
    chance = (F.col("other") + 1) * (sizes.get(1, 0) / (sizes.get(0, 0) + 1))
    telling = counted.withColumn("above", (F.col("toxic") - chance) / F.sqrt(chance + 1)).where(F.col("above") >= CLEARLY)
    chosen = sorted(telling.orderBy(F.desc("above"), "bucket").limit(FEATURES).select("bucket", F.col("share") / (F.col("toxic") + F.col("other"))).collect())
    weights = np.zeros(BUCKETS, np.float32)
    if not chosen:
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    buckets, usual = (np.array(x) for x in zip(*chosen, strict=True))
    rows = sorted(tuple(r) for r in sample.mapInArrow(_gather(buckets, usual), "toxic int, features binary").collect())
    toxic, unlabelled = (np.frombuffer(b"".join(x for kind, x in rows if kind == k), np.float32).reshape(-1, len(buckets)) for k in (1, 0))
    fitted, bias = fit_non_negative(toxic, unlabelled, prior)
    weights[buckets] = fitted / usual
    return ToxicityModel(weights, bias)


def _scorer(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                features, before = _features(data, offsets)
                total = sums_by_text(model.weights[features].sum(0), before) / np.maximum(2 * np.diff(before), 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(_sigmoid(total + model.bias))], names=["doc_id", "score"])

    return run


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Chance that each whole text is toxic: doc_id and score (0 to 1).

    Only the text itself is looked at: equal texts get equal scores, whatever
    stands beside them.  A null or empty text, or one without words, gets the
    model's base rate.  Other columns are ignored; repeated rows stay.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_scorer(model), schema)
