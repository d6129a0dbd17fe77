"""Language identification from character n-grams.

A text is read as letters in lower case with everything else as blanks.  Its
pairs and triples of characters are hashed into `FEATURES` places and weighted
by TF-IDF.  A multinomial logistic regression on them is trained by
follow-the-regularised-leader steps with L1 and L2 penalties, which leaves most
weights at zero, and a temperature fitted on rows kept out of that training
turns its scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.samples import labelled_sample
from paymart.llm.text_arrays import characters, sums_by_text, text_pieces

FEATURES = 1 << 15
#: Most rows of one language that the classifier is fitted on.
SAMPLE_PER_LANGUAGE = 1500
UNKNOWN = "und"
#: Bytes of text that a worker looks at together; it needs some 50 times as much memory.
BLOCK_BYTES = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # of each feature (times its IDF) for each language
    bias: np.ndarray
    temperature: float


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    out = np.full(0x110000, 32, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if c.isalpha():
            low = c.lower()
            out[i] = ord(low) if len(low) == 1 else i
    return out


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed pairs and triples that end at each character, and the letters' number by text."""
    codes, offsets = characters(data, offsets)
    codes = _letters()[codes]
    letters = sums_by_text(codes != 32, offsets)
    padded = np.concatenate([np.full(2, 32, np.uint32), codes])
    heads = offsets[:-1][np.diff(offsets) > 0]
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    one[heads], two[heads] = 32, 32
    two[heads[heads + 1 < len(codes)] + 1] = 32
    pair = codes * np.uint32(0x9E3779B1) + one * np.uint32(0x85EBCA77)
    triple = (pair + np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE3D) + two * np.uint32(0x165667B1)
    fold = lambda x: ((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 15)
    return np.stack([fold(pair), fold(triple)]), offsets, letters


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Term frequencies of labelled texts, for training."""
    for batch in batches:
        for first, end, data, offsets in text_pieces(batch.column(1), BLOCK_BYTES):
            grams, offsets, letters = _ngrams(data, offsets)
            rows = []
            for i in np.flatnonzero(letters):
                found, counts = np.unique(grams[:, offsets[i] : offsets[i + 1]], return_counts=True)
                rows.append((batch.column(0)[first + int(i)].as_py(), found.astype(np.int32).tobytes(), (counts / counts.sum()).astype(np.float32).tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.string(), pa.binary(), pa.binary()], strict=True)], names=["language", "places", "shares"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


def train_language_model(documents: DataFrame, language_column: str = "lang", id_column: str = "doc_id", text_column: str = "text", per_language: int = SAMPLE_PER_LANGUAGE, epochs: int = 4, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Fit the classifier on about `per_language` rows of each language.

    Rows without language, text or letters teach nothing.  Without any usable
    row the model knows no language and answers `und` for every text.
    """
    sample = labelled_sample(documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"), F.col(language_column).cast("string").alias("language")), "language", per_language)
    found = sample.select("language", "text").mapInArrow(_count, "language string, places binary, shares binary").toPandas().sort_values(["language", "places", "shares"])
    languages = sorted(set(found["language"]))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros(0), 1.0)
    label = found["language"].map(languages.index).to_numpy()
    places = [np.frombuffer(x, np.int32) for x in found["places"]]
    shares = [np.frombuffer(x, np.float32) for x in found["shares"]]
    seen = np.bincount(np.concatenate(places), minlength=FEATURES)
    idf = np.log((1 + len(places)) / (1 + seen)) + 1
    scale = 30.0  # brings the small shares of single n-grams near one
    order = np.random.default_rng(7).permutation(len(places))
    held = order[: len(order) // 5] if len(order) >= 20 * len(languages) else order
    taught = order[len(order) // 5 :] if len(order) >= 20 * len(languages) else order
    z, n = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))
    bias = np.zeros(len(languages))

    def weights(rows) -> np.ndarray:
        part = z[rows]
        return np.where(np.abs(part) <= l1, 0, -(part - np.sign(part) * l1) / ((1 + np.sqrt(n[rows])) / rate + l2))

    for _ in range(epochs):
        for i in np.random.default_rng(11).permutation(taught):
            x, w = shares[i] * idf[places[i]] * scale, weights(places[i])
            error = _softmax(x @ w + bias)
            error[label[i]] -= 1
            step = x[:, None] * error
            grown = n[places[i]] + step * step
            z[places[i]] += step - (np.sqrt(grown) - np.sqrt(n[places[i]])) / rate * w
            n[places[i]] = grown
            bias -= 0.05 * error
    final = (weights(slice(None)) * idf[:, None] * scale).astype(np.float32)
    scores = np.stack([shares[i] @ final[places[i]] + bias for i in held])
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(held)), label[held]], 1e-12)).mean()
    return LanguageModel(languages, final, bias, float(min(np.geomspace(0.3, 20, 120), key=loss)))


def _judge(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the likeliest language of each text (one past the last: none), and its probability."""
    grams, offsets, letters = _ngrams(data, offsets)
    size = np.maximum(np.diff(offsets), 1) * len(grams)
    best, score = np.full(len(letters), len(model.languages)), np.zeros(len(letters))
    if model.languages:
        sums = [sum(sums_by_text(model.weights[:, k][g], offsets) for g in grams) / size for k in range(len(model.languages))]
        chances = _softmax((np.stack(sums, -1) + model.bias) / model.temperature)
        known = letters > 0
        best[known], score[known] = chances.argmax(-1)[known], chances.max(-1)[known]
    return best, score


def _predictor(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1), BLOCK_BYTES):
                best, score = _judge(model, data, offsets)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(names[best], pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    return run


def predict_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score, its probability.

    A null text, or one without any letter, gets `und` and score 0.  Only the
    text is looked at; other columns are ignored and repeated rows answered alike.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return rows.mapInArrow(_predictor(model), schema)


def keep_known_languages(documents: DataFrame, model: LanguageModel, least_score: float = 0.4, text_column: str = "text") -> DataFrame:
    """The documents, all columns, whose language the model recognises with at least that probability.

    Null texts and texts without a letter are dropped.
    """
    column = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(column), BLOCK_BYTES):
                best, score = _judge(model, data, offsets)
                yield batch.slice(first, end - first).filter(pa.array((best < len(model.languages)) & (score >= least_score)))

    return documents.mapInArrow(run, documents.schema)
