"""Draw the documents that read most like a target collection.

Importance resampling on hashed word runs: each run of words falls into one of
`buckets` by its CRC-32.  The log ratio of a bucket's share in the target to its
share in the documents is its gain; a document weighs as much as its runs gain
on average.  Seeded Gumbel noise turns the heaviest documents into a draw
without replacement in proportion to the weights.

CRC-32 is linear, so the checksum of a run is the XOR of what each byte adds at
its distance from the run's end, and of a constant for the run's length.  Both
come from tables, which gives the checksums of all runs of a block of texts in a
few numpy calls.  Runs longer than the table are folded block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.text_arrays import ALPHANUMERIC, find_words, sums_by_text, text_pieces
from paymart.session import work_dir

BUCKETS = 10_000
#: Distances from a run's end that the table covers.
REACH = 64
#: The generator polynomial of CRC-32, with its bits reversed.
POLYNOMIAL = 0xEDB88320
ALL_ONES = np.uint32(0xFFFFFFFF)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to the checksum at each distance, and the register after so many zero bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(POLYNOMIAL), one >> 1).astype(np.uint32)
    added, lengths = [one], [ALL_ONES]
    for _ in range(REACH):
        added.append(one[added[-1] & 255] ^ added[-1] >> np.uint32(8))
        lengths.append(one[lengths[-1] & 255] ^ lengths[-1] >> np.uint32(8))
    return np.stack(added[:REACH]), np.array(lengths, np.uint32)


ADDED, LENGTHS = _tables()


def _after_block(register: np.ndarray) -> np.ndarray:
    """The register once `REACH` zero bytes have passed: its own bytes count like the block's first four."""
    return np.bitwise_xor.reduce([ADDED[REACH - 1 - i][register >> np.uint32(8 * i) & np.uint32(255)] for i in range(4)])


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of data[start:end] for each pair; spans may overlap and hold at least one byte."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    sizes = ends - starts
    heads = np.cumsum(sizes) - sizes
    left = np.repeat(heads + sizes, sizes) - 1 - np.arange(heads[-1] + sizes[-1])
    bytes_of_spans = data[np.repeat(ends, sizes) - 1 - left]
    blocks = -(-sizes // REACH)
    first = np.cumsum(blocks) - blocks
    # The first block of a span holds what is over, all others are full.
    over = sizes - (blocks - 1) * REACH
    cuts = np.repeat(heads + over - REACH, blocks) + REACH * (np.arange(first[-1] + blocks[-1]) - np.repeat(first, blocks))
    cuts[first] = heads
    sums = np.bitwise_xor.reduceat(ADDED[left % REACH, bytes_of_spans], cuts)
    register = LENGTHS[over] ^ sums[first]
    long, at = np.flatnonzero(blocks > 1), 1
    while len(long):
        register[long] = _after_block(register[long]) ^ sums[first[long] + at]
        at += 1
        long = long[blocks[long] > at]
    return register ^ ALL_ONES


def run_buckets(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each length from one word to `longest`: the buckets of all runs and each text's offsets in them.  Also the words by text."""
    starts, ends, before = find_words(data, offsets, ALPHANUMERIC)
    # Put the words one after another with a blank behind each.
    sizes = ends - starts + 1
    places = np.cumsum(sizes) - sizes
    in_word = np.ones(int(sizes.sum()), bool)
    in_word[places + sizes - 1] = False
    joined = np.full(len(in_word), 32, np.uint8)
    joined[in_word] = LOWER[data[ALPHANUMERIC[data]]]
    found, counts = [], np.diff(before)
    for length in range(1, longest + 1):
        runs = np.maximum(counts - length + 1, 0)
        at = np.zeros(len(offsets), np.int64)
        np.cumsum(runs, out=at[1:])
        first = np.repeat(before[:-1] - at[:-1], runs) + np.arange(at[-1])
        last = first + length - 1
        sums = span_checksums(joined, places[first], places[last] + sizes[last] - 1)
        found.append(((sums % np.uint32(buckets)).astype(np.int64), at))
    return found, counts


def _count(longest: int, buckets: int):
    """One row for each bucket that the partition's runs fall into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                for found, _ in run_buckets(data, offsets, longest, buckets)[0]:
                    total += np.bincount(found, minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(total[full])], names=["bucket", "n"])

    return run


def count_runs(texts: DataFrame, text_column: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    rows = texts.select(F.col(text_column).cast("string").alias("text"))
    counted = rows.mapInArrow(_count(longest, buckets), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[counted["bucket"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target and in the documents, in whole thousandths."""
    own, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * own / ((s + 1.0) * wanted))) for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                found, words = run_buckets(data, offsets, longest, len(gains))
                runs = sum(np.diff(at) for _, at in found)
                weight = sum(sums_by_text(gains[x], at) for x, at in found) // np.maximum(runs, 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), *(pa.array(x.astype(np.int64)) for x in (words, runs, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    return run


def gumbel_noise(key: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, the same for the same seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.log(-F.log(even)))


def draw_like_target(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 2024,
    longest: int = 1,
    buckets: int = BUCKETS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents, those like the target's texts first.

    Returns every document: doc_id, n_words, n_features (word runs, repeats
    counted), weight, score and rank (1 for the first drawn, null if not drawn).
    The draw is taken from documents of at least `min_words` words; equal scores
    go to the smaller id.  Words are digits, letters and characters beyond ASCII,
    with A-Z as a-z.

    Null and empty texts have no words, weigh 0 and are never drawn as long as
    `min_words` is above 0.  Repeated rows are drawn one by one, next to each
    other.  Without any target text all buckets count as equally likely there.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(count_runs(rows, "text", longest, buckets), count_runs(target, text_column, longest, buckets))
    fields = [rows.schema["doc_id"], *(T.StructField(x, T.LongType()) for x in ("n_words", "n_features", "weight"))]
    folder = work_dir(spark, "resampling")
    rows.mapInArrow(_weigh(gains, longest), T.StructType(fields)).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)).write.parquet(folder)
    scored = spark.read.parquet(folder)

    # Scores are whole thousandths of a logarithm, so there are some ten thousand
    # different ones at any corpus size: their counts say where each one's ranks begin.
    eligible = F.col("n_words") >= min_words
    counts = scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    above = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    starts = counts.select("score", above.alias("above"), drawn.alias("drawn")).where("above < drawn")
    placed = scored.join(F.broadcast(starts), "score", "left").withColumn("candidate", eligible & F.col("above").isNotNull())
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    chosen = placed.where("candidate").withColumn("rank", F.col("above") + within)
    chosen = chosen.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = placed.where("not candidate").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    return chosen.select(columns).unionByName(rest.select(columns))
