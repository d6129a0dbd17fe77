"""Quality rules: plain counts of a text's words and lines, and its perplexity.

The language model knows how often each word follows another, over the whole
corpus, and grows with it.  Words are read without regard to A-Z's case and
known by a hash of `SLOT_BITS` bits, so what is kept of single words has a fixed
size; words that are rare enough to share a slot hardly weigh.  Modified
Kneser-Ney smoothing turns the counts into probabilities.

No machine holds all pairs.  Blocks of texts send their pairs, sorted and packed,
to the part of the cluster that a pair's hash names.  Spark does so twice: once
to count what follows and precedes each word, and once to score; a part then
knows the full count of each of its pairs and returns sums by text.  Very
frequent pairs are scored where the text is, so none makes a busy task.

For each language, quartiles of the documents' scores give a lower and an upper
bound: texts beyond them are too monotonous or too odd.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paymart.llm.text_arrays import BYTE_BASE, BYTE_CODES, LOWER_BYTE_CODES, SPACED, find_words, mix, stretch_hashes, sums_by_text, text_of, text_pieces, window_hashes
from paymart.session import work_dir

SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
#: Pairs and texts that a block gathers before it is sent, and bytes of text for each part of the pairs.
BLOCK_PAIRS, BLOCK_TEXTS, PART_BYTES = 2_500_000, 60_000, 64 << 20
#: A pair with at least this share of all pairs is scored at its text; there can be no more than 1 / share of them.
FREQUENT_SHARE = 2.0**-17
#: Slots that travel in one row when the parts' statistics are added up.
CHUNK = 1 << 14
#: Spark's setting to delete a query's shuffle files when it ends.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Quartile distances that a score may lie outside the middle half of its language.
BAND_WIDTH = 4.0
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
SYMBOL_MARKS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_NEWLINE = np.arange(256) != 10


class PairModel(NamedTuple):
    """What scoring needs besides a pair's own count; arrays have one entry a slot."""

    discounts: np.ndarray
    totals: np.ndarray
    back_off: np.ndarray
    single: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def log_probabilities(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Log probability of each pair's second word after the first, given the pair's count."""
        first, second = pairs >> np.uint64(SLOT_BITS), pairs & np.uint64(SLOTS - 1)
        left = np.maximum(counts - self.discounts[np.minimum(counts, 3)], 0)
        return np.log(left / self.totals[first] + self.back_off[first] * self.single[second])


def _discounts(n: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n = np.maximum(n, 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _pack(values: np.ndarray, width: int) -> bytes:
    """Whole numbers of `width` bytes, each byte plane apart so that it compresses."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes, width: int) -> np.ndarray:
    size = int.from_bytes(packed[:8], "little")
    out = np.zeros((size, 8), np.uint8)
    out[:, :width] = np.frombuffer(pa.decompress(packed[8:], size * width, "zstd"), np.uint8).reshape(width, size).T
    return out.view("<u8")[:, 0]


def _steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=ascending.dtype.type(0))


def _word_pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring words of each text as packed slots, and the text of each pair."""
    starts, ends, before = find_words(data, offsets)
    slots = stretch_hashes(LOWER_BYTE_CODES[data], starts, ends, BYTE_BASE) >> np.uint64(64 - SLOT_BITS)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    same = texts[1:] == texts[:-1]
    return (slots[:-1] << np.uint64(SLOT_BITS) | slots[1:])[same], texts[1:][same]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: their row numbers, their pairs and the text of each pair."""
    numbers, pairs, texts, rows, size = [], [], [], 0, 0
    for batch in batches:
        own = batch.column(0).to_numpy()
        for first, end, data, offsets in text_pieces(batch.column(1)):
            if rows and (rows + end - first > BLOCK_TEXTS or size > BLOCK_PAIRS):
                yield np.concatenate(numbers), np.concatenate(pairs), np.concatenate(texts)
                numbers, pairs, texts, rows, size = [], [], [], 0, 0
            found, of = _word_pairs(data, offsets)
            numbers.append(own[first:end])
            pairs.append(found)
            texts.append(of + rows)
            rows, size = rows + end - first, size + len(found)
    if rows:
        yield np.concatenate(numbers), np.concatenate(pairs), np.concatenate(texts)


def _by_part(pairs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts ascending pairs by part first, and where each part starts in it."""
    part = (mix(pairs) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    names, types = zip(*(x.split() for x in schema.split(", ")), strict=True)
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(x, kinds[t]) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names=list(names))


COUNTED = "part int, pairs binary, counts binary"
STATISTICS = "chunk int, first binary, second binary"
ASKED = "part int, numbers binary, pairs binary, holders binary, texts binary, counts binary, sums binary"
ANSWERED = "part int, numbers binary, sums binary"


def _send_counts(parts: int):
    """Each block's distinct pairs and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, pairs, _ in _blocks(batches):
            pairs, counts = np.unique(pairs, return_counts=True)
            order, cuts = _by_part(pairs, parts)
            rows = [(p, _pack(_steps(pairs[own]), 5), _pack(counts[own], 4)) for p in range(parts) if len(own := order[cuts[p] : cuts[p + 1]])]
            if rows:
                yield _rows(COUNTED, rows)

    return run


def _add_counts(parts: int):
    """Statistics of the pairs of one part.

    A row for each `CHUNK` of slots: in `first` how many pairs in all, and how many
    different ones of count 1, 2 and more, start with each; in `second` how many
    different ones end with it.  Chunk -1 has the frequent pairs and their counts,
    chunk -2 how many pairs have counts 1 to 4.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = [], []
        for batch in batches:
            pairs += [np.cumsum(_unpack(x.as_py(), 5)) for x in batch.column(1)]
            counts += [_unpack(x.as_py(), 4) for x in batch.column(2)]
        if not pairs:
            return
        pairs, at = np.unique(np.concatenate(pairs), return_inverse=True)
        counts = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        first, second = (pairs >> np.uint64(SLOT_BITS)).astype(np.int64), (pairs & np.uint64(SLOTS - 1)).astype(np.int64)
        kinds = [np.bincount(first[np.minimum(counts, 3) == i], minlength=SLOTS) for i in (1, 2, 3)]
        starts = np.stack([np.bincount(first, counts, SLOTS).astype(np.int64), *kinds])
        ends = np.bincount(second, minlength=SLOTS)
        rows = [(i // CHUNK, _pack(starts[:, i : i + CHUNK].ravel(), 6), _pack(ends[i : i + CHUNK], 6)) for i in range(0, SLOTS, CHUNK)]
        often = counts >= max(counts.sum() * parts * FREQUENT_SHARE, 2)
        rows.append((-1, pairs[often].tobytes(), counts[often].tobytes()))
        rows.append((-2, np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tobytes(), b""))
        yield _rows(STATISTICS, rows)

    return run


def _add_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each chunk of slots; others are handed on."""
    sums: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for chunk, first, second in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if chunk < 0:
                yield _rows(STATISTICS, [(chunk, first, second)])
            else:
                new = [_unpack(first, 6), _unpack(second, 6)]
                sums[chunk] = [a + b for a, b in zip(sums[chunk], new, strict=True)] if chunk in sums else new
    for chunk, (first, second) in sums.items():
        yield _rows(STATISTICS, [(chunk, _pack(first, 6), _pack(second, 6))])


def train_pair_model(rows: DataFrame, parts: int) -> PairModel | None:
    """Count the pairs of neighbouring words in all texts (columns number and text); None without any."""
    conf = rows.sparkSession.conf
    earlier = conf.get(CLEAN_UP)
    # The sent pairs fill much disk, and scoring sends its own.
    conf.set(CLEAN_UP, "true")
    try:
        counted = rows.mapInArrow(_send_counts(parts), COUNTED).repartitionById(parts, F.col("part")).mapInArrow(_add_counts(parts), STATISTICS)
        # At most SLOTS / CHUNK rows of slots, and two small rows a part.
        found = counted.repartitionById(SLOTS // CHUNK, F.greatest("chunk", F.lit(0))).mapInArrow(_add_chunks, STATISTICS).collect()
    finally:
        conf.set(CLEAN_UP, earlier)
    if not found:
        return None
    chunks = sorted((r for r in found if r.chunk >= 0), key=lambda r: r.chunk)
    totals, *kinds = np.concatenate([_unpack(r.first, 6).reshape(4, -1) for r in chunks], axis=1).astype(np.float64)
    ends = np.concatenate([_unpack(r.second, 6) for r in chunks]).astype(np.int64)
    discounts = _discounts(sum(np.frombuffer(r.first, np.int64) for r in found if r.chunk == -2))
    back_off = discounts[1:] @ np.stack(kinds) / np.maximum(totals, 1)
    taken = _discounts(np.bincount(np.minimum(ends, 5), minlength=6)[1:5])[np.minimum(ends, 3)]
    single = (ends - taken + taken.sum() / SLOTS) / ends.sum()
    often = [(np.frombuffer(r.first, np.uint64), np.frombuffer(r.second, np.int64)) for r in found if r.chunk == -1]
    pairs, counts = (np.concatenate(x) for x in zip(*often, strict=True))
    order = np.argsort(pairs)
    return PairModel(discounts, np.maximum(totals, 1), back_off.astype(np.float32), single.astype(np.float32), pairs[order], counts[order])


def _ask(model: PairModel, parts: int):
    """Score each block's frequent pairs; send the others to their parts with the texts that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, pairs, texts in _blocks(batches):
            # One entry for each pair and text.
            pairs, counts = np.unique(pairs << np.uint64(16) | texts.astype(np.uint64), return_counts=True)
            pairs, texts = pairs >> np.uint64(16), (pairs & np.uint64(0xFFFF)).astype(np.int64)
            at = np.minimum(np.searchsorted(model.frequent, pairs), max(len(model.frequent) - 1, 0))
            known = model.frequent[at] == pairs if len(model.frequent) else np.zeros(len(pairs), bool)
            sums = np.bincount(texts[known], counts[known] * model.log_probabilities(pairs[known], model.frequent_counts[at[known]] - counts[known]), len(numbers))
            home = int(numbers[0] % parts)
            rows = [(home, _pack(_steps(numbers), 8), None, None, None, None, sums.astype(np.float32).tobytes())]
            pairs, texts, counts = pairs[~known], texts[~known], counts[~known]
            order, cuts = _by_part(pairs, parts)
            for p in range(parts):
                own = order[cuts[p] : cuts[p + 1]]
                if len(own):
                    different, holders = np.unique(pairs[own], return_counts=True)
                    rows.append((p, rows[0][1], _pack(_steps(different), 5), _pack(holders, 2), _pack(texts[own], 2), _pack(counts[own], 4), None))
            yield _rows(ASKED, rows)

    return run


def _answer(model: PairModel, parts: int):
    """Sums by text of the log probabilities of one part's pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, pairs, counts = [], [], []
        for batch in batches:
            for part, numbers, own, holders, texts, times, sums in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if sums is not None:
                    yield _rows(ANSWERED, [(part, numbers, sums)])
                    continue
                own, holders, times = np.cumsum(_unpack(own, 5)), _unpack(holders, 2).astype(np.int64), _unpack(times, 4).astype(np.int64)
                asked.append((numbers, holders, texts, times))
                pairs.append(own)
                counts.append(np.add.reduceat(times, np.cumsum(holders) - holders))
        if not asked:
            return
        sizes = np.cumsum([len(x) for x in pairs])
        every, at = np.unique(np.concatenate(pairs), return_inverse=True)
        total = np.bincount(at, np.concatenate(counts)).astype(np.int64)
        for (numbers, holders, texts, times), own in zip(asked, np.split(at, sizes[:-1]), strict=True):
            own, texts = np.repeat(own, holders), _unpack(texts, 2).astype(np.int64)
            # A text's own use of a pair doesn't make it likelier.
            sums = np.bincount(texts, times * model.log_probabilities(every[own], total[own] - times))
            named, held = np.cumsum(_unpack(numbers, 8)), np.flatnonzero(sums)
            yield _rows(ANSWERED, [(int(named[0] % np.uint64(parts)), _pack(_steps(named[held]), 8), sums[held].astype(np.float32).tobytes())])

    return run


def _add_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text."""
    numbers, sums = [], []
    for batch in batches:
        for own, scored in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            numbers.append(np.cumsum(_unpack(own, 8)))
            sums.append(np.frombuffer(scored, np.float32))
    if numbers:
        numbers, at = np.unique(np.concatenate(numbers), return_inverse=True)
        sums = np.bincount(at, np.concatenate(sums))
        for some in np.array_split(np.arange(len(numbers)), len(numbers) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(numbers[some].astype(np.int64)), pa.array(sums[some])], names=["number", "log_probability"])


def score_pairs(rows: DataFrame, model: PairModel, parts: int) -> DataFrame:
    """number and log_probability (of all its words but the first) of each text.

    `rows` are those that the model was trained on: a pair's count is that of all
    other texts in them.
    """
    asked = rows.mapInArrow(_ask(model, parts), ASKED).repartitionById(parts, F.col("part"))
    answered = asked.mapInArrow(_answer(model, parts), ANSWERED).repartitionById(parts, F.col("part"))
    return answered.mapInArrow(_add_answers, "number long, log_probability double")


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by text and hash, and which entries in it equal their predecessor."""
    keys = (rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16))
    order = np.argsort(keys)
    keys = keys[order]
    same = np.zeros(len(keys), bool)
    same[1:] = keys[1:] == keys[:-1]
    return order, same


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The counts of each text."""
    for batch in batches:
        for first, end, data, offsets in text_pieces(batch.column(3)):
            texts = end - first
            starts, ends, before = find_words(data, offsets)
            chars = sums_by_text(SPACED[data] & ((data & 0xC0) != 0x80), offsets)
            line_starts, line_ends, _ = find_words(data, offsets, NOT_NEWLINE)
            worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
            line_starts, line_ends = line_starts[worded], line_ends[worded]
            rows = text_of(line_starts, offsets)
            order, same = _repeats(rows, stretch_hashes(BYTE_CODES[data], line_starts, line_ends, BYTE_BASE))
            dup_lines = np.bincount(rows[order][same], minlength=texts)
            windows, hashes = window_hashes(stretch_hashes(BYTE_CODES[data], starts, ends, BYTE_BASE), before, 3)
            order, same = _repeats(text_of(windows, before), hashes)
            twice = same.copy()
            twice[:-1] |= same[1:]
            covered = np.zeros(len(starts), bool)
            for i in range(3):
                covered[windows[order][twice] + i] = True
            columns = [np.diff(before), chars, sums_by_text(SYMBOL_MARKS[data], offsets), dup_lines, sums_by_text(covered, before)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).slice(first, texts) for i in range(3)), *(pa.array(x.astype(np.int64)) for x in columns)],
                names=["number", "doc_id", "language", *COUNTS],
            )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def apply_quality_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", band_width: float = BAND_WIDTH) -> DataFrame:
    """Measure every whole text and say which to keep.

    Returns doc_id, language, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, log_perplexity, base_failed, lowest and highest (the
    language's band) and kept.

    A text fails the base rules with fewer than `MIN_WORDS` words or with over
    half of its words in repeated triples.  Others are kept if their log
    perplexity lies in the band.  Null and empty texts have no words and fail.
    Rows without language form a group of their own; a text of fewer than two
    words has no perplexity.  Repeated rows are judged alike; ids of any type are
    only handed on.  `documents` is scanned several times and must give its rows
    in the same order, as a stored table does.
    """
    spark = documents.sparkSession
    text = F.col(text_column).cast("string").alias("text")
    rows = documents.select(F.monotonically_increasing_id().alias("number"), F.col(id_column).alias("doc_id"), F.coalesce(F.col(language_column).cast("string"), F.lit("")).alias("language"), text)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    schema = T.StructType([T.StructField("number", T.LongType()), rows.schema["doc_id"], T.StructField("language", T.StringType()), *(T.StructField(x, T.LongType()) for x in COUNTS)])
    measured = rows.mapInArrow(_measure, schema).withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))

    texts = rows.select("number", "text")
    model = train_pair_model(texts, parts)
    scores = score_pairs(texts, model, parts) if model else measured.select("number", F.lit(0.0).alias("log_probability"))
    perplexity = F.when(F.col("n_words") > 1, -F.col("log_probability") / (F.col("n_words") - 1))
    path = work_dir(spark, "perplexity")
    measured.join(scores, "number", "left").withColumn("log_perplexity", perplexity).drop("number", "log_probability").write.parquet(path)
    measured = spark.read.parquet(path)
    quartiles = measured.where("not base_failed").groupBy("language").agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q"))
    reach = (F.col("q")[1] - F.col("q")[0]) * band_width
    bands = quartiles.select("language", (F.col("q")[0] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(True))
    # One row for each language, so half of all texts in one language make no busy task.
    return measured.join(F.broadcast(bands), "language", "left").withColumn("kept", ~F.col("base_failed") & inside)
