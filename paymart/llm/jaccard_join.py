"""Link documents that share most of their word shingles, by parity sketches.

A parity sketch flips one bit for each shingle of a set, so the sketches of two
sets differ in at most as many bits as the sets differ in shingles.  Sets of
sizes a and b with a Jaccard similarity of t or more differ in at most
(1 - t) / (1 + t) * (a + b) shingles.

Candidates: within each band of set sizes a very long sketch is split into
parts.  Differences spoil at most one part each, so a linked pair still agrees
on some whole part; parts are compared by a 64-bit XOR of their shingles'
codes.  Sets of up to `SHORT_SET` shingles would have few parts, and the only
unspoilt one may hold no shingle at all.  They are compared by single shingles:
sets of sizes a and b must share o = ceil(t / (1 + t) * (a + b)) shingles, so
with all shingles in one order they share one among the first a - o + 1 and
b - o + 1.  The order puts rare shingles first, and each pair of sizes has its
own keys, so that a common line brings no texts together that can't be linked.
Verification: pairs that a short sketch of `SKETCH_BITS` can't rule out are
compared shingle by shingle.

Equal sets form one class first.  Then, so that large groups of near copies
don't produce all their pairs, every class is compared with one hub: among the
classes it shares parts with, the one that shares most.  Only pairs that
share a part and are still unconnected after that are compared one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.text_arrays import BYTE_BASE, LOWER_BYTE_CODES, WORD_BASE, find_words, mix, stretch_hashes, text_of, text_pieces, window_hashes
from paymart.operators.components import connected_components
from paymart.session import work_dir

SHINGLE_WORDS, SIMILARITY = 5, 0.8
SKETCH_BITS = 1024
#: Parts of a band that a pair right at the threshold keeps unspoilt on average, at least.
#: Where one part more than the possible differences would be fewer, that many are used.
SAFE_PARTS = 16
#: Most shingles of a set that is compared with others of that size by its rarest ones.
SHORT_SET = 64
LOW_48 = np.uint64((1 << 48) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text as 48-bit hashes, and each text's offsets in them."""
    starts, ends, before = find_words(data, offsets)
    words = stretch_hashes(LOWER_BYTE_CODES[data], starts, ends, BYTE_BASE)
    windows, hashes = window_hashes(words, before, width)
    sizes = np.diff(before)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    hashes = np.concatenate([hashes, stretch_hashes(words, before[short], before[short + 1], WORD_BASE)])
    rows = np.concatenate([text_of(windows, before), short]).astype(np.uint64)
    keys = np.sort(rows << np.uint64(48) | hashes >> np.uint64(16))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys & LOW_48, np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(48))


def _class_ids(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets; 0 for empty ones."""
    total = np.zeros(len(sets) + 1, np.uint64)
    np.cumsum(mix(sets), out=total[1:])
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(total[offsets[1:]] - total[offsets[:-1]] + sizes.astype(np.uint64)) | np.uint64(1), np.uint64(0)).view(np.int64)


def band_parts(band: int, similarity: float) -> int:
    """Number of sketch parts for sets of 2**band to 2**(band + 1) - 1 shingles."""
    differences = int((1 - similarity) / (1 + similarity) * 2 * (2 ** (band + 1) - 1))
    parts = 1
    while parts <= differences and parts * math.exp(-differences / parts) < SAFE_PARTS:
        parts += 1 + parts // 50
    return min(parts, differences + 1)


def _part_keys(sets: np.ndarray, offsets: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all sketch parts, and the text of each."""
    sizes = np.diff(offsets)
    bands = np.frexp(np.maximum(sizes, 1))[1] - 1
    keys, owners = [], []
    counts = np.array([band_parts(b, similarity) for b in range(int(bands.max(initial=0)) + 2)], np.uint64)
    for step in (0, 1):
        # A set near the top of its band can link with one in the next.
        chosen = sizes > SHORT_SET * similarity - 1e-9 if step == 0 else chosen & (sizes >= similarity * 2.0 ** (bands + 1))
        row = np.repeat(np.arange(len(sizes)), sizes)
        use = chosen[row]
        row, own = row[use], sets[use]
        if not len(row):
            continue
        band = bands[row] + step
        part = (own >> np.uint64(16)) * counts[band] >> np.uint64(32)
        heads = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (row[1:] != row[:-1])]))
        parity = np.bitwise_xor.reduceat(mix(own), heads)
        keys.append(mix(parity ^ mix(part[heads] * np.uint64(64) + band[heads].astype(np.uint64))))
        owners.append(row[heads])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _deal_parts(parts: int, width: int, similarity: float):
    """Pack part fingerprints by target task; of equal sets in a block one deals."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0), 4 << 20):
                sets, places = shingle_sets(data, offsets, width)
                classes = _class_ids(sets, places)
                first = np.zeros(len(classes), bool)
                first[np.unique(classes, return_index=True)[1]] = True
                keys, owners = _part_keys(sets, places, similarity)
                keys, owners = keys[first[owners]], owners[first[owners]]
                target = (keys % np.uint64(parts)).astype(np.int32)
                order = np.argsort(target, kind="stable")
                cuts = np.searchsorted(target[order], np.arange(parts + 1))
                full = np.flatnonzero(np.diff(cuts))
                if not len(full):
                    continue
                keys, owners = keys[order], classes[owners[order]]
                for some in np.array_split(full, max(1, len(full) // 64)):
                    columns = [pa.array(some.astype(np.int32)), *(pa.array([x[cuts[p] : cuts[p + 1]].tobytes() for p in some], pa.binary()) for x in (keys, owners))]
                    yield pa.RecordBatch.from_arrays(columns, names=["part", "keys", "classes"])

    return run


def _shared_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints that several classes hold, with those classes."""
    keys, classes = [], []
    for batch in batches:
        keys += [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(1)]
        classes += [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(2)]
    if not keys:
        return
    keys, classes = np.concatenate(keys), np.concatenate(classes)
    order = np.argsort(keys)
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    keys, classes = keys[shared], classes[order[shared]]
    order = np.lexsort((classes, keys))
    keys, classes = keys[order], classes[order]
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (classes[1:] == classes[:-1])
    keys, classes = keys[~again], classes[~again]
    same = keys[1:] == keys[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(keys) else np.zeros(0, bool)
    keys, classes = keys[shared].view(np.int64), classes[shared]
    for start in range(0, len(keys), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(keys[start : start + 100_000]), pa.array(classes[start : start + 100_000])], names=["key", "class"])


def _measure_sets(width: int):
    """Size and class of each document's shingle set, and the shingles of short ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                sets, places = shingle_sets(data, offsets, width)
                sizes = np.diff(places)
                kept = np.where(sizes <= SHORT_SET, sizes, 0)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(kept)), pa.int32()), pa.array(sets[np.repeat(sizes <= SHORT_SET, sizes)].view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(sizes.astype(np.int64)), pa.array(_class_ids(sets, places)), lists], names=["doc_id", "n_shingles", "class", "short"])

    return run


def _rare_shingles(measured: DataFrame, similarity: float) -> DataFrame:
    """Keys of short sets, one of which any two linked ones share: key, class, side.

    A key is one of a set's rarest shingles together with the sizes of both sets.
    `side` says whether the class has the smaller (1) or larger (2) size of the
    key; only classes of different sides can be linked by it.  It is 0 where both
    sizes are equal.
    """
    sets = measured.where(F.size("short") > 0).groupBy("class").agg(F.first("short").alias("short"))
    shingles = sets.select("class", F.size("short").alias("size"), F.explode("short").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = shingles.join(common, "shingle").groupBy("class", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    placed = ordered.select("class", "size", F.size("common").alias("shared"), F.posexplode("common").alias("place", "s"))
    # Shingles of this set alone come first in the order and need no key.
    rank = F.col("size") - F.col("shared") + F.col("place") + 1
    percent = round(similarity * 100)

    def linkable(other: Column) -> Column:
        overlap = F.ceil(percent * (F.col("size") + other) / (100 + percent) - 1e-9)
        # Equal sets are one class already, so sets of one size differ.
        return (overlap <= F.least("size", other - (other == F.col("size")).cast("int"))) & (rank <= F.col("size") - overlap + 1)

    sizes = F.sequence(F.ceil(F.col("size") * percent / 100 - 1e-9), F.least(F.floor(F.col("size") * 100 / percent + 1e-9), F.lit(SHORT_SET).cast("long")))
    keys = placed.select("class", "size", "s.shingle", F.explode(F.filter(sizes, linkable)).alias("other"))
    side = F.when(F.col("size") < F.col("other"), 1).when(F.col("size") > F.col("other"), 2).otherwise(0)
    keys = keys.select(F.xxhash64("shingle", F.least("size", "other"), F.greatest("size", "other")).alias("key"), "class", side.alias("side"))
    met = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("side").alias("low"), F.max("side").alias("high")).where("n > 1 and (high = 0 or low < high)")
    return keys.join(met, "key", "left_semi")


def _add_sketches(width: int):
    """Size and parity sketch (as 64-bit numbers) of each text, next to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                sets, places = shingle_sets(data, offsets, width)
                sizes = np.diff(places)
                bit = np.repeat(np.arange(end - first), sizes) * SKETCH_BITS + (sets % np.uint64(SKETCH_BITS)).astype(np.int64)
                flips = np.bincount(bit, minlength=(end - first) * SKETCH_BITS) & 1
                sketch = np.packbits(flips.astype(np.uint8)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(end - first + 1) * (SKETCH_BITS // 64), pa.int32()), pa.array(sketch))
                yield pa.RecordBatch.from_arrays([*(x.slice(first, end - first) for x in batch.columns), pa.array(sizes.astype(np.int64)), lists], names=["class", "text", "size", "sketch"])

    return run


def _verify(width: int, similarity: float):
    """Keep the pairs of texts whose shingle sets are similar enough."""
    percent = round(similarity * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                keys = []
                for column in rows.columns[2:]:
                    for _, _, data, offsets in text_pieces(column, 1 << 62):
                        sets, places = shingle_sets(data, offsets, width)
                        keys.append(np.repeat(np.arange(rows.num_rows, dtype=np.uint64), np.diff(places)) << np.uint64(48) | sets)
                count = lambda x: np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=rows.num_rows)
                shared = count(np.intersect1d(*keys, assume_unique=True))
                linked = (100 * shared >= percent * (count(keys[0]) + count(keys[1]) - shared)) & (shared > 0)
                yield pa.RecordBatch.from_arrays([x.filter(pa.array(linked)) for x in rows.columns[:2]], names=["a", "b"])

    return run


def link_similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents by chains of links between texts of similar shingle sets.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer than
    `width` words is one shingle.  Returns doc_id, n_shingles (distinct ones)
    and component_id, the smallest id that links lead to.

    Null and empty texts have no shingles, link with nothing and keep their own
    id.  Equal texts are always linked.  Other columns are ignored; repeated
    rows stay.  Ids are integers.  Between sets of up to `SHORT_SET` shingles every
    link is found for certain; beyond, a pair right at the threshold goes unseen
    with a chance of less than one in a million.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    folder = work_dir(spark, "jaccard")
    rows.mapInArrow(_measure_sets(width), "doc_id long, n_shingles long, class long, short array<long>").write.parquet(f"{folder}/measured")
    measured = spark.read.parquet(f"{folder}/measured")
    firsts = measured.where("class <> 0").groupBy("class").agg(F.min("doc_id").alias("first"))

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.select("text").mapInArrow(_deal_parts(parts, width, similarity), "part int, keys binary, classes binary")
    dealt.repartitionById(parts, F.col("part")).mapInArrow(_shared_parts, "key long, class long").withColumn("side", F.lit(0)).write.parquet(f"{folder}/shared")
    _rare_shingles(measured, similarity).write.mode("append").parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    wanted = firsts.join(shared.select("class").distinct(), "class").select("class", F.col("first").alias("doc_id"))
    texts = rows.join(wanted, "doc_id").dropDuplicates(["class"]).select("class", "text")
    texts.mapInArrow(_add_sketches(width), "class long, text string, size long, sketch array<long>").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    links = _verified(_hub_pairs(shared), texts, width, similarity).checkpoint()
    links = links.union(_verified(_open_pairs(shared, texts, connected_components(links), similarity), texts, width, similarity)).checkpoint()

    components = connected_components(links).withColumnRenamed("member", "class")
    grouped = firsts.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    named = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    by_class = grouped.join(named, "component").select("class", "component_id")
    return measured.join(by_class, "class", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _hub_pairs(shared: DataFrame) -> DataFrame:
    """Each class with one other: of the most connected classes of its parts, the one it shares most with."""
    weights = shared.groupBy("class").agg(F.count(F.lit(1)).alias("weight"))
    hubs = shared.join(weights, "class").groupBy("key").agg(F.max(F.struct("weight", "class"))["class"].alias("hub"))
    common = shared.join(hubs, "key").where("class <> hub").groupBy("class", "hub").agg(F.count(F.lit(1)).alias("n"))
    return common.groupBy(F.col("class").alias("a")).agg(F.max(F.struct("n", "hub"))["hub"].alias("b"))


def _open_pairs(shared: DataFrame, texts: DataFrame, components: DataFrame, similarity: float) -> DataFrame:
    """Pairs that share a part, are not connected yet, and that their sketches allow to be similar."""
    placed = shared.join(components.withColumnRenamed("member", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    still = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    members = placed.join(still, "key").join(texts.select("class", "size", "sketch"), "class")
    bits = [F.get("sketch", F.lit(i)).alias(f"s{i}") for i in range(SKETCH_BITS // 64)]
    a = members.select("key", "side", F.col("class").alias("a"), F.col("component").alias("ca"), F.col("size").alias("na"), *[x.alias(f"a{i}") for i, x in enumerate(bits)])
    opposite = F.when(F.col("side") == 0, 0).otherwise(3 - F.col("side"))
    b = members.select(F.col("key").alias("kb"), opposite.alias("opposite"), F.col("class").alias("b"), F.col("component").alias("cb"), F.col("size").alias("nb"), *[x.alias(f"b{i}") for i, x in enumerate(bits)])
    distance = sum((F.bit_count(F.col(f"a{i}").bitwiseXOR(F.col(f"b{i}"))) for i in range(SKETCH_BITS // 64)), F.lit(0))
    allowed = (1 - similarity) / (1 + similarity)
    near = (F.col("ca") < F.col("cb")) & (F.least("na", "nb") >= F.greatest("na", "nb") * (similarity - 1e-9)) & (distance <= (F.col("na") + F.col("nb")) * allowed + 1e-6)
    return a.join(b, (F.col("key") == F.col("kb")) & (F.col("side") == F.col("opposite")) & near).select("a", "b").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, width: int, similarity: float) -> DataFrame:
    text = texts.select("class", "text")
    both = pairs.join(text.toDF("a", "text_a"), "a").join(text.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_verify(width, similarity), "a long, b long")
