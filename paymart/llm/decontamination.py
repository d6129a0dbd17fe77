"""Find benchmark passages in training documents.

A passage is `WINDOW` consecutive words of a benchmark item, or all words of a
shorter item.  Documents and items are reduced to fingerprints by winnowing:
of each `WINDOW - GRAM + 1` neighbouring runs of `GRAM` words only the one with
the smallest hash is kept.  Equal passages keep the same run, so every shared
passage meets in a join of the few kept hashes.  Hits are then extended: around
each shared run the words themselves are compared with the benchmark's.

Everything is DataFrame functions.  Arrays are exploded with `explode_outer`:
for `explode` Spark adds a filter on the array's size below the steps that
build it, which would split the text again for every word.  A word is a run of digits, letters and
characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, GRAM = 10, 5
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))


def _run_hash(hashes: Column, length: int):
    """For a position in the word hashes, the hash of the run that starts there."""
    return lambda x, i: F.xxhash64(x, *[F.get(hashes, i + F.lit(k)) for k in range(1, length)])


def _mark(short: int):
    return lambda x: F.struct(F.lit(short).alias("short"), x.alias("hash"))


def _span(length: int):
    return lambda i: F.struct(i.alias("start"), F.lit(length).alias("length"))


def _place_if_shared(length: int):
    """The position of a run whose hash is among those shared with short items."""
    run = _run_hash(F.col("hashes"), length)
    return lambda x, i: F.when(F.array_contains(f"shared{length}", run(x, i)), i)


def _head(array: Column, dropped: int) -> Column:
    """The array without its last elements."""
    return F.slice(array, 1, F.greatest(F.size(array) - dropped, F.lit(0)))


def _with_runs(rows: DataFrame) -> DataFrame:
    """Add run hashes `grams` and, of each window's runs, the smallest: `kept`."""
    hashed = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    grams = hashed.withColumn("grams", F.transform(_head(F.col("hashes"), GRAM - 1), _run_hash(F.col("hashes"), GRAM)))
    span = WINDOW - GRAM + 1
    least = lambda x, i: F.least(x, *[F.get("grams", i + F.lit(k)) for k in range(1, span)])
    return grams.withColumn("kept", F.array_distinct(F.transform(_head(F.col("grams"), span - 1), least)))


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Words of each document that stand in a passage of a benchmark item.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a passage),
    n_items, items (ids as sorted strings), spans ([start, end) in words, one
    for each occurrence) and contaminated (n_hit > 0).

    Null and empty texts have no words and match nothing, on either side; an
    empty benchmark finds nothing.  Items without id find passages but aren't
    listed.  Different texts under one id, or without id, are judged apart.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    text = F.col(text_column).cast("string")
    # An id and its text's hash name a document, since ids can be null or repeated.
    rows = documents.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash")).alias("doc_id"), text.alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).cast("string").alias("text")).select("item", _words("text").alias("words")).where("size(words) > 0")
    long_items = items.where(F.size("words") >= WINDOW)
    short_items = items.where(F.size("words") < WINDOW)
    lengths = sorted(r[0] for r in short_items.select(F.size("words")).distinct().collect())

    # Fingerprints: (words in the whole passage if it is a short one, else 0; hash).
    fingerprints = _with_runs(long_items).select(F.lit(0).alias("short"), F.explode_outer("kept").alias("hash"))
    short_items = short_items.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    for n in lengths:
        own = short_items.where(F.size("words") == n).select(F.lit(n).alias("short"), F.xxhash64(*[F.get("hashes", F.lit(k)) for k in range(n)]).alias("hash"))
        fingerprints = fingerprints.union(own)
    fingerprints = fingerprints.distinct()

    runs = _with_runs(rows.where("text is not null").withColumn("words", _words("text")))
    found = [F.transform("kept", _mark(0))]
    for n in lengths:
        whole = F.transform(_head(F.col("hashes"), n - 1), _run_hash(F.col("hashes"), n))
        found.append(F.transform(F.array_distinct(whole), _mark(n)))
    marks = runs.select("doc_id", F.explode_outer(F.concat(*found) if lengths else found[0]).alias("mark")).select("doc_id", "mark.*")
    hits = marks.join(fingerprints, ["short", "hash"]).groupBy("doc_id").agg(F.collect_set(F.struct("short", "hash")).alias("hits"))

    # Extend: passages that can hold a shared run start up to WINDOW - GRAM words before it.
    close = _with_runs(rows.join(hits, "doc_id").withColumn("words", _words("text")))
    shared = lambda n: F.transform(F.filter("hits", lambda h: h["short"] == n), lambda h: h["hash"])
    close = close.withColumn("shared", shared(0)).withColumn("at", F.filter(F.transform("grams", lambda x, i: F.when(F.array_contains("shared", x), i)), lambda i: i.isNotNull()))
    starts = F.flatten(F.transform("at", lambda i: F.sequence(F.greatest(i - (WINDOW - GRAM), F.lit(0)), i)))
    spans = [F.transform(F.filter(F.array_distinct(starts), lambda i: i + WINDOW <= F.size("words")), _span(WINDOW))]
    for n in lengths:
        close = close.withColumn(f"shared{n}", shared(n))
        own = F.transform(_head(F.col("hashes"), n - 1), _place_if_shared(n))
        spans.append(F.transform(F.filter(own, lambda i: i.isNotNull()), _span(n)))
    passage = lambda start, length: F.array_join(F.slice("words", start + 1, length), " ")
    tried = close.select("doc_id", F.explode_outer(F.transform(F.concat(*spans), lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"), passage(s["start"], s["length"]).alias("passage")))).alias("s")).select("doc_id", "s.*")

    size = F.least(F.size("words"), F.lit(WINDOW))
    passages = items.select("item", F.explode_outer(F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda i: F.struct(size.alias("length"), passage(i, size).alias("passage")))).alias("p")).select("item", "p.*").distinct()
    matched = tried.join(passages.select("length", "passage").distinct(), ["length", "passage"], "left_semi").checkpoint()

    ordered = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["upto"]), F.lit(0))).alias("n"), F.greatest(s["end"], a["upto"]).alias("upto")), lambda a: a["n"])
    by_document = matched.groupBy("doc_id").agg(ordered.alias("spans")).withColumn("n_hit", covered.cast("long"))
    by_item = matched.select("doc_id", "length", "passage").distinct().join(passages, ["length", "passage"]).groupBy("doc_id").agg(F.array_sort(F.collect_set("item")).alias("items"))

    counted = rows.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    result = counted.join(by_document.join(by_item, "doc_id", "left"), "doc_id", "left")
    no_items = F.array().cast("array<string>")
    return result.select(
        F.col("doc_id.id").alias("doc_id"),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.size(F.coalesce("items", no_items)).cast("long").alias("n_items"),
        F.coalesce("items", no_items).alias("items"),
        "spans",
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
