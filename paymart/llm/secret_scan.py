"""Find credentials in documents, and tell them from strings that only look alike.

A candidate is a run of 16 or more characters of keys and tokens with a digit
in it; a word can hold several.  A random forest judges each one by its length, the changes between
kinds of characters, the share that consists of the corpus's own words, signs
of a path or address, and the words before it.  It learns from labelled
findings; `label_by_format` labels those whose form leaves no doubt.

Everything is DataFrame functions and Spark's own machine learning.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Starts only where a run starts, so that long runs are read once.  "=" counts only as padding at the end.
CANDIDATE = r"(?<![A-Za-z0-9_+/.~-])(?=[A-Za-z_+/.~-]*[0-9])[A-Za-z0-9_+/.~-]{16,}(?:={1,2}(?![A-Za-z0-9_+/.@~=-]))?"
#: The last name before a candidate, with the marks between them.
NAME_BEFORE = r"[A-Za-z0-9_.-]*[A-Za-z0-9][^A-Za-z0-9]*$"
SPACE = r"[\x20\x09-\x0D]+"
#: Words that name a credential.
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|passphrase|pwd|api_?-?key|access_?-?key|private_?-?key|auth|credential|bearer)"
#: A word counts as the corpus's own from this share of the different texts on, and from two.
DICTIONARY_SHARE = 0.001
#: What stands before the password in scheme://user:password@host.
LOGIN = r"""//[^/@"',;]*:$"""
MASK = "[SECRET]"
FEATURES = ["length", "digits", "capitals", "changes", "pronounced", "variety", "known", "slashes", "dots", "address", "named", "assigned", "quoted"]


def find_candidates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All candidates with their features: doc_id, place (in words), nth (in the word, from 0), candidate, before, and `FEATURES`.

    `before` is the last name in the same word, or else the three words before.

    Null and empty texts have none.  Repeated rows repeat their candidates.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    close = rows.where(F.col("text").rlike(CANDIDATE)).checkpoint().withColumn("words", F.split("text", SPACE))
    near = lambda i, k: F.coalesce(F.get("words", i - k), F.lit(""))
    mark = lambda w, i: F.struct(i.alias("place"), w.alias("word"), F.concat_ws(" ", near(i, 3), near(i, 2), near(i, 1)).alias("words_before"))
    words = close.select("doc_id", F.explode(F.filter(F.transform("words", mark), lambda s: s["word"].rlike(CANDIDATE))).alias("s")).select("doc_id", "s.*")
    # The gaps lie before, between and after the candidates of a word.
    cut = words.select("doc_id", "place", "words_before", F.split("word", CANDIDATE).alias("gaps"), F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0)).alias("all"))
    each = cut.select("doc_id", "place", "words_before", "gaps", "all", F.posexplode("all").alias("nth", "candidate"))
    lead = F.concat(F.coalesce(F.get("all", F.col("nth") - 1), F.lit("")), F.get("gaps", F.col("nth")))
    found = each.select("doc_id", "place", "nth", "candidate", "words_before", lead.alias("lead"), F.get("gaps", F.col("nth") + 1).alias("after"))
    name = F.regexp_extract("lead", NAME_BEFORE, 0)
    found = found.withColumn("before", F.when(name != "", name).otherwise(F.concat_ws(" ", "words_before", "lead")))

    # The corpus's own words, as all its different texts use them outside of candidates.  Each text also counts as "".
    prose = F.lower(F.regexp_replace("text", CANDIDATE, " "))
    used = rows.where("text is not null").select(F.array_sort(F.array_distinct(F.regexp_extract_all(prose, F.lit("[a-z]{3,}"), F.lit(0)))).alias("parts"))
    texts = used.groupBy(F.xxhash64("parts").alias("text")).agg(F.first("parts").alias("parts"))
    uses = texts.select(F.explode(F.concat("parts", F.array(F.lit("")))).alias("part")).groupBy("part").count().checkpoint()
    least = max(2, math.ceil(DICTIONARY_SHARE * (uses.where("part = ''").agg(F.sum("count")).first()[0] or 0)))
    dictionary = uses.where((F.col("part") != "") & (F.col("count") >= least)).select("part", F.lit(1).alias("own"))
    candidates = found.select("candidate").distinct()
    parts = candidates.select("candidate", F.explode_outer(F.regexp_extract_all(F.lower("candidate"), F.lit("[a-z]{3,}"), F.lit(0))).alias("part"))
    known = parts.join(dictionary, "part").groupBy("candidate").agg(F.sum(F.length("part")).alias("known_length"))

    size, c = F.length("candidate"), "candidate"
    password = F.col("lead").rlike(LOGIN) & F.col("after").startswith("@")
    # A key can also stand alone before the host: https://key@host.
    address = (F.col("after").startswith("@") & ~F.col(c).startswith("//")) | F.col("lead").endswith("@")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    return found.join(known, "candidate", "left").select(
        "doc_id",
        "place",
        "nth",
        "candidate",
        "before",
        size.cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])").alias("changes"),
        share("(?i)[bcdfghjklmnpqrstvwxz](?=[aeiouy])").alias("pronounced"),
        (F.size(F.array_distinct(F.split(c, ""))) / size).alias("variety"),
        (F.coalesce("known_length", F.lit(0)) / size).alias("known"),
        F.regexp_count(c, F.lit("/")).cast("double").alias("slashes"),
        F.regexp_count(c, F.lit("[.]")).cast("double").alias("dots"),
        (address & ~password).cast("double").alias("address"),
        (F.col("before").rlike(CREDENTIAL_WORDS) | password).cast("double").alias("named"),
        F.col("before").rlike(r"[=:]>?[\\\"'` ]*$").cast("double").alias("assigned"),
        F.col("before").rlike("[\"'`]$").cast("double").alias("quoted"),
    )


def label_by_format(findings: DataFrame) -> DataFrame:
    """Add `label`: 1 for random values assigned to a credential's name or given as a login's password, 0 for addresses, paths and numbers, else null."""
    random = F.col("candidate").rlike("^[A-Za-z0-9_+/-]{20,}=*$") & (F.col("changes") > 0.15) & (F.col("known") <= 0.6)
    sure = random & (F.col("named") == 1) & (F.col("assigned") == 1)
    path = (F.col("slashes") >= 2) & (F.col("changes") <= 0.15)
    harmless = (F.col("address") == 1) | (F.col("digits") + F.col("dots") / F.col("length") > 0.9) | path | (F.col("known") > 0.6)
    return findings.withColumn("label", F.when(sure, 1.0).when(harmless, 0.0))


def train_secret_filter(labelled: DataFrame, trees: int = 20) -> RandomForestClassificationModel | None:
    """Fit the forest on all labelled findings; None unless both labels occur."""
    chosen = labelled.where("label is not null")
    if chosen.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=3, featuresCol="features", labelCol="label")
    return forest.fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(chosen).select("features", "label"))


def scan_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Judge every candidate in every whole text: doc_id, place, nth, candidate, before, chance and is_secret.

    `labelled` holds findings with a label (1 secret, 0 not); without it the
    ones that `label_by_format` is sure of are taken.  If no forest can be
    learnt because one label is missing, chance is null and the format decides.
    """
    findings = label_by_format(find_candidates(documents, id_column, text_column)).checkpoint()
    model = train_secret_filter(findings if labelled is None else labelled)
    if model is None:
        return findings.select("doc_id", "place", "nth", "candidate", "before", F.lit(None).cast("double").alias("chance"), (F.coalesce("label", F.lit(0.0)) == 1).alias("is_secret"))
    judged = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(findings))
    chance = vector_to_array("probability")[1]
    return judged.select("doc_id", "place", "nth", "candidate", "before", chance.alias("chance"), (chance >= threshold).alias("is_secret"))


def mask_secrets(documents: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, all columns and rows, with each found secret replaced by a mark."""
    longest_first = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate"))))
    secrets = findings.where("is_secret").groupBy(F.col("doc_id").alias("_found_in")).agg(longest_first.alias("_secrets"))
    joined = documents.join(secrets, F.col(id_column) == F.col("_found_in"), "left")
    masked = F.aggregate("_secrets", F.col(text_column), lambda text, s: F.replace(text, s["candidate"], F.lit(MASK)))
    return joined.withColumn(text_column, F.coalesce(masked, F.col(text_column))).select(*documents.columns)
