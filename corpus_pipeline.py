"""Prepare a table of documents for training a language model.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps; the
last returns their tokens.  `docs` is a stored table, which several scans read in
the same order.  `run` writes each result as Parquet and reads it
again for the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.bpe import decode_documents, encode_documents
from paymart.llm.decontamination import find_contamination
from paymart.llm.jaccard_join import link_similar_documents
from paymart.llm.language_id import keep_known_languages, train_language_model
from paymart.llm.queries import byte_bpe_file
from paymart.llm.secret_scan import mask_secrets, scan_secrets
from paymart.session import work_dir

def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones teach."""
    return keep_known_languages(docs, train_language_model(docs))


def _number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that numbers their rows, since a doc_id can be null or repeated; and its name.

    Numbers follow from a row's place in the stored table, so every scan gives
    the same ones and the table needs no numbered copy.
    """
    number = "_row"
    while number in docs.columns:
        number += "_"
    return docs.withColumn(number, F.monotonically_increasing_id()), number


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or any if none has an id."""
    rows, number = _number_rows(docs)
    groups = link_similar_documents(rows, number).withColumnsRenamed({"doc_id": number, "component_id": "group"}).drop("n_shingles")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", number)
    first = rows.select(number, "doc_id").join(groups, number).groupBy("group").agg(F.min(order)[number].alias(number)).select(number)
    return rows.join(first, number, "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows, number = _number_rows(docs)
    found = find_contamination(rows, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), number)
    return rows.join(found.where("contaminated").select(F.col("doc_id").alias(number)), number, "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    rows, number = _number_rows(docs)
    return mask_secrets(rows, scan_secrets(rows, number), number).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the number of bytes they decode to."""
    decoded = decode_documents(encode_documents(docs, byte_bpe_file()), byte_bpe_file())
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.octet_length("decoded_text").alias("n_bytes"))


STAGES = [
    ("language", keep_languages),
    ("near copies", drop_near_copies),
    ("benchmark", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
