"""The corpus operators over a folder of tables, as functions of (spark, tables).

The folder holds one Parquet table a name: `documents` (doc_id, text, lang),
`labels` (doc_id, quality, toxic) and `benchmark` (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm.bpe import decode_documents, encode_documents
from paymart.llm.decontamination import find_contamination
from paymart.llm.jaccard_join import link_similar_documents
from paymart.llm.language_id import predict_language, train_language_model
from paymart.llm.perplexity_rules import apply_quality_rules
from paymart.llm.quality_classifier import score_quality, train_quality_model
from paymart.llm.secret_scan import scan_secrets
from paymart.llm.shard_shuffle import write_shards
from paymart.llm.substring_dedup import remove_repeated_passages
from paymart.llm.target_resampling import draw_like_target
from paymart.llm.toxicity import score_toxicity, train_toxicity_model
from paymart.session import work_dir

SHARDS = 24
GOOD_TEXT = 0.3
TOXIC_TEXT = 0.5


def byte_bpe_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(_table(spark, tables, "documents"), byte_bpe_file())
    decoded = decode_documents(encoded, byte_bpe_file())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once passages that earlier documents hold are cut."""
    kept = remove_repeated_passages(_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Word and line counts, perplexity and verdict of every document."""
    judged = apply_quality_rules(_table(spark, tables, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, tables, "documents")
    held_out = _fold(4) == 2
    model = train_language_model(documents.where(~held_out))
    return predict_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that each document is a good text, learnt from four fifths of the labelled ones."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, tables, "labels").where(~held_out).select("doc_id", "quality")
    model = train_quality_model(documents, labels)
    return score_quality(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_TEXT).cast("int").alias("predicted"))


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document after a full shuffle into shards of equal row counts."""
    written = write_shards(_table(spark, tables, "documents"), work_dir(spark, "shards"), SHARDS, "doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return link_similar_documents(_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Strings in documents that look like credentials, and which ones are."""
    return scan_secrets(_table(spark, tables, "documents"))


def documents_like_benchmark(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    drawn = draw_like_target(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Chance that each document is toxic, learnt from the toxic ones in four fifths of the rows."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    held_out = _fold(5) == 0
    labels = _table(spark, tables, "labels").where(~held_out).select("doc_id", "toxic")
    model = train_toxicity_model(documents.where(~held_out), labels)
    return score_toxicity(documents, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_TEXT).cast("int").alias("predicted"))
