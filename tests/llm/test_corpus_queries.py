"""Every column of the corpus queries against plain Python over whole tables."""

import hashlib
import re
import zlib

import pytest
from brute_force import contamination, kept_words, similar_groups, text_counts
from pyspark.sql import functions as F

from paymart.llm import queries
from paymart.llm.decontamination import find_contamination


@pytest.fixture(scope="module")
def rows(spark, odd):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _crc(text):
    return zlib.crc32(text.encode())


def _by_id(found, columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in found.collect()}


def test_token_digests(spark, odd, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.byte_bpe_file())
    want = {}
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[i] = len(ids), _sha(",".join(map(str, ids))), _sha(tokenizer.decode(ids, skip_special_tokens=False))
    assert _by_id(queries.token_round_trip(spark, odd), ["n_tokens", "ids_sha256", "decoded_sha256"]) == want


def test_contamination_digests(spark, odd, rows):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    want = {i: (words, hit, len(found), _sha(",".join(found)), hit > 0) for i, (words, hit, found) in contamination(dict(rows), items).items()}
    assert _by_id(queries.benchmark_contamination(spark, odd), ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]) == want


def test_kept_text_digests(spark, odd, rows):
    kept = kept_words(dict(rows), 50)
    want = {i: (text_counts(t)[0], kept[i][0], _sha(kept[i][1])) for i, t in rows}
    assert _by_id(queries.repeated_passages(spark, odd), ["n_words", "n_removed", "kept_sha256"]) == want


def test_rule_columns(spark, odd, rows):
    found = queries.quality_rules(spark, odd)
    counts = {i: text_counts(t) for i, t in rows}
    want = {i: (*c, c[0] < 50 or 100 * c[4] > 50 * c[0]) for i, c in counts.items()}
    assert _by_id(found, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]) == want
    assert found.where("base_failed and kept").isEmpty() and found.where("kept is null").isEmpty()


def test_language_columns(spark, odd, rows):
    known = {r.lang for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang").distinct().collect()}
    found = {r.doc_id: r for r in queries.document_languages(spark, odd).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: _crc(str(i)) % 4 == 2 for i, _ in rows}
    for i, text in rows:
        assert (found[i].lang_pred == "und") == (not re.search(r"[^\W\d_]", text or "")) and 0 <= found[i].score <= 1
    assert {r.lang_pred for r in found.values()} <= known | {"und"}


@pytest.mark.parametrize(("query", "least"), [(queries.document_quality, queries.GOOD_TEXT), (queries.document_toxicity, queries.TOXIC_TEXT)])
def test_classifier_columns(spark, odd, rows, query, least):
    found = {r.doc_id: r for r in query(spark, odd).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: _crc(str(i)) % 5 == 0 for i, _ in rows}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= least) for r in found.values())


def test_shard_columns(spark, odd, rows):
    found = queries.shuffled_shards(spark, odd).collect()
    want = {i: (len((t or "").encode()) + 8, _crc(t or ""), "rows", None) for i, t in rows}
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in found} == want and len(found) == len(rows)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(24)]
    assert all(x == list(range(len(x))) for x in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_group_columns(spark, odd, rows):
    assert _by_id(queries.similar_documents(spark, odd), ["n_shingles", "component_id"]) == similar_groups(dict(rows))


def test_texts_under_one_id_judged_apart(spark):
    # Made-up texts; the long one holds the item.
    item = "one two three four five six seven eight nine ten eleven"
    texts = [(1, "short text"), (1, f"so {item} ends"), (None, f"{item}!"), (None, "other"), (None, None)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = find_contamination(documents, benchmark).orderBy(F.col("doc_id").asc_nulls_last(), "n_words").collect()
    assert [(r.doc_id, r.n_words, r.n_hit) for r in found] == [(1, 2, 0), (1, 13, 11), (None, 0, 0), (None, 1, 0), (None, 11, 11)]
