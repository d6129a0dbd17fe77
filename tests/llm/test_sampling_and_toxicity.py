"""Target resampling against a plain restatement, and toxicity on held-out texts.

All texts and labels that the tests build are made up.
"""

import hashlib
import math
import random
import zlib

import numpy as np
from brute_force import ALNUM, LOWER
from pyspark.sql import functions as F

from paymart.llm.queries import document_toxicity, documents_like_benchmark
from paymart.llm.target_resampling import draw_like_target, span_checksums
from paymart.llm.toxicity import fit_non_negative, score_toxicity, train_toxicity_model


def _drawn(texts: list, target: list, longest: int, min_words: int = 20) -> dict:
    """n_features, weight, score and rank of each document."""

    def buckets(text):
        words = ALNUM.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(x.encode()) % 10_000 for x in runs], len(words)

    own, wanted = np.zeros(10_000), np.zeros(10_000)
    for rows, total in ((texts, own), ([(0, t) for t in target], wanted)):
        for _, text in rows:
            np.add.at(total, buckets(text)[0], 1)
    out, eligible = {}, []
    for i, text in texts:
        found, words = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (own.sum() + 10_000) / ((own[b] + 1) * (wanted.sum() + 10_000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        even = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        out[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log(even)))
        eligible += [i] * (words >= min_words)
    order = sorted(eligible, key=lambda i: (-out[i][2], i))[: len(eligible) * 10 // 100]
    rank = {i: n for n, i in enumerate(order, 1)}
    return {i: (*x, rank.get(i)) for i, x in out.items()}


def test_checksums_of_spans():
    rng = np.random.default_rng(4)
    data = rng.integers(0, 256, 50_000).astype(np.uint8)
    starts = np.append(rng.integers(0, 40_000, 500), [0, 7, 9])
    ends = np.append(starts[:-3] + rng.integers(1, 300, 500), [50_000, 7 + 64, 10])
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]


def test_draw_as_by_plain_restatement(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["Apple", "pear", "plum-tree", "é2", "x" * rng.choice([3, 70, 200]), "12"])
    texts = [(i, " ".join(word() for _ in range(rng.randrange(60)))) for i in range(400)]
    texts += [(1000, None), (1001, ""), (1002, "\n-"), (1003, "ж" * 5000), *((2000 + i, "same words again " * 10) for i in range(50))]
    target = ["apple pear Apple", None, "12 12 é2"]
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string").repartition(4)
    items = spark.createDataFrame([(t,) for t in target], "text string")
    for longest in (1, 3):
        got = draw_like_target(documents, items, longest=longest).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == _drawn(texts, target, longest)
        assert len(got) == len(texts)
    assert draw_like_target(documents.limit(0), items).isEmpty()
    assert draw_like_target(documents, items.limit(0)).where("rank is not null").count() == len([1 for x in _drawn(texts, [], 1).values() if x[3]])


def test_benchmark_draw_over_tables(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    items = [r.text for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect()]
    got = {r.doc_id: tuple(r)[1:] for r in documents_like_benchmark(spark, odd).collect()}
    assert got == _drawn(rows, items, 1)


def test_toxic_texts_found_without_negative_labels(spark):
    rng = random.Random(6)
    plain = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    marked = lambda words: words + rng.choices(["vexing", "vexed", "grumbler"], k=3 + len(words) // 30)
    texts = [" ".join(marked(plain(rng.randrange(20, 300))) if i % 5 == 0 else plain(rng.randrange(20, 300))) for i in range(1500)]
    documents = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, ""), (-3, "?!")], "doc_id long, text string")
    # Half of the toxic texts are confirmed; the rest hides among unlabelled ones.
    labels = spark.createDataFrame([(i, 1) for i in range(0, 1500, 10)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = train_toxicity_model(documents, labels, prior=0.2)
    scores = {r.doc_id: r.score for r in score_toxicity(documents, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 5 == 0) for i in range(1500)]) > 0.98
    assert scores[-1] == scores[-2] == scores[-3] < 0.5
    alone = score_toxicity(documents.where("doc_id = 10"), model).first().score
    assert alone == scores[10]
    untaught = train_toxicity_model(documents, labels.limit(0))
    assert {r.score for r in score_toxicity(documents, untaught).collect()} == {0.5}
    assert score_toxicity(documents.limit(0), model).isEmpty()


def test_risk_never_rewards_negative_loss():
    # One feature marks toxic texts; unlabelled ones hold fewer of them than the prior says.
    toxic, other = np.ones((50, 1), np.float32), np.zeros((500, 1), np.float32)
    other[:10] = 1
    weights, bias = fit_non_negative(toxic, other, prior=0.3)
    assert np.isfinite(weights).all() and weights[0] + bias > 0 > bias


def test_toxicity_on_held_out_documents(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out and toxic is not null")
    assert scored.where(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) != 0).isEmpty()
    found = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.85 and found[0] < 0.02
