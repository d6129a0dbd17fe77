"""The language model of word pairs against a plain version.  All texts that the tests build are made up."""

import collections
import math
import random

import numpy as np
import pytest

from paymart.llm import perplexity_rules as rules
from paymart.llm.text_arrays import BYTE_BASE, LOWER_BYTE_CODES, stretch_hashes


def _slot(word):
    data = np.frombuffer(word.encode(), np.uint8)
    return int(stretch_hashes(LOWER_BYTE_CODES[data], np.array([0]), np.array([len(data)]), BYTE_BASE)[0] >> np.uint64(64 - rules.SLOT_BITS))


def _discounts(counts):
    n = [max(sum(c == i for c in counts), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    limit = lambda x, most: min(max(x, 0.1), most)
    return [0, limit(1 - 2 * y * n[1] / n[0], 0.95), limit(2 - 3 * y * n[2] / n[1], 1.9), limit(3 - 4 * y * n[3] / n[2], 2.9)]


def _plain_scores(texts):
    """Each text's mean log perplexity by modified Kneser-Ney over all texts, a pair's count being that of the others."""
    own = [collections.Counter(zip(w, w[1:], strict=False)) for w in ([_slot(x) for x in (t or "").split()] for t in texts)]
    count = sum(own, collections.Counter())
    total, kinds, ends = collections.Counter(), collections.defaultdict(list), collections.Counter()
    for (a, b), n in count.items():
        total[a] += n
        kinds[a].append(n)
        ends[b] += 1
    taken, lower = _discounts(count.values()), _discounts(ends.values())
    spare = sum(lower[min(n, 3)] for n in ends.values())
    single = {b: (n - lower[min(n, 3)] + spare / rules.SLOTS) / len(count) for b, n in ends.items()}

    def chance(a, b, n):
        return max(n - taken[min(n, 3)], 0) / total[a] + sum(taken[min(k, 3)] for k in kinds[a]) / total[a] * single[b]

    return [-sum(n * math.log(chance(*p, count[p] - n)) for p, n in c.items()) / sum(c.values()) if c else None for c in own]


@pytest.mark.parametrize("block", [rules.BLOCK_PAIRS, 1])
def test_perplexity_as_by_plain_counting(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(rules, "BLOCK_PAIRS", block)
    rng = random.Random(3)
    words = ["The", "the", "река", "и", "море", "x", "y,", "z", "日本", "語"]
    texts = [" ".join(rng.choices(words, range(10, 0, -1), k=rng.randrange(60))) for _ in range(60)] + [None, "", "one", "same same same", "unseen words", "unseen words"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'a' as lang").write.parquet(f"{scratch}/texts")
    got = {r.doc_id: r.log_perplexity for r in rules.apply_quality_rules(spark.read.parquet(f"{scratch}/texts")).collect()}
    want = _plain_scores(texts)
    assert len(got) == len(texts)
    assert [got[i] is None for i in range(len(texts))] == [w is None for w in want]
    assert [got[i] for i, w in enumerate(want) if w is not None] == pytest.approx([w for w in want if w is not None], rel=1e-4)


def test_shuffled_words_score_worse(spark, sf001, scratch):
    rng = random.Random(4)
    texts = [(r.doc_id, r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect() if r.text and len(r.text.split()) > 80]
    mixed = [(-1 - i, " ".join(rng.sample(words, len(words))), lang) for i, text, lang in rng.sample(texts, 100) if (words := text.split())]
    spark.createDataFrame(texts + mixed, "doc_id long, text string, lang string").write.parquet(f"{scratch}/texts")
    got = {r.doc_id: r.log_perplexity for r in rules.apply_quality_rules(spark.read.parquet(f"{scratch}/texts")).collect()}
    worse = sum(got[i] > got[-1 - i] for i, _, _ in mixed)
    assert worse >= 95
