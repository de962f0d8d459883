import functools
import itertools
import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rinkhouse.llm import language_model
from rinkhouse.session import checkpoint_root
from tests.llm.helpers import by_id, documents


def _texts(n):
    rng = random.Random(9)
    out = []
    for _ in range(n):
        words, w = [], 0
        for _ in range(rng.randint(0, 30)):
            w = (w * 3 + rng.choice([0, 1, 1, 2])) % 11 if rng.random() < 0.95 else rng.randint(11, 60)
            words.append(f"W{w}")
        out.append(" ".join(words))
    return out


def _plain_model(texts, order):
    """P(word | context) by the plain recursive definition; ``None`` stands before and after a text."""
    counts = [Counter() for _ in range(order + 1)]
    for t in texts:
        tokens = [None] * (order - 1) + t.lower().split() + [None]
        for size in range(1, order + 1):
            counts[size].update(tuple(tokens[i - size + 1:i + 1]) for i in range(order - 1, len(tokens)))
    total, words = sum(counts[1].values()), len(counts[1])
    factors = [language_model.good_turing(Counter(c.values())) for c in counts]

    @functools.cache
    def context(h):
        after = {g[-1]: n for g, n in counts[len(h) + 1].items() if g[:-1] == h}
        n = sum(after.values()) + 1
        kept = {w: (c * factors[len(h) + 1][c - 1] if c <= 5 else c) / n for w, c in after.items()}
        return kept, (1 - sum(kept.values())) / (1 - sum(chance(w, h[1:]) for w in after))

    def chance(w, h):
        if not h:
            return (counts[1][(w,)] + 1) / (total + words + 1)
        kept, left = context(h)
        return kept[w] if w in kept else left * chance(w, h[1:])
    return counts[1], chance


@pytest.mark.parametrize("share,order", [(2 ** -17, 3), (0.01, 3), (2, 3), (0.01, 2), (0.01, 4)])
def test_scores(spark, monkeypatch, share, order):
    monkeypatch.setattr(language_model, "KNOWN_SHARE", share)
    texts = _texts(150)
    model = language_model.fit(documents(spark, texts), order=order)
    counts, chance = _plain_model(texts, order)
    n, v = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (n, v)
    new = texts[:20] + ["w1 w2 unseen w3", "w3 w3 w3 w3 w7 w60", "", None]
    got = by_id(language_model.score(documents(spark, new), model))
    for i, t in enumerate(new):
        tokens = [*(t or "").lower().split(), None]
        padded = [None] * (order - 1) + tokens
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), sum((w,) in counts for w in tokens))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w,] + 1) / (n + v + 1)) for w in tokens), abs_tol=1e-9)
        assert math.isclose(got[i].score, sum(math.log10(chance(w, tuple(padded[j:j + order - 1]))) for j, w in enumerate(tokens)), abs_tol=1e-8)
    assert sum(got[i].score for i in range(20)) > sum(got[i].base_score for i in range(20))
    for context in ("w1", "w1 w2", "w60 w60", "neverseen w1"):  # the next word is a known one, the end, or a new word
        h = ([None] * order + context.split())[1 - order:]
        assert abs(sum(chance(w, tuple(h)) for w in [*(w for w, in counts), "neverseen"]) - 1) < 1e-9


def test_rare_words_have_n_grams_of_their_own(spark):
    model = language_model.fit(documents(spark, [f"first{i} last{i} born{i}" for i in range(20_000)]))
    got = by_id(language_model.score(documents(spark, ["first5 last5 born5", "first5 last6 born5", "first5 last5 born6"]), model))
    assert got[0].score > max(got[1].score, got[2].score) + 1


def test_n_grams_take_less_room_than_their_texts(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)]  # made up for the test
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(400)]

    def stored_bytes():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored_bytes()
    language_model.fit(documents(spark, texts))
    assert 0 < stored_bytes() - before < sum(map(len, texts))


def test_a_corpus_scores_its_own_texts(spark):
    docs = documents(spark, [*_texts(150), None, ""])
    learn = F.col("doc_id") % 7 != 2
    own = by_id(language_model.score(None, language_model.fit(docs, learn=learn, key="doc_id")))
    other = by_id(language_model.score(docs, language_model.fit(docs.where(learn))))
    assert own.keys() == other.keys() and len(own) == 152
    for i, row in own.items():
        assert (row.n_tokens, row.n_known) == (other[i].n_tokens, other[i].n_known)
        assert math.isclose(row.base_score, other[i].base_score) and math.isclose(row.score, other[i].score)


def test_scoring_keeps_no_table_of_n_grams(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(300)]  # made up for the test
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(400)]

    def stored_bytes():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet"))
    before, docs = stored_bytes(), documents(spark, texts)
    assert language_model.score(None, language_model.fit(docs, key="doc_id")).count() == 400
    assert stored_bytes() - before < sum(map(len, texts)) / 3


def test_discounts_lie_between_zero_and_one():
    assert all(0 < f < 1 for f in language_model.good_turing({1: 1000, 2: 400, 3: 220, 4: 140, 5: 100, 6: 75}))
    for counts in itertools.product((0, 3), repeat=6):
        assert all(0 < f < 1 for f in language_model.good_turing(dict(enumerate(counts, 1))))


def test_odd_tables(spark):
    empty = language_model.fit(documents(spark, []))
    assert math.isfinite(language_model.score(documents(spark, ["a b"]), empty).first().score)
    model = language_model.fit(documents(spark, [None, "", "a b a"]))
    rows = language_model.score(documents(spark, ["a", "a", None, None], [1, 1, 2, None]), model).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 1), (1, 2), (2, 1)]
    assert language_model.score(documents(spark, []), model).count() == 0
