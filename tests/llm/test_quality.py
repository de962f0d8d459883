import random

import numpy as np

from rinkhouse.llm import quality_model, text_rules
from tests.llm.helpers import by_id, documents


def _texts(n):
    rng = random.Random(8)
    word = lambda: rng.choice("the of and to in house garden river walking quickly green mountain idea letter".split())
    out = []
    for i in range(n):
        words = [word() for _ in range(rng.randint(60, 200))]
        if i % 5 == 0:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w + "###" for w in words]
        out.append(" ".join(words))
    return out


def test_model_learns_from_good_labels_only(spark):
    texts = _texts(400)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    weights = quality_model.fit(docs, labels)
    got = by_id(quality_model.score(docs, weights))
    right = sum((got[i].score >= 0.3) == (i % 5 > 0) for i in range(200, 400))
    assert right >= 196
    odd = documents(spark, [None, "", texts[1], texts[0]])
    scores = by_id(quality_model.score(odd, weights))
    assert scores[0].score == scores[1].score and all(0 <= r.score <= 1 for r in scores.values())
    kept = quality_model.keep_good(odd.withColumnRenamed("lang", "score"), weights)
    assert 2 in {r.doc_id for r in kept.collect()} and 3 not in {r.doc_id for r in kept.collect()}
    assert kept.columns == ["doc_id", "text", "score", "source", "n_chars"]
    assert not quality_model.fit(docs.limit(0), labels.limit(0)).any()


def test_loss_on_bad_documents_stays_real(spark, monkeypatch):
    """With too large a prior, the plain risk makes the estimated loss on bad documents negative."""
    texts = _texts(300)
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1) for i in range(300) if i % 5 == 0 and i % 2], "doc_id bigint, quality int")
    on_bad, risk = [], quality_model._total

    def noted(table, weights):
        sums = risk(table, weights)
        on_bad.append((sums[3] / sums[0] - 0.99 * sums[2] / sums[1], tuple(weights)))
        return sums
    monkeypatch.setattr(quality_model, "_total", noted)
    weights = quality_model.fit(docs, labels)
    assert min(x for x, _ in on_bad) < 0  # a step was tried that fits the good documents too well
    assert dict((w, x) for x, w in on_bad)[tuple(weights)] >= 0


def _brute_repeats(words):
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    return len({j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)})


def test_repeated_words_equal_brute_force():
    rng = random.Random(6)
    for _ in range(400):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        if rng.random() < 0.5:
            words = [str(i).encode() if rng.random() < 0.05 else w for i, w in enumerate(words)] + words
        assert text_rules.repeated_words(words) == _brute_repeats(words)


def test_js_distance():
    a, b = np.array([[1.0, 0, 3]]), np.array([[0.0, 5, 0]])
    assert text_rules.js_distance(a, 7 * a)[0] == 0 and abs(text_rules.js_distance(a, b)[0] - 1) < 1e-12


def test_verdicts(spark):
    texts = [t for i, t in enumerate(_texts(124)) if i % 5 or i < 5][:100] + [None, "", "one\none\n \n \né#", " ".join(f"w{i % 8}" for i in range(100))]
    got = by_id(text_rules.judge_texts(documents(spark, texts)))
    assert not got[0].kept and all(got[i].kept for i in range(1, 100))
    assert [(got[i].n_words, got[i].kept, got[i].base_failed) for i in (100, 101)] == [(0, False, True)] * 2
    r = got[102]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (3, 8, 1, 1, 0)
    assert got[103].n_repeat_words == 100 and got[103].base_failed
    assert text_rules.judge_texts(documents(spark, [])).count() == 0
