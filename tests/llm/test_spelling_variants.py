import random
import re
from collections import Counter

import numpy as np

from rinkhouse.llm.spelling_variants import Index, spelling_variants
from tests.llm.helpers import documents


def _near(w, v):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    if w == v or abs(len(w) - len(v)) > 1:
        return False
    p = 0
    while p < min(len(w), len(v)) and w[p] == v[p]:
        p += 1
    return w[p + (len(w) >= len(v)):] == v[p + (len(v) >= len(w)):]


def expected_variants(words, min_length, min_count, times):
    """The whole result by comparing each word with all others."""
    count = {w: n for w, n in Counter(words).items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in count if _near(w, v)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[w] = best if best and count[best] >= times * count[w] else None
    def root(w):
        while form[w]:
            w = form[w]
        return w
    return {(w, form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def _words(rng, letters, sizes, n):
    base = ["".join(rng.choice(letters) for _ in range(rng.choice(sizes))) for _ in range(n)]
    words = []
    for w in base:
        words += [w] * rng.choice([1, 2, 30, 300])
        for _ in range(rng.randint(0, 6)):
            k = rng.randrange(len(w))
            other = rng.choice([w[:k] + w[k + 1:], w[:k] + rng.choice(letters) + w[k:], w[:k] + rng.choice(letters) + w[k + 1:]])
            words += [other] * rng.choice([1, 2, 3, 25])
    return words


def test_index_finds_each_single_error_after_an_exact_start():
    rng = random.Random(1)
    for _ in range(100):
        words = sorted({"".join(rng.choice("abé"[:rng.choice([1, 2, 3])]) for _ in range(rng.randint(1, 7))) for _ in range(50)})
        index, exact = Index(words), [rng.randint(0, len(w)) for w in words]
        a, b = index.one_error(words, np.array(exact))
        assert {(words[i], index.words[j]) for i, j in zip(a, b)} == {
            (w, v) for w, e in zip(words, exact) for v in words if w[:e] == v[:e] and len(v) >= e and _near(w[e:], v[e:])}


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    words = _words(rng, "abcé", [7, 8, 9, 12, 30], 60) + _words(rng, "ab", [7, 8], 30) + ["short", "lonelyword"]
    rng.shuffle(words)
    texts = [rng.choice([" ", "1", ", "]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    texts[0] = texts[0].upper().replace("É", "é")
    found = {tuple(r) for r in spelling_variants(documents(spark, [None, "", *texts])).collect()}
    assert found == expected_variants(re.findall("[a-zà-ÿ]+", " ".join(texts).lower()), 7, 2, 10)


def test_odd_rows(spark):
    clashing = documents(spark, ["another another", "another"], [1, 1]).selectExpr("doc_id", "text", "1 as word", "2 as n", "3 as form")
    assert [tuple(r) for r in spelling_variants(clashing).collect()] == [("another", None, "another", 3, 0, None)]
    assert spelling_variants(documents(spark, [])).count() == 0
    assert spelling_variants(documents(spark, [None, "x" * 20_000 + " " + "x" * 20_000])).count() == 1
