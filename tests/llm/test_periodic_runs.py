import random

from rinkhouse.llm.periodic_runs import lyndon_lengths, periodic_runs, runs_of
from tests.llm.helpers import by_id, documents


def _is_lyndon(word):
    return all(word < word[k:] for k in range(1, len(word)))


def _brute(words, min_length, min_repeats):
    """Every maximal stretch of equal words one period apart, unless a smaller period fits it."""
    found = []
    for p in range(1, len(words)):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            if j > i and n >= max(min_length, min_repeats * p) and not any(
                    all(words[i + t] == words[i + t + q] for t in range(n - q)) for q in range(1, p)):
                found.append((i, n, p))
            i = max(i + 1, j)
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng, size):
    words = []
    while len(words) < size:
        block = [rng.choice("abcdef"[:rng.choice([2, 3, 6])]) for _ in range(rng.randint(1, 12))]
        words += (block * rng.randint(1, 8))[:rng.randint(1, 60)]
    return words


def test_lyndon_lengths_equal_their_definition():
    rng = random.Random(1)
    for _ in range(500):
        ranks = [rng.randrange(3) for _ in range(rng.randint(1, 14))]
        longest = [max(e - i for e in range(i + 1, len(ranks) + 1) if _is_lyndon(ranks[i:e])) for i in range(len(ranks))]
        assert lyndon_lengths(ranks) == longest


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        words = _repetitive(rng, rng.choice([10, 60, 120]))
        for limits in ((24, 3), (1, 2), (10, 2), (8, 4), (25, 3)):
            assert runs_of(words, *limits) == _brute(words, *limits), (words, limits)


def test_documents(spark):
    rng = random.Random(3)
    texts = [" ".join(_repetitive(rng, 90)) for _ in range(40)]
    texts += [None, "", " \n", "one two", "the cat sat " * 30_000, texts[0], "A b\tc " * 9]
    found = by_id(periodic_runs(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
        runs = _brute(words, 24, 3) if len(words) < 1000 else [(0, len(words), 3)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_odd_rows(spark):
    clashing = documents(spark, ["a " * 30] * 2, [1, 1]).selectExpr("doc_id", "text", "1 as runs", "2 as collapsed")
    assert [(r.doc_id, r.collapsed) for r in periodic_runs(clashing).collect()] == [(1, "a"), (1, "a")]
    assert periodic_runs(documents(spark, [])).count() == 0
