import random

from rinkhouse.llm.repeated_spans import anchors, remove_repeats
from tests.llm.helpers import by_id, documents


def _brute(texts, length):
    """Kept bytes of each text, by looking up every window."""
    first, out = {}, []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if t[i:i + length] in first:
                gone[i:i + length] = [True] * length
        for i in range(len(t) - length + 1):
            first.setdefault(t[i:i + length], 1)
        out.append(gone)
    return out


def test_every_window_has_an_anchor_of_its_own_content():
    rng = random.Random(1)
    text = bytes(rng.choice(b"ab") for _ in range(400)) + b"a" * 200
    _, at = anchors(text, 50)
    for i in range(len(text) - 49):
        inside = [p - i for p in at if i <= p <= i + 34]
        assert inside
        assert set(anchors(text[i:i + 50], 50)[1]) <= set(inside)


def test_removal_equals_brute_force(spark):
    rng = random.Random(2)
    piece = lambda n: "".join(rng.choice(["the ", "of ", "ab", "é", "x", "\n", "1"]) for _ in range(n))
    pool = [piece(rng.randint(10, 80)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            p = rng.choice(pool)
            a = rng.randint(0, len(p))
            parts += [p[a:a + rng.randint(20, 90)], piece(rng.randint(0, 12))]
        texts.append("".join(parts))
    texts += ["a" * 49, "a" * 49, "a" * 50, "a" * 300, "ab" * 60, "ba" * 60, "", texts[5], texts[5]]
    got = by_id(remove_repeats(documents(spark, texts)))
    raw = [t.encode() for t in texts]
    for i, gone in enumerate(_brute(raw, 50)):
        kept = bytes(b for b, g in zip(raw[i], gone) if not g)
        runs = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == (len(raw[i]), sum(gone), runs, kept), i


def test_odd_rows(spark):
    text = "a passage that is certainly longer than fifty bytes, written twice"
    rows = remove_repeats(documents(spark, [text, text, text, None, text], [2, 2, 3, 1, None])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (1, 0), (2, 0), (2, 0), (3, len(text))]
    assert remove_repeats(documents(spark, [])).count() == 0
