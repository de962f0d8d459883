import random
from collections import defaultdict
from hashlib import sha256

from rinkhouse.llm.exact_duplicates import Trie, exact_duplicates
from rinkhouse.llm.queries import exact_duplicate_groups
from tests.llm.helpers import by_id, documents


def _expected(rows, best):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return {i: (best(groups[t or ""]), len(groups[t or ""]), i == best(groups[t or ""]), sha256((t or "").encode()).hexdigest())
            for i, t in rows}


def _texts(rng):
    pool = ["".join(rng.choice("abé\n ") for _ in range(rng.randint(0, 6))) for _ in range(60)]
    return [rng.choice(pool) for _ in range(500)] + [None, "", "x" * 200_000, "x" * 200_000, "x" * 200_000 + "y"]


def test_groups_equal_brute_force_even_when_tries_are_cut(spark):
    texts = _texts(random.Random(5))
    rows = list(enumerate(texts, 1))
    for keep, best in (("smallest", min), ("largest", max)):
        for room in (0, 100, 1 << 20):
            found = by_id(exact_duplicates(documents(spark, texts, range(1, len(texts) + 1)), keep, trie_bytes=room))
            assert {i: tuple(r)[1:] for i, r in found.items()} == _expected(rows, best)


def test_trie_gives_back_what_it_holds():
    rng = random.Random(6)
    texts = {bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(300)}
    trie = Trie()
    for t in texts:
        trie.node(t).found = t
    out = dict(trie.cut(200))
    assert out and sum(trie.size.values()) <= 200
    out |= dict(trie.rest())
    assert out == {t: t for t in texts}


def test_odd_rows(spark):
    rows = exact_duplicates(documents(spark, ["a", "a", "a", "b", None], [3, 3, None, None, 7])).collect()
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows)
    assert got == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True), (7, 7, 1, True)]
    assert exact_duplicates(documents(spark, [])).count() == 0
    clashing = documents(spark, ["a", "a"]).selectExpr("doc_id", "text", "1 as entry", "2 as id", "3 as rows", "4 as body", "5 as keep_id")
    assert [r.group_size for r in exact_duplicates(clashing).collect()] == [2, 2]


def test_whole_table(spark, tmp_path):
    texts = _texts(random.Random(7))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = exact_duplicate_groups(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _expected(list(enumerate(texts)), max)
