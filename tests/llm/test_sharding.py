import random
import zlib
from collections import Counter

import numpy as np

from rinkhouse.llm.sharding import balanced_shards, exchange
from tests.llm.helpers import documents


def test_exchange_keeps_the_counts():
    rng = np.random.default_rng(1)
    for _ in range(200):
        wanted = rng.integers(0, 9, (5, 5)) * (1 - np.eye(5, dtype=int))
        free = rng.integers(0, 6, 5)
        granted, back = exchange(wanted, free)
        assert (granted <= wanted).all() and (back.sum(axis=1) <= free).all() and (granted >= 0).all()
        flow = granted + back
        assert (flow.sum(axis=0) == flow.sum(axis=1)).all()
    around = np.roll(np.eye(5, dtype=int) * 3, 1, axis=1)
    assert (exchange(around, np.zeros(5, int))[0] == around).all()


def test_shards_are_even_and_hold_groups_together(spark):
    rng = random.Random(2)
    texts = [f"text {i}" for i in range(400)] + [f"copy {i % 40}" for i in range(160)] + ["hot é"] * 240 + [None, ""]
    rng.shuffle(texts)
    rows = balanced_shards(documents(spark, texts), 8).collect()
    assert len(rows) == len(texts)
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(8))
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s]))
    by_text = {}
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
        by_text.setdefault(body, Counter())[r.shard] += 1
    hot = by_text["hot é".encode()]
    assert sum(n for _, n in hot.most_common(3)) >= 0.8 * 240  # it needs two shards and a half
    assert sum(len(s) == 1 for t, s in by_text.items() if t.startswith(b"copy")) >= 32


def test_pairs_meet_where_no_document_is_without_a_copy(spark):
    rows = balanced_shards(documents(spark, [f"text {i % 600}" for i in range(1200)]), 8).collect()
    assert set(Counter(r.shard for r in rows).values()) == {150}
    shards = {}
    for r in rows:
        shards.setdefault(r.text_crc32, set()).add(r.shard)
    assert sum(len(s) == 1 for s in shards.values()) >= 0.97 * 600


def test_odd_tables(spark):
    assert balanced_shards(documents(spark, [])).count() == 0
    rows = balanced_shards(documents(spark, ["a", "a", None], [1, 1, None]), 40).collect()
    assert sorted(r.shard for r in rows) == [0, 1, 2] and all(r.slot == 0 for r in rows)
