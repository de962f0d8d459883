import itertools
import random

import xxhash
from pyspark.sql import functions as F

from rinkhouse.llm.common import stored
from rinkhouse.llm.components import connected_components
from rinkhouse.llm.simhash import fingerprint, near_duplicates, near_links
from tests.llm.helpers import by_id, documents


def _classes(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "The cat\tsat on É the cat Sat on"
    words = "the cat sat on É the cat sat on".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text.encode()) == expected
    assert fingerprint(b"Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(b" \n\t") == 0


def test_links_connect_exactly_what_lies_within_three_bits(spark):
    rng = random.Random(3)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in list(prints):
        for bits in (1, 2, 3, 4, 5):
            prints.append(base ^ sum(1 << b for b in rng.sample(range(64), bits)))
    prints += [prints[0] ^ 1 << a ^ 1 << b for a, b in itertools.combinations(range(0, 64, 4), 2)]  # a crowd
    prints = sorted(set(prints))
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    links = near_links(spark.createDataFrame(rows, "node bigint, fp bigint"))
    got = dict.fromkeys(range(len(prints)))
    got.update({r.node: r.root for r in connected_components(links).collect()})
    near = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = _classes(range(len(prints)), near)
    assert {n: n if r is None else r for n, r in got.items()} == expected


def test_fingerprints_at_their_anchors_are_not_broadcast(spark, capsys):
    nodes = stored(spark.range(100).select(F.col("id").alias("node"), F.xxhash64("id").alias("fp")), "nodes")
    near_links(nodes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, i) for i in range(201, 300)] + [(400, 400)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(1, 101)}, **{i: 200 for i in range(201, 300)}}


def test_odd_rows(spark):
    text = "one two three four five six"
    got = by_id(near_duplicates(documents(spark, [None, "", "  ", text, text.upper(), "x " * 30000], [5, 4, 6, 9, 7, 8])))
    assert {k: r.component_id for k, r in got.items()} == {4: 4, 5: 4, 6: 4, 7: 7, 9: 7, 8: 8}
    assert near_duplicates(documents(spark, [])).count() == 0
    repeated = near_duplicates(documents(spark, [text, text, text], [1, 1, None])).collect()
    assert [r.component_id for r in repeated] == [1, 1, 1]
