import random
import re

from rinkhouse.llm import contamination
from rinkhouse.llm.contamination import ItemAutomaton, benchmark_hits, remove_contaminated, words_of
from tests.llm.helpers import by_id, documents


def _brute(words, items, window):
    hit, found = set(), set()
    for name, text in items:
        own = words_of(text.encode())
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(name)
    return hit, found


def test_words_follow_the_pattern():
    text = "It's A-1 Été\x00x_y{z}\x7fq 3.5"
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    assert [w.decode() for w in words_of(text.encode())] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_automaton_equals_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        word = lambda: rng.choice("abc" if rng.random() < 0.9 else "abcdef")
        items = [(str(k % 7), " ".join(word() for _ in range(rng.randint(0, 9)))) for k in range(rng.randint(1, 9))]
        words = [word().encode() for _ in range(rng.randint(0, 40))]
        ranges, found = ItemAutomaton([(n, t.encode()) for n, t in items], 4).matches(words)
        hit, expected = _brute(words, items, 4)
        assert {i for a, b in ranges for i in range(a, b)} == hit and found == expected
        assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_hits_do_not_depend_on_blocks(spark, monkeypatch):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi"
    items = spark.createDataFrame([(10, item), (9, "short item"), (2, None), (3, ""), (None, "rho sigma")],
                                  "item_id int, text string")
    docs = documents(spark, [item.upper(), "a short, ITEM! " + "w " * 100, None, "", "rho sigma", "clean"])
    for size in (contamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", size)
        got = by_id(benchmark_hits(docs, items))
        assert [(got[i].n_words, got[i].n_hit, got[i]["items"]) for i in range(6)] == [
            (16, 16, ["10"]), (103, 2, ["9"]), (0, 0, []), (0, 0, []), (2, 2, [""]), (1, 0, [])]
    kept = remove_contaminated(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 5]
    assert remove_contaminated(docs, items.limit(0)).count() == 6
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_a_long_passage_is_cut_from_a_long_document(spark):
    rng = random.Random(9)
    words = lambda stem, n: [f"{stem}{rng.randrange(10 ** 6)}" for _ in range(n)]
    item, before, after = words("item", 200), words("é", 3000), words("b", 3000)
    short = item[20:60]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    texts = [" ".join([*before, "(" + item[0].upper(), *item[1:], "end)", *after]), " ".join([*before, *short, *after]), " ".join(item), None]
    docs = documents(spark, texts)
    kept = by_id(remove_contaminated(docs, items))
    assert {i: r.text for i, r in kept.items()} == {0: " ".join([*before, "( end)", *after]), 1: texts[1], 3: None}
    assert kept[1].n_chars == len(texts[1])
