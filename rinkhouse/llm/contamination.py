"""Benchmark passages in training documents, found with a suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words are
streamed through it; the matched length at a word is the longest run ending
there that some item also has.  Where it reaches the window, or covers a whole
item shorter than the window, the words of that match are *hit*.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import map_rows

#: Item characters in one automaton; a larger test set is matched in several blocks.
BLOCK_CHARS = 2_000_000
#: Bytes of words: digits, letters and everything beyond ASCII; A-Z is lowered, the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of ``items`` (pairs of id and UTF-8 text)."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for name, text in items:
            ids = [self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words_of(text)]
            if ids:
                coded.append((name, ids))
                last = 0
                for w in ids:
                    last = self._extend(last, w)
        #: State -> items that have the window which ends in this state, or that end here whole.
        self.windows: dict[int, set[str]] = {}
        self.wholes: dict[int, tuple[int, set[str]]] = {}
        for name, ids in coded:
            state = 0
            for i, w in enumerate(ids):
                state = self.next[state][w]
                if i + 1 >= window:
                    while self.length[self.link[state]] >= window:
                        state = self.link[state]
                    self.windows.setdefault(state, set()).add(name)
            if len(ids) < window:
                self.wholes.setdefault(state, (len(ids), set()))[1].add(name)
        self.shortest = min((min(len(ids), window) for _, ids in coded), default=window)

    def _add(self, nxt: dict[int, int], link: int, length: int) -> int:
        self.next.append(nxt)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, p: int, w: int, q: int) -> int:
        """The part of state ``q`` that is reached from ``p`` becomes a state of its own."""
        if self.length[q] == self.length[p] + 1:
            return q
        part = self._add(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = part
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = part
            p = self.link[p]
        return part

    def _extend(self, last: int, w: int) -> int:
        if w in self.next[last]:
            return self._split(last, w, self.next[last][w])
        new = self._add({}, 0, self.length[last] + 1)
        p = last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w, self.next[p][w])
        return new

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged hit ranges ``[start, end)`` in words, and the ids of the items met."""
        ids = np.fromiter((self.word_ids.get(w, 0) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (ids > 0).astype(np.int8), [0]))))
        ranges, found = [], set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._run(ids[start:end].tolist(), start, ranges, found)
        return ranges, found

    def _run(self, ids: list[int], offset: int, ranges: list[tuple[int, int]], found: set[str]) -> None:
        nxt, link, length, window = self.next, self.link, self.length, self.window
        state, size = 0, 0
        for i, w in enumerate(ids, offset + 1):
            while state and w not in nxt[state]:
                state = link[state]
                size = length[state]
            state = nxt[state].get(w, 0)
            size = size + 1 if state else 0
            hit, s = 0, state
            if size >= window:
                while length[link[s]] >= window:
                    s = link[s]
                hit = window
                found |= self.windows[s]
                s = link[s]
            while s > 0 and self.wholes:
                if s in self.wholes and self.wholes[s][0] <= size:
                    hit = max(hit, self.wholes[s][0])
                    found |= self.wholes[s][1]
                s = link[s]
            if hit:
                start = i - hit
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, i))


def _blocks(items: DataFrame, key: str, text: str) -> Iterator[list[tuple[str, bytes]]]:
    """The test items in lists of at most ``BLOCK_CHARS`` characters (one item at least)."""
    block, size = [], 0
    rows = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    for name, body in rows.where("text is not null").toLocalIterator():
        if block and size + len(body) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((name, body.encode()))
        size += len(body)
    yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 13, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(key, n_words, n_hit, spans, items)`` for every document.

    ``spans`` are the merged hit ranges in words, ``items`` the sorted ids of the
    items with a window in the document.  The test items are a stated set: they
    go to the tasks in blocks of bounded size, and every document meets every
    block.  Null and empty documents have no words and no hits; null and empty
    items match nothing; items with the same id count as one.
    """
    spark = docs.sparkSession
    out = docs.select(key, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text"), F.lit(0).cast("long").alias("n_words"),
                      F.expr("cast(array() as array<array<bigint>>)").alias("spans"),
                      F.expr("cast(array() as array<string>)").alias("items"))
    for block in _blocks(items, item_key, item_text):
        out = _match_block(out, spark.sparkContext.broadcast(block), window, key)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return out.select(key, "n_words", covered.alias("n_hit"), "spans", "items")


def _match_block(rows: DataFrame, block, window: int, key: str) -> DataFrame:
    held: list[ItemAutomaton] = []

    def run(cols: dict[str, list]) -> dict[str, list]:
        if not held:
            held.append(ItemAutomaton(block.value, window))
        out: dict[str, list] = {"__text": cols["__text"], "n_words": [], "spans": [], "items": []}
        for text, spans, names in zip(cols["__text"], cols["spans"], cols["items"]):
            words = words_of(text)
            new, found = held[0].matches(words)
            out["n_words"].append(len(words))
            out["spans"].append(_merged(spans, new) if spans else new)
            out["items"].append(sorted(found | set(names)))
        return out

    return map_rows(rows, run, "__text string, n_words bigint, spans array<array<bigint>>, items array<string>",
                    keep=(key,), as_bytes=("__text",))


def _merged(a: list, b: list) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*map(tuple, a), *map(tuple, b)]):
        if out and out[-1][1] >= start:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def is_contaminated(min_percent: int = 5):
    """True where hits cover at least ``min_percent`` of a document's words."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))


def without_spans(text: bytes, spans: list) -> str:
    """A text without the words of the given ranges and what stands between them."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, last = [], 0
    for start, end in spans:
        kept.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return b"".join([*kept, text[last:]]).decode()


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = 13, min_percent: int = 5, max_span: int = 50,
                        text: str = "text") -> DataFrame:
    """``docs`` without the documents that test items cover beyond the limit, and without longer passages of items.

    Of the documents that stay, spans of more than ``max_span`` words are cut; a shorter one is a phrase
    in common, not a leaked item, and is left.  Null and empty texts stay as they are.  Rows without a
    ``doc_id`` and repeated rows are judged like any other.
    """
    own = docs.withColumn("__row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    judged = benchmark_hits(own, items, window, key="__row", text=text).where(~is_contaminated(min_percent))
    long = F.filter("spans", lambda s: s[1] - s[0] > max_span)

    def cut(cols: dict[str, list]) -> dict[str, list]:
        return {"__cut": [without_spans(t, spans) if spans else None for t, spans in zip(cols["__text"], cols["spans"])]}

    # only texts with something to cut are handed over
    rows = judged.select("__row", F.when(F.size(long) > 0, F.col(f"__row.`{text}`")).alias("__text"), long.alias("spans"))
    rows = map_rows(rows, cut, "__cut string", keep=("__row",), as_bytes=("__text",))
    return rows.select(*[(F.coalesce("__cut", f"__row.`{c}`") if c == text else F.col(f"__row.`{c}`")).alias(c) for c in docs.columns])
