"""Spelling variants: words one edit apart, and the frequent word that a rare one stands for.

If two words differ by one edit, they agree exactly on one half of either word.  So two searches
find every partner: match the left half and go on to the right with one error, or match the right
half and go on to the left.  Both run on an FM-index over the vocabulary with a delimiter before
each word, one index for each reading direction, as intervals of suffix ranks.  A word
is indexed in the parts of the vocabulary to which the halves of possible partners lead, so each
index stays small while the vocabulary grows.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import LOWER_AZ, stored

#: Words searched for in one index, and at once.
PART_WORDS = 20_000
BLOCK_WORDS = 4096
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 400_000


def vocabulary(docs: DataFrame, min_length: int, min_count: int, text: str = "text") -> DataFrame:
    """``(word, n)``: runs of letters (A-Z and U+00C0 to U+00FF, with A-Z lower-cased) and how often they occur."""
    letters = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for body in batch.column(0):
                seen.update(letters.findall(body.as_py().translate(LOWER_AZ).decode()))
                if len(seen) > COUNTED_WORDS:
                    yield rows()
                    seen.clear()
        yield rows()

    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Index:
    """FM-index over words written backwards, so that a search reads them from their first letter on."""

    def __init__(self, words: list[str]):
        self.words = sorted(words, key=lambda w: w[::-1])  # then delimiters are in the order of what follows them
        joined = np.frombuffer(("\0" + "\0".join(w[::-1] for w in self.words)).encode("utf-32-le"), np.uint32)
        self.letters, codes = np.unique(joined, return_inverse=True)
        self.size, k = len(codes), len(words)
        rank = codes + k
        rank[codes == 0] = np.arange(k)
        step = 1
        while True:  # sort suffixes by twice as many letters each time; delimiters differ, so this ends with the longest word
            pair = rank * (self.size + k + 1) + np.roll(rank, -step)
            order = np.argsort(pair, kind="stable")
            fresh = np.concatenate(([False], pair[order[1:]] != pair[order[:-1]]))
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(fresh)
            if fresh.sum() == self.size - 1:
                break
            step *= 2
        self.last = codes[order - 1]  # the letter before each suffix
        by_letter = np.argsort(self.last, kind="stable")
        self.steps = self.last[by_letter] * (self.size + 1) + by_letter
        self.to = np.empty(self.size, np.int64)
        self.to[by_letter] = np.arange(self.size)

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranks after reading one more letter."""
        base = code * (self.size + 1)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every letter that may come next: number of the interval, letter, and the new interval."""
        sigma = len(self.letters)
        few = high - low <= sigma
        at = np.flatnonzero(few)
        width = (high - low)[at]
        who = np.repeat(at, width)
        rows = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + low[who]
        wide = np.flatnonzero(~few)
        who_wide, code = np.repeat(wide, sigma - 1), np.tile(np.arange(1, sigma), len(wide))
        lo, hi = self.extend(code, low[who_wide], high[who_wide])
        who, code = np.concatenate((who, who_wide)), np.concatenate((self.last[rows], code))
        lo, hi = np.concatenate((self.to[rows], lo)), np.concatenate((self.to[rows] + 1, hi))
        some = (code > 0) & (lo < hi)
        return who[some], code[some], lo[some], hi[some]

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in ``self.words``) of words one edit apart after the first ``exact`` letters.

        Each of ``words`` is in the index.
        """
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        codes = np.searchsorted(self.letters, np.frombuffer(("\0".join(words) + "\0").encode("utf-32-le"), np.uint32))
        start = np.concatenate(([0], ends[:-1] + 1))
        length = ends - start
        q, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), len(self.words))
        none = np.zeros(0, np.int64)
        wrong = (none, none, none)  # searches with their error behind them: word, interval
        found = []
        for i in range(int(length.max()) + 1):
            going = length[q] >= i
            q, low, high = q[going], low[going], high[going]
            free = exact[q] <= i
            who, code, lo, hi = self.branches(low[free], high[free])
            who = q[free][who]
            here = codes[start[who] + i]
            added = (who, lo, hi)
            swapped = tuple(x[(code != here) & (here > 0)] for x in added)
            left_out = tuple(x[free & (length[q] > i)] for x in (q, low, high))
            wq, wl, wh = (np.concatenate(x) for x in zip(wrong, added))
            code = codes[start[wq] + i]
            wl, wh = self.extend(code, wl, wh)
            alive = wl < wh
            over = alive & (code == 0)
            found.append((wq[over], wl[over]))
            alive &= code > 0
            wrong = tuple(np.concatenate(x) for x in zip((wq[alive], wl[alive], wh[alive]), swapped, left_out))
            _, once = np.unique((wrong[0] * (self.size + 1) + wrong[1]) * (self.size + 1) + wrong[2], return_index=True)
            wrong = tuple(x[once] for x in wrong)  # errors in repeated letters often lead to the same place
            low, high = self.extend(codes[start[q] + i], low, high)
        pairs = np.unique(np.concatenate([a * len(self.words) + b for a, b in found]))
        return pairs // len(self.words), pairs % len(self.words)


def _partners(group: pa.Table) -> pa.Table:
    """For the searched words of one index: how many partners they have there, and the most frequent one."""
    forward, words = group["forward"][0].as_py(), group["word"].to_pylist()
    read = (lambda w: w) if forward else (lambda w: w[::-1])
    index, counts = Index([read(w) for w in words]), dict(zip(words, group["n"].to_pylist()))
    known = [read(w) for w in index.words]
    n, alphabetic = np.array([counts[w] for w in known]), np.argsort(np.argsort(np.array(known, object)))
    out: dict[str, list] = {"word": [], "n_near": [], "form": [], "form_n": []}
    words = [w for w, searched in zip(words, group["searched"].to_pylist()) if searched]
    for at in range(0, len(words), BLOCK_WORDS):
        block = words[at:at + BLOCK_WORDS]
        a, b = index.one_error([read(w) for w in block], np.array([(len(w) + (not forward)) // 2 for w in block]))
        if not forward:  # what the left half leads to as well is counted there
            new = np.array([not known[j].startswith(block[i][:len(block[i]) // 2]) for i, j in zip(a.tolist(), b.tolist())], bool)
            a, b = a[new], b[new]
        order = np.lexsort((alphabetic[b], -n[b], a))
        a, b = a[order], b[order]
        who, first, near = np.unique(a, return_index=True, return_counts=True)
        out["word"] += [block[i] for i in who]
        out["n_near"] += near.tolist()
        out["form"] += [known[j] for j in b[first]]
        out["form_n"] += n[b[first]].tolist()
    return pa.table(out, schema=pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())]))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` of the words of ``words(word, n)`` that have others one edit apart.

    ``form`` is the most frequent of those, of equals the first in code-point order.  Words should have four letters or more.
    """
    parts = words.count() // PART_WORDS + 1
    part = lambda half: F.pmod(F.xxhash64(half), F.lit(parts))
    size = F.length("word")
    left = lambda n: part(F.substring("word", F.lit(1), F.floor(n / 2).cast("int")))
    right = lambda n: part(F.expr("reverse(word)").substr(F.lit(1), F.floor((n + 1) / 2).cast("int")))
    routed = [words.select("word", "n", F.lit(forward).alias("forward"), half(size).alias("own"),
                           F.explode(F.array_distinct(F.array(half(size - 1), half(size), half(size + 1)))).alias("part"))
              for forward, half in ((True, left), (False, right))]
    found = (routed[0].unionByName(routed[1]).select("word", "n", "forward", "part", (F.col("own") == F.col("part")).alias("searched"))
             .groupBy("forward", "part").applyInArrow(_partners, "word string, n_near bigint, form string, form_n bigint"))
    best = F.min_by(F.struct("form", "form_n"), F.struct(-F.col("form_n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10, text: str = "text") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts of that length and count.

    ``form`` is the most frequent word one edit away if it occurs at least ``times`` (two or more) as often, else null;
    ``root`` is where following forms ends, the word itself if it has none.  Null and empty texts have no
    words; rows with the same key or text all count.  Only the text is read, so other columns may have any name.
    """
    words = stored(vocabulary(docs, min_length, min_count, text), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    known = F.col("form_n") >= times * F.col("n")
    words = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form")).alias("form"),
                               F.when(known, F.col("form_n")).alias("form_n")), "near_words")
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    # each form is ``times`` as frequent as the word before, which bounds the way to a root; each round doubles the steps
    steps = math.log(words.agg(F.max("n")).first()[0] or 1, times) + 1
    for _ in range(math.ceil(math.log2(steps))):
        nxt = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(nxt, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word_roots")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
