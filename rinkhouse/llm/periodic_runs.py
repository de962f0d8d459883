"""Runs of repeating words, found from Lyndon roots.

A run is a stretch of words that repeats with some period and that no
neighbouring word continues.  In one of two orders of the alphabet (any order
and its reverse) every run starts its periods with the longest Lyndon word at that place.
Phase one of Baier's suffix sorter groups suffixes by exactly these words, so
grouping under both orders yields all roots; each is then extended both ways
as far as words one period apart stay equal.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from rinkhouse.llm.common import map_texts


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place, by Baier's grouping of suffixes.

    Groups hold suffixes with a common Lyndon prefix and are taken from the
    largest down.  For each member, the nearest earlier suffix of a smaller group
    is that group's prefix followed by this one, so it moves up to a new group
    with the longer prefix, next above its old one.
    """
    n = len(ranks)
    done, before, length, group = [False] * n, [-1] * n, [0] * n, [0] * n
    order = sorted(range(n), key=ranks.__getitem__)
    members, prefix = [], []
    for _, places in groupby(order, key=ranks.__getitem__):
        places = list(places)
        for i in places:
            group[i] = len(members)
        members.append(places)
        prefix.append(1)
    above, below = list(range(1, len(members) + 1)), list(range(-1, len(members) - 1))
    g = len(members) - 1
    while g >= 0:
        tails = []
        for i in members[g]:
            if group[i] == g:
                done[i], length[i] = True, prefix[g]
                j = i - 1
                while j >= 0 and done[j]:
                    j = before[j]
                before[i] = j
                if j >= 0:
                    tails.append(j)
        moves: dict[tuple[int, int], list[int]] = {}
        for j, same in groupby(tails):
            moves.setdefault((sum(1 for _ in same), group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True):
            new, up = len(members), above[old]
            members.append(moves[times, old])
            prefix.append(prefix[old] + times * prefix[g])
            above.append(up)
            below.append(old)
            above[old] = new
            if up < new:
                below[up] = new
            for j in members[new]:
                group[j] = new
        g = below[g]
    return length


def _extended(ids: np.ndarray, min_length: int, min_repeats: int) -> set[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs of ``ids``."""
    found, top = set(), int(ids.max())
    for ranks in (ids, top - ids):
        root = np.array(lyndon_lengths(ranks.tolist()))
        at = np.arange(len(root))
        if min_repeats >= 3:  # then the root occurs at least twice in a row as a root
            again = at + root
            at = at[(again < len(root)) & (root[np.minimum(again, len(root) - 1)] == root)]
        for period in np.unique(root[at]).tolist():
            if min_repeats * period > len(ids):
                continue
            breaks = np.concatenate(([-1], np.flatnonzero(ids[period:] != ids[:-period]), [len(ids) - period]))
            places = at[root[at] == period]
            nth = np.searchsorted(breaks, places)
            nth = np.unique(nth[breaks[np.minimum(nth, len(breaks) - 1)] > places])
            starts = breaks[nth - 1] + 1
            lengths = breaks[nth] + period - starts
            long = lengths >= max(min_length, min_repeats * period)
            found |= {(s, n, period) for s, n in zip(starts[long].tolist(), lengths[long].tolist())}
    return found


def _repeating_parts(ids: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Maximal stretches in which every window of ``width`` ids occurs twice in ``ids``."""
    n = len(ids) - width + 1
    if width == 1 or n < 2:
        return [(0, len(ids))]
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    code = np.zeros(n, np.uint64)
    for k in range(width):
        code = code * np.uint64(0xBF58476D1CE4E5B9) + mixed[k:k + n]
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    twice = np.zeros(n + 2, np.int8)
    twice[order[1:][same] + 1] = 1
    twice[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(twice))
    return [(s, e + width - 1) for s, e in edges.reshape(-1, 2).tolist()]


def runs_of(words: list, min_length: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of at least ``min_length`` words and ``min_repeats`` (two or more) periods.

    Each window of a certain width within such a run occurs a second time in it, so
    only stretches of repeated windows are searched; a run never leaves its stretch.
    """
    if len(words) < max(min_length, min_repeats):
        return []
    numbers: dict = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    if len(numbers) == len(words):
        return []
    shorter = min_length // min_repeats
    width = max(1, min(min_length - 2 * shorter, (min_repeats - 2) * (shorter + 1)) + 1)
    found = []
    for start, end in _repeating_parts(ids, width):
        if end - start >= max(min_length, min_repeats):
            found += [(start + s, n, p) for s, n, p in _extended(ids[start:end], min_length, min_repeats)]
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_runs(docs: DataFrame, min_length: int = 24, min_repeats: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, runs, collapsed)`` for every row: its runs of words, and its words with one period left of each run.

    Words are what whitespace separates; ``start`` counts them from 0, and ``collapsed`` joins
    those kept by single spaces.  A null text has no words, and neither has an empty one.  Repeated
    keys are separate rows.  Only the key and the text are read, so other columns may have any name.
    """
    def find(texts: list[bytes]) -> dict[str, list]:
        out: dict[str, list] = {"runs": [], "collapsed": []}
        for body in texts:
            words = body.split()
            runs = runs_of(words, min_length, min_repeats)
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            out["runs"].append([{"start": s, "length": n, "period": p} for s, n, p in runs])
            out["collapsed"].append(b" ".join(w for w, k in zip(words, kept.tolist()) if k) if runs else b" ".join(words))
        out["collapsed"] = [c.decode() for c in out["collapsed"]]
        return out

    return map_texts(docs, find, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string",
                     key=key, text=text, as_bytes=True)
