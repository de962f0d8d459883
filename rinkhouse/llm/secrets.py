"""Secrets in documents: fixed patterns, and strings that nothing around them explains.

Beside the patterns for assignments, access keys and long hexadecimal runs,
strings of mixed letters and digits near a sensitive word are candidates, with all
their lines and dot-separated parts.
A candidate is reported when it is new to a compressor that already knows the
surrounding text and the identifiers which the corpus uses near such words: the
bytes that it adds to the compressed context measure its novelty.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import SPANS, in_order, map_rows, map_texts, outside, stored

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

SENSITIVE = re.compile(r"password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|credential|bearer|authorization", re.A | re.I)
SENSITIVE_PARTS = ("passw", "pwd", "secret", "token", "key", "credential", "bearer", "authorization")
#: Characters between a sensitive word and a candidate at most, and characters of context on both sides.
REACH, CONTEXT = 64, 200
STRING = re.compile(r"[A-Za-z0-9+/_=-]+(?:\.[A-Za-z0-9+/_=-]+)*")
#: A line that holds one string only, after the end of another.
NEXT_LINE = re.compile(r"[ \t]*\r?\n[ \t]*(" + STRING.pattern + r")(?=[ \t]*(?:[\r\n]|\Z))")
IDENTIFIER = r"[A-Za-z_][A-Za-z0-9_]{3,}"
#: Identifiers in the compressor's dictionary (the most frequent of the whole corpus).
DICTIONARY_WORDS = 4000
#: Compressed bytes that a reported string adds, for each of its characters.
MIN_NOVELTY = 0.6


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the three fixed patterns, leftmost and non-overlapping within each."""
    spans = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return spans


def strings(text: str) -> list[tuple[int, int]]:
    """Whole strings with a part of 12 or more mixed letters and digits; wrapped ones go on over the lines that hold nothing else.

    The second line must have a character that words lack, so that a single word below a string stays out.
    """
    found, at = [], 0
    while m := STRING.search(text, at):
        start, at = m.span()
        if at - start < 12 or not _is_mixed(m[0]):
            continue
        lines = 1
        while (more := NEXT_LINE.match(text, at)) and (lines > 1 or re.search(r"[0-9+/=]", more[1])):
            at, lines = more.end(), lines + 1
        found.append((start, at))
    return found


def _is_mixed(value: str) -> bool:
    return any(len(p) >= 12 and re.search(r"[0-9]", p) and re.search(r"[A-Za-z]", p) for p in re.split(r"[.\s]+", value))


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[dict]:
    """Strings of letters and digits shortly before or after a sensitive word, with the text around them.

    Of a string that holds the only word near it, the parts beside the word count.
    """
    low = text.lower()
    if not any(w in low for w in SENSITIVE_PARTS):
        return []
    words = [w.span() for w in SENSITIVE.finditer(text)]
    if not words:
        return []
    starts, ends = zip(*words)
    cuts = sorted((s, e) for _, s, e in taken)
    found = []
    for start, end in strings(text):
        first, last = bisect_right(ends, start), bisect_left(starts, end)  # the words from first to last are in the string
        near = first and start - ends[first - 1] <= REACH or last < len(words) and starts[last] - end <= REACH
        if near or first < last:
            inside = [] if near else words[first:last]
            found += [("novel", *part) for part in _beside(text, start, end, sorted(inside + cuts[max(0, bisect_left(cuts, (start,)) - 1):bisect_left(cuts, (end,))]))]
    return [{"start": s, "end": e, "value": text[s:e], "before": text[max(0, s - CONTEXT):s], "after": text[e:e + CONTEXT]}
            for _, s, e in outside(found, taken)]


def _beside(text: str, start: int, end: int, cuts: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of a string without ``cuts``, where it still mixes letters and digits."""
    for s, e in [*cuts, (end, end)]:
        part = text[start:max(start, min(s, end))]
        if _is_mixed(part):
            begin = start + len(part) - len(part.lstrip())
            yield begin, begin + len(part.strip())
        start = max(start, e)


class Novelty:
    """Marginal compressed size of a string within its context, primed with known identifiers."""

    def __init__(self, identifiers: list[str]):
        known = zstandard.ZstdCompressionDict(" ".join(reversed(identifiers)).encode() or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.size = zstandard.ZstdCompressor(level=9, dict_data=known, write_checksum=False, write_content_size=False)

    def __call__(self, value: str, before: str, after: str) -> float:
        context = (before + after).encode()
        added = len(self.size.compress(context + value.encode())) - len(self.size.compress(context))
        return added / len(value)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, base, spans)`` for every document: the patterns' spans, and those with novel strings added.

    Null and empty texts have no spans.  Repeated rows are judged alike.  Without
    candidates the dictionary stays empty.
    """
    def scan(texts: list[str]) -> dict[str, list]:
        base = [pattern_spans(t) for t in texts]
        return {"base": [in_order(b, KINDS) for b in base], "candidates": [candidates(t, b) for t, b in zip(texts, base)]}

    parts = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
    found = stored(map_texts(docs, scan, f"base {SPANS}, candidates {parts}", key=key, text=text), "secret_candidates")
    around = found.select(F.explode("candidates").alias("c")).select(
        F.explode(F.regexp_extract_all(F.concat_ws(" ", "c.before", "c.after"), F.lit(IDENTIFIER), F.lit(0))).alias("word"))
    common = around.groupBy("word").count().where("count > 1").orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    identifiers = [r.word for r in common.collect()]
    held: list[Novelty] = []

    def judge(cols: dict[str, list]) -> dict[str, list]:
        if not held:
            held.append(Novelty(identifiers))
        out = []
        for base, found in zip(cols["base"], cols["candidates"]):
            new = [("novel", c["start"], c["end"]) for c in found
                   if held[0](c["value"], c["before"], c["after"]) >= MIN_NOVELTY]
            out.append(in_order([(s["kind"], s["start"], s["end"]) for s in base] + new, KINDS))
        return {"base": cols["base"], "spans": out}

    return map_rows(found, judge, f"base {SPANS}, spans {SPANS}", keep=(key,))
