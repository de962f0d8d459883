"""Personal data in documents: fixed patterns, and a conditional random field that adds look-alikes.

The patterns find mail addresses, IP addresses, payment cards and phone numbers.
The field reads the shapes of words around digits and ``@`` signs.  It is trained
from a small labelled table and catches what is written almost like the known
forms, say a phone number with unusual separators.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import SPANS, in_order, map_rows, map_texts, outside
from rinkhouse.llm.crf import LinearChainCrf, pieces

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Rows of the labelled table that are used, and the longest text among them.
TRAINING_ROWS, TRAINING_CHARS = 1500, 20_000
SIGNAL = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"
#: Characters of context on each side of a digit or ``@``, widened to whole words.
CONTEXT = 24
FEATURES = 1 << 13
LABELS = ("O", *(f"{p}-{k}" for k in KINDS for p in "BI"))


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_card(number: str) -> bool:
    digits = "".join(DIGIT.findall(number))
    return 14 <= len(digits) <= 19 and passes_luhn(digits)


def _mails(text: str) -> list[tuple[str, int, int]]:
    """Every start in the run of local-part characters before an ``@`` meets the same host, so the run decides."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL_PART))
        host = MAIL_HOST.match(text, at) if start < at else None
        if host:
            spans.append(("email", start, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    return spans


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed patterns, leftmost and non-overlapping within each."""
    spans = _mails(text)
    if DIGIT.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(p) <= 3 and int(p or "0") <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if m.end() - m.start() >= 14 and _is_card(m[0])]
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return spans


def sequences(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around digits and ``@`` signs; nothing else in a text can hold these kinds of data."""
    runs, pos = [], 0
    while m := SIGNAL.search(text, pos):
        start, end = max(pos, m.start() - CONTEXT), m.end() + CONTEXT
        while start > pos and text[start - 1] not in BLANKS:
            start -= 1
        while n := SIGNAL.search(text, min(end - CONTEXT, len(text)), end):
            end = n.end() + CONTEXT
        while end < len(text) and text[end] not in BLANKS:
            end += 1
        runs.append([w.span() for w in WORD.finditer(text, start, min(end, len(text)))])
        pos = end
    return runs


def shape_features(word: str) -> tuple[str, ...]:
    """Shape of a word: digits 0, capitals A, small letters a, the rest as it is; runs are counted roughly."""
    shape = re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]", lambda c: "A" if c[0].isupper() else "a", word))
    short = re.sub(r"(.)\1+", r"\1", shape)
    digits = shape.count("0")
    return (f"s{re.sub(r'a+', 'a', shape)}", f"t{short}", f"d{min(digits, 20)}", f"e{short[:2]}|{short[-2:]}",
            f"m{'@' in word}{word.count('.')}{word.count('-')}")


def _encode(text: str, runs: list[list[tuple[int, int]]], known: dict[str, tuple]) -> list[np.ndarray]:
    """Feature ids of each word: its own shape features, and the short shapes of its neighbours."""
    out = []
    for run in runs:
        own = []
        for s, e in run:
            word = text[s:e]
            if word not in known:
                if len(known) > 200_000:
                    known.clear()
                f = shape_features(word)
                known[word] = tuple(zlib.crc32(x.encode()) % FEATURES for x in (*f, "<" + f[1], ">" + f[1]))
            own.append(known[word])
        a = np.array(own)
        left, right = np.roll(a[:, 5], 1), np.roll(a[:, 6], -1)
        left[0], right[-1] = 1, 2
        out.append(np.column_stack([a[:, :5], left, right]))
    return out


def _padded(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    length = max(map(len, parts))
    features = np.zeros((len(parts), length, parts[0].shape[1]), np.int64)
    mask = np.zeros((len(parts), length), bool)
    for i, p in enumerate(parts):
        features[i, :len(p)], mask[i, :len(p)] = p, True
    return features, mask


class ShapeTagger:
    """The trained field with its view of texts."""

    def __init__(self):
        self.field = LinearChainCrf(FEATURES, len(LABELS))
        self.known: dict[str, tuple] = {}

    def fit(self, rows: list[tuple[str, list[tuple[str, int, int]]]]) -> ShapeTagger:
        """Train on texts with labelled spans; without any the field labels nothing."""
        parts, labels = [], []
        for text, spans in rows:
            runs = sequences(text)
            parts += _encode(text, runs, self.known)
            for run in runs:
                own = np.zeros(len(run), np.int64)
                for kind, s, e in spans:
                    inside = [i for i, (a, b) in enumerate(run) if a < e and s < b]
                    for n, i in enumerate(inside):
                        own[i] = LABELS.index(("I-" if n else "B-") + kind)
                labels.append(own)
        parts, labels = ([p[i:i + 32] for p in whole for i in range(0, len(p), 32)][:20 * TRAINING_ROWS] for whole in (parts, labels))
        if any(p.any() for p in labels):
            features, mask = _padded(parts)
            truth = np.zeros(mask.shape, np.int64)
            truth[mask] = np.concatenate(labels)
            self.field.fit(features, truth, mask)
        self.known = {}
        return self

    def __call__(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """Labelled spans of each text, without punctuation at their ends."""
        found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
        todo, every = [], []
        for i, text in enumerate(texts):
            runs = sequences(text)
            for run, features in zip(runs, _encode(text, runs, self.known)):
                labels = np.zeros(len(run), np.int64)
                every.append((i, run, labels))
                todo += [(features[start:end], labels[first:last], first - start) for start, end, first, last in pieces(len(run))]
        todo.sort(key=lambda x: len(x[0]))
        for k in range(0, len(todo), 512):
            part = todo[k:k + 512]
            for (_, labels, skip), got in zip(part, self.field.decode(*_padded([p[0] for p in part]))):
                labels[:] = got[skip:skip + len(labels)]
        for i, run, labels in every:
            open_kind = None
            for at in np.flatnonzero(labels).tolist():
                kind, (s, e) = LABELS[labels[at]][2:], run[at]
                if open_kind == (kind, at - 1) and LABELS[labels[at]][0] == "I":
                    found[i][-1] = (kind, found[i][-1][1], e)
                else:
                    found[i].append((kind, s, e))
                open_kind = kind, at
        return [[t for t in (_trimmed(text, *s) for s in spans) if t] for text, spans in zip(texts, found)]


def _trimmed(text: str, kind: str, start: int, end: int) -> tuple[str, int, int] | None:
    edge = re.compile(r"[^\W_]|\+")
    while start < end and not edge.match(text[start]):
        start += 1
    while end > start and not edge.match(text[end - 1]):
        end -= 1
    real = _is_card(text[start:end]) if kind == "card" else SIGNAL.search(text, start, end)
    return (kind, start, end) if real else None


def labelled_sample(docs: DataFrame, text: str = "text") -> DataFrame:
    """A small labelled table ``(text, spans)``: documents with digits or ``@``, labelled by the patterns.

    At most ``TRAINING_ROWS`` different texts, picked by their hash, so the
    choice depends neither on the order of the table nor on copies.
    """
    some = docs.select(F.col(text).alias("text")).where(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_CHARS)).withColumn("h", F.xxhash64("text"))
    first = some.select("h").distinct().orderBy("h").limit(TRAINING_ROWS)  # so that only texts that may be picked are compared
    picked = some.join(F.broadcast(first), "h").distinct().orderBy("h", "text").limit(TRAINING_ROWS)
    return map_rows(picked.select("text"), lambda c: {"text": c["text"], "spans": [in_order(pattern_spans(t), KINDS) for t in c["text"]]},
                    f"text string, spans {SPANS}")


def train(labelled: DataFrame) -> ShapeTagger:
    """Fit the field on the first ``TRAINING_ROWS`` rows of a labelled table ``(text, spans)``."""
    rows = labelled.where("text is not null").limit(TRAINING_ROWS).collect()
    return ShapeTagger().fit([(r.text, [tuple(s) for s in r.spans or []]) for r in rows])


def find_personal_data(docs: DataFrame, tagger: ShapeTagger, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, base, spans)`` for every document: the patterns' spans, and those with the field's added.

    A span of the field counts only where it overlaps no pattern span, and as a card only if its digits
    pass the checksum.  Null and empty texts have no spans; texts of any length are read whole, and
    repeated rows get the same spans.
    """
    def run(texts: list[str]) -> dict[str, list]:
        base = [pattern_spans(t) for t in texts]
        added = [outside(new, old) for new, old in zip(tagger(texts), base)]
        return {"base": [in_order(b, KINDS) for b in base], "spans": [in_order(b + a, KINDS) for b, a in zip(base, added)]}
    return map_texts(docs, run, f"base {SPANS}, spans {SPANS}", key=key, text=text)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span, overlapping ones together, replaced by its kind in angle brackets."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame, tagger: ShapeTagger, text: str = "text") -> DataFrame:
    """``docs`` with personal data in the text column replaced; null texts and all other columns stay."""
    def run(cols: dict[str, list]) -> dict[str, list]:
        texts = [t or "" for t in cols[text]]
        base = [pattern_spans(t) for t in texts]
        new = [masked(t, b + outside(a, b)) for t, a, b in zip(texts, tagger(texts), base)]
        return {text: [None if old is None else t for old, t in zip(cols[text], new)]}
    others = tuple(c for c in docs.columns if c != text)
    return map_rows(docs, run, f"`{text}` string", keep=others).select(*[F.col(f"`{c}`") for c in docs.columns])
