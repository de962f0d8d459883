"""Byte-pair encoding by a deterministic automaton whose arcs are tokens.

The automaton accepts exactly the token sequences that the merges produce.  It
starts with one state and an arc for each symbol; each merge ``(a, b) -> c``
applies a gadget: ``c`` may follow where ``a`` may, what may follow ``b`` may
follow ``c``, and from then on ``b`` may not follow ``a``.  The state is thus the
last token.  The complete table has billions of cells, so a cell is compiled,
by unrolling the gadgets that made its two tokens, when a text first needs it.

A word is encoded by running over its symbols: at each one exactly one token
ends that continues a path.  Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import map_rows, map_texts

WORD_END = "</w>"
BLANK = r"\t-\r\x20\x85\xa0  -     　"
#: Words and punctuation of a normalised text; white space is dropped.
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{BLANK}\p{{L}}\p{{N}}]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Entries kept in a worker: encoded words, and compiled cells.
KEPT_WORDS, KEPT_CELLS = 400_000, 2_000_000


def byte_symbols() -> list[str]:
    """A printable character for each byte: itself where printable, else the next free one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class TokenAutomaton(dict):
    """Token ids by chunk of a normalised text without white space: a mapping that fills itself."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        super().__init__()
        self.symbols = byte_symbols()
        #: Token -> (merge that makes it, left part, right part); symbols have none.
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (a, b) in enumerate(merges):
            left, right, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            self.merged.setdefault((left, right), rank)
            self.parts.setdefault(made, (rank, left, right))
        self.cells: dict[int, bool] = {}
        made = {t for t, (rank, a, b) in sorted(self.parts.items(), key=lambda x: x[1]) if self._compile(a, b, rank)}
        self.longest = max(map(len, vocabulary), default=1)
        self.pieces: dict[str, bytes] = {}
        #: Arcs within a word by label, with -1 for what only begins a label; and the arcs that end a word.
        self.inner: dict[str, int] = {}
        self.final: dict[str, int] = {}
        for label, t in vocabulary.items():
            text = label.removesuffix(WORD_END)
            if len(text) > 1 and t not in made:
                continue  # no text leads to it
            if text != label:
                self.final[text] = t
            else:
                self.inner[text] = t
                for end in range(1, len(text)):
                    self.inner.setdefault(text[:end], -1)

    def follows(self, u: int, v: int) -> bool:
        """Whether the automaton has an arc ``v`` from the state after token ``u``."""
        cell = u << 32 | v
        known = self.cells.get(cell)
        if known is None:
            if len(self.cells) > KEPT_CELLS:
                self.cells.clear()
            known = self.cells[cell] = self._compile(u, v, len(self.merged) + 1)
        return known

    def _compile(self, u: int, v: int, before: int) -> bool:
        """The same once all merges with a rank under ``before`` have been applied."""
        none = (-1, 0, 0)
        while True:
            if self.merged.get((u, v), before) < before:
                return False
            (made_u, _, right), (made_v, left, _) = self.parts.get(u, none), self.parts.get(v, none)
            if made_u < 0 and made_v < 0:
                return True
            if u == v:  # it may follow itself where its left part might follow its right part before
                u, v, before = right, left, made_u
            elif made_v > made_u:  # v came last: it may follow where its left part might, this merge included
                v, before = left, made_v + 1
            else:  # u came last, with the arcs that its right part had before this merge
                u, before = right, made_u

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[chunk] = ids = b"".join(map(self._piece, PIECES.findall(chunk)))
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            if len(self.pieces) > KEPT_WORDS:
                self.pieces.clear()
            ids = self.pieces[piece] = array("I", self.encode_word(piece)).tobytes()
        return ids

    def _arcs(self, text: str, start: int) -> list[tuple[int, int]]:
        """Ends and tokens of the labels that go on from ``start``, the longest last."""
        inner, n, arcs = self.inner, len(text), []
        for end in range(start + 1, n):
            t = inner.get(text[start:end])
            if t is None:
                break
            if t >= 0:
                arcs.append((end, t))
        if n - start <= self.longest and (t := self.final.get(text[start:])) is not None:
            arcs.append((n, t))
        return arcs

    def encode_word(self, word: str) -> list[int]:
        """The tokens on the only path that spells ``word`` and ends it.

        Long labels are tried first.  A place in the word is reached by one path
        at most, so a place that leads nowhere is never entered again.
        """
        text = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])
        n, place, state, arcs = len(text), 0, -1, self._arcs(text, 0)
        path, behind, dead = [], [], set()
        while place < n:
            while arcs:
                end, t = arcs.pop()
                if end not in dead and (state < 0 or self.follows(state, t)):
                    behind.append((place, state, arcs))
                    path.append(t)
                    place, state, arcs = end, t, self._arcs(text, end) if end < n else []
                    break
            else:
                if not path:
                    return []
                dead.add(place)
                place, state, arcs = behind.pop()
                path.pop()
        return path


def normalised(text: str) -> str:
    """NFC in lower case, letter by letter (a final sigma is a sigma)."""
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    return text.lower()


class Tokenizer:
    """The tokenizer of a ``tokenizers`` JSON file with byte-level BPE and word ends."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        self.vocabulary = stored["model"]["vocab"]
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in stored["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.automaton: TokenAutomaton | None = None

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.  Special tokens written out in the text count as such."""
        if self.automaton is None:
            self.automaton = TokenAutomaton(self.vocabulary, self.merges)
        if not any(s in text for s in self.special):
            return self._plain(text)
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else self._plain(p) for p in parts)

    def _plain(self, text: str) -> bytes:
        text = normalised(text)
        # str.split() also splits at the separators 1C to 1F, which are symbols here
        chunks = [text] if SEPARATORS.search(text) else text.split()
        return b"".join(map(self.automaton.__getitem__, chunks))

    def labels(self) -> list[str]:
        by_id = {i: t for t, i in (self.vocabulary | self.special).items()}
        return [by_id.get(i, "") for i in range(max(by_id) + 1)]


def word_tokenizer(folder: str | None = None) -> Tokenizer:
    """The word-level BPE tokenizer of a folder (``$TOKENIZER_DIR`` unless given)."""
    return Tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def encode(docs: DataFrame, tokenizer: Tokenizer, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, ids)`` for every document: its token ids as little-endian unsigned 32-bit integers.

    Null and empty texts, and texts of white space, have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    return map_texts(docs, lambda texts: {"ids": [shared.value.encode(t) for t in texts]}, "ids binary", key=key, text=text)


def decode(tokens: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """``tokens`` with a column ``decoded``: the labels of the ids, with blanks between them."""
    labels = tokens.sparkSession.sparkContext.broadcast(tokenizer.labels())

    def run(cols: dict[str, list]) -> dict[str, list]:
        names = labels.value
        return {ids: cols[ids], "decoded": [" ".join([names[i] for i in np.frombuffer(b, "<u4").tolist()]) for b in cols[ids]]}
    others = tuple(c for c in tokens.columns if c != ids)
    return map_rows(tokens, run, f"{ids} binary, decoded string", keep=others)


def token_count(ids: str = "ids"):
    return (F.octet_length(ids) / 4).cast("long")
