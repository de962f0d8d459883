"""Byte strings that a document shares with an earlier one, found without ordering every suffix.

Documents are packed into chunks, and each step asks about strings in all chunks at once:
a chunk sends the sorted hashes of its strings by range of hashes, and gets back a bit for
each, so that neither texts nor positions travel.

1. *Anchors*: short strings whose hash is the smallest within some window of the threshold
   length, so equal windows have equal anchors.  Only those found elsewhere go on.
2. *Surroundings*: all windows around an anchor at once.  If an earlier document has the same, they are repeats.
3. *Halves*: an anchor whose surroundings are new may still have a window in common, but only if
   the anchor with the half before or after it is found elsewhere.
4. *Windows*: what is left is compared window by window.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import stored

#: Bytes of an anchor.
ANCHOR = 16
#: Documents and bytes of text in a chunk; a longer text is a chunk of its own.
CHUNK_DOCS, CHUNK_BYTES = 1000, 4 << 20
#: Bytes of text for which one task compares hashes.
RANGE_BYTES = 8 << 20


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over each run of ``width`` values."""
    runs, size = len(values) - width + 1, 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:runs], values[width - size:width - size + runs])


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    return x


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the anchors: at least one lies in each window of ``length`` bytes."""
    if len(text) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    u = np.uint64
    x = _eights(np.frombuffer(text, np.uint8))
    h = x[:-8] * u(0x9E3779B97F4A7C15) ^ (x[8:] ^ x[8:] >> u(31)) * u(0xC2B2AE3D27D4EB4F)
    h = (h ^ h >> u(33)) * u(0xFF51AFD7ED558CCD)
    h ^= h >> u(29)
    width = length - ANCHOR + 1
    least = _slide(h, width, np.minimum)
    edge = np.zeros(width - 1, u)
    at = np.flatnonzero(_slide(np.concatenate((edge, least, edge)), width, np.maximum) == h)
    return h[at], at


class Chunk:
    """Texts side by side, with room between them, and where each starts and ends."""

    def __init__(self, keys: list, packed: bytes, sizes: list[int], length: int):
        self.length, self.reach = length, length - ANCHOR
        self.half = (self.reach + 1) // 2
        self.keys = np.array([np.iinfo(np.int64).min if k is None else k for k in keys], np.int64)
        self.known = np.array([k is not None for k in keys], bool)
        self.sizes = np.array(sizes, np.int64)
        self.starts = length + np.cumsum(self.sizes + length) - self.sizes - length
        self.ends = self.starts + self.sizes
        body, self.bytes, at = zstandard.ZstdDecompressor().decompress(packed), np.zeros(int(self.ends[-1]) + 2 * length, np.uint8), 0
        for start, size in zip(self.starts.tolist(), sizes):
            self.bytes[start:start + size] = np.frombuffer(body, np.uint8, size, at)
            at += size

    @cached_property
    def eights(self) -> np.ndarray:
        return _eights(self.bytes)

    def doc(self, at: np.ndarray) -> np.ndarray:
        """The number of the text at each place."""
        return np.searchsorted(self.starts, at, "right") - 1

    def hashes(self, at: np.ndarray, size: int, seed: np.ndarray | int) -> np.ndarray:
        """Hashes of ``size`` bytes from each place on."""
        h = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64) * (np.asarray(seed).astype(np.uint64) + np.uint64(1))
        for offset in (*range(0, size - 8, 8), size - 8):
            h = (h ^ self.eights[at + offset]) * np.uint64(0xC2B2AE3D27D4EB4F)
            h ^= h >> np.uint64(32)
        return h


# Each step gives the hashes to ask about, with the place of each, from what is known so far; and takes the answers.

def _ask_anchors(c: Chunk, state: dict) -> tuple[np.ndarray, np.ndarray]:
    found = [anchors(c.bytes[s:e].tobytes(), c.length) for s, e, known in zip(c.starts, c.ends, c.known) if known]
    starts = c.starts[c.known]
    # the smallest hashes are all near zero, so they are spread again
    return (np.concatenate([np.zeros(0, np.uint64), *[h for h, _ in found]]) * np.uint64(0x9E3779B97F4A7C15),
            np.concatenate([np.zeros(0, np.int64), *[at + s for (_, at), s in zip(found, starts)]]))


def _take_anchors(c: Chunk, state: dict, at: np.ndarray, shared: np.ndarray, earlier: np.ndarray) -> dict:
    return {"at": at[shared]}


def _ask_surroundings(c: Chunk, state: dict) -> tuple[np.ndarray, np.ndarray]:
    at, doc = state["at"], c.doc(state["at"])
    before, after = np.minimum(at - c.starts[doc], c.reach), np.minimum(c.ends[doc] - at, c.length)
    return c.hashes(at - c.reach, c.reach + c.length, before * 1024 + after), at


def _take_surroundings(c: Chunk, state: dict, at: np.ndarray, shared: np.ndarray, earlier: np.ndarray) -> dict:
    return {"at": at[~earlier], "gone": at[earlier]}


def _ask_halves(c: Chunk, state: dict) -> tuple[np.ndarray, np.ndarray]:
    at, doc = state["at"], c.doc(state["at"])
    size = ANCHOR + c.half
    left, right = at[at - c.half >= c.starts[doc]], at[at + size <= c.ends[doc]]
    return np.concatenate((c.hashes(left - c.half, size, 1), c.hashes(right, size, 2))), np.concatenate((left - c.half, right))


def _take_halves(c: Chunk, state: dict, at: np.ndarray, shared: np.ndarray, earlier: np.ndarray) -> dict:
    """Mark the windows that hold a shared half: those from ``reach`` before its anchor on, or up to its anchor."""
    own = state["at"]
    n_left = int((own - c.half >= c.starts[c.doc(own)]).sum())
    left, right = at[:n_left][shared[:n_left]], at[n_left:][shared[n_left:]]
    edges = np.zeros(len(c.bytes) + 1, np.int64)
    for first, last in ((left + c.half - c.reach, left), (right - c.reach + c.half, right)):
        np.add.at(edges, np.maximum(first, 0), 1)
        np.add.at(edges, last + 1, -1)
    windows = np.flatnonzero(edges.cumsum() > 0)
    doc = np.maximum(c.doc(windows), 0)
    return {"gone": state["gone"], "windows": windows[(windows >= c.starts[doc]) & (windows + c.length <= c.ends[doc])]}


def _ask_windows(c: Chunk, state: dict) -> tuple[np.ndarray, np.ndarray]:
    return c.hashes(state["windows"], c.length, 0), state["windows"]


def _take_windows(c: Chunk, state: dict, at: np.ndarray, shared: np.ndarray, earlier: np.ndarray) -> dict:
    return {"gone": state["gone"], "windows": at[earlier]}


#: The last column says whether a match decides, or only that a place stays in question; then part of the hash will do.
STEPS = ((_ask_anchors, _take_anchors, False), (_ask_surroundings, _take_surroundings, True),
         (_ask_halves, _take_halves, False), (_ask_windows, _take_windows, True))


def _packed(hashes: np.ndarray, width: int) -> bytes:
    """The first ``width`` bytes of each hash."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes()


def _unpacked(hashes: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(hashes) // width, 8), np.uint8)
    out[:, 8 - width:] = np.frombuffer(hashes, np.uint8).reshape(-1, width)
    return out.view(np.uint64).ravel()


def _distinct(c: Chunk, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct hashes with their smallest and largest key, the key of each place, and its hash's number."""
    keys = c.keys[c.doc(at)]
    order = np.lexsort((keys, hashes))
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), ordered[1:] != ordered[:-1])))
    last = np.concatenate((first[1:], [len(order)]))[:len(first)] - 1
    number = np.empty(len(order), np.int64)
    number[order] = np.repeat(np.arange(len(first)), np.diff(np.concatenate((first, [len(order)]))))
    return ordered[first], keys[order[first]], keys[order[last]], keys, number


def _answer(asked: pa.Table) -> pa.Table:
    """For one range of hashes: which of each chunk's are in another chunk, and which in a document with a smaller key."""
    unpack = zstandard.ZstdDecompressor().decompress
    parts = [_unpacked(h, width) for h, width in zip(asked["hashes"].to_pylist(), asked["width"].to_pylist())]
    hashes = np.concatenate(parts)
    keys = np.concatenate([np.frombuffer(unpack(k), np.int64) if k else np.zeros(len(p), np.int64) for k, p in zip(asked["keys"].to_pylist(), parts)])
    order = np.lexsort((keys, hashes))
    fresh = np.concatenate(([True], hashes[order[1:]] != hashes[order[:-1]]))
    group = np.cumsum(fresh) - 1
    shared, earlier = np.empty(len(order), bool), np.empty(len(order), bool)
    shared[order] = np.bincount(group)[group] > 1
    earlier[order] = keys[order] > keys[order[np.flatnonzero(fresh)]][group]
    ends = np.cumsum([len(p) for p in parts])
    cut = lambda bits: [np.packbits(bits[e - len(p):e]).tobytes() for p, e in zip(parts, ends)]
    return pa.table({"chunk": asked["chunk"], "range": asked["range"], "size": pa.array([len(p) for p in parts], pa.int64()),
                     "shared": pa.array(cut(shared), pa.binary()), "earlier": pa.array(cut(earlier), pa.binary())})


ANSWERS = "chunk bigint, range int, size bigint, shared binary, earlier binary"
MADE = pa.schema([("chunk", pa.int64()), ("range", pa.int32()), ("width", pa.int32()), ("hashes", pa.binary()), ("keys", pa.binary()), ("state", pa.binary())])


def _chunks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Documents packed into chunks, in the order in which they are read."""
    schema = pa.schema([("chunk", pa.int64()), ("keys", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("texts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, number = zstandard.ZstdCompressor(level=6), TaskContext.get().partitionId() << 33
        keys: list = []
        texts: list[bytes] = []

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"chunk": number, "keys": keys, "sizes": [len(t) for t in texts], "texts": pack.compress(b"".join(texts))}], schema)
        size = 0
        for batch in batches:
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(doc_id)
                texts.append(body.as_py())
                size += len(texts[-1])
                if len(texts) == CHUNK_DOCS or size > CHUNK_BYTES:
                    yield chunk()
                    number, keys, texts, size = number + 1, [], [], 0
        if texts:
            yield chunk()

    rows = docs.select(F.col(key).cast("bigint"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"))
    return rows.mapInArrow(run, "chunk bigint, keys array<bigint>, sizes array<bigint>, texts binary")


def remove_repeats(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_removed, n_spans, kept)`` for every row: its bytes without the strings of ``length`` that an earlier document has.

    Keys are whole numbers, and a smaller one is earlier.  All strings are judged on the texts as they came.
    ``kept`` are bytes: a cut may fall within a character.  Null texts count as empty.  Rows that repeat a key take
    nothing from each other; rows without a key are returned whole and take nothing from others.  ``length`` is at least 32.
    """
    chunks = stored(_chunks(docs, key, text), "text_chunks")
    total = int(chunks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b))).first()[0] or 0)
    ranges = total // RANGE_BYTES + 32
    # bytes of a hash that tell a thousand times more strings apart than there are anchors
    enough = min(8, (total.bit_length() + 13) // 8 or 1)
    borders = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def asked(c: Chunk, state: dict, step: int) -> tuple[np.ndarray, ...]:
        """The places in question, and what ``_distinct`` gives for their hashes."""
        ask, _, exact = STEPS[step]
        hashes, at = ask(c, state)
        return at, *_distinct(c, hashes if exact else hashes >> np.uint64(64 - 8 * enough) << np.uint64(64 - 8 * enough), at)

    def opened(row: dict, step: int) -> tuple[Chunk, dict]:
        """A chunk, and what is known of it after the answers to the step before."""
        c = Chunk(row["keys"], row["texts"], row["sizes"], length)
        if not step:
            return c, {}
        state = pickle.loads(zstandard.ZstdDecompressor().decompress(row["state"])) if "state" in row else {}
        at, _, low, high, keys, number = asked(c, state, step - 1)
        bits = {name: np.concatenate([np.zeros(0, bool), *[np.unpackbits(np.frombuffer(a[name], np.uint8), count=a["size"]).astype(bool)
                                                           for a in sorted(row["answers"] or [], key=lambda a: a["range"])]]) for name in ("shared", "earlier")}
        return c, STEPS[step - 1][1](c, state, at, ((low < high) | bits["shared"])[number], (keys > low[number]) | bits["earlier"][number])

    def asking(step: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pack = zstandard.ZstdCompressor(level=1).compress
            for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                c, state = opened(row, step)
                _, hashes, low, *_ = asked(c, state, step)
                width = 8 if STEPS[step][2] else enough
                cuts = [0, *np.searchsorted(hashes, borders).tolist(), len(hashes)]
                made = [(row["chunk"], None, None, None, None, pack(pickle.dumps(state)))]
                made += [(row["chunk"], i, width, _packed(hashes[a:b], width), pack(low[a:b].tobytes()) if width == 8 else None, None)
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*made), MADE.types)], schema=MADE)
        return run

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            c, state = opened(row, len(STEPS))
            edges, gone = np.zeros(len(c.bytes) + 1, np.int64), state["gone"]
            doc = c.doc(gone)
            for first, last in ((np.maximum(gone - c.reach, c.starts[doc]), np.minimum(gone + length, c.ends[doc])),
                                (state["windows"], state["windows"] + length)):
                np.add.at(edges, first, 1)
                np.add.at(edges, last, -1)
            gone = edges.cumsum() > 0
            opens = gone & ~np.concatenate(([False], gone[:-1]))
            spans = [slice(s, e) for s, e in zip(c.starts.tolist(), c.ends.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["keys"], pa.int64()), pa.array(c.sizes), pa.array([int(gone[s].sum()) for s in spans], pa.int64()),
                pa.array([int(opens[s].sum()) for s in spans], pa.int64()), pa.array([c.bytes[s][~gone[s]].tobytes() for s in spans], pa.binary())],
                names=[key, "n_bytes", "n_removed", "n_spans", "kept"])

    rows = chunks
    for step in range(len(STEPS)):
        made = rows.mapInArrow(asking(step), "chunk bigint, range int, width int, hashes binary, keys binary, state binary")
        if step:  # before the first answers nothing is known that would have to be kept
            made = stored(made, "asked_hashes")
        answers = made.where("range is not null").select("chunk", "range", "width", "hashes", "keys").groupBy("range").applyInArrow(_answer, ANSWERS)
        answers = stored(answers.groupBy("chunk").agg(F.collect_list(F.struct("range", "size", "shared", "earlier")).alias("answers")), "answers")
        rows = chunks.join(answers, "chunk", "left")
        if step:
            rows = rows.join(made.where("range is null").select("chunk", "state"), "chunk")
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary").withColumn(key, F.col(key).cast(kind))
