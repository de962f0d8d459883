"""Exact duplicates, found by inserting whole texts into compressed radix tries.

Each task first inserts the texts that it reads into a trie of its own, so a text with
many copies leaves the task once.  The remaining texts are dealt out by length and hash
and inserted again.  Texts are compared byte by byte; a hash only chooses the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rinkhouse.llm.common import stored

#: Bytes of texts that one trie holds before subtrees are written out.
TRIE_BYTES = 96 << 20


class Node:
    """A trie node: the bytes that lead to it, its children by first byte, and what is known of the text that ends here."""

    __slots__ = ("label", "children", "found")

    def __init__(self, label: bytes):
        self.label, self.children, self.found = label, {}, None


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (mid, high) if a[low:mid] == b[low:mid] else (low, mid - 1)
    return low


class Trie:
    """Byte strings with a value each, stored without their common prefixes."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.size = {}  # bytes below each child of the root

    def node(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made where missing."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = Node(text[at:])
                self.size[text[0]] = self.size.get(text[0], 0) + len(child.label)
            elif not text.startswith(child.label, at):
                same = _common(child.label, text[at:at + len(child.label)])
                fork = node.children[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def cut(self, limit: int) -> Iterator[tuple[bytes, object]]:
        """Take out the largest subtrees until at most ``limit`` bytes are left; give their texts and values."""
        while sum(self.size.values()) > limit:
            largest = max(self.size, key=self.size.get)
            del self.size[largest]
            yield from _texts(self.root.children.pop(largest))

    def rest(self) -> Iterator[tuple[bytes, object]]:
        yield from _texts(self.root)
        self.__init__()


def _texts(top: Node) -> Iterator[tuple[bytes, object]]:
    todo = [(b"", top)]
    while todo:
        before, node = todo.pop()
        text = before + node.label
        if node.found is not None:
            yield text, node.found
        todo += [(text, child) for child in node.children.values()]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, most: int = 2000, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a bounded size; the first bytes value of a row counts as its size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += next((len(v) for v in row if isinstance(v, bytes)), 0)
        if len(held) == most or size > most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def exact_duplicates(docs: DataFrame, keep: str = "smallest", key: str = "doc_id", text: str = "text",
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``(key, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows with equal texts are one group, of which the row with the ``smallest`` or
    ``largest`` key stays.  A null text counts as empty.  Rows that repeat the key which
    stays, stay with it.  Rows without a key count in ``group_size`` and go, unless no row of
    their group has a key.  Only the key and the text are read, so other columns may have any name.
    """
    best = {"smallest": min, "largest": max}[keep]
    key_type = docs.schema[key].dataType
    arrow_key = to_arrow_type(key_type)

    def better(a, b):
        return b if a is None else a if b is None else best(a, b)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the entry number for each document, and one with the text for each entry."""
        def run():
            trie, entry = Trie(), TaskContext.get().partitionId() << 33
            for doc_id, body in _rows(batches):
                node = trie.node(body)
                if node.found is None:
                    entry += 1
                    node.found = (entry, None, 0)
                number, owner, rows = node.found
                node.found = (number, better(owner, doc_id), rows + 1)
                yield number, doc_id, None, None
                for cut, (number, owner, rows) in trie.cut(trie_bytes):
                    yield number, owner, rows, cut
            for cut, (number, owner, rows) in trie.rest():
                yield number, owner, rows, cut
        schema = pa.schema([("entry", pa.int64()), ("id", arrow_key), ("rows", pa.int64()), ("body", pa.binary())])
        yield from _batches(run(), schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each entry, what holds for its text over all tasks."""
        def finished(texts):
            for body, (entries, owner, rows) in texts:
                digest = sha256(body).hexdigest()
                yield from ((entry, owner, rows, digest) for entry in entries)

        def run():
            trie, last = Trie(), None
            for entry, owner, rows, body, size, digest in _rows(batches):
                if last != (size, digest):  # no text before this one can come again
                    yield from finished(trie.cut(trie_bytes))
                    last = (size, digest)
                node = trie.node(body)
                entries, other, before = node.found or ([], None, 0)
                entries.append(entry)
                node.found = (entries, better(other, owner), before + rows)
            yield from finished(trie.rest())
        schema = pa.schema([("entry", pa.int64()), ("keep_id", arrow_key), ("group_size", pa.int64()), ("text_sha256", pa.string())])
        yield from _batches(run(), schema)

    kind = key_type.simpleString()
    read = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("body"))
    entries = stored(read.mapInArrow(collect, f"entry bigint, id {kind}, rows bigint, body binary"), "text_entries")
    sized = entries.where("rows is not null").select("entry", "id", "rows", "body", F.length("body").alias("size"), F.xxhash64("body").alias("hash"))
    groups = (sized.repartition("size", "hash").sortWithinPartitions("size", "hash")
              .mapInArrow(settle, f"entry bigint, keep_id {kind}, group_size bigint, text_sha256 string"))
    return (entries.where("rows is null").select("entry", F.col("id").alias(key)).join(groups, "entry")
            .select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
