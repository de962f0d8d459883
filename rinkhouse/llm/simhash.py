"""Near-duplicate documents by SimHash fingerprints and covering-code anchors.

A fingerprint has 64 bits.  Of two fingerprints that differ in at most three
bits, one 31-bit half differs in at most one.  In each half the code words of
the Hamming code of length 31 serve as anchors: every half-fingerprint lies
within one bit of exactly one anchor (the covering radius), its *home*, so a
partner that differs in one more bit lies within two bits of that anchor.  Each
fingerprint is therefore sent to its home and to all anchors within two bits
(16 at most), and only fingerprints that meet at an anchor are compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.llm.common import LOWER_AZ, map_texts, stored
from rinkhouse.llm.components import connected_components

HALF_BITS = 31
#: Home fingerprints compared in one task; a larger anchor is split into blocks.
BLOCK_HOMES = 1024
VISITORS_AT_ONCE = 4096


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Majority of the bits of the shingles' XXH64 values (seed 42); 0 for a text without words."""
    words = text.translate(LOWER_AZ).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in
                       zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())], dtype=np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        part = hashes[i:i + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fp)`` for every row; ``fp`` holds the 64 bits as a signed long."""
    def run(texts: list[bytes]) -> dict[str, list]:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return {"fp": values.view(np.int64)}
    return map_texts(docs, run, "fp bigint", key=key, text=text, as_bytes=True)


def _syndrome(half):
    """Position (1 to 31) of the bit that leads from a half-fingerprint to its anchor; 0 for an anchor."""
    masks = [sum(1 << (p - 1) for p in range(1, HALF_BITS + 1) if p >> k & 1) for k in range(5)]
    return sum((F.bit_count(half.bitwiseAND(F.lit(m).cast("long"))) % 2 * (1 << k) for k, m in enumerate(masks)),
               F.lit(0)).cast("int")


def _flips() -> list[list[int]]:
    """For each syndrome, the bits to flip to reach every anchor within two bits, home first."""
    table = [[0]]
    for s in range(1, HALF_BITS + 1):
        pairs = [(i, i ^ s) for i in range(1, HALF_BITS + 1) if i < i ^ s]
        table.append([1 << (s - 1)] + [1 << (i - 1) | 1 << (j - 1) for i, j in pairs])
    return table


def anchored(prints: DataFrame) -> DataFrame:
    """One row ``(anchor, home, node, fp)`` for each anchor within two bits of a half of ``prints(node, fp)``."""
    flips = F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in _flips()])
    low = F.lit((1 << HALF_BITS) - 1).cast("long")
    sides = [prints.withColumn("half", F.shiftrightunsigned("fp", shift).bitwiseAND(low))
             .withColumn("side", F.lit(side << HALF_BITS).cast("long")) for side, shift in ((0, 0), (1, HALF_BITS))]
    return (sides[0].unionByName(sides[1])
            .select("node", "fp", "half", "side", F.posexplode(F.element_at(flips, _syndrome(F.col("half")) + 1)))
            .select((F.col("half").bitwiseXOR(F.col("col")) + F.col("side")).alias("anchor"),
                    (F.col("pos") == 0).alias("home"), "node", "fp"))


def _meet(homes: np.ndarray, home_fp: np.ndarray, nodes: np.ndarray, fp: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join what is within ``max_bits`` at one anchor: at most one for each fingerprint."""
    out = []
    for i in range(0, len(nodes), VISITORS_AT_ONCE):
        near = np.bitwise_count(fp[i:i + VISITORS_AT_ONCE, None] ^ home_fp[None, :]) <= max_bits
        own = np.arange(len(homes))
        while True:  # the smallest home index spreads along shared visitors
            seen = np.where(near, own[None, :], len(homes)).min(axis=1)
            new = np.minimum(own, np.where(near, seen[:, None], len(homes)).min(axis=0))
            if (new == own).all():
                break
            own = new
        met = seen < len(homes)
        out.append(np.stack([nodes[i:i + VISITORS_AT_ONCE][met], homes[seen[met]]], axis=1))
        out.append(np.stack([homes, homes[own]], axis=1))
    return out


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` that connect every two of ``prints(node, fp)`` within ``max_bits`` (3 at most).

    ``prints`` must have no fingerprint twice.  The links keep what is connected
    but not every pair: a crowd of near copies gives about one link for each
    member and block.  An anchor with many homes is compared in blocks, each in
    a task of its own.
    """
    if max_bits > 3:
        raise ValueError("the two halves guarantee matches up to 3 bits")
    rows = anchored(prints)
    blocks = rows.where("home").groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK_HOMES).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # each fingerprint has become up to 32 rows, so the size of its table doesn't tell whether they fit into a broadcast
    spread = (rows.join(blocks.hint("merge"), "anchor")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("home", F.col("home") & (own_block == F.col("block"))))

    def compare(frames):
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = (frame["anchor"] == frame["anchor"].iloc[-1]) & (frame["block"] == frame["block"].iloc[-1])
            held = frame[last]
            yield _links_of(frame[~last])
            if len(held) > 64 * VISITORS_AT_ONCE:  # an anchor in a crowd: keep its homes, settle its visitors
                yield _links_of(held)
                held = held[held["home"]]
        if held is not None:
            yield _links_of(held)

    def _links_of(frame: pd.DataFrame) -> pd.DataFrame:
        key = frame["anchor"].to_numpy() * 1_000_003 + frame["block"].to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)])) if len(key) else np.zeros(1, int)
        home, node, fp = frame["home"].to_numpy(), frame["node"].to_numpy(), frame["fp"].to_numpy().view(np.uint64)
        found = [np.zeros((0, 2), np.int64)]
        for k in np.flatnonzero(np.diff(cuts) > 1):
            s = slice(cuts[k], cuts[k + 1])
            if home[s].any():
                found += _meet(node[s][home[s]], fp[s][home[s]], node[s], fp[s], max_bits)
        links = np.concatenate(found)
        links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
        return pd.DataFrame({"a": links[:, 0], "b": links[:, 1]})

    return (spread.repartition("anchor", "block").sortWithinPartitions("anchor", "block", F.desc("home"))
            .mapInPandas(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(key, fp, component_id)``: the smallest key that a document reaches over near fingerprints.

    Texts without words (null, empty, white space) share fingerprint 0 and link
    like any other.  A row without a key gets the component of its fingerprint.
    Rows that repeat a key each get a row.  An empty table gives an empty table.
    """
    prints = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min(key).alias("node")).where("node is not null"), "distinct_fingerprints")
    roots = connected_components(near_links(nodes, max_bits))
    classes = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(classes, "fp", "left").select(key, "fp", "component_id")
