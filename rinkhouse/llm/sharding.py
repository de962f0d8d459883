"""Equal shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  They start spread evenly.  In each round
a linked document asks to move to the shard where most of its group is; a group
too large for one shard gathers in as many as it needs.  Moves are granted only
in exchange: documents whose wishes form a ring of shards change places, or one
without links takes the free place.  So the number of rows in each shard never
changes.  Of shards with equally many of a group, each round picks another at
random, so that wishes go all ways; rounds end when no move is granted.  Every
move joins a document with at least as many others as it leaves, so they do end.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rinkhouse.llm.common import stored


def numbered(rows: DataFrame, group: str, *order: str, name: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, in the given order.

    Rows are sorted over all tasks; each task numbers its own, and only one
    offset for each task and group is worked out together.
    """
    placed = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                    .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("__at", 33).alias("__task")
    parts = placed.groupBy(task, group).agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0))).drop("__rows")
    return (placed.withColumn("__task", task).join(offsets, ["__task", group])
            .withColumn(name, F.col("__at") - F.col("__first") + F.col("__before")).drop("__at", "__task", "__first", "__before"))


def _ring(wanted: np.ndarray) -> list[int]:
    """Shards of which each has documents that ask for the next one, and the last for the first; empty if there are none."""
    shards = np.arange(len(wanted))
    while len(shards) and not (leads_on := (wanted[np.ix_(shards, shards)] > 0).any(axis=1)).all():
        shards = shards[leads_on]
    if not len(shards):
        return []
    path, at = [], int(shards[0])
    while at not in path:
        path.append(at)
        at = int(shards[np.argmax(wanted[at, shards])])
    return path[path.index(at):]


def exchange(wanted: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Moves granted from shard to shard, and unlinked documents sent back, so that every shard keeps its count.

    ``wanted[i, j]`` documents of shard ``i`` ask for ``j``; ``free[j]`` documents of ``j`` have no links.
    """
    granted = np.minimum(wanted, wanted.T)
    back = np.zeros_like(wanted)
    left = free.copy()
    rest = wanted - granted
    while ring := _ring(rest):
        to = ring[1:] + ring[:1]
        most = rest[ring, to].min()
        granted[ring, to] += most
        rest[ring, to] -= most
    for j in range(len(free)):
        for i in np.argsort(-rest[:, j], kind="stable"):
            back[j, i] = min(rest[i, j], left[j])
            left[j] -= back[j, i]
    return granted + back.T, back


def _wishes(rows: DataFrame, shards: int, total: int, largest: int, turn: int) -> DataFrame:
    """``rows`` with a lane: where a linked document wants to go, or the pool of free ones of its shard.

    Members of groups beyond ``largest`` are free for now.
    """
    capacity = max(1, total // shards)
    tie = F.xxhash64("group", "shard", F.lit(turn))
    places = (rows.groupBy("group", "shard").count().groupBy("group")
              .agg(F.sum("count").alias("members"), F.sort_array(F.collect_list(F.struct("count", tie.alias("tie"), "shard")), asc=False).alias("places"))
              .where(F.col("members").between(2, largest))
              .withColumn("places", F.slice("places", F.lit(1), F.ceil(F.col("members") / capacity).cast("int")))
              .select("group", "members", F.col("places.shard").alias("homes")))
    choice = F.element_at("homes", (F.pmod(F.xxhash64("doc_id"), F.size("homes")) + 1).cast("int"))
    return (rows.join(places, "group", "left")
            .withColumn("lane", F.when(F.col("homes").isNull(), F.lit(shards * shards) + F.col("shard"))
                        .when(~F.array_contains("homes", F.col("shard")), F.col("shard") * shards + choice)).drop("homes"))


def _round(rows: DataFrame, shards: int, total: int, largest: int, turn: int) -> tuple[DataFrame, int]:
    """One round of moves, small groups first; also the number of linked documents that moved."""
    asked = numbered(_wishes(rows, shards, total, largest, turn).withColumn("lane", F.coalesce("lane", F.lit(-1))), "lane", "members", "group", "doc_id")
    wanted, free = np.zeros((shards, shards), np.int64), np.zeros(shards, np.int64)
    for lane, n in asked.where("lane >= 0").groupBy("lane").count().collect():  # shards * (shards + 1) rows at most
        if lane >= shards * shards:
            free[lane - shards * shards] = n
        else:
            wanted[lane // shards, lane % shards] = n
    granted, back = exchange(wanted, free)
    moves = [(int(i * shards + j), [(int(granted[i, j]), int(j))]) for i, j in np.argwhere(granted)]
    for j in np.flatnonzero(back.sum(axis=1)):
        moves.append((int(shards * shards + j), [(int(n), int(i)) for i, n in enumerate(back[j].cumsum()) if back[j, i]]))
    if not moves:
        return rows, 0
    table = rows.sparkSession.createDataFrame(moves, "lane int, moves array<struct<upto:bigint,to:int>>")
    goes = F.element_at(F.filter("moves", lambda m: F.col("slot") < m["upto"]), 1)["to"]
    moved = (asked.join(F.broadcast(table), "lane", "left")  # at most shards * (shards + 1) rows
             .withColumn("shard", F.coalesce(F.when(F.exists("moves", lambda m: F.col("slot") < m["upto"]), goes), F.col("shard"))))
    return stored(moved.select(rows.columns), "shards"), int(granted.sum())


def balanced_shards(docs: DataFrame, shards: int = 40, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``: row counts of the shards differ by one at most.

    ``size`` is the text's UTF-8 length plus 16; a null text counts as an empty
    one.  Rows are placed one by one, so repeated and missing keys get places of
    their own.  With fewer rows than shards, the last shards stay empty.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.unhex(F.md5(body)).alias("group"),
                       F.xxhash64(F.col(key)).alias("spread"), F.lit(0).alias("all"))
    rows = stored(numbered(rows, "all", "spread", "group", name="place")
                  .withColumn("shard", (F.col("place") % shards).cast("int")).drop("place", "spread", "all"), "shards")
    total = rows.count()
    for largest in (total // shards, total):  # groups that fill whole shards come last, or they would crowd out the others
        for turn in count():
            rows, moved = _round(rows, shards, total, largest, turn)
            if not moved:
                break
    return numbered(rows, "shard", "doc_id", "group").select("doc_id", "size", "text_crc32", "shard", "slot")
