"""Helpers shared by the corpus operators."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rinkhouse.session import fresh_dir

#: Maps A-Z to a-z in UTF-8 bytes and leaves every other byte alone.
LOWER_AZ = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Texts handed to a function at once, which bounds what a Python worker holds.
CHUNK_ROWS = 500


def free_shuffles(spark: SparkSession) -> None:
    """Drop the shuffle files of finished steps: they fill the disks until the driver's JVM collects its garbage."""
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder that all executors share, and read back.

    Later steps start from the stored rows, so a lost executor costs only its own tasks.
    """
    path = fresh_dir(df.sparkSession, job)
    free_shuffles(df.sparkSession)  # right after a step, its own may still be in use
    df.write.parquet(path)
    free_shuffles(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, fn: Callable[[list], dict[str, list]], schema: str, *, key: str = "doc_id",
              text: str = "text", as_bytes: bool = False) -> DataFrame:
    """Apply ``fn`` to whole texts, a few hundred at a time, and keep each row's key.

    ``fn`` gets a list of texts (``str``, or UTF-8 ``bytes`` with ``as_bytes``;
    a null text arrives as the empty text) and returns one list for each column
    of ``schema``.  Only the key and the text are read, so other columns of
    ``df`` may have any name.
    """
    return map_rows(df.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("__text")),
                    lambda cols: fn(cols["__text"]), schema, keep=(key,), as_bytes=("__text",) if as_bytes else ())


def map_rows(df: DataFrame, fn: Callable[[dict[str, list]], dict[str, list]], schema: str, *,
             keep: tuple[str, ...] = (), as_bytes: tuple[str, ...] = ()) -> DataFrame:
    """Apply ``fn`` to columns of ``df`` in chunks; the columns in ``keep`` are passed through."""
    kept = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)
    read = [c for c in df.columns if c not in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK_ROWS):
                part = batch.slice(start, CHUNK_ROWS)
                cols = {c: part.column(c) for c in read}
                cols = {c: (v.cast(pa.binary()) if c in as_bytes else v).to_pylist() for c, v in cols.items()}
                made = fn(cols)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep] + [pa.array(made[n], type=t) for n, t in types.items()],
                    names=[*keep, *types])

    types = {f.name: to_arrow_type(f.dataType) for f in StructType.fromDDL(schema)}
    return df.mapInArrow(run, kept + schema)


#: Schema of found spans: code points, end exclusive.
SPANS = "array<struct<kind:string,start:int,end:int>>"


def in_order(spans: Iterable[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[dict]:
    """Spans by start, then by the order of ``kinds``, as rows of the ``SPANS`` schema."""
    return [{"kind": k, "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], kinds.index(x[0]), x[2]))]


def outside(spans: Iterable[tuple[str, int, int]], taken: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """The spans that overlap neither ``taken`` nor an earlier one that was kept."""
    free, cuts = [], sorted((s, e) for _, s, e in taken)
    reach = list(accumulate((e for _, e in cuts), max))
    last = 0
    for kind, start, end in sorted(spans, key=lambda x: x[1:]):
        before = bisect_left(cuts, (end,))  # of the taken ones, those that start before this one ends
        if start >= last and (not before or reach[before - 1] <= start):
            free.append((kind, start, end))
            last = end
    return free


def span_list(column: str):
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
