"""Order-dependent de-duplication.

``dropDuplicates`` keeps an arbitrary row; these keep a defined one.  The
``row_number() == 1`` form lets Catalyst insert a ``WindowGroupLimit`` before
the shuffle, so each map task forwards at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Keep, per key, the first ``n`` rows by ``order`` (a total order is the caller's job)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def first_per(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row by ``order``."""
    return first_rows(df, keys, order, 1)


def latest_document(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per request key, the document latest by ``(fetched_at, doc_id)``.

    Landing copies share ``doc_id`` and are identical, so whichever copy wins
    the tie is the same row.
    """
    return first_per(df, keys, [F.col("fetched_at").desc(), F.col("doc_id").desc()])
