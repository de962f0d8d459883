"""As-of joins: what was in force at a moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(moments: DataFrame, states: DataFrame, keys: Sequence[str], at: str, columns: Sequence[str], name: str,
               after: bool = False) -> DataFrame:
    """``moments`` with a struct ``name`` of the state in force at each, null where there is none.

    That is the latest of ``states`` with the same ``keys`` whose ``at`` is not after the moment's or,
    with ``after``, the first that is later.  ``states`` has one row for each ``keys`` and ``at``; null keys
    are equal.  Both sides are sorted together once, so no moment is paired with more than one state.
    """
    both = moments.withColumn("_state", F.lit(0)).unionByName(
        states.select(*keys, at, F.struct(*columns).alias(name), F.lit(1).alias("_state")), allowMissingColumns=True)
    # at the same time, a state comes before the moment that may see it, and a later-state search starts with the moment
    order = [F.col(at).desc(), F.col("_state").asc()] if after else [F.col(at).asc(), F.col("_state").desc()]
    seen = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn(name, F.last(name, ignorenulls=True).over(seen)).filter(F.col("_state") == 0).drop("_state")
