"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A broadcast side is copied to every executor; keep it well under executor
# memory.  Id lists of games or players stay far below this at any scale.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    The side is persisted first, so the check and the join share one
    computation (an executor lost meanwhile recomputes its part from the
    lineage).  The check counts at most ``max_rows + 1`` rows; a large side
    is left to a shuffle join.
    """
    df = df.persist()
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def semi_join(big: DataFrame, keys: DataFrame, on: Sequence[str] | str,
              max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Rows of ``big`` whose key appears in ``keys``; broadcasts ``keys`` when small."""
    return big.join(small_side(keys.select(*([on] if isinstance(on, str) else on)).distinct(), max_rows),
                    on, "left_semi")
