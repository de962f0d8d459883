"""Bringing a stored games table written by an older release to the current schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.schemas import GAMES
from rinkhouse.storage.layout import evolve_table


def evolve_games_table(spark: SparkSession, path: str, run_ts: dt.datetime) -> DataFrame:
    """The stored games table at ``path`` with any missing column added; ``updated_at`` defaults to ``run_ts``."""
    defaults = {"created_at": F.lit(run_ts).cast("timestamp_ntz"), "updated_at": F.lit(run_ts).cast("timestamp_ntz")}
    return evolve_table(spark, path, GAMES, defaults)
