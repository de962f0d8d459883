"""The built tables of one landing folder, as lazily planned DataFrames.

Analyses read the four tables as ``Lake`` properties.  Each property is built
once per ``Lake`` so that a job using a table twice plans one scan, and
Spark reuses the exchange instead of parsing the documents again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.plans.games import build_games, completed_games
from rinkhouse.plans.players import build_players
from rinkhouse.plans.plays import build_play_by_play
from rinkhouse.plans.shifts import build_shifts
from rinkhouse.schemas import PLAY_BY_PLAY, SHIFTS
from rinkhouse.sources.landing import Landing


class Lake:
    def __init__(self, spark: SparkSession, landing_dir: str | None = None, landing: Landing | None = None):
        self.spark = spark
        self.landing = landing or Landing(spark, landing_dir)

    @cached_property
    def games(self) -> DataFrame:
        return build_games(self.landing)

    @cached_property
    def completed(self) -> DataFrame:
        """``game_id, season`` of completed games."""
        return completed_games(self.games)

    @cached_property
    def plays_full(self) -> DataFrame:
        """Plays with the winning document's home id and order columns."""
        return build_play_by_play(self.landing, self.completed)

    @cached_property
    def plays(self) -> DataFrame:
        return self.plays_full.select(*PLAY_BY_PLAY.columns, "home_team_id")

    @cached_property
    def shifts(self) -> DataFrame:
        return build_shifts(self.landing, self.completed).select(*SHIFTS.columns)

    @cached_property
    def players(self) -> DataFrame:
        return build_players(self.landing)

    @cached_property
    def seasons(self) -> DataFrame:
        """``game_id, season`` of every stored game."""
        return self.games.select("game_id", "season")

    def not_shootout(self) -> F.Column:
        """Plays outside the shootout (a null period type counts as outside)."""
        return ~F.coalesce(F.col("period_type") == "SO", F.lit(False))
