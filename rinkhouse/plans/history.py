"""Changes across loads: club assignments of players and rescheduled games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.plans import games as games_plan
from rinkhouse.plans import players as players_plan
from rinkhouse.plans.lake import Lake
from rinkhouse.sources.landing import Landing


def player_team_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Club of each player in every roster load, and whether it changed since the previous one."""
    winners, _ = players_plan.load_winners(Landing(spark, landing_dir))
    w = Window.partitionBy("player_id").orderBy("load_id")
    h = winners.select("player_id", "load_id", "team").withColumn("prev_team", F.lag("team").over(w))
    changed = F.coalesce(F.col("prev_team").isNotNull() & (F.col("prev_team") != F.col("team")), F.lit(False))
    return h.select("player_id", F.col("load_id").cast("int"), "team", "prev_team", changed.alias("changed"))


def rescheduled_games(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Later loads whose copy of a stored game differs in date, time or venue from the table."""
    lake = Lake(spark, landing_dir)
    winners, _ = games_plan.load_winners(lake.landing)
    w = winners.select("game_id", "load_id", F.col("date").alias("new_date"), F.col("time").alias("new_time"),
                       F.col("location").alias("new_location"),
                       F.min("load_id").over(Window.partitionBy("game_id")).alias("first_load"))
    stored = lake.games.select("game_id", F.col("date").alias("stored_date"), F.col("time").alias("stored_time"),
                               F.col("location").alias("stored_location"))
    j = w.filter(F.col("load_id") > F.col("first_load")).join(stored, "game_id")
    differs = ~F.col("new_date").eqNullSafe(F.col("stored_date")) | ~F.col("new_time").eqNullSafe(F.col("stored_time")) \
        | ~F.col("new_location").eqNullSafe(F.col("stored_location"))
    return j.filter(differs).select("game_id", F.col("load_id").cast("int"), "stored_date", "stored_time",
                                    "stored_location", "new_date", "new_time", "new_location")
