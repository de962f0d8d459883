"""References between the stored tables, which declare no foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.plans.lake import Lake

PLAY_PLAYERS = (
    "winning_player_id", "losing_player_id", "hitting_player_id", "hittee_player_id", "shooting_player_id", "goalie_in_net_id",
    "scoring_player_id", "assist1_player_id", "assist2_player_id", "blocking_player_id", "player_id",
)


def _references(rows: DataFrame, table: str, players: tuple[str, ...]) -> DataFrame:
    """``(table_name, column_name, missing_id, row_count, games)`` of every id that ``rows`` refer to."""
    held = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("missing_id")) for c in ("game_id", *players)])
    by_game = rows.select("game_id", F.inline(held)).filter(F.col("missing_id").isNotNull()) \
        .groupBy("column_name", "missing_id", "game_id").agg(F.count("*").alias("n"))
    return by_game.groupBy(F.lit(table).alias("table_name"), "column_name", "missing_id").agg(
        F.sum("n").alias("row_count"), F.count("game_id").alias("games"))


def orphan_references(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Games and players that stored plays and shifts refer to but the games and players tables lack."""
    lake = Lake(spark, landing_dir)
    found = _references(lake.plays, "play_by_play", PLAY_PLAYERS).unionByName(_references(lake.shifts, "shifts", ("player_id",)))
    to_game = F.col("column_name") == "game_id"
    games = lake.games.select(F.col("game_id").alias("missing_id"))
    players = lake.players.select(F.col("player_id").alias("missing_id"))
    return found.filter(to_game).join(games, "missing_id", "left_anti").unionByName(
        found.filter(~to_game).join(players, "missing_id", "left_anti")) \
        .select("table_name", "column_name", "missing_id", "row_count", "games")
