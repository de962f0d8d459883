"""Names of all players that plays and shifts mention, also those whom no loaded roster lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import non_empty, parse_body
from rinkhouse.operators.joins import semi_join, small_side
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.references import PLAY_PLAYERS
from rinkhouse.sources.landing import Landing

SHIFT_NAMES = "data array<struct<playerId: bigint, firstName: string, lastName: string>>"
TRACKING_NAMES = "player struct<firstName: struct<default: string>, lastName: struct<default: string>>"
_SIDE = ", ".join(f"{g}: array<struct<playerId: bigint, position: string>>" for g in ("forwards", "defense", "goalies"))
BOXSCORE_POSITIONS = f"playerByGameStats struct<awayTeam: struct<{_SIDE}>, homeTeam: struct<{_SIDE}>>"


def unlisted_players(lake: Lake) -> DataFrame:
    """``player_id`` of the players that stored plays or shifts mention but the players table lacks."""
    in_plays = lake.plays.select(F.explode(F.array(*PLAY_PLAYERS)).alias("player_id"))
    mentioned = in_plays.union(lake.shifts.select("player_id")).filter("player_id <> 0").distinct()
    return mentioned.join(lake.players, "player_id", "left_anti")


def _latest_names(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Per player, the names of the latest row that has both."""
    named = rows.filter(non_empty(F.col("first_name")) & non_empty(F.col("last_name")))
    return named.groupBy("player_id").agg(F.max_by(F.struct("first_name", "last_name"), F.struct(*order)).alias(name))


def names_in_shifts(landing: Landing, players: DataFrame) -> DataFrame:
    data = landing.good("shift_docs").select("fetched_at", "doc_id", F.posexplode(parse_body(SHIFT_NAMES).data).alias("pos", "s"))
    rows = data.select("fetched_at", "doc_id", "pos", F.col("s.playerId").alias("player_id"), F.col("s.firstName").alias("first_name"),
                       F.col("s.lastName").alias("last_name"))
    return _latest_names(semi_join(rows, players, "player_id"), ["fetched_at", "doc_id", "pos"], "in_shifts")


def names_in_tracking(landing: Landing, players: DataFrame) -> DataFrame:
    docs = semi_join(landing.good("tracking_docs"), players, "player_id").select("player_id", "fetched_at", "doc_id", parse_body(TRACKING_NAMES).player.alias("p"))
    rows = docs.select("player_id", "fetched_at", "doc_id", F.col("p.firstName.default").alias("first_name"), F.col("p.lastName.default").alias("last_name"))
    return _latest_names(rows, ["fetched_at", "doc_id"], "in_tracking")


def positions_in_boxscores(landing: Landing, players: DataFrame) -> DataFrame:
    """Per player, the first position in the latest boxscore that gives one."""
    sides = landing.good("scoreboard_docs").filter(F.col("endpoint") == "boxscore") \
        .select("fetched_at", "doc_id", parse_body(BOXSCORE_POSITIONS).playerByGameStats.alias("p"))
    groups = [F.coalesce(F.col(f"p.{side}.{group}"), F.array()) for side in ("awayTeam", "homeTeam") for group in ("forwards", "defense", "goalies")]
    rows = sides.select("fetched_at", "doc_id", F.posexplode(F.concat(*groups)).alias("pos", "s")) \
        .select("fetched_at", "doc_id", "pos", F.col("s.playerId").alias("player_id"), F.col("s.position").alias("position"))
    listed = semi_join(rows.filter(non_empty(F.col("position"))), players, "player_id")
    return listed.groupBy("player_id").agg(F.max_by("position", F.struct("fetched_at", "doc_id", -F.col("pos"))).alias("position"))


def player_directory_of(lake: Lake) -> DataFrame:
    """The players table, filled up with the players it lacks."""
    missing = small_side(unlisted_players(lake))
    found = missing
    for part in (names_in_shifts, names_in_tracking, positions_in_boxscores):
        found = found.join(part(lake.landing, missing), "player_id", "left")
    names = F.coalesce("in_shifts", "in_tracking")
    source = F.when(F.col("in_shifts").isNotNull(), "shifts").when(F.col("in_tracking").isNotNull(), "tracking").otherwise("unknown")
    listed = lake.players.select("player_id", "first_name", "last_name", "position", F.lit("roster").alias("source"))
    return listed.unionByName(found.select("player_id", names.first_name.alias("first_name"), names.last_name.alias("last_name"), "position", source.alias("source")))


def player_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row for each known or mentioned player, with names from rosters, else shift charts, else tracking feeds."""
    return player_directory_of(Lake(spark, landing_dir))
