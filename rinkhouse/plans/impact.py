"""What players and lines do for their club while they are on the ice, from stretches with unchanged players."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.operators.joins import small_side
from rinkhouse.operators.solvers import conjugate_gradients
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.onice import stints_of
from rinkhouse.storage.tables import written

#: Seconds of average play that each rating is drawn towards.
PRIOR_SECONDS = 36_000
#: Stands for the constant among the players of a season.
CONSTANT = -1


def _players(column: str) -> F.Column:
    return F.filter(F.split(column, ","), lambda p: p != "").cast("array<bigint>")


def adjusted_plus_minus(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each player's effect on the difference in shot attempts per hour, adjusted for everyone else on the ice."""
    lake = Lake(spark, landing_dir)
    return player_effects(stints_of(lake).join(small_side(lake.seasons), "game_id"))


def player_effects(stints: DataFrame) -> DataFrame:
    """Ridge regression of attempts on the players of both sides, one for each season of ``stints``."""
    seconds = (F.col("end_seconds") - F.col("start_seconds")).cast("double")

    def side(own: str, other: str, sign: float) -> F.Column:
        return F.transform(_players(f"{own}_players"), lambda p: F.struct(
            p.alias("i"), F.lit(sign).alias("sign"), F.col(f"{own}_attempts").alias("own"), F.col(f"{other}_attempts").alias("other")))

    sides = F.concat(side("home", "away", 1.0), side("away", "home", -1.0))
    stints = written(stints.filter("home_players <> '' AND away_players <> ''").select(
        "season", seconds.alias("seconds"), (F.col("home_attempts") - F.col("away_attempts")).alias("edge"), sides.alias("on")), "stints")
    totals = stints.select("season", "seconds", F.inline("on")).groupBy("season", F.col("i").alias("player_id")).agg(
        F.sum("seconds").cast("bigint").alias("seconds"), F.sum("own").alias("attempts_for"), F.sum("other").alias("attempts_against"))

    on = F.concat(F.transform("on", lambda e: F.struct(e["i"], e["sign"])), F.array(F.struct(F.lit(CONSTANT).cast("bigint").alias("i"), F.lit(1.0).alias("sign"))))
    one = stints.select(F.col("season").alias("part"), "seconds", "edge", on.alias("on")).select("*", F.explode("on").alias("a"))
    right = one.groupBy("part", F.col("a.i").alias("i")).agg(F.sum(F.col("a.sign") * F.col("edge") * 3600.0).alias("b"))
    pairs = one.select("part", "seconds", "a", F.explode("on").alias("b")).filter("a.i <= b.i").groupBy(
        "part", F.col("a.i").alias("i"), F.col("b.i").alias("j")).agg(F.sum(F.col("seconds") * F.col("a.sign") * F.col("b.sign")).alias("v"))
    prior = F.when((F.col("i") == F.col("j")) & (F.col("i") != CONSTANT), PRIOR_SECONDS).otherwise(0.0)
    half = pairs.withColumn("v", F.col("v") + prior)
    both = half.withColumn("way", F.explode(F.when(F.col("i") == F.col("j"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))).select(
        "part", F.when(F.col("way") == 0, F.col("i")).otherwise(F.col("j")).alias("i"),
        F.when(F.col("way") == 0, F.col("j")).otherwise(F.col("i")).alias("j"), "v")
    ratings = conjugate_gradients(both, right)
    return totals.join(ratings.select(F.col("part").alias("season"), F.col("i").alias("player_id"), F.col("x").alias("rating")), ["season", "player_id"])


def line_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ice time, shot attempts and goals for and against of each trio of forwards and pair of defenders, per season and club."""
    lake = Lake(spark, landing_dir)
    games = lake.games.select("game_id", "season", "home_team", "away_team")
    role = F.when(F.col("position").isin("C", "L", "R"), "forwards").when(F.col("position") == "D", "defense")
    roles = lake.players.select("player_id", role.alias("unit")).filter("unit is not null")
    counts = ["attempts_for", "attempts_against", "goals_for", "goals_against"]

    def side(own: str, other: str) -> F.Column:
        return F.struct(F.lit(own).alias("side"), F.col(f"{own}_team").alias("team"), _players(f"{own}_players").alias("on"),
                        *[F.col(f"{s}_{what}").alias(f"{what}_{way}") for what in ("attempts", "goals") for s, way in ((own, "for"), (other, "against"))])

    # a stint's players stay in the task that found the stint, since the stints of a period lie together
    stint = ["game_id", "period", "start_seconds"]
    sides = stints_of(lake).join(small_side(games), "game_id").select(
        *stint, "season", (F.col("end_seconds") - F.col("start_seconds")).alias("seconds"), F.inline(F.array(side("home", "away"), side("away", "home"))))
    # units have two or three players, so the least and greatest id and the sum tell them all
    ids = [F.min("player_id").alias("low"), F.max("player_id").alias("high"), F.sum("player_id").alias("total")]
    lines = sides.withColumn("player_id", F.explode("on")).join(small_side(roles), "player_id") \
        .groupBy(*stint, "side", "unit", "season", "team", "seconds", *counts).agg(F.count("*").alias("n"), *ids)
    whole = (F.col("n") == 3) & (F.col("unit") == "forwards") | (F.col("n") == 2) & (F.col("unit") == "defense")
    middle = F.when(F.col("n") == 3, F.col("total") - F.col("low") - F.col("high"))
    return lines.filter(whole).groupBy("season", "team", "unit", F.concat_ws(",", "low", middle, "high").alias("players")).agg(
        F.countDistinct("game_id").alias("games"), *[F.sum(c).cast("bigint").alias(c) for c in ("seconds", *counts)])
