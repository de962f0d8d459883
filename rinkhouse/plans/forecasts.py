"""Looking ahead: what was known before each game, and where the standings are heading."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.functions import implied_probability
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.models import SCORED_SEASON
from rinkhouse.plans.odds import closing_lines_of
from rinkhouse.plans.ratings import ELO_START, bradley_terry_of, elo_history
from rinkhouse.plans.stats import standings_of
from rinkhouse.sources.landing import Landing
from rinkhouse.storage.tables import written

FORM_GAMES = 10
#: Seasons drawn for the chance to finish first; its standard error is below 0.004.
DRAWS = 20_000
#: Games that speak for no effect of a measure, before any was played.
PRIOR_GAMES = 100


def club_results(games: DataFrame) -> DataFrame:
    """Each game once for either club, with the club's own and the other's goals."""
    def side(own: str, other: str) -> F.Column:
        return F.struct(F.lit(own).alias("side"), F.col(f"{own}_team").alias("team"),
                        F.col(f"{own}_score").cast("int").alias("gf"), F.col(f"{other}_score").cast("int").alias("ga"))
    return games.select("season", "game_id", "date", "completed", "overtime", F.inline(F.array(side("home", "away"), side("away", "home"))))


def club_records(games: DataFrame) -> DataFrame:
    """Per game and side, the club's record over the season's games of earlier dates."""
    won, lost = F.col("gf") > F.col("ga"), F.col("gf") < F.col("ga")
    played = F.col("completed") & F.col("gf").isNotNull() & F.col("ga").isNotNull()
    latest = Window.partitionBy("season", "team", "played").orderBy("date", "game_id").rowsBetween(1 - FORM_GAMES, 0)
    rows = club_results(games).withColumn("played", F.coalesce(played, F.lit(False))) \
        .join(elo_history(games).select("season", "game_id", "team", "rating"), ["season", "game_id", "team"], "left") \
        .withColumn("form", F.avg(won.cast("int")).over(latest))
    earlier = Window.partitionBy("season", "team").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    order = F.struct("date", "game_id")

    def total(value) -> F.Column:
        return F.sum(F.when(F.col("played"), value)).over(earlier)

    n = F.coalesce(total(F.lit(1)), F.lit(0))
    points = F.when(won, 2).when(lost & F.col("overtime"), 1).otherwise(0)
    return rows.select(
        "game_id", "side", n.alias("games"), (total(points) / (2 * F.nullif(n, F.lit(0)))).alias("point_share"),
        (total(F.col("gf") - F.col("ga")) / F.nullif(n, F.lit(0))).alias("goal_diff"),
        F.max_by("form", F.when(F.col("played"), order)).over(earlier).alias("form"),
        F.coalesce(F.max_by("rating", F.when(F.col("rating").isNotNull(), order)).over(earlier), F.lit(ELO_START)).alias("elo"),
        F.date_diff("date", F.max(F.when(F.col("played"), F.col("date"))).over(earlier)).alias("rest_days"))


def market_view(landing: Landing) -> DataFrame:
    """Per game, the home club's chance by the closing two-way lines, freed of the partners' margin and averaged."""
    def chance(side: str) -> F.Column:
        return F.max(F.when(F.col("side") == side, implied_probability(F.col("odds"))))
    lines = closing_lines_of(landing).filter(F.col("market") == "MONEY_LINE_2_WAY").groupBy("game_id", "partner_id", "qualifier").agg(
        chance("home").alias("home"), chance("away").alias("away"))
    return lines.groupBy("game_id").agg(F.avg(F.col("home") / (F.col("home") + F.col("away"))).alias("market_home_prob"))


MEASURES = ["games", "point_share", "goal_diff", "form", "elo", "rest_days"]


def pregame_features_of(lake: Lake) -> DataFrame:
    """Each game with both clubs' measures and the market's view before it, and who won."""
    records = club_records(lake.games)
    out = lake.games
    for side in ("home", "away"):
        out = out.join(records.filter(F.col("side") == side).select("game_id", *[F.col(m).alias(f"{side}_{m}") for m in MEASURES]), "game_id")
    home, away = F.col("home_score"), F.col("away_score")
    return out.join(market_view(lake.landing), "game_id", "left").select(
        "game_id", "season", "date", "home_team", "away_team", *[f"{side}_{m}" for side in ("home", "away") for m in MEASURES], "market_home_prob",
        F.when(home != away, home > away).alias("home_won"))


def pregame_features(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per game, both clubs' record, form, rating and rest and the market's view as known before it, and who won."""
    return pregame_features_of(Lake(spark, landing_dir)).drop("home_team", "away_team")


def game_forecasts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The home club's chance to win each game of the latest season, learned from earlier seasons.

    The model weighs by how much the clubs differ in each measure, and the market's view.  What isn't known
    yet counts as no difference.
    """
    market = F.least(F.greatest("market_home_prob", F.lit(0.01)), F.lit(0.99))
    inputs = {m: F.coalesce((F.col(f"home_{m}") - F.col(f"away_{m}")).cast("double"), F.lit(0.0)) for m in MEASURES}
    inputs["rest_days"] = F.greatest(F.least(inputs["rest_days"], F.lit(3.0)), F.lit(-3.0))
    inputs["market"] = F.coalesce(F.log(market / (1 - market)), F.lit(0.0))
    rows = written(pregame_features_of(Lake(spark, landing_dir)).select(
        "game_id", "season", "date", "home_team", "away_team", F.col("home_won").cast("double").alias("label"),
        array_to_vector(F.array(*inputs.values())).alias("features")), "game_forecasts")
    train, games = rows.filter((F.col("season") < SCORED_SEASON) & F.col("label").isNotNull()), rows.filter(F.col("season") == SCORED_SEASON)
    chance = F.lit(0.5)
    if n := train.count():
        games = LogisticRegression(featuresCol="features", labelCol="label", regParam=PRIOR_GAMES / n).fit(train).transform(games)
        chance = vector_to_array("probability")[1]
    return games.select("game_id", "date", "home_team", "away_team", chance.alias("home_win_prob"))


def _first_chances(pairs: pd.DataFrame) -> pd.DataFrame:
    """Chance of each club to end the season first, from drawn results of the open games.

    ``pairs`` has a row per club with its points, and a row per pair of clubs
    that still meet, so its size is bounded by the league's.
    """
    pairs = pairs.sort_values(["team", "opponent"], na_position="first")
    clubs = pairs[pairs["opponent"].isna()]
    at = {t: i for i, t in enumerate(clubs["team"])}
    rng = np.random.default_rng(int(clubs["season"].iloc[0]))
    points = np.repeat(clubs["n"].to_numpy(np.int64)[:, None], DRAWS, axis=1)
    for m in pairs[pairs["opponent"].notna()].itertuples(index=False):
        wins = rng.binomial(int(m.n), m.chance, DRAWS)
        losses = int(m.n) - wins
        points[at[m.team]] += 2 * wins + rng.binomial(losses, m.late)
        points[at[m.opponent]] += 2 * losses + rng.binomial(wins, m.late)
    first = points == points.max(axis=0)
    return pd.DataFrame({"season": clubs["season"], "team": clubs["team"], "first_chance": (first / first.sum(axis=0)).mean(axis=1)})


def projected_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and club, points so far, expected final points and the chance to finish first."""
    games = Lake(spark, landing_dir).games
    strength = bradley_terry_of(games).select("season", "team", "strength")
    late = games.groupBy("season").agg(F.coalesce(F.avg(F.when(F.col("completed"), F.coalesce("overtime", F.lit(False)).cast("int"))),
                                                  F.lit(0.0)).alias("late"))
    home, away = (strength.select("season", F.col("team").alias(f"{s}_team"), F.col("strength").alias(s)) for s in ("home", "away"))
    h, a = F.coalesce("home", F.lit(1.0)), F.coalesce("away", F.lit(1.0))
    left = games.filter(~F.col("completed")).groupBy("season", "home_team", "away_team").agg(F.count("*").alias("n")) \
        .join(home, ["season", "home_team"], "left").join(away, ["season", "away_team"], "left").join(late, "season") \
        .select("season", "home_team", "away_team", "n", (h / (h + a)).alias("chance"), "late")
    expected = left.select("season", "n", "late", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("chance").alias("p")),
        F.struct(F.col("away_team").alias("team"), (1 - F.col("chance")).alias("p"))))) \
        .groupBy("season", "team").agg(F.sum("n").alias("games_left"),
                                       F.sum(F.col("n") * (2 * F.col("p") + (1 - F.col("p")) * F.col("late"))).alias("more"))
    clubs = club_results(games).select("season", "team").distinct() \
        .join(standings_of(games).select("season", "team", "points"), ["season", "team"], "left") \
        .withColumn("points", F.coalesce("points", F.lit(0)).cast("bigint"))
    none = F.lit(None)
    draws = clubs.select("season", "team", none.cast("string").alias("opponent"), F.col("points").alias("n"),
                         none.cast("double").alias("chance"), none.cast("double").alias("late")) \
        .unionByName(left.select("season", F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), "n", "chance", "late"))
    chances = draws.groupBy("season").applyInPandas(_first_chances, "season int, team string, first_chance double")
    return clubs.join(expected, ["season", "team"], "left").join(chances, ["season", "team"]).select(
        "season", "team", "points", F.coalesce("games_left", F.lit(0)).cast("bigint").alias("games_left"),
        (F.col("points") + F.coalesce("more", F.lit(0.0))).alias("expected_points"), "first_chance")
