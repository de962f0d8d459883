"""Club and player ratings per season.

Elo is a recurrence over a season's games: Spark sorts them and a task streams
through, holding only the clubs' ratings.  Bradley-Terry is a fixed-point
iteration: Spark first reduces each season to the win counts per club pair and
then solves it in one grouped pandas task; seasons run in parallel.  Ranks in the
assist network are iterated by joins over all seasons at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.operators.joins import small_side
from rinkhouse.operators.solvers import page_rank
from rinkhouse.plans.lake import Lake
from rinkhouse.storage.tables import written

ELO_START, ELO_K = 1500.0, 20.0


def decided_games(games: DataFrame) -> DataFrame:
    """Completed games with both scores and a winner."""
    return games.filter(F.col("completed") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                        & (F.col("home_score") != F.col("away_score"))) \
        .select("season", "date", "game_id", "home_team", "away_team",
                (F.col("home_score") > F.col("away_score")).alias("home_won"))


def _elo_updates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Both clubs' ratings after each game; games come season by season in playing order, so only the ratings are held."""
    season, rating = None, {}
    for games in batches:
        out = []
        for g in games.itertuples(index=False):
            if g.season != season:
                season, rating = g.season, {}
            home, away = rating.get(g.home_team, ELO_START), rating.get(g.away_team, ELO_START)
            gain = ELO_K * (float(g.home_won) - 1.0 / (1.0 + 10.0 ** ((away - home) / 400.0)))
            rating[g.home_team], rating[g.away_team] = home + gain, away - gain
            out += [(season, g.date, g.game_id, t, rating[t]) for t in (g.home_team, g.away_team)]
        yield pd.DataFrame(out, columns=["season", "date", "game_id", "team", "rating"])


def elo_history(games: DataFrame) -> DataFrame:
    """``(season, date, game_id, team, rating)``: each club's rating after each of its decided games."""
    return decided_games(games).repartition("season").sortWithinPartitions("season", "date", "game_id").mapInPandas(
        _elo_updates, "season int, date date, game_id bigint, team string, rating double")


def elo_of(games: DataFrame) -> DataFrame:
    return elo_history(games).groupBy("season", "team").agg(
        F.max_by("rating", F.struct("date", "game_id")).alias("rating"), F.count("*").alias("games"), F.max("rating").alias("peak"))


def team_elo_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Elo rating of each club within each season, updated game by game."""
    return elo_of(Lake(spark, landing_dir).games)


def strength_of_schedule(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Mean final Elo rating of the opponents each club played in a season."""
    games = Lake(spark, landing_dir).games
    final = elo_of(games).select("season", F.col("team").alias("opponent"), F.col("rating"))
    g = decided_games(games)
    meetings = g.select("season", F.explode(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent")))).alias("m")) \
        .select("season", "m.team", "m.opponent")
    j = meetings.join(small_side(final), ["season", "opponent"])
    return j.groupBy("season", "team").agg(F.count("*").alias("opponents"), F.avg("rating").alias("sos"))


def _bradley_terry_season(pdf: pd.DataFrame) -> pd.DataFrame:
    """Maximum-likelihood strengths by minorisation-maximisation, one virtual win and loss each."""
    teams = sorted(set(pdf["winner"]) | set(pdf["loser"]))
    idx = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    wins = np.zeros((n, n))
    for w, l, c in zip(pdf["winner"], pdf["loser"], pdf["n"]):
        wins[idx[w], idx[l]] += c
    games = wins + wins.T
    real_wins, real_losses = wins.sum(axis=1), wins.sum(axis=0)
    total_wins = real_wins + 1.0
    s = np.ones(n)
    for _ in range(100000):
        denom = (games / (s[:, None] + s[None, :])).sum(axis=1) + 2.0 / (s + 1.0)
        new = total_wins / denom
        if np.max(np.abs(new - s) / new) < 1e-13:
            s = new
            break
        s = new
    else:
        raise ArithmeticError("club strengths did not converge")
    s = s / np.exp(np.mean(np.log(s)))
    season = pdf["season"].iloc[0]
    return pd.DataFrame({"season": [season] * n, "team": teams, "strength": s,
                         "wins": real_wins.astype("int64"), "losses": real_losses.astype("int64")})


def bradley_terry_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Paired-comparison strength of each club per season."""
    return bradley_terry_of(Lake(spark, landing_dir).games)


def bradley_terry_of(games: DataFrame) -> DataFrame:
    g = decided_games(games)
    pairs = g.select("season", F.when(F.col("home_won"), F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
                     F.when(F.col("home_won"), F.col("away_team")).otherwise(F.col("home_team")).alias("loser")) \
        .groupBy("season", "winner", "loser").agg(F.count("*").alias("n"))
    return pairs.groupBy("season").applyInPandas(
        _bradley_terry_season, "season int, team string, strength double, wins long, losses long")


def assist_network_rank(spark: SparkSession, landing_dir: str) -> DataFrame:
    """PageRank of players in each season's passer-to-scorer assist network."""
    lake = Lake(spark, landing_dir)
    goals = lake.plays.filter((F.col("event_type") == "goal") & lake.not_shootout()) \
        .join(small_side(lake.seasons), "game_id")
    scorer = F.col("scoring_player_id")
    helpers = F.array_compact(F.array("assist1_player_id", "assist2_player_id"))
    passes = written(goals.select(F.col("season").alias("part"), scorer.alias("j"), F.explode_outer(helpers).alias("i")), "passes")
    # helpers of a goal without a scorer are players of the network too
    nodes = passes.select("part", F.explode(F.array("i", "j")).alias("i")).filter("i is not null").distinct()
    edges = passes.filter("i is not null and j is not null").groupBy("part", "i", "j").agg(F.count("*").cast("double").alias("w"))
    return page_rank(nodes, edges).select(F.col("part").alias("season"), F.col("i").alias("player_id"), "rank")
