"""Betting prices at the moments that matter: each new quote, and each goal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import implied_probability, parse_body
from rinkhouse.operators.asof import as_of_join
from rinkhouse.plans.odds import MOVE_KEY, betting_lines_of
from rinkhouse.sources.landing import Landing


def best_odds_over_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The best money-line price on either club across all partners, at each moment before a game at which one changed.

    A partner's last price stands until it sends another.  Below a ``total_prob`` of 1, backing both clubs wins money.
    """
    series = ["game_id", "partner_id", "side", "qualifier"]
    lines = betting_lines_of(Landing(spark, landing_dir)).filter(
        (F.col("market") == "MONEY_LINE_2_WAY") & (F.col("snapshot_at") <= F.col("start_time_utc")) & (F.col("odds") != 0)) \
        .select(*series, F.col("snapshot_at").alias("as_of"), "odds")
    # a game has a handful of series: one or two for each partner
    moments = lines.select("game_id", "as_of").distinct().join(lines.select(*series).distinct(), "game_id")
    current = as_of_join(moments, lines, series, "as_of", ["odds"], "line").filter("line is not null")

    def best(side: str) -> F.Column:
        offer = F.struct(F.col("line.odds").alias("odds"), (-F.col("partner_id")).alias("partner"))
        return F.max(F.when(F.col("side") == side, offer)).alias(side)

    found = current.groupBy("game_id", "as_of").agg(F.count_distinct("partner_id").alias("partners"), best("home"), best("away"))
    return found.select(
        "game_id", "as_of", "partners", F.col("home.odds").alias("home_odds"), (-F.col("home.partner")).alias("home_partner_id"),
        F.col("away.odds").alias("away_odds"), (-F.col("away.partner")).alias("away_partner_id"),
        (implied_probability(F.col("home.odds")) + implied_probability(F.col("away.odds"))).alias("total_prob"))


def goal_price_moves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each betting line of a game just before and just after a goal was first seen."""
    landing = Landing(spark, landing_dir)
    lines = betting_lines_of(landing).select(*MOVE_KEY, F.col("snapshot_at").alias("first_seen_at"), F.col("snapshot_at").alias("quoted_at"), "odds")
    body = parse_body("plays array<struct<eventId: int, typeDescKey: string>>")
    goals = landing.answered("pbp_docs").select("game_id", "fetched_at", F.inline(body.plays)) \
        .filter((F.col("typeDescKey") == "goal") & F.col("eventId").isNotNull()) \
        .groupBy("game_id", F.col("eventId").alias("event_id")).agg(F.min("fetched_at").alias("first_seen_at"))
    moments = goals.join(lines.select(*MOVE_KEY).distinct(), "game_id")
    for name in ("before", "after"):
        moments = as_of_join(moments, lines, MOVE_KEY, "first_seen_at", ["quoted_at", "odds"], name, after=name == "after")
    return moments.select(
        "game_id", "event_id", *MOVE_KEY[:1], *MOVE_KEY[2:], "first_seen_at",
        F.col("before.quoted_at").alias("before_at"), F.col("before.odds").alias("odds_before"),
        F.col("after.quoted_at").alias("after_at"), F.col("after.odds").alias("odds_after"))
