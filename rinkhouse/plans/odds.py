"""Betting partner odds: lines per snapshot and what they say about games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import implied_probability, parse_body
from rinkhouse.operators.joins import small_side
from rinkhouse.plans.games import GOOD_DOC_SQL
from rinkhouse.plans.lake import Lake
from rinkhouse.schemas import ODDS_PAYLOAD
from rinkhouse.sources.landing import Landing

LINE_KEY = ["partner_id", "snapshot_at", "game_id", "side", "market", "qualifier"]
LINE_COLUMNS = ["partner_id", "snapshot_at", "odds_date", "game_id", "start_time_utc", "side", "team_abbrev",
                "team_id", "market", "qualifier", "odds"]


def utc_text(col: F.Column) -> F.Column:
    """A ``...Z`` UTC timestamp text as a wall-clock ``timestamp_ntz``."""
    return F.regexp_replace(col, "Z$", "").try_cast("timestamp_ntz")


def line_rows(docs: DataFrame) -> DataFrame:
    """One row per odds element of each document, with its order columns."""
    parsed = docs.select("partner_id", "doc_id", "fetched_at", parse_body(ODDS_PAYLOAD).alias("p"))
    games = parsed.select("partner_id", "doc_id", "fetched_at", F.col("p.lastUpdatedUTC").alias("updated"),
                          F.col("p.currentOddsDate").alias("odds_date"), F.posexplode("p.games").alias("g_pos", "g"))
    sides = F.array(F.struct(F.lit("home").alias("side"), F.col("g.homeTeam").alias("t"), F.lit(0).alias("s_pos")),
                    F.struct(F.lit("away").alias("side"), F.col("g.awayTeam").alias("t"), F.lit(1).alias("s_pos")))
    by_side = games.select("*", F.inline(sides))
    lines = by_side.select("*", F.posexplode("t.odds").alias("o_pos", "o"))
    return lines.select(
        "partner_id", utc_text(F.col("updated")).alias("snapshot_at"),
        F.try_to_date(F.col("odds_date"), "yyyy-MM-dd").alias("odds_date"),
        F.col("g.gameId").alias("game_id"), utc_text(F.col("g.startTimeUTC")).alias("start_time_utc"),
        "side", F.col("t.abbrev").alias("team_abbrev"), F.col("t.id").alias("team_id"),
        F.col("o.description").alias("market"), F.col("o.qualifier").alias("qualifier"), F.col("o.value").alias("odds"),
        F.struct("fetched_at", "doc_id", "g_pos", "s_pos", "o_pos").alias("_order"),
    )


def betting_lines_of(landing: Landing) -> DataFrame:
    rows = line_rows(landing.good("odds_docs"))
    payload = [c for c in LINE_COLUMNS if c not in LINE_KEY]
    win = rows.groupBy(*LINE_KEY).agg(F.max_by(F.struct(*payload), F.col("_order")).alias("w"))
    return win.select(*[F.col(c) if c in LINE_KEY else F.col("w." + c).alias(c) for c in LINE_COLUMNS])


def betting_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One line per snapshot, game, side, market and qualifier; the latest document wins a repeat."""
    return betting_lines_of(Landing(spark, landing_dir))


def odds_implied_probability(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Implied win probability of every line's American odds."""
    lines = betting_lines_of(Landing(spark, landing_dir))
    return lines.select(*LINE_KEY, "odds", implied_probability(F.col("odds")).alias("implied_prob"))


MOVE_KEY = ["partner_id", "game_id", "side", "market", "qualifier"]


def odds_line_movement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """How each line moved from its first to its last snapshot."""
    lines = betting_lines_of(Landing(spark, landing_dir))
    agg = lines.groupBy(*MOVE_KEY).agg(
        F.countDistinct("snapshot_at").alias("snapshots"),
        F.min_by("odds", "snapshot_at").alias("first_odds"), F.max_by("odds", "snapshot_at").alias("last_odds"),
        F.min("odds").alias("min_odds"), F.max("odds").alias("max_odds"))
    return agg.select(*MOVE_KEY, "snapshots", "first_odds", "last_odds",
                      (F.col("last_odds") - F.col("first_odds")).alias("change"), "min_odds", "max_odds")


def closing_lines_of(landing: Landing) -> DataFrame:
    lines = betting_lines_of(landing).filter(F.col("snapshot_at") <= F.col("start_time_utc"))
    agg = lines.groupBy(*MOVE_KEY).agg(F.max_by(F.struct("snapshot_at", "odds"), F.col("snapshot_at")).alias("w"))
    return agg.select(*MOVE_KEY, F.col("w.snapshot_at").alias("snapshot_at"), F.col("w.odds").alias("odds"))


def closing_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The last line each partner offered before the game started."""
    return closing_lines_of(Landing(spark, landing_dir))


def favorite_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per partner and season, how often the closing two-way money-line favorite won."""
    lake = Lake(spark, landing_dir)
    ml = closing_lines_of(lake.landing).filter(F.col("market") == "MONEY_LINE_2_WAY")
    per_game = ml.groupBy("partner_id", "game_id").agg(
        F.min(F.when(F.col("side") == "home", F.col("odds"))).alias("home_odds"),
        F.min(F.when(F.col("side") == "away", F.col("odds"))).alias("away_odds"))
    per_game = per_game.filter(F.col("home_odds").isNotNull() & F.col("away_odds").isNotNull()
                               & (F.col("home_odds") != F.col("away_odds")))
    games = lake.games.filter(F.col("completed") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()) \
        .select("game_id", "season", "home_score", "away_score")
    j = per_game.join(small_side(games), "game_id")
    home_fav = F.col("home_odds") < F.col("away_odds")
    fav_won = F.when(home_fav, F.col("home_score") > F.col("away_score")).otherwise(F.col("away_score") > F.col("home_score"))
    agg = j.groupBy("partner_id", "season").agg(
        F.count("*").alias("games"), F.count(F.when(fav_won, 1)).alias("favorite_wins"))
    return agg.select("partner_id", "season", "games", "favorite_wins",
                      (F.col("favorite_wins") / F.col("games")).alias("favorite_win_rate"))


# DuckDB statements over the landing tables, for the tests.
def _odds_side_sql(side: str, pos: int) -> str:
    return (f"SELECT partner_id, doc_id, fetched_at, upd, od, gp, g, '{side}' AS side, {pos} AS sp, "
            f"g->'$.{side}Team' AS t FROM odds_games")


BETTING_LINES_CTE = f"""
odds_src AS (SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload) FROM odds_docs
             WHERE {GOOD_DOC_SQL}),
odds_games AS (
    SELECT partner_id, doc_id, fetched_at, payload->>'$.lastUpdatedUTC' AS upd, payload->>'$.currentOddsDate' AS od,
           unnest(json_extract(payload, '$.games[*]')) AS g,
           generate_subscripts(json_extract(payload, '$.games[*]'), 1) AS gp
    FROM odds_src),
odds_sides AS ({_odds_side_sql('home', 0)} UNION ALL {_odds_side_sql('away', 1)}),
odds_el AS (
    SELECT *, unnest(json_extract(t, '$.odds[*]')) AS o, generate_subscripts(json_extract(t, '$.odds[*]'), 1) AS op
    FROM odds_sides),
odds_rows AS (
    SELECT partner_id, TRY_CAST(regexp_replace(upd, 'Z$', '') AS TIMESTAMP) AS snapshot_at,
           TRY_CAST(od AS DATE) AS odds_date, TRY_CAST(g->>'$.gameId' AS BIGINT) AS game_id,
           TRY_CAST(regexp_replace(g->>'$.startTimeUTC', 'Z$', '') AS TIMESTAMP) AS start_time_utc, side,
           t->>'$.abbrev' AS team_abbrev, TRY_CAST(t->>'$.id' AS INTEGER) AS team_id,
           o->>'$.description' AS market, o->>'$.qualifier' AS qualifier, TRY_CAST(o->>'$.value' AS DOUBLE) AS odds,
           fetched_at, doc_id, gp, sp, op
    FROM odds_el),
lines AS (
    SELECT * EXCLUDE (fetched_at, doc_id, gp, sp, op, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY partner_id, snapshot_at, game_id, side, market, qualifier
                                     ORDER BY fetched_at DESC, doc_id DESC, gp DESC, sp DESC, op DESC) AS rn
        FROM odds_rows) WHERE rn = 1)"""

BETTING_LINES_SQL = f"WITH {BETTING_LINES_CTE}\nSELECT * FROM lines"

ODDS_LINE_MOVEMENT_SQL = f"WITH {BETTING_LINES_CTE}\n" + """SELECT partner_id, game_id, side, market, qualifier,
    count(DISTINCT snapshot_at) AS snapshots, arg_min(odds, snapshot_at) AS first_odds,
    arg_max(odds, snapshot_at) AS last_odds, arg_max(odds, snapshot_at) - arg_min(odds, snapshot_at) AS change,
    min(odds) AS min_odds, max(odds) AS max_odds
FROM lines GROUP BY ALL"""

CLOSING_LINES_SQL = f"WITH {BETTING_LINES_CTE}\n" + """SELECT partner_id, game_id, side, market, qualifier,
    max(snapshot_at) AS snapshot_at, arg_max(odds, snapshot_at) AS odds
FROM lines WHERE snapshot_at <= start_time_utc GROUP BY ALL"""
