"""What each load should have fetched, what it is missing, and what it stored.

A load fetches a schedule and a roster per club, then the play-by-play and
shift chart of every game of its season that the games table holds as
completed after that load.  The list of loads is bounded metadata (one row
per load run), so it is collected once and expanded with array functions
instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.functions import is_good_document
from rinkhouse.plans.games import GAME_WINNERS_CTE, GAMES_CTE, GOOD_DOC_SQL, load_winners
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.plays import PLAYS_CTE
from rinkhouse.plans.shifts import SHIFTS_CTE
from rinkhouse.schemas import CLUB_ORDER
from rinkhouse.sources.landing import Landing

SCHEDULE, ROSTER, PLAYS, SHIFTS = "club-schedule-season", "roster", "play-by-play", "shiftcharts"


def completed_as_of_load(landing: Landing) -> DataFrame:
    """``load_id, season, game_id`` of games completed in the table after each load, in the load's season."""
    winners, _ = load_winners(landing)
    loads = sorted(r.load_id for r in landing.table("schedule_docs").where("load_id is not null")
                   .select("load_id").distinct().collect())
    # A game's state after load L is that of its last load <= L: the row of load k
    # holds for every load from k up to the game's next load.
    w = winners.select("game_id", "season", "load_id", "completed")
    nxt = F.lead("load_id").over(Window.partitionBy("game_id").orderBy("load_id"))
    w = w.withColumn("next_load", nxt)
    all_loads = F.array(*[F.lit(x) for x in loads]) if loads else F.array().cast("array<int>")
    holds = F.filter(all_loads, lambda x: (x >= F.col("load_id"))
                     & (F.col("next_load").isNull() | (x < F.col("next_load"))))
    return w.filter("completed").select("game_id", "season", F.explode(holds).alias("as_of_load"))


def request_plan_of(landing: Landing) -> DataFrame:
    loads = landing.table("schedule_docs").groupBy("load_id").agg(F.min("season").alias("season"))
    clubs = F.array(*[F.lit(c) for c in CLUB_ORDER])
    club_rows = loads.select("load_id", "season", F.posexplode(clubs).alias("team_rank", "team"))
    schedules = club_rows.select("load_id", F.lit(SCHEDULE).alias("endpoint"), "team", "team_rank", "season",
                                 F.lit(None).cast("bigint").alias("game_id"))
    rosters = club_rows.select("load_id", F.lit(ROSTER).alias("endpoint"), "team", "team_rank",
                               F.lit(None).cast("int").alias("season"), F.lit(None).cast("bigint").alias("game_id"))
    done = completed_as_of_load(landing).join(loads.withColumnRenamed("load_id", "as_of_load"),
                                              ["as_of_load", "season"])
    games = done.select(F.col("as_of_load").alias("load_id"), F.explode(F.array(F.lit(PLAYS), F.lit(SHIFTS)))
                        .alias("endpoint"), F.lit(None).cast("string").alias("team"),
                        F.lit(None).cast("int").alias("team_rank"), "season", "game_id")
    return schedules.unionByName(rosters).unionByName(games).select(
        F.col("load_id").cast("int"), "endpoint", "team", F.col("team_rank").cast("int"),
        F.col("season").cast("int"), "game_id")


def request_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The requests a complete load needs, per load."""
    return request_plan_of(Landing(spark, landing_dir))


def _attempts(landing: Landing, table: str, endpoint: str, keys: list[str]) -> DataFrame:
    docs = landing.table(table).filter(F.col("load_id").isNotNull()).select(
        "load_id", *keys, "doc_id", "fetched_at", "status", is_good_document().alias("good")) \
        .dropDuplicates(["doc_id"])
    return docs.groupBy("load_id", *keys).agg(
        F.count("*").alias("attempts"), F.count(F.when(F.col("good"), 1)).alias("good_docs"),
        F.max_by("status", F.struct("fetched_at", "doc_id")).alias("last_status")
    ).withColumn("endpoint", F.lit(endpoint))


def missing_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Planned requests of each load without a good landed document."""
    landing = Landing(spark, landing_dir)
    plan = request_plan_of(landing)
    parts = []
    for endpoint, table, keys in [(SCHEDULE, "schedule_docs", ["team", "season"]), (ROSTER, "roster_docs", ["team"]),
                                  (PLAYS, "pbp_docs", ["game_id"]), (SHIFTS, "shift_docs", ["game_id"])]:
        rows = plan.filter(F.col("endpoint") == endpoint)
        att = _attempts(landing, table, endpoint, keys)
        parts.append(rows.join(att, ["load_id", "endpoint", *keys], "left")
                     .filter(F.coalesce("good_docs", F.lit(0)) == 0)
                     .select("load_id", "endpoint", "team", "season", "game_id",
                             F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Plays and shifts stored per completed game, with a total row."""
    lake = Lake(spark, landing_dir)
    plays = lake.plays.groupBy("game_id").agg(F.count("*").alias("plays"))
    shifts = lake.shifts.groupBy("game_id").agg(F.count("*").alias("shifts"))

    def docs(table: str, name: str) -> DataFrame:
        return lake.landing.good(table).select("game_id", "doc_id").dropDuplicates(["doc_id"]) \
            .groupBy("game_id").agg(F.count("*").alias(name))

    per_game = lake.completed.select("game_id", "season", F.lit(1).cast("bigint").alias("games")) \
        .join(docs("pbp_docs", "play_docs"), "game_id", "left").join(plays, "game_id", "left") \
        .join(docs("shift_docs", "shift_docs"), "game_id", "left").join(shifts, "game_id", "left") \
        .na.fill(0, ["play_docs", "plays", "shift_docs", "shifts"])
    cols = ["games", "play_docs", "plays", "shift_docs", "shifts"]
    out = per_game.groupingSets([["game_id", "season"], []], "game_id", "season").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in cols])
    return out.select(F.col("game_id").cast("bigint"), F.col("season").cast("int"), *cols)


# DuckDB statements over the landing tables, for the tests.
_CLUBS_SQL = "[" + ", ".join(f"'{c}'" for c in CLUB_ORDER) + "]"

REQUEST_PLAN_SQL = f"WITH {GAME_WINNERS_CTE}" + f""",
loads AS (SELECT load_id, min(season) AS season FROM schedule_docs GROUP BY load_id),
states AS (SELECT game_id, season, load_id, completed,
                  lead(load_id) OVER (PARTITION BY game_id ORDER BY load_id) AS next_load FROM load_winners),
done AS (SELECT l.load_id, s.game_id, l.season FROM loads l JOIN states s
         ON s.load_id <= l.load_id AND (s.next_load IS NULL OR l.load_id < s.next_load) AND s.season = l.season
         WHERE s.completed),
clubs AS (SELECT unnest({_CLUBS_SQL}) AS team, generate_subscripts({_CLUBS_SQL}, 1) - 1 AS team_rank)
SELECT load_id, '{SCHEDULE}' AS endpoint, team, team_rank, season, NULL::BIGINT AS game_id FROM loads, clubs
UNION ALL SELECT load_id, '{ROSTER}', team, team_rank, NULL::INTEGER, NULL::BIGINT FROM loads, clubs
UNION ALL SELECT load_id, '{PLAYS}', NULL, NULL, season, game_id FROM done
UNION ALL SELECT load_id, '{SHIFTS}', NULL, NULL, season, game_id FROM done"""

INGEST_COUNTS_SQL = f"WITH {GAMES_CTE},{PLAYS_CTE},{SHIFTS_CTE}" + f""",
per_game AS (
    SELECT g.game_id, g.season, 1 AS games,
           (SELECT count(DISTINCT doc_id) FROM pbp_docs d WHERE d.game_id = g.game_id AND {GOOD_DOC_SQL}) AS play_docs,
           (SELECT count(*) FROM plays p WHERE p.game_id = g.game_id) AS plays,
           (SELECT count(DISTINCT doc_id) FROM shift_docs d WHERE d.game_id = g.game_id AND {GOOD_DOC_SQL})
               AS shift_docs,
           (SELECT count(*) FROM shifts s WHERE s.game_id = g.game_id) AS shifts
    FROM games g WHERE g.completed)
SELECT * FROM per_game
UNION ALL SELECT NULL, NULL, sum(games), sum(play_docs), sum(plays), sum(shift_docs), sum(shifts) FROM per_game"""
