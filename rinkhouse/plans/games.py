"""Club schedules to the ``games`` table.

Each load fetches every club's schedule for its season.  A game appears in
both clubs' documents; per load the first valid copy wins by club order, then
latest document, then array position.  Loads are merged in ``load_id`` order:
new games insert, known games change only their scores and outcome flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.functions import club_rank, game_outcome, local_time, non_empty, parse_body
from rinkhouse.operators.constraints import enforce_constraints
from rinkhouse.operators.dedup import first_per
from rinkhouse.operators.merge import replay_upserts
from rinkhouse.schemas import GAMES, SCHEDULE_PAYLOAD
from rinkhouse.sources.landing import Landing

def candidate_order() -> list[F.Column]:
    """First copy: club order, then latest document, then array position."""
    return [F.col("team_rank").asc_nulls_last(), F.col("fetched_at").desc(), F.col("doc_id").desc(),
            F.col("pos").asc()]


def schedule_games(docs: DataFrame) -> DataFrame:
    """One row per ``games[]`` element of schedule documents, with request context."""
    parsed = docs.select(
        "doc_id", "load_id", "fetched_at", "team", F.col("season").alias("req_season"),
        parse_body(SCHEDULE_PAYLOAD).alias("p"),
    )
    return parsed.select(
        "doc_id", "load_id", "fetched_at", "team", "req_season",
        F.posexplode("p.games").alias("pos", "g"),
    )


def is_regular_valid(g) -> F.Column:
    """Regular season, non-zero id, non-empty date and club codes."""
    return (
        (g.gameType == 2) & g.id.isNotNull() & (g.id != 0) & non_empty(g.gameDate)
        & non_empty(g.homeTeam.abbrev) & non_empty(g.awayTeam.abbrev)
    )


def game_columns(g, season) -> list[F.Column]:
    """The 12 data columns of ``games`` from one game struct."""
    outcome = game_outcome(g.gameState, g.gameOutcome.lastPeriodType, g.homeTeam.score, g.awayTeam.score)
    return [
        g.id.alias("game_id"),
        season.cast("int").alias("season"),
        F.try_to_date(g.gameDate, "yyyy-MM-dd").alias("date"),
        local_time(g.startTimeUTC, g.easternUTCOffset).alias("time"),
        g.venue.default.alias("location"),
        g.homeTeam.abbrev.alias("home_team"),
        outcome["home_score"].alias("home_score"),
        g.awayTeam.abbrev.alias("away_team"),
        outcome["away_score"].alias("away_score"),
        outcome["overtime"].alias("overtime"),
        outcome["shootout"].alias("shootout"),
        outcome["completed"].alias("completed"),
    ]


def candidate_games(docs: DataFrame) -> DataFrame:
    """Every copy of a regular-season game in good schedule documents, with its load and order columns."""
    cands = schedule_games(docs).filter(is_regular_valid(F.col("g")))
    return cands.select(
        "load_id", "doc_id", "fetched_at", "pos", club_rank(F.col("team")).alias("team_rank"),
        *game_columns(F.col("g"), F.col("req_season")),
    )


def load_winners(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Per load and game, the winning candidate row; plus the quarantined rows.

    Rows carry ``load_id`` and ``load_ts`` (latest good document time of the
    load), the run time the merge stamps on them.
    """
    docs = landing.good("schedule_docs")
    valid, rejected = enforce_constraints(candidate_games(docs), GAMES)
    winners = first_per(valid, ["load_id", "game_id"], candidate_order())
    # One row per load: broadcasting it is bounded by the number of loads.
    load_ts = docs.groupBy("load_id").agg(F.max("fetched_at").alias("load_ts"))
    winners = winners.join(F.broadcast(load_ts), "load_id")
    return winners.select("load_id", "load_ts", *GAMES.data_columns), rejected


def build_games(landing: Landing) -> DataFrame:
    """The games table after merging every load in order, starting empty."""
    winners, _ = load_winners(landing)
    return replay_upserts(winners, GAMES, step="load_id", run_ts="load_ts").select(*GAMES.columns)


def completed_games(games: DataFrame) -> DataFrame:
    """Ids and seasons of games the table holds as completed."""
    return games.filter(F.col("completed")).select("game_id", "season")


# DuckDB statement of the same table, over the landing tables as views.  Used
# by the tests as an independent check of the DataFrame plan.
GOOD_DOC_SQL = (
    "status = 200 AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END"
)
CLUB_LIST_SQL = "['ANA','BOS','BUF','CGY','CAR','CHI','COL','CBJ','DAL','DET','EDM','FLA','LAK','MIN','MTL','NSH'," \
    "'NJD','NYI','NYR','OTT','PHI','PIT','SJS','SEA','STL','TBL','TOR','UTA','VAN','VGK','WSH','WPG']"


def game_fields_sql(g: str, season: str) -> str:
    """SQL select list of the 12 games columns from a JSON game ``g``."""
    off = (f"CASE WHEN NOT json_exists({g}, '$.easternUTCOffset') THEN '-05:00' "
           f"WHEN json_type({g}, '$.easternUTCOffset') = 'VARCHAR' THEN {g}->>'$.easternUTCOffset' END")
    hours = f"TRY_CAST(trim(split_part({off}, ':', 1)) AS INTEGER)"
    mins = (f"CASE WHEN len(string_split({off}, ':')) > 1 THEN TRY_CAST(trim(split_part({off}, ':', 2)) AS INTEGER) "
            f"ELSE 0 END")
    start = f"epoch(try_strptime({g}->>'$.startTimeUTC', '%Y-%m-%dT%H:%M:%SZ'))::BIGINT"
    secs = f"({start} + {hours} * 3600 + {mins} * 60)"
    day = f"((({secs} % 86400) + 86400) % 86400)"
    done = f"coalesce(({g}->>'$.gameState') IN ('OFF', 'FINAL'), false)"
    lpt = f"({g}->>'$.gameOutcome.lastPeriodType')"
    return f"""
        ({g}->>'$.id')::BIGINT AS game_id,
        {season}::INTEGER AS season,
        TRY_CAST({g}->>'$.gameDate' AS DATE) AS date,
        CASE WHEN {secs} IS NOT NULL THEN printf('%02d:%02d:%02d', {day} // 3600, ({day} % 3600) // 60, {day} % 60)
        END AS time,
        {g}->>'$.venue.default' AS location,
        {g}->>'$.homeTeam.abbrev' AS home_team,
        CASE WHEN {done} THEN TRY_CAST({g}->>'$.homeTeam.score' AS SMALLINT) END AS home_score,
        {g}->>'$.awayTeam.abbrev' AS away_team,
        CASE WHEN {done} THEN TRY_CAST({g}->>'$.awayTeam.score' AS SMALLINT) END AS away_score,
        CASE WHEN {done} THEN coalesce({lpt} <> '' AND {lpt} <> 'REG', false) END AS overtime,
        CASE WHEN {done} THEN coalesce({lpt} <> '' AND {lpt} = 'SO', false) END AS shootout,
        {done} AS completed"""


def valid_game_sql(g: str) -> str:
    return (f"({g}->>'$.gameType') = '2' AND coalesce(({g}->>'$.id')::BIGINT, 0) <> 0 "
            f"AND coalesce({g}->>'$.gameDate', '') <> '' AND coalesce({g}->>'$.homeTeam.abbrev', '') <> '' "
            f"AND coalesce({g}->>'$.awayTeam.abbrev', '') <> ''")


GAME_WINNERS_CTE = f"""
sched AS (SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload)
          FROM schedule_docs WHERE {GOOD_DOC_SQL}),
sched_ts AS (SELECT load_id, max(fetched_at) AS load_ts FROM sched GROUP BY load_id),
sched_el AS (
    SELECT load_id, doc_id, fetched_at, team, season AS req_season,
           unnest(json_extract(payload, '$.games[*]')) AS g,
           generate_subscripts(json_extract(payload, '$.games[*]'), 1) AS pos
    FROM sched),
sched_rows AS (
    SELECT load_id, doc_id, fetched_at, pos, list_position({CLUB_LIST_SQL}, team) - 1 AS team_rank,
           {game_fields_sql('g', 'req_season')}
    FROM sched_el WHERE {valid_game_sql('g')}),
sched_valid AS (
    SELECT * FROM sched_rows
    WHERE date IS NOT NULL AND length(home_team) <= 3 AND length(away_team) <= 3),
load_winners AS (
    SELECT w.*, t.load_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY load_id, game_id
                                     ORDER BY team_rank NULLS LAST, fetched_at DESC, doc_id DESC, pos) AS rn
        FROM sched_valid) w JOIN sched_ts t USING (load_id)
    WHERE rn = 1)"""

GAMES_CTE = GAME_WINNERS_CTE + """,
games_agg AS (
    SELECT game_id,
           arg_min({'season': season, 'date': date, 'time': time, 'location': location,
                    'home_team': home_team, 'away_team': away_team, 'ts': load_ts}, load_id) AS f,
           arg_max({'home_score': home_score, 'away_score': away_score, 'overtime': overtime,
                    'shootout': shootout, 'completed': completed, 'ts': load_ts}, load_id) AS l
    FROM load_winners GROUP BY game_id),
games AS (
    SELECT game_id, f.season AS season, f.date AS date, f.time AS time, f.location AS location,
           f.home_team AS home_team, l.home_score AS home_score, f.away_team AS away_team,
           l.away_score AS away_score, l.overtime AS overtime, l.shootout AS shootout,
           l.completed AS completed, f.ts AS created_at, l.ts AS updated_at
    FROM games_agg)"""

INGEST_GAMES_SQL = f"WITH {GAMES_CTE}\nSELECT * FROM games"
