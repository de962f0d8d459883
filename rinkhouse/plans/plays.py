"""Play-by-play documents to the ``play_by_play`` table.

Only documents of completed games are read: the game ids are semi-joined
against the landing rows before any payload is parsed.  A document without a
home team id or without plays is skipped.  Every play becomes a row keyed by
the requested game id and its event id; the latest copy by document time,
document id and array position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.functions import parse_body, shot_distance, strength
from rinkhouse.operators.constraints import enforce_constraints
from rinkhouse.plans.games import GAMES_CTE, GOOD_DOC_SQL
from rinkhouse.operators.joins import semi_join
from rinkhouse.operators.merge import ORDER_COLS, merge_latest
from rinkhouse.schemas import PBP_PAYLOAD, PLAY_BY_PLAY
from rinkhouse.sources.landing import Landing


def parse_pbp(docs: DataFrame, schema: T.StructType = PBP_PAYLOAD) -> DataFrame:
    """Good play-by-play documents with the parsed body as ``p``."""
    return docs.select("doc_id", "load_id", "fetched_at", "landed_at", "game_id",
                       parse_body(schema).alias("p"))


def play_rows(parsed: DataFrame, *extra: F.Column) -> DataFrame:
    """One row per play of a usable document: the 40 data columns plus order and home-id columns.

    A usable document has a home team id and at least one play.  Each play
    carries its document's home id out of the generator, so the test runs on
    the parsed rows and is not pushed back into the scan as a second parse.
    ``extra`` columns may read the play as ``pl``.
    """
    home = F.col("p.homeTeam.id")
    tagged = F.transform(F.col("p.plays"), lambda e, i: F.struct(
        e.alias("pl"), i.alias("pos"), home.alias("home_team_id")))
    exploded = parsed.select("doc_id", "fetched_at", "game_id", F.inline(tagged)) \
        .filter(F.col("home_team_id").isNotNull())
    pl, d = F.col("pl"), F.col("pl.details")
    etype = pl.typeDescKey
    return exploded.select(
        F.col("game_id").cast("bigint").alias("game_id"),
        pl.eventId.alias("event_id"),
        pl.sortOrder.alias("sort_order"),
        pl.periodDescriptor.number.try_cast("smallint").alias("period"),
        pl.periodDescriptor.periodType.alias("period_type"),
        pl.timeInPeriod.alias("time_in_period"),
        pl.timeRemaining.alias("time_remaining"),
        etype.alias("event_type"),
        pl.typeCode.try_cast("smallint").alias("type_code"),
        pl.situationCode.alias("situation_code"),
        strength(pl.situationCode, d.eventOwnerTeamId, F.col("home_team_id")).alias("strength"),
        pl.homeTeamDefendingSide.alias("home_team_defending_side"),
        d.xCoord.try_cast("smallint").alias("x_coord"),
        d.yCoord.try_cast("smallint").alias("y_coord"),
        d.zoneCode.alias("zone"),
        d.eventOwnerTeamId.alias("event_owner_team_id"),
        shot_distance(etype, d.zoneCode, d.xCoord, d.yCoord, pl.homeTeamDefendingSide,
                      d.eventOwnerTeamId, F.col("home_team_id")).alias("distance"),
        d.winningPlayerId.alias("winning_player_id"),
        d.losingPlayerId.alias("losing_player_id"),
        d.hittingPlayerId.alias("hitting_player_id"),
        d.hitteePlayerId.alias("hittee_player_id"),
        d.shootingPlayerId.alias("shooting_player_id"),
        d.shotType.alias("shot_type"),
        d.goalieInNetId.alias("goalie_in_net_id"),
        d.awaySOG.try_cast("smallint").alias("away_sog"),
        d.homeSOG.try_cast("smallint").alias("home_sog"),
        d.scoringPlayerId.alias("scoring_player_id"),
        d.scoringPlayerTotal.try_cast("smallint").alias("scoring_player_total"),
        d.assist1PlayerId.alias("assist1_player_id"),
        d.assist1PlayerTotal.try_cast("smallint").alias("assist1_player_total"),
        d.assist2PlayerId.alias("assist2_player_id"),
        d.assist2PlayerTotal.try_cast("smallint").alias("assist2_player_total"),
        d.awayScore.try_cast("smallint").alias("away_score"),
        d.homeScore.try_cast("smallint").alias("home_score"),
        d.blockingPlayerId.alias("blocking_player_id"),
        F.when(etype == "blocked-shot", d.reason).alias("block_reason"),
        d.playerId.alias("player_id"),
        F.when(etype == "stoppage", d.reason).alias("stoppage_reason"),
        F.when(etype == "stoppage", d.secondaryReason).alias("stoppage_secondary_reason"),
        F.when(etype == "missed-shot", d.reason).alias("miss_reason"),
        F.col("home_team_id"),
        F.col("fetched_at").alias("_fetched_at"), F.col("doc_id").alias("_doc_id"), F.col("pos").alias("_pos"), *extra,
    )


def candidate_plays(landing: Landing, completed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid play rows of completed games (all copies) and the quarantined ones."""
    docs = semi_join(landing.answered("pbp_docs"), completed, "game_id")
    return enforce_constraints(play_rows(parse_pbp(docs)), PLAY_BY_PLAY)


def latest_plays(rows: DataFrame) -> DataFrame:
    """Collapse play copies: the latest wins, ``created_at`` is the first document time.

    Keeps the order columns and the winning document's home id beside the
    table columns.
    """
    cols = PLAY_BY_PLAY.data_columns + ["home_team_id"]
    rows = rows.select(*cols, F.col("_fetched_at").alias("created_at"), *ORDER_COLS)
    return merge_latest(rows, PLAY_BY_PLAY.key, cols)


def build_play_by_play(landing: Landing, completed: DataFrame) -> DataFrame:
    """The play_by_play table (with order and home-id columns kept)."""
    valid, _ = candidate_plays(landing, completed)
    return latest_plays(valid)


# DuckDB statement of the same table over the landing tables, for the tests.
# ``PLAYS_CTE`` needs the ``games`` CTE of ``rinkhouse.plans.games.GAMES_CTE``.
def _play_select_sql(pl: str) -> str:
    d = f"{pl}->'$.details'"
    et = f"({pl}->>'$.typeDescKey')"
    sc = f"({pl}->>'$.situationCode')"
    owner = f"TRY_CAST({d}->>'$.eventOwnerTeamId' AS INTEGER)"
    away = f"TRY_CAST(substr({sc}, 2, 1) AS INTEGER)"
    home = f"TRY_CAST(substr({sc}, 3, 1) AS INTEGER)"
    edge = f"CASE WHEN {owner} = home_id THEN {home} - {away} ELSE {away} - {home} END"
    side = f"({pl}->>'$.homeTeamDefendingSide')"
    x = f"TRY_CAST({d}->>'$.xCoord' AS INTEGER)"
    y = f"TRY_CAST({d}->>'$.yCoord' AS INTEGER)"
    net = f"CASE WHEN ({owner} = home_id) = ({side} = 'left') THEN 89 ELSE -89 END"
    zone = f"({d}->>'$.zoneCode')"

    def big(name):
        return f"TRY_CAST({d}->>'$.{name}' AS BIGINT)"

    def small(name):
        return f"TRY_CAST({d}->>'$.{name}' AS SMALLINT)"

    return f"""
        game_id::BIGINT AS game_id,
        TRY_CAST({pl}->>'$.eventId' AS INTEGER) AS event_id,
        TRY_CAST({pl}->>'$.sortOrder' AS INTEGER) AS sort_order,
        TRY_CAST({pl}->>'$.periodDescriptor.number' AS SMALLINT) AS period,
        {pl}->>'$.periodDescriptor.periodType' AS period_type,
        {pl}->>'$.timeInPeriod' AS time_in_period,
        {pl}->>'$.timeRemaining' AS time_remaining,
        {et} AS event_type,
        TRY_CAST({pl}->>'$.typeCode' AS SMALLINT) AS type_code,
        {sc} AS situation_code,
        CASE WHEN length({sc}) = 4 AND {owner} IS NOT NULL AND {away} IS NOT NULL AND {home} IS NOT NULL
             THEN CASE WHEN {edge} = 0 THEN 'EV' WHEN {edge} > 0 THEN 'PP' ELSE 'SH' END END AS strength,
        {side} AS home_team_defending_side,
        TRY_CAST({x} AS SMALLINT) AS x_coord,
        TRY_CAST({y} AS SMALLINT) AS y_coord,
        {zone} AS zone,
        {owner} AS event_owner_team_id,
        CASE WHEN {et} IN ('shot-on-goal', 'goal', 'missed-shot') AND {zone} = 'O' AND {x} IS NOT NULL
                  AND {y} IS NOT NULL AND {side} IS NOT NULL AND {owner} IS NOT NULL
             THEN round(sqrt(({x} - ({net})) ** 2 + {y} ** 2))::SMALLINT END AS distance,
        {big('winningPlayerId')} AS winning_player_id,
        {big('losingPlayerId')} AS losing_player_id,
        {big('hittingPlayerId')} AS hitting_player_id,
        {big('hitteePlayerId')} AS hittee_player_id,
        {big('shootingPlayerId')} AS shooting_player_id,
        {d}->>'$.shotType' AS shot_type,
        {big('goalieInNetId')} AS goalie_in_net_id,
        {small('awaySOG')} AS away_sog,
        {small('homeSOG')} AS home_sog,
        {big('scoringPlayerId')} AS scoring_player_id,
        {small('scoringPlayerTotal')} AS scoring_player_total,
        {big('assist1PlayerId')} AS assist1_player_id,
        {small('assist1PlayerTotal')} AS assist1_player_total,
        {big('assist2PlayerId')} AS assist2_player_id,
        {small('assist2PlayerTotal')} AS assist2_player_total,
        {small('awayScore')} AS away_score,
        {small('homeScore')} AS home_score,
        {big('blockingPlayerId')} AS blocking_player_id,
        CASE WHEN {et} = 'blocked-shot' THEN {d}->>'$.reason' END AS block_reason,
        {big('playerId')} AS player_id,
        CASE WHEN {et} = 'stoppage' THEN {d}->>'$.reason' END AS stoppage_reason,
        CASE WHEN {et} = 'stoppage' THEN {d}->>'$.secondaryReason' END AS stoppage_secondary_reason,
        CASE WHEN {et} = 'missed-shot' THEN {d}->>'$.reason' END AS miss_reason"""


PLAY_COLUMNS_SQL = ", ".join(PLAY_BY_PLAY.data_columns)
PLAY_TABLE_COLUMNS_SQL = ", ".join(PLAY_BY_PLAY.columns)

PLAYS_CTE = f"""
pbp AS (
    SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload) FROM pbp_docs
    WHERE game_id IN (SELECT game_id FROM games WHERE completed) AND {GOOD_DOC_SQL}),
pbp_ok AS (
    SELECT * FROM pbp
    WHERE (payload->>'$.homeTeam.id') IS NOT NULL AND coalesce(json_array_length(payload, '$.plays'), 0) > 0),
play_el AS (
    SELECT doc_id, fetched_at, game_id, (payload->>'$.homeTeam.id')::INTEGER AS home_id,
           unnest(json_extract(payload, '$.plays[*]')) AS pl,
           generate_subscripts(json_extract(payload, '$.plays[*]'), 1) AS pos
    FROM pbp_ok),
play_rows AS (SELECT {_play_select_sql('pl')}, home_id, doc_id, fetched_at, pos FROM play_el),
play_valid AS (
    SELECT * FROM play_rows
    WHERE event_id IS NOT NULL AND period IS NOT NULL AND time_in_period IS NOT NULL AND event_type IS NOT NULL
      AND coalesce(length(situation_code), 0) <= 4 AND coalesce(length(zone), 0) <= 1),
play_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id, event_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY game_id, event_id) AS first_at
    FROM play_valid),
plays AS (
    SELECT {PLAY_COLUMNS_SQL}, first_at AS created_at, fetched_at AS updated_at, home_id
    FROM play_ranked WHERE rn = 1)"""

INGEST_PLAY_BY_PLAY_SQL = f"WITH {GAMES_CTE},{PLAYS_CTE}\nSELECT {PLAY_TABLE_COLUMNS_SQL} FROM plays"
