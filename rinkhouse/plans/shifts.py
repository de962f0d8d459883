"""Shift-chart documents to the ``shifts`` table.

Charts of completed games only; each ``data[]`` element is a row whose game id
comes from the element, so a shift can move to another game.  No filter on
``typeCode``: goal markers are rows too.  Per shift id the latest element by
document time, document id and array position wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rinkhouse.functions import parse_body
from rinkhouse.operators.constraints import enforce_constraints
from rinkhouse.plans.games import GAMES_CTE, GOOD_DOC_SQL
from rinkhouse.operators.joins import semi_join
from rinkhouse.operators.merge import ORDER_COLS, merge_latest
from rinkhouse.schemas import SHIFT_PAYLOAD, SHIFTS
from rinkhouse.sources.landing import Landing


def parse_shift_docs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "load_id", "fetched_at", "landed_at", "game_id",
                       parse_body(SHIFT_PAYLOAD).alias("p"))


def shift_rows(parsed: DataFrame) -> DataFrame:
    """One row per chart element: the 13 data columns, the game whose chart it is, and order columns."""
    exploded = parsed.select("doc_id", "fetched_at", F.col("game_id").alias("chart_game_id"), F.posexplode("p.data").alias("pos", "s"))
    s = F.col("s")
    return exploded.select(
        s.id.alias("shift_id"),
        s.gameId.alias("game_id"),
        s.playerId.alias("player_id"),
        s.period.try_cast("smallint").alias("period"),
        s.shiftNumber.try_cast("smallint").alias("shift_number"),
        s.startTime.alias("start_time"),
        s.endTime.alias("end_time"),
        s.duration.alias("duration"),
        s.teamId.alias("team_id"),
        s.teamAbbrev.alias("team_abbrev"),
        s.typeCode.try_cast("smallint").alias("type_code"),
        s.detailCode.try_cast("smallint").alias("detail_code"),
        s.eventNumber.alias("event_number"),
        "chart_game_id",
        F.col("fetched_at").alias("_fetched_at"), F.col("doc_id").alias("_doc_id"), F.col("pos").alias("_pos"),
    )


def candidate_shifts(landing: Landing, completed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid shift rows of completed games' charts (all copies) and quarantined ones."""
    docs = semi_join(landing.answered("shift_docs"), completed, "game_id")
    return enforce_constraints(shift_rows(parse_shift_docs(docs)), SHIFTS)


def latest_shifts(rows: DataFrame) -> DataFrame:
    rows = rows.select(*SHIFTS.data_columns, F.col("_fetched_at").alias("created_at"), *ORDER_COLS)
    return merge_latest(rows, SHIFTS.key, SHIFTS.data_columns)


def build_shifts(landing: Landing, completed: DataFrame) -> DataFrame:
    """The shifts table (with order columns kept)."""
    valid, _ = candidate_shifts(landing, completed)
    return latest_shifts(valid)


# DuckDB statement of the same table, for the tests; needs the ``games`` CTE.
SHIFTS_CTE = f"""
shift_src AS (
    SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload) FROM shift_docs
    WHERE game_id IN (SELECT game_id FROM games WHERE completed) AND {GOOD_DOC_SQL}),
shift_el AS (
    SELECT doc_id, fetched_at, unnest(json_extract(payload, '$.data[*]')) AS s,
           generate_subscripts(json_extract(payload, '$.data[*]'), 1) AS pos
    FROM shift_src),
shift_rows AS (
    SELECT TRY_CAST(s->>'$.id' AS BIGINT) AS shift_id, TRY_CAST(s->>'$.gameId' AS BIGINT) AS game_id,
           TRY_CAST(s->>'$.playerId' AS BIGINT) AS player_id, TRY_CAST(s->>'$.period' AS SMALLINT) AS period,
           TRY_CAST(s->>'$.shiftNumber' AS SMALLINT) AS shift_number, s->>'$.startTime' AS start_time,
           s->>'$.endTime' AS end_time, s->>'$.duration' AS duration, TRY_CAST(s->>'$.teamId' AS INTEGER) AS team_id,
           s->>'$.teamAbbrev' AS team_abbrev, TRY_CAST(s->>'$.typeCode' AS SMALLINT) AS type_code,
           TRY_CAST(s->>'$.detailCode' AS SMALLINT) AS detail_code,
           TRY_CAST(s->>'$.eventNumber' AS INTEGER) AS event_number, doc_id, fetched_at, pos
    FROM shift_el),
shift_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn,
           min(fetched_at) OVER (PARTITION BY shift_id) AS first_at
    FROM shift_rows
    WHERE shift_id IS NOT NULL AND game_id IS NOT NULL AND player_id IS NOT NULL AND period IS NOT NULL
      AND start_time IS NOT NULL AND end_time IS NOT NULL AND coalesce(length(team_abbrev), 0) <= 3),
shifts AS (
    SELECT shift_id, game_id, player_id, period, shift_number, start_time, end_time, duration, team_id,
           team_abbrev, type_code, detail_code, event_number, first_at AS created_at, fetched_at AS updated_at
    FROM shift_ranked WHERE rn = 1)"""

INGEST_SHIFTS_SQL = f"WITH {GAMES_CTE},{SHIFTS_CTE}\nSELECT * FROM shifts"
