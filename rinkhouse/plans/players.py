"""Club rosters to the ``players`` table.

Candidates are the forwards, then defensemen, then goalies of each roster; a
missing or null group counts as empty.  Per load the first valid candidate
wins by club order, latest document, group and position, so an invalid copy
never hides a valid one.  Merging replaces all columns of a known player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rinkhouse.functions import club_rank, non_empty, parse_body
from rinkhouse.operators.constraints import enforce_constraints
from rinkhouse.operators.dedup import first_per
from rinkhouse.operators.merge import replay_upserts
from rinkhouse.plans.games import CLUB_LIST_SQL, GOOD_DOC_SQL
from rinkhouse.schemas import PLAYERS, ROSTER_GROUPS, ROSTER_PAYLOAD, ROSTER_PLAYER
from rinkhouse.sources.landing import Landing

def candidate_order() -> list[F.Column]:
    """First copy: club order, then latest document, then array position."""
    return [F.col("team_rank").asc_nulls_last(), F.col("fetched_at").desc(), F.col("doc_id").desc(),
            F.col("pos").asc()]


def roster_candidates(docs: DataFrame) -> DataFrame:
    """One row per roster entry; ``pos`` orders group first, then array position."""
    empty = F.array().cast(T.ArrayType(ROSTER_PLAYER))
    parsed = docs.select("doc_id", "load_id", "fetched_at", "team", parse_body(ROSTER_PAYLOAD).alias("p"))
    groups = [F.coalesce(F.col("p." + g), empty) for g in ROSTER_GROUPS]
    return parsed.select("doc_id", "load_id", "fetched_at", "team",
                         F.posexplode(F.concat(*groups)).alias("pos", "r"))


def player_columns(r, team) -> list[F.Column]:
    return [
        r.id.alias("player_id"),
        r.firstName.default.alias("first_name"),
        r.lastName.default.alias("last_name"),
        r.positionCode.alias("position"),
        team.alias("team"),
        F.try_to_date(r.birthDate, "yyyy-MM-dd").alias("birth_date"),
        r.sweaterNumber.try_cast("smallint").alias("jersey_number"),
        r.shootsCatches.alias("shoots"),
    ]


def is_valid_candidate(r) -> F.Column:
    return (r.id.isNotNull() & (r.id != 0) & non_empty(r.firstName.default)
            & non_empty(r.lastName.default) & non_empty(r.positionCode))


def candidate_players(docs: DataFrame) -> DataFrame:
    """Every usable roster entry of good documents, with its load and order columns."""
    cands = roster_candidates(docs).filter(is_valid_candidate(F.col("r")))
    return cands.select("load_id", "doc_id", "fetched_at", "pos", club_rank(F.col("team")).alias("team_rank"),
                        *player_columns(F.col("r"), F.col("team")))


def load_winners(landing: Landing) -> tuple[DataFrame, DataFrame]:
    """Per load and player, the winning candidate; plus quarantined rows."""
    docs = landing.good("roster_docs")
    valid, rejected = enforce_constraints(candidate_players(docs), PLAYERS)
    winners = first_per(valid, ["load_id", "player_id"], candidate_order())
    load_ts = docs.groupBy("load_id").agg(F.max("fetched_at").alias("load_ts"))
    winners = winners.join(F.broadcast(load_ts), "load_id")
    return winners.select("load_id", "load_ts", *PLAYERS.data_columns), rejected


def build_players(landing: Landing) -> DataFrame:
    """The players table after merging every load in order, starting empty."""
    winners, _ = load_winners(landing)
    return replay_upserts(winners, PLAYERS, step="load_id", run_ts="load_ts").select(*PLAYERS.columns)


# DuckDB statement of the same table, for the tests.
PLAYER_WINNERS_CTE = f"""
rost AS (SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload)
         FROM roster_docs WHERE {GOOD_DOC_SQL}),
rost_ts AS (SELECT load_id, max(fetched_at) AS load_ts FROM rost GROUP BY load_id),
rost_list AS (
    SELECT load_id, doc_id, fetched_at, team,
           list_concat(coalesce(json_extract(payload, '$.forwards[*]'), []),
                       coalesce(json_extract(payload, '$.defensemen[*]'), []),
                       coalesce(json_extract(payload, '$.goalies[*]'), [])) AS l
    FROM rost),
rost_el AS (
    SELECT load_id, doc_id, fetched_at, team, unnest(l) AS r, generate_subscripts(l, 1) AS pos FROM rost_list),
rost_rows AS (
    SELECT load_id, doc_id, fetched_at, pos, list_position({CLUB_LIST_SQL}, team) - 1 AS team_rank,
           TRY_CAST(r->>'$.id' AS BIGINT) AS player_id, r->>'$.firstName.default' AS first_name,
           r->>'$.lastName.default' AS last_name, r->>'$.positionCode' AS position, team,
           TRY_CAST(r->>'$.birthDate' AS DATE) AS birth_date,
           TRY_CAST(r->>'$.sweaterNumber' AS SMALLINT) AS jersey_number, r->>'$.shootsCatches' AS shoots
    FROM rost_el
    WHERE coalesce(TRY_CAST(r->>'$.id' AS BIGINT), 0) <> 0 AND coalesce(r->>'$.firstName.default', '') <> ''
      AND coalesce(r->>'$.lastName.default', '') <> '' AND coalesce(r->>'$.positionCode', '') <> ''
      AND length(r->>'$.positionCode') <= 10 AND coalesce(length(team), 0) <= 3
      AND coalesce(length(r->>'$.shootsCatches'), 0) <= 5),
player_load_winners AS (
    SELECT w.*, t.load_ts FROM (
        SELECT *, row_number() OVER (PARTITION BY load_id, player_id
                                     ORDER BY team_rank NULLS LAST, fetched_at DESC, doc_id DESC, pos) AS rn
        FROM rost_rows) w JOIN rost_ts t USING (load_id)
    WHERE rn = 1)"""

PLAYERS_CTE = PLAYER_WINNERS_CTE + """,
players AS (
    SELECT player_id, l.first_name AS first_name, l.last_name AS last_name, l.position AS position, l.team AS team,
           l.birth_date AS birth_date, l.jersey_number AS jersey_number, l.shoots AS shoots,
           f_ts AS created_at, l.load_ts AS updated_at
    FROM (SELECT player_id, min_by(load_ts, load_id) AS f_ts,
                 max_by({'first_name': first_name, 'last_name': last_name, 'position': position, 'team': team,
                         'birth_date': birth_date, 'jersey_number': jersey_number, 'shoots': shoots,
                         'load_ts': load_ts}, load_id) AS l
          FROM player_load_winners GROUP BY player_id))"""

INGEST_PLAYERS_SQL = f"WITH {PLAYERS_CTE}\nSELECT * FROM players"
