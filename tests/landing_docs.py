"""Build small landing tables from hand-written documents (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from rinkhouse.sources.landing import Landing

SCHEMAS = {
    "schedule_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, team STRING, "
                     "season INT, status INT, payload STRING",
    "roster_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, team STRING, "
                   "status INT, payload STRING",
    "pbp_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, game_id BIGINT, "
                "status INT, landed_at TIMESTAMP_NTZ, payload STRING",
    "shift_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, game_id BIGINT, "
                  "status INT, landed_at TIMESTAMP_NTZ, payload STRING",
    "scoreboard_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, game_id BIGINT, "
                       "game_date DATE, status INT, payload STRING",
    "tracking_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, player_id BIGINT, "
                     "season INT, game_type INT, status INT, payload STRING",
    "odds_docs": "doc_id BIGINT, load_id INT, endpoint STRING, fetched_at TIMESTAMP_NTZ, partner_id INT, "
                 "country STRING, status INT, landed_at TIMESTAMP_NTZ, payload STRING",
}

T0 = dt.datetime(2026, 1, 1, 9, 0, 0)


def at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A landing table from dicts; ``payload`` may be a dict (encoded as JSON) or text."""
    cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    out = []
    for r in rows:
        r = dict(r)
        if isinstance(r.get("payload"), (dict, list)):
            r["payload"] = json.dumps(r["payload"])
        r.setdefault("status", 200)
        r.setdefault("endpoint", name)
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, SCHEMAS[name])


def landing(spark: SparkSession, **tables: list[dict]) -> Landing:
    """A landing whose tables are the given documents (the rest empty)."""
    return Landing(spark, "/nonexistent", {name: table(spark, name, tables.get(name, [])) for name in SCHEMAS})


def game(gid, home="BOS", away="CGY", state="OFF", date="2026-03-25", start="2026-03-25T23:30:00Z",
         offset="-04:00", venue="Harbor Dome", hs=3, as_=2, last="REG", gtype=2, **extra):
    """A schedule game element; ``offset=...`` omitted when ``offset`` is the string ``"<missing>"``."""
    g = {"id": gid, "gameType": gtype, "gameDate": date, "startTimeUTC": start, "venue": {"default": venue},
         "gameState": state, "homeTeam": {"id": 1, "abbrev": home, "score": hs},
         "awayTeam": {"id": 2, "abbrev": away, "score": as_}}
    if offset != "<missing>":
        g["easternUTCOffset"] = offset
    if last is not None:
        g["gameOutcome"] = {"lastPeriodType": last}
    g.update(extra)
    return g
