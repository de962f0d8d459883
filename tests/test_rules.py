"""Rule tests: each derivation and first-copy rule on small made-up documents.

All names, ids, clubs and documents here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rinkhouse.functions import local_time, season_from_game_id, shot_distance, strength
from rinkhouse.plans.games import build_games
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.players import build_players
from tests.landing_docs import at, game, landing


def _time(spark, start, offset_json):
    df = spark.createDataFrame([(start, offset_json)], "s string, o string")
    v = F.when(F.col("o").isNotNull(), F.try_parse_json("o"))
    return df.select(local_time(F.col("s"), v).alias("t")).collect()[0].t


@pytest.mark.parametrize("offset,expected", [
    ('"-04:00"', "19:30:00"), ('"-04"', "19:30:00"), (None, "18:30:00"), ("null", None), ('""', None),
    ('"abc"', None), ('"-03:30"', "21:00:00"), ("5", None),
])
def test_local_time(spark, offset, expected):
    assert _time(spark, "2026-03-25T23:30:00Z", offset) == expected


def test_local_time_wraps_at_midnight(spark):
    assert _time(spark, "2026-03-27T02:00:00Z", '"-04:00"') == "22:00:00"


def test_local_time_from_documents(spark):
    games = [game(1, offset="<missing>"), game(2, offset=None), game(3, offset="-03:30")]
    lk = landing(spark, schedule_docs=[dict(doc_id=1, load_id=1, fetched_at=at(0), team="BOS", season=20252026,
                                            payload={"games": games})])
    got = {r.game_id: r.time for r in build_games(lk).collect()}
    assert got == {1: "18:30:00", 2: None, 3: "21:00:00"}


@pytest.mark.parametrize("state,last,completed,overtime,shootout", [
    ("OFF", "REG", True, False, False), ("OFF", None, True, False, False), ("FINAL", "OT", True, True, False),
    ("OFF", "SO", True, True, True), ("LIVE", "OT", False, None, None), ("FUT", None, False, None, None),
])
def test_outcome(spark, state, last, completed, overtime, shootout):
    lk = landing(spark, schedule_docs=[dict(doc_id=1, load_id=1, fetched_at=at(0), team="BOS", season=20252026,
                                            payload={"games": [game(7, state=state, last=last)]})])
    r = build_games(lk).collect()[0]
    assert (r.completed, r.overtime, r.shootout) == (completed, overtime, shootout)
    assert (r.home_score, r.away_score) == ((3, 2) if completed else (None, None))


@pytest.mark.parametrize("code,home_owned,expected", [
    ("1551", True, "EV"), ("1441", False, "EV"), ("x55x", True, "EV"), ("1451", True, "PP"), ("1451", False, "SH"),
    ("0651", True, "SH"), ("0651", False, "PP"), ("155", True, None), ("1x51", True, None), ("", True, None),
    (None, True, None),
])
def test_strength(spark, code, home_owned, expected):
    df = spark.createDataFrame([(code, 10 if home_owned else 20, 10)], "c string, o int, h int")
    got = df.select(strength(F.col("c"), F.col("o"), F.col("h")).alias("s")).collect()[0].s
    assert got == expected


def test_strength_needs_owner(spark):
    df = spark.createDataFrame([("1551", None, 10)], "c string, o int, h int")
    assert df.select(strength(F.col("c"), F.col("o"), F.col("h"))).collect()[0][0] is None


@pytest.mark.parametrize("x,y,side,home_owned,etype,zone,expected", [
    (70, 10, "left", True, "goal", "O", 21), (-70, 10, "left", False, "goal", "O", 21),
    (70, 10, "right", True, "goal", "O", 159), (59, -40, "right", False, "goal", "O", 50),
    (89, 0, "left", True, "goal", "O", 0), (70, 10, "left", True, "goal", "N", None),
    (70, 10, "left", True, "blocked-shot", "O", None), (None, 10, "left", True, "goal", "O", None),
    (70, 10, None, True, "goal", "O", None), (70, 10, "upper", True, "shot-on-goal", "O", 159),
])
def test_distance(spark, x, y, side, home_owned, etype, zone, expected):
    df = spark.createDataFrame([(etype, zone, x, y, side, 10 if home_owned else 20, 10)],
                               "t string, z string, x int, y int, s string, o int, h int")
    got = df.select(shot_distance(*[F.col(c) for c in "tzxysoh"]).alias("d")).collect()[0].d
    assert got == expected


def _roster(doc_id, team, forwards, load_id=1, minute=0):
    return dict(doc_id=doc_id, load_id=load_id, fetched_at=at(minute), team=team,
                payload={"forwards": forwards, "defensemen": [], "goalies": []})


def _player(pid, last="Falk", first="Wes", pos="C"):
    return {"id": pid, "firstName": {"default": first}, "lastName": {"default": last}, "positionCode": pos,
            "birthDate": "1999-01-02", "sweaterNumber": 9, "shootsCatches": "L"}


def test_first_club_in_list_order_wins(spark):
    # CGY precedes CAR in the club list although it sorts after it.
    lk = landing(spark, roster_docs=[_roster(1, "CAR", [_player(5)]), _roster(2, "CGY", [_player(5)])])
    assert build_players(lk).collect()[0].team == "CGY"


def test_invalid_first_copy_does_not_hide_valid_one(spark):
    lk = landing(spark, roster_docs=[_roster(1, "CAR", [_player(5)]), _roster(2, "CGY", [_player(5, last="")])])
    assert build_players(lk).collect()[0].team == "CAR"


def test_missing_or_null_group_counts_as_empty(spark):
    docs = [dict(doc_id=1, load_id=1, fetched_at=at(0), team="BOS",
                 payload={"forwards": [_player(5)], "defensemen": None}),
            dict(doc_id=2, load_id=1, fetched_at=at(0), team="SEA", payload={"goalies": [_player(6, pos="G")]})]
    assert sorted(r.player_id for r in build_players(landing(spark, roster_docs=docs)).collect()) == [5, 6]


def test_players_absent_from_a_later_load_stay(spark):
    docs = [_roster(1, "BOS", [_player(5), _player(6)], load_id=1),
            _roster(2, "BOS", [_player(5, first="William")], load_id=2, minute=60)]
    rows = {r.player_id: r for r in build_players(landing(spark, roster_docs=docs)).collect()}
    assert rows[5].first_name == "William" and rows[6].first_name == "Wes"
    assert rows[6].updated_at == at(0) and rows[5].updated_at == at(60) and rows[5].created_at == at(0)


def _schedule(doc_id, load_id, games, minute=0, team="BOS"):
    return dict(doc_id=doc_id, load_id=load_id, fetched_at=at(minute), team=team, season=20252026,
                payload={"games": games})


def test_reloaded_game_keeps_date_and_takes_new_score(spark):
    docs = [_schedule(1, 1, [game(9, date="2026-03-25", hs=1)]),
            _schedule(2, 2, [game(9, date="2026-03-26", hs=5)], minute=60)]
    r = build_games(landing(spark, schedule_docs=docs)).collect()[0]
    assert (r.date, r.home_score) == (dt.date(2026, 3, 25), 5)
    assert (r.created_at, r.updated_at) == (at(0), at(60))


def test_completed_game_reloaded_as_unfinished(spark):
    docs = [_schedule(1, 1, [game(9)]), _schedule(2, 2, [game(9, state="PPD")], minute=60)]
    r = build_games(landing(spark, schedule_docs=docs)).collect()[0]
    assert (r.completed, r.home_score, r.away_score, r.overtime, r.shootout) == (False, None, None, None, None)


def test_invalid_games_are_dropped(spark):
    games = [game(0), game(1, gtype=3), game(2, date=""), game(3, home=""), game(4, gtype=None), game(5)]
    got = [r.game_id for r in build_games(landing(spark, schedule_docs=[_schedule(1, 1, games)])).collect()]
    assert got == [5]


def _plays_doc(doc_id, gid, plays, minute=0):
    return dict(doc_id=doc_id, load_id=1, fetched_at=at(minute), landed_at=at(minute), game_id=gid,
                payload={"homeTeam": {"id": 1}, "plays": plays})


def _play(eid, etype="hit", period=1, clock="01:00", **details):
    return {"eventId": eid, "sortOrder": eid, "periodDescriptor": {"number": period, "periodType": "REG"},
            "timeInPeriod": clock, "timeRemaining": "19:00", "situationCode": "1551",
            "homeTeamDefendingSide": "left", "typeCode": 503, "typeDescKey": etype, "details": details}


def test_same_event_id_in_two_games_gives_two_rows(spark):
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11), game(12)])],
                 pbp_docs=[_plays_doc(5, 11, [_play(3)]), _plays_doc(6, 12, [_play(3)])])
    assert Lake(spark, landing=lk).plays.count() == 2


def test_latest_document_wins_and_created_at_is_first(spark):
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11)])],
                 pbp_docs=[_plays_doc(5, 11, [_play(3, hittingPlayerId=7)], minute=0),
                           _plays_doc(6, 11, [_play(3, hittingPlayerId=8)], minute=5)])
    r = Lake(spark, landing=lk).plays.collect()[0]
    assert (r.hitting_player_id, r.created_at, r.updated_at) == (8, at(0), at(5))


def test_reasons_are_gated_and_ids_copied(spark):
    plays = [_play(1, "blocked-shot", reason="blocked", blockingPlayerId=4),
             _play(2, "stoppage", reason="icing", secondaryReason="tv-timeout"),
             _play(3, "missed-shot", reason="wide", shootingPlayerId=5),
             _play(4, "hit", reason="odd", shootingPlayerId=6)]
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11)])], pbp_docs=[_plays_doc(5, 11, plays)])
    rows = {r.event_id: r for r in Lake(spark, landing=lk).plays.collect()}
    assert (rows[1].block_reason, rows[1].stoppage_reason, rows[1].miss_reason) == ("blocked", None, None)
    assert (rows[2].stoppage_reason, rows[2].stoppage_secondary_reason) == ("icing", "tv-timeout")
    assert rows[3].miss_reason == "wide" and rows[4].block_reason is None and rows[4].shooting_player_id == 6


def test_plays_of_unfinished_games_are_not_loaded(spark):
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11, state="LIVE")])],
                 pbp_docs=[_plays_doc(5, 11, [_play(3)])])
    assert Lake(spark, landing=lk).plays.count() == 0


def test_rows_missing_required_fields_are_quarantined(spark):
    from rinkhouse.plans.plays import candidate_plays
    bad = _play(4)
    bad["timeInPeriod"] = None
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11)])], pbp_docs=[_plays_doc(5, 11, [_play(3), bad])])
    lake = Lake(spark, landing=lk)
    valid, rejected = candidate_plays(lk, lake.completed)
    assert [r.event_id for r in valid.collect()] == [3]
    assert [r.broken for r in rejected.collect()] == [["time_in_period is null"]]


def _shift_doc(doc_id, request_gid, shifts, minute=0):
    return dict(doc_id=doc_id, load_id=1, fetched_at=at(minute), landed_at=at(minute), game_id=request_gid,
                payload={"data": shifts})


def _shift(sid, gid, start="01:00", end="01:40", player=100, team=1, code=517):
    return {"id": sid, "gameId": gid, "playerId": player, "period": 1, "shiftNumber": 1, "startTime": start,
            "endTime": end, "duration": "00:40", "teamId": team, "teamAbbrev": "BOS", "typeCode": code}


def test_same_shift_twice_keeps_the_later_record(spark):
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11)])],
                 shift_docs=[_shift_doc(5, 11, [_shift(1, 11, end="01:30"), _shift(1, 11, end="01:50")])])
    assert [r.end_time for r in Lake(spark, landing=lk).shifts.collect()] == ["01:50"]


def test_shift_game_comes_from_the_record(spark):
    lk = landing(spark, schedule_docs=[_schedule(1, 1, [game(11)])],
                 shift_docs=[_shift_doc(5, 11, [_shift(1, 99)])])
    assert [r.game_id for r in Lake(spark, landing=lk).shifts.collect()] == [99]


def test_failed_documents_reasons(spark):
    from rinkhouse.sources.landing import failed_documents
    docs = [dict(doc_id=1, load_id=1, fetched_at=at(0), team="BOS", season=1, status=503, payload=None),
            dict(doc_id=2, load_id=1, fetched_at=at(0), team="BOS", season=1, status=404, payload='{"error":1}'),
            dict(doc_id=3, load_id=1, fetched_at=at(0), team="BOS", season=1, payload=None),
            dict(doc_id=4, load_id=1, fetched_at=at(0), team="BOS", season=1, payload='{"games": [1, '),
            dict(doc_id=5, load_id=1, fetched_at=at(0), team="BOS", season=1, payload="[1, 2]"),
            dict(doc_id=6, load_id=1, fetched_at=at(0), team="BOS", season=1, payload="{}")]
    got = {r.doc_id: r.reason for r in failed_documents(landing(spark, schedule_docs=docs)).collect()}
    assert got == {1: "http_status", 2: "http_status", 3: "empty", 4: "unparsable", 5: "not_object"}


def test_a_far_coordinate_gives_no_distance_and_no_error(spark):
    row = spark.createDataFrame([(40000, 0), (80, 0)], "x int, y int").select(
        shot_distance(F.lit("goal"), F.lit("O"), F.col("x"), F.col("y"), F.lit("left"), F.lit(1), F.lit(1)).alias("d"))
    assert [r.d for r in row.collect()] == [None, 9]


def test_season_of_short_and_long_game_ids(spark):
    row = spark.createDataFrame([(2025021135,), (202502001135,)], "id bigint").select(season_from_game_id(F.col("id")).alias("s"))
    assert [r.s for r in row.collect()] == [20252026, 20252026]


def test_only_whole_strict_json_objects_are_good(spark):
    from rinkhouse.functions import is_good_document, parse_body
    from rinkhouse.sources.landing import failure_reason
    bodies = {
        '{"a":1}': None, ' \n{"a":2} ': None, '{"a":3,"b":"it\'s"}': None, "{}": None,
        "{'a':1}": "unparsable", '{"a":1} x': "unparsable", '{"a":1}}': "unparsable", '{"a":1},{"a":2}': "unparsable",
        '{"a":1': "unparsable", "": "unparsable", "[1]": "not_object", "5": "not_object", "null": "not_object", None: "empty",
    }
    df = spark.createDataFrame([(b, 200) for b in bodies], "payload string, status int")
    got = df.select("payload", failure_reason(F.col("status"), F.col("payload")).alias("reason"),
                    F.coalesce(is_good_document(), F.lit(False)).alias("good"), parse_body("a int").alias("p")).collect()
    assert {r.payload: r.reason for r in got} == bodies
    for r in got:
        assert r.good == (r.reason is None) == (r.p is not None), r
    assert {r.p.a for r in got if r.p} == {1, 2, 3, None}
