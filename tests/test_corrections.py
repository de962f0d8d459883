"""Penalties, corrections, rejected rows and the player directory over made-up documents."""

from __future__ import annotations

import copy
import os
import tempfile

from rinkhouse.plans import directory
from rinkhouse.plans.lake import Lake
from tests.landing_docs import at, game, landing


def _play(event_id, kind="hit", **extra):
    play = {"eventId": event_id, "sortOrder": event_id, "periodDescriptor": {"number": 1, "periodType": "REG"}, "timeInPeriod": "01:00",
            "timeRemaining": "19:00", "typeCode": 503, "typeDescKey": kind, "situationCode": "1551"}
    return play | extra


def _pbp(doc_id, minute, *plays):
    return {"doc_id": doc_id, "load_id": 3, "game_id": 7, "fetched_at": at(minute), "payload": {"homeTeam": {"id": 1}, "plays": list(plays)}}


def _schedule(*games):
    return [{"doc_id": 1, "load_id": 2, "team": "BOS", "season": 20252026, "fetched_at": at(0), "payload": {"games": list(games)}}]


PENALTY = {"eventOwnerTeamId": 1, "typeCode": "MIN", "descKey": "hooking ", "duration": 2, "committedByPlayerId": 11, "drawnByPlayerId": None}


def test_directory_fills_gaps_from_other_feeds(spark):
    def shift(i, player, first, last):
        return {"id": i, "gameId": 7, "playerId": player, "period": 1, "startTime": "00:00", "endTime": "00:40", "firstName": first, "lastName": last}

    def tracked(doc_id, player, minute, first):
        return {"doc_id": doc_id, "load_id": 2, "player_id": player, "fetched_at": at(minute), "payload": {"player": {"firstName": {"default": first}, "lastName": {"default": "T"}}}}

    def box(doc_id, minute, away, home):
        return {"doc_id": doc_id, "game_id": 7, "endpoint": "boxscore", "fetched_at": at(minute), "payload": {"playerByGameStats": {
            "awayTeam": {"defense": [{"playerId": p, "position": q} for p, q in away]}, "homeTeam": {"forwards": [{"playerId": p, "position": q} for p, q in home]}}}}
    docs = landing(
        spark, schedule_docs=_schedule(game(7)),
        roster_docs=[{"doc_id": 2, "load_id": 2, "team": "BOS", "fetched_at": at(0), "payload": {
            "forwards": [{"id": 11, "firstName": {"default": "A"}, "lastName": {"default": "B"}, "positionCode": "C"}]}}],
        pbp_docs=[_pbp(4, 1, _play(1, details={"hittingPlayerId": 13, "hitteePlayerId": 0}), _play(2, details={"hittingPlayerId": 14}))],
        shift_docs=[{"doc_id": 6, "load_id": 4, "game_id": 7, "fetched_at": at(1), "payload": {"data": [
            shift(1, 11, "X", "Y"), shift(2, 12, "Old", "Name"), shift(3, 12, "New ", "Name"), shift(4, 12, "", "Name")]}}],
        tracking_docs=[tracked(8, 13, 2, "Late"), tracked(9, 13, 1, "Early"), tracked(10, 13, 3, None), tracked(11, 12, 3, "Tracked")],
        scoreboard_docs=[box(20, 1, [(12, "L")], [(13, "R")]), box(21, 2, [(12, "D")], [(12, "C"), (13, "")])])
    got = {r.player_id: tuple(r)[1:] for r in directory.player_directory_of(Lake(spark, landing=docs)).collect()}
    assert got == {11: ("A", "B", "C", "roster"), 12: ("New ", "Name", "D", "shifts"), 13: ("Late", "T", "R", "tracking"), 14: (None, None, None, "unknown")}
