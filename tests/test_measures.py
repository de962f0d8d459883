"""Tracking feeds, season totals and cross-checks compared with plain Python over the raw bodies or stored rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rinkhouse.plans import  odds, ratings, requests, stats, tracking
from rinkhouse.plans.lake import Lake
from tests.helpers import data_dir, good_bodies

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def _latest(folder, table, endpoint, *key):
    """The body of the latest good document of an endpoint for each request, with its row."""
    found = {}
    for r, body in good_bodies(folder, table):
        k = tuple(r[c] for c in key)
        if r["endpoint"] == endpoint and (k not in found or (r["fetched_at"], r["doc_id"]) > (found[k][0]["fetched_at"], found[k][0]["doc_id"])):
            found[k] = (r, body)
    return found


def _at(body, path):
    for k in path.split("."):
        body = body.get(k) if isinstance(body, dict) else None
    return body


def _game_id(link):
    m = re.search(r"/(\d+)/?$", link or "")
    return int(m[1]) if m else None


@SCALES
@pytest.mark.parametrize("job, endpoint, paths", [
    (tracking.goalie_detail_stats, "goalie-detail",
     [f"player.{f}" for f in ("wins", "losses", "overtimeLosses", "gamesPlayed", "goalsAgainstAvg", "savePctg")]
     + [f"stats.{f}.value" for f in ("goalsAgainstAvg", "gamesAbove900", "goalDifferentialPer60", "goalSupportAvg", "pointPctg")]),
    (tracking.goalie_5v5_stats, "goalie-5v5-detail",
     [f"savePctg5v5Details.{f}.{v}" for f in ("savePctg", "savePctgClose", "shots", "shotsPer60") for v in ("value", "leagueAvg")]),
])
def test_measures_of_a_goalie(spark, scale, job, endpoint, paths):
    latest = _latest(data_dir(scale), "tracking_docs", endpoint, "player_id", "load_id")
    expected = {k: tuple(_at(body, p) for p in paths) for k, (_, body) in latest.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in job(spark, data_dir(scale)).collect()} == expected


@SCALES
@pytest.mark.parametrize("job, endpoint, part, fields", [
    (tracking.skater_shot_bands, "skater-detail", "sogSummary", ("locationCode", "shots", "goals", "shootingPctg")),
    (tracking.goalie_shot_location_stats, "goalie-shot-location-detail", "shotLocationDetails",
     ("area", "shotsAgainst", "saves", "goalsAgainst", "savePctg")),
])
def test_measures_by_location(spark, scale, job, endpoint, part, fields):
    latest = _latest(data_dir(scale), "tracking_docs", endpoint, "player_id", "load_id")
    expected = Counter((*k, *[e.get(f) for f in fields]) for k, (_, body) in latest.items() for e in body.get(part) or [])
    assert Counter(tuple(r) for r in job(spark, data_dir(scale)).collect()) == expected


@SCALES
def test_skater_comparison_last10(spark, scale):
    latest = _latest(data_dir(scale), "tracking_docs", "skater-comparison", "player_id", "load_id")
    expected = {(*k, i): (_game_id(e.get("gameCenterLink")), e.get("gameDate"), e.get("playerOnHomeTeam"), _at(e, "distanceSkated.imperial"), e.get("toi"))
                for k, (_, body) in latest.items() for i, e in enumerate(body.get("skatingDistanceLast10") or [], 1)}
    got = {tuple(r)[:3]: (r.game_id, r.game_date and str(r.game_date), *tuple(r)[5:])
           for r in tracking.skater_comparison_last10(spark, data_dir(scale)).collect()}
    assert got == expected


@SCALES
def test_season_scoring_and_faceoffs(spark, scale):
    lake, folder = Lake(spark, data_dir(scale)), data_dir(scale)
    season = {g.game_id: g.season for g in lake.games.collect()}
    names = {p.player_id: (p.first_name, p.last_name) for p in lake.players.collect()}
    totals, games = defaultdict(Counter), defaultdict(set)
    for r in stats.player_game_log(spark, folder).collect():
        if r.game_id in season:
            k = (season[r.game_id], r.player_id)
            games[k].add(r.game_id)
            totals[k].update({c: r[c] for c in ("goals", "assists", "points", "shots")})
    expected = {k: (*names.get(k[1], (None, None)), len(games[k]), *[t[c] for c in ("goals", "assists", "points", "shots")]) for k, t in totals.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in stats.player_season_scoring(spark, folder).collect()} == expected
    won, lost = Counter(), Counter()
    for p in lake.plays.filter("event_type = 'faceoff'").collect():
        if p.game_id in season:
            won.update([(season[p.game_id], p.winning_player_id)])
            lost.update([(season[p.game_id], p.losing_player_id)])
    expected = {k: (won[k], lost[k], won[k] + lost[k], won[k] / (won[k] + lost[k])) for k in won | lost if k[1] is not None}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in stats.faceoff_results(spark, folder).collect()} == expected


@SCALES
def test_odds_implied_probability(spark, scale):
    chance = lambda o: None if not o else 100 / (o + 100) if o > 0 else -o / (100 - o)
    rows = odds.odds_implied_probability(spark, data_dir(scale)).collect()
    assert len(rows) == odds.betting_lines(spark, data_dir(scale)).count()
    assert [r.implied_prob for r in rows] == [pytest.approx(chance(r.odds)) for r in rows]


@SCALES
def test_strength_of_schedule(spark, scale):
    folder = data_dir(scale)
    final = {(r.season, r.team): r.rating for r in ratings.team_elo_ratings(spark, folder).collect()}
    met = defaultdict(list)
    for g in ratings.decided_games(Lake(spark, folder).games).collect():
        met[g.season, g.home_team].append(final[g.season, g.away_team])
        met[g.season, g.away_team].append(final[g.season, g.home_team])
    got = {(r.season, r.team): (r.opponents, r.sos) for r in ratings.strength_of_schedule(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in met.items()}


@SCALES
def test_shot_location_grid(spark, scale):
    lake, cells = Lake(spark, data_dir(scale)), Counter()
    season = {g.game_id: g.season for g in lake.games.collect()}
    for p in lake.plays.filter("event_type IN ('goal', 'shot-on-goal', 'missed-shot', 'blocked-shot')").collect():
        if None in (p.x_coord, p.y_coord, p.home_team_defending_side, p.event_owner_team_id) or p.game_id not in season:
            continue
        # the home club shoots away from the side that it defends, the visitors at it
        at_left = (p.home_team_defending_side == "left") != (p.event_owner_team_id == p.home_team_id)
        turn = -1 if at_left else 1
        cells[season[p.game_id], p.event_type, turn * p.x_coord // 10 * 10, turn * p.y_coord // 10 * 10] += 1
    assert {tuple(r)[:4]: r.shots for r in stats.shot_location_grid(spark, data_dir(scale)).collect()} == dict(cells)


@SCALES
def test_missing_documents(spark, scale):
    folder = data_dir(scale)
    good, tried = set(), defaultdict(dict)
    for table, keys in (("schedule_docs", ("team", "season")), ("roster_docs", ("team",)), ("pbp_docs", ("game_id",)), ("shift_docs", ("game_id",))):
        ids = {r["doc_id"] for r, _ in good_bodies(folder, table)}
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            k = (table, r["load_id"], *[r[c] for c in keys])
            tried[k][r["doc_id"]] = (r["fetched_at"], r["doc_id"], r["status"])
            if r["doc_id"] in ids:
                good.add(k)
    expected = Counter()
    plan = requests.request_plan(spark, folder).collect()
    kinds = {r.endpoint for r in plan}
    table_of = {e: next(t for word, t in (("schedule", "schedule_docs"), ("roster", "roster_docs"), ("play", "pbp_docs"), ("shift", "shift_docs")) if word in e)
                for e in kinds}
    for r in plan:
        t = table_of[r.endpoint]
        k = (t, r.load_id, *((r.team, r.season) if t == "schedule_docs" else (r.team,) if t == "roster_docs" else (r.game_id,)))
        if k not in good:
            seen = tried.get(k, {})
            expected[r.load_id, r.endpoint, r.team, r.season, r.game_id, len(seen), max(seen.values())[2] if seen else None] += 1
    assert Counter(tuple(r) for r in requests.missing_documents(spark, folder).collect()) == expected
