"""More jobs checked against straightforward Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from rinkhouse.plans import stats
from rinkhouse.plans.lake import Lake
from tests.helpers import data_dir, good_bodies

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


@SCALES
def test_win_streaks(spark, scale):
    sf001 = data_dir(scale)
    rows = Lake(spark, sf001).games.filter("completed AND home_score IS NOT NULL AND away_score IS NOT NULL").collect()
    runs = defaultdict(list)
    for g in sorted(rows, key=lambda g: (g.date, g.game_id)):
        runs[(g.season, g.home_team)].append(g.home_score > g.away_score)
        runs[(g.season, g.away_team)].append(g.away_score > g.home_score)
    expected = {}
    for k, wins in runs.items():
        longest = cur = 0
        for w in wins:
            cur = cur + 1 if w else 0
            longest = max(longest, cur)
        last, n = wins[-1], 0
        for w in reversed(wins):
            if w != last:
                break
            n += 1
        expected[k] = (len(wins), longest, n if last else -n)
    got = {(r.season, r.team): (r.games, r.longest_win_streak, r.final_streak)
           for r in stats.win_streaks(spark, sf001).collect()}
    assert got == expected


def _json_type(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    return "null" if v is None else "number"


@SCALES
def test_goals_vs_final_score(spark, scale):
    folder = data_dir(scale)
    lake = Lake(spark, folder)
    games = {g.game_id: g for g in lake.games.filter("completed").collect()}
    best = {}
    for p in lake.plays.select("game_id", "event_type", "period_type", "home_score", "away_score").collect():
        h, a = best.get(p.game_id, (0, 0))
        if p.event_type == "goal" and p.period_type != "SO":
            h = max(h, p.home_score) if p.home_score is not None else h
            a = max(a, p.away_score) if p.away_score is not None else a
        best[p.game_id] = (h, a)
    expected = {}
    for gid, (h, a) in best.items():
        g = games.get(gid)
        if g is None:
            continue
        fh, fa = g.home_score, g.away_score
        if g.shootout and fh is not None and fa is not None:
            fh, fa = (fh - 1, fa) if fh > fa else ((fh, fa - 1) if fa > fh else (fh, fa))
        match = None if fh is None or fa is None else (h == fh and a == fa)
        expected[gid] = (h, a, fh, fa, match)
    got = {r.game_id: (r.pbp_home, r.pbp_away, r.final_home, r.final_away, r.matches)
           for r in stats.goals_vs_final_score(spark, folder).collect()}
    assert got == expected


@SCALES
def test_player_team_history(spark, scale):
    from rinkhouse.plans import history
    from rinkhouse.plans.players import load_winners
    from rinkhouse.sources.landing import Landing
    folder = data_dir(scale)
    winners = load_winners(Landing(spark, folder))[0].select("player_id", "load_id", "team").collect()
    by_player = defaultdict(list)
    for w in winners:
        by_player[w.player_id].append((w.load_id, w.team))
    expected = {}
    for pid, loads in by_player.items():
        prev = None
        for load_id, team in sorted(loads):
            expected[(pid, load_id)] = (team, prev, prev is not None and prev != team)
            prev = team
    got = {(r.player_id, r.load_id): (r.team, r.prev_team, r.changed)
           for r in history.player_team_history(spark, folder).collect()}
    assert got == expected


@SCALES
def test_favorite_results(spark, scale):
    from rinkhouse.plans import odds
    folder = data_dir(scale)
    lake = Lake(spark, folder)
    closing = odds.closing_lines_of(lake.landing).filter("market = 'MONEY_LINE_2_WAY'").collect()
    sides = defaultdict(dict)
    for c in closing:
        prev = sides[(c.partner_id, c.game_id)].get(c.side)
        sides[(c.partner_id, c.game_id)][c.side] = c.odds if prev is None else min(prev, c.odds)
    games = {g.game_id: g for g in lake.games.filter(
        "completed AND home_score IS NOT NULL AND away_score IS NOT NULL").collect()}
    tally = defaultdict(lambda: [0, 0])
    for (partner, gid), s in sides.items():
        g = games.get(gid)
        if g is None or s.get("home") is None or s.get("away") is None or s["home"] == s["away"]:
            continue
        won = g.home_score > g.away_score if s["home"] < s["away"] else g.away_score > g.home_score
        t = tally[(partner, g.season)]
        t[0] += 1
        t[1] += int(won)
    expected = {k: (n, w, w / n) for k, (n, w) in tally.items()}
    got = {(r.partner_id, r.season): (r.games, r.favorite_wins, r.favorite_win_rate)
           for r in odds.favorite_results(spark, folder).collect()}
    assert got == expected


@SCALES
def test_rescheduled_games(spark, scale):
    from rinkhouse.plans import history
    from rinkhouse.plans.games import load_winners
    from rinkhouse.sources.landing import Landing
    folder = data_dir(scale)
    winners = load_winners(Landing(spark, folder))[0].collect()
    stored = {g.game_id: g for g in Lake(spark, folder).games.collect()}
    first = {}
    for w in winners:
        first[w.game_id] = min(first.get(w.game_id, w.load_id), w.load_id)
    expected = {}
    for w in winners:
        s = stored[w.game_id]
        if w.load_id > first[w.game_id] and (w.date, w.time, w.location) != (s.date, s.time, s.location):
            expected[(w.game_id, w.load_id)] = (s.date, s.time, s.location, w.date, w.time, w.location)
    got = {(r.game_id, r.load_id): (r.stored_date, r.stored_time, r.stored_location, r.new_date, r.new_time,
                                    r.new_location) for r in history.rescheduled_games(spark, folder).collect()}
    assert got == expected


@SCALES
def test_goalie_shot_band_pivot(spark, scale):
    from rinkhouse.plans import tracking
    folder = data_dir(scale)
    latest = {}
    for r, body in good_bodies(folder, "tracking_docs"):
        if r["endpoint"] == "goalie-shot-location-detail":
            k = (r["player_id"], r["load_id"])
            if k not in latest or (r["fetched_at"], r["doc_id"]) > latest[k][0]:
                latest[k] = ((r["fetched_at"], r["doc_id"]), body)
    expected = {}
    for k, (_, body) in latest.items():
        bands = {}
        for e in body.get("shotLocationTotals") or []:
            code = e.get("locationCode") if isinstance(e, dict) else None
            if code in tracking.BANDS and code not in bands:
                bands[code] = (e.get("shotsAgainst"), e.get("savePctg"))
        expected[k] = tuple(bands.get(b, (None, None))[0] for b in tracking.BANDS) + \
            tuple(bands.get(b, (None, None))[1] for b in tracking.BANDS)
    cols = [f"shots_{b}" for b in tracking.BANDS] + [f"save_pctg_{b}" for b in tracking.BANDS]
    got = {(r.player_id, r.load_id): tuple(r[c] for c in cols)
           for r in tracking.goalie_shot_band_pivot(spark, folder).collect()}
    assert got == expected


@SCALES
def test_skater_shot_areas(spark, scale):
    from rinkhouse.plans import tracking
    folder = data_dir(scale)
    latest = {}
    for r, body in good_bodies(folder, "tracking_docs"):
        if r["endpoint"] in ("skater-detail", "skater-comparison"):
            k = (r["endpoint"], r["player_id"], r["load_id"])
            if k not in latest or (r["fetched_at"], r["doc_id"]) > latest[k][0]:
                latest[k] = ((r["fetched_at"], r["doc_id"]), body)
    expected = defaultdict(lambda: [None, None, None, None])
    seen = set()
    for (endpoint, pid, load), (_, body) in latest.items():
        items = body.get("sogDetails" if endpoint == "skater-detail" else "shotLocationDetails") or []
        for e in items:
            if not isinstance(e, dict) or e.get("area") is None or (endpoint, pid, load, e["area"]) in seen:
                continue
            seen.add((endpoint, pid, load, e["area"]))
            row = expected[(pid, load, e["area"])]
            if endpoint == "skater-detail":
                row[0] = e.get("shots")
            else:
                row[1:] = [e.get("sog"), e.get("goals"), e.get("shootingPctg")]
    got = {(r.player_id, r.load_id, r.area): [r.shots, r.sog, r.goals, r.shooting_pctg]
           for r in tracking.skater_shot_areas(spark, folder).collect()}
    assert got == dict(expected)
