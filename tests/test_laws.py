"""Jobs without a SQL statement, checked against brute force or the laws they promise."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rinkhouse.functions import clock_seconds
from rinkhouse.plans import models, ratings, tracking
from rinkhouse.plans.lake import Lake
from tests.helpers import data_dir
from tests.landing_docs import at, table


@pytest.fixture(scope="module")
def lake(spark, sf001):
    return Lake(spark, sf001)


def test_expected_goals_laws(spark, sf001, lake):
    xg = models.expected_goals_model(spark, sf001)
    feats = models.shot_features(lake).filter(F.col("season") == models.SCORED_SEASON)
    j = xg.join(feats, ["game_id", "event_id"]).collect()
    assert j and all(0.0 <= r.xg <= 1.0 for r in j)
    goals = sum(r.label for r in j)
    assert abs(sum(r.xg for r in j) - goals) <= 0.10 * goals
    same = defaultdict(set)
    for r in j:
        same[(r.game_id, r.distance, round(r.angle, 9), r.shot_type, r.strength_label)].add(round(r.xg, 12))
    assert all(len(v) == 1 for v in same.values())


def test_win_probability_beats_the_constant_model(spark):
    folder = data_dir("sf0.1")  # smaller tables hold a handful of games in the latest season
    wp = models.win_probability_model(spark, folder).collect()
    assert wp and all(0.0 <= r.home_win_prob <= 1.0 for r in wp)
    won = {g.game_id: (g.season, g.home_won) for g in ratings.decided_games(Lake(spark, folder).games).collect()}
    latest = max(season for season, _ in won.values())
    assert {won[r.game_id][0] for r in wp} == {latest}
    constant = np.mean([w for season, w in won.values() if season < latest])
    truth, chance = np.array([won[r.game_id][1] for r in wp]), np.array([r.home_win_prob for r in wp])
    loss = lambda p: -np.mean(np.log(np.where(truth, p, 1 - p)))
    assert loss(chance) < loss(constant), (loss(chance), loss(constant), constant, truth.mean(), len(truth))


def test_roles_cover_every_skater_and_load(spark, sf001):
    roles = models.player_role_clusters(spark, sf001).collect()
    skaters = tracking.skater_detail_stats(spark, sf001).select("player_id", "load_id").collect()
    assert sorted((r.player_id, r.load_id) for r in roles) == sorted(map(tuple, skaters))
    assert roles and {r.role for r in roles} <= set(range(models.ROLE_COUNT))


def test_elo_brute_force(spark, sf001, lake):
    got = {(r.season, r.team): r for r in ratings.team_elo_ratings(spark, sf001).collect()}
    rows = lake.games.filter("completed AND home_score IS NOT NULL AND away_score IS NOT NULL "
                             "AND home_score <> away_score").collect()
    rating, peak, n = {}, {}, defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.season, r.date, r.game_id)):
        h, a = (r.season, r.home_team), (r.season, r.away_team)
        rh, ra = rating.get(h, 1500.0), rating.get(a, 1500.0)
        eh = 1 / (1 + 10 ** ((ra - rh) / 400))
        sh = 1.0 if r.home_score > r.away_score else 0.0
        rating[h], rating[a] = rh + 20 * (sh - eh), ra + 20 * ((1 - sh) - (1 - eh))
        for k in (h, a):
            peak[k] = max(peak.get(k, rating[k]), rating[k])
            n[k] += 1
    assert set(got) == set(rating)
    for k, r in got.items():
        assert r.games == n[k] and abs(r.rating - rating[k]) < 1e-9 and abs(r.peak - peak[k]) < 1e-9


def test_bradley_terry_is_the_likelihood_maximum(spark, sf001, lake):
    got = ratings.bradley_terry_ratings(spark, sf001).collect()
    rows = lake.games.filter("completed AND home_score IS NOT NULL AND away_score IS NOT NULL "
                             "AND home_score <> away_score").collect()
    for season in {r.season for r in got}:
        teams = sorted(r.team for r in got if r.season == season)
        idx = {t: i for i, t in enumerate(teams)}
        w = np.zeros((len(teams), len(teams)))
        for r in rows:
            if r.season == season:
                win, lose = (r.home_team, r.away_team) if r.home_score > r.away_score else (r.away_team, r.home_team)
                w[idx[win], idx[lose]] += 1
        # Independent solver: gradient ascent on log-strengths, virtual club fixed at 1.
        theta = np.zeros(len(teams))
        for _ in range(20000):
            s = np.exp(theta)
            p = s[:, None] / (s[:, None] + s[None, :])
            grad = w.sum(1) - ((w + w.T) * p).sum(1) + 1 - 2 * s / (s + 1)
            theta += 0.05 * grad
        s = np.exp(theta - theta.mean())
        for r in got:
            if r.season == season:
                assert abs(r.strength - s[idx[r.team]]) <= 1e-6 * s[idx[r.team]]
                assert (r.wins, r.losses) == (w[idx[r.team]].sum(), w[:, idx[r.team]].sum())


def test_pagerank_dense_power_iteration(spark, sf001, lake):
    got = ratings.assist_network_rank(spark, sf001).collect()
    goals = lake.plays.filter("event_type = 'goal' AND (period_type IS NULL OR period_type <> 'SO')") \
        .join(lake.seasons, "game_id").collect()
    for season in {r.season for r in got}:
        edges, nodes = defaultdict(float), set()
        for g in goals:
            if g.season != season:
                continue
            helpers = [a for a in (g.assist1_player_id, g.assist2_player_id) if a is not None]
            nodes |= {p for p in (g.scoring_player_id, *helpers) if p is not None}
            for a in helpers:
                if g.scoring_player_id is not None:
                    edges[(a, g.scoring_player_id)] += 1
        order = sorted(nodes)
        idx = {v: i for i, v in enumerate(order)}
        n = len(order)
        m = np.zeros((n, n))
        for (a, b), c in edges.items():
            m[idx[b], idx[a]] += c
        out = m.sum(0)
        trans = np.where(out > 0, m / np.where(out > 0, out, 1), 1.0 / n)
        r = np.full(n, 1.0 / n)
        for _ in range(2000):
            r = 0.15 / n + 0.85 * trans @ r
        mine = {x.player_id: x.rank for x in got if x.season == season}
        assert set(mine) == set(order) and abs(sum(mine.values()) - 1) < 1e-9
        assert all(abs(mine[v] - r[idx[v]]) <= 1e-6 * r[idx[v]] for v in order)


def _timed_shifts(lake):
    s = lake.shifts.filter("type_code = 517").select(
        "shift_id", "game_id", "player_id", "period", "team_id",
        clock_seconds(F.col("start_time")).alias("a"), clock_seconds(F.col("end_time")).alias("b")) \
        .filter("a IS NOT NULL AND b IS NOT NULL")
    return s.collect()


def test_few_skaters_have_a_role_each(spark, tmp_path):
    # tracking documents made up for the test
    rows = [{"doc_id": i, "load_id": load, "endpoint": "skater-detail", "fetched_at": at(i), "player_id": 7 + i % 2, "season": 20252026, "game_type": 2,
             "payload": {"topShotSpeed": {"imperial": 80.0 + i % 2}}} for i, load in enumerate((1, 1, 2))]
    table(spark, "tracking_docs", rows).write.parquet(f"{tmp_path}/tracking_docs.parquet")
    roles = {(r.player_id, r.load_id): r.role for r in models.player_role_clusters(spark, str(tmp_path)).collect()}
    assert set(roles.values()) == {0, 1} and roles[7, 1] == roles[7, 2] != roles[8, 1]
