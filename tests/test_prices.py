"""As-of joins, prices over time and forecasts against row-by-row searches."""

from __future__ import annotations

import random

import pytest

from rinkhouse.operators.asof import as_of_join
from rinkhouse.plans import prices
from rinkhouse.plans.forecasts import game_forecasts
from rinkhouse.plans.odds import betting_lines
from tests.helpers import good_bodies


@pytest.mark.parametrize("after", [False, True])
def test_state_in_force(spark, after):
    rng = random.Random(4)
    states = sorted({(rng.choice([None, 1, 2]), rng.randrange(40)) for _ in range(40)}, key=str)
    moments = [(i, rng.choice([None, 1, 2, 3]), rng.randrange(40)) for i in range(200)]
    got = as_of_join(spark.createDataFrame(moments, "i int, k int, t int"), spark.createDataFrame([(k, t, str(t)) for k, t in states], "k int, t int, v string"),
                     ["k"], "t", ["v"], "state", after=after).collect()
    assert len(got) == len(moments)
    for r in got:
        times = [t for k, t in states if k == r.k and (t > r.t if after else t <= r.t)]
        assert (r.state.v if r.state else None) == (str(min(times) if after else max(times)) if times else None)


def _chance(odds):
    return 100 / (odds + 100) if odds > 0 else -odds / (-odds + 100)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_best_prices(spark, folder, request):
    folder = request.getfixturevalue(folder)
    lines = [r for r in betting_lines(spark, folder).collect()
             if r.market == "MONEY_LINE_2_WAY" and r.odds and r.snapshot_at and r.start_time_utc and r.snapshot_at <= r.start_time_utc]
    expected = {}
    for game_id, as_of in {(r.game_id, r.snapshot_at) for r in lines}:
        current = {}
        for r in sorted((r for r in lines if r.game_id == game_id and r.snapshot_at <= as_of), key=lambda r: r.snapshot_at):
            current[r.partner_id, r.side, r.qualifier] = r.odds
        best = [max(((odds, -p) for (p, s, _), odds in current.items() if s == side), default=None) for side in ("home", "away")]
        total = sum(_chance(b[0]) for b in best) if all(best) else None
        expected[game_id, as_of] = (len({p for p, _, _ in current}), *[x for b in best for x in ((b[0], -b[1]) if b else (None, None))], total)
    rows = prices.best_odds_over_time(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        assert tuple(r)[2:7] == expected[r.game_id, r.as_of][:5]
        assert r.total_prob == pytest.approx(expected[r.game_id, r.as_of][5])


def test_prices_around_goals(spark, sf001):
    seen = {}
    for r, body in good_bodies(sf001, "pbp_docs"):
        for p in body.get("plays") or []:
            if p.get("typeDescKey") == "goal":
                key = r["game_id"], p["eventId"]
                seen[key] = min(seen.get(key, r["fetched_at"]), r["fetched_at"])
    series = {}
    for r in betting_lines(spark, sf001).collect():
        series.setdefault((r.game_id, r.partner_id, r.side, r.market, r.qualifier), {})[r.snapshot_at] = r.odds
    expected = {}
    for (game_id, event_id), at in seen.items():
        for key, odds in series.items():
            if key[0] == game_id:
                before, after = max((t for t in odds if t <= at), default=None), min((t for t in odds if t > at), default=None)
                expected[game_id, event_id, *key[1:]] = (at, before, odds.get(before), after, odds.get(after))
    rows = prices.goal_price_moves(spark, sf001).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(r)[:6]: tuple(r)[6:] for r in rows} == expected


def test_forecasts_are_chances(spark, sf001):
    rows = game_forecasts(spark, sf001).collect()
    assert rows and all(0 <= r.home_win_prob <= 1 for r in rows) and len({r.game_id for r in rows}) == len(rows)
