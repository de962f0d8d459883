"""Merge properties, safe writes and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rinkhouse.operators.constraints import enforce_constraints
from rinkhouse.operators.merge import replay_upserts, upsert
from rinkhouse.plans import stats
from rinkhouse.plans.games import load_winners
from rinkhouse.plans.lake import Lake
from rinkhouse.operators.joins import semi_join
from rinkhouse.plans.plays import candidate_plays, parse_pbp, play_rows
from rinkhouse.schemas import GAMES, PLAY_BY_PLAY
from rinkhouse.session import fresh_dir
from rinkhouse.sources.landing import Landing
from rinkhouse.storage.tables import VersionedTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lake(spark, sf001):
    return Lake(spark, sf001)


def test_sequential_upserts_equal_the_replay(spark, sf001):
    winners, _ = load_winners(Landing(spark, sf001))
    table = spark.createDataFrame([], GAMES.schema)
    for row in winners.select("load_id", "load_ts").distinct().orderBy("load_id").collect():
        table = upsert(table, winners.filter(F.col("load_id") == row.load_id), GAMES, F.lit(row.load_ts))
        table = spark.createDataFrame(table.collect(), GAMES.schema)
    assert _rows(table) == _rows(replay_upserts(winners, GAMES, "load_id", "load_ts"))


def test_merging_a_batch_twice_moves_only_updated_at(spark, lake):
    batch = lake.games.limit(10).drop("created_at", "updated_at")
    t1 = upsert(lake.games, batch, GAMES, F.lit(dt.datetime(2030, 1, 1)))
    t2 = upsert(t1, batch, GAMES, F.lit(dt.datetime(2031, 1, 1)))
    assert _rows(t1.drop("updated_at")) == _rows(t2.drop("updated_at"))
    changed = t2.filter(F.col("updated_at") == F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz")).count()
    assert changed == 10


def test_keys_stay_unique(lake):
    for df, key in ((lake.games, ["game_id"]), (lake.players, ["player_id"]), (lake.plays, PLAY_BY_PLAY.key),
                    (lake.shifts, ["shift_id"])):
        assert df.groupBy(*key).count().filter("count > 1").count() == 0


def test_repartitioned_input_gives_the_same_table(spark, sf001, lake):
    landing = Landing(spark, sf001)
    shuffled = landing.with_tables(pbp_docs=landing.table("pbp_docs").repartition(7, "doc_id"),
                                   schedule_docs=landing.table("schedule_docs").repartition(5))
    assert _rows(Lake(spark, landing=shuffled).plays) == _rows(lake.plays)


def test_valid_plus_rejected_is_the_input(spark, sf001, lake):
    valid, rejected = candidate_plays(Landing(spark, sf001), lake.completed)
    docs = semi_join(Landing(spark, sf001).answered("pbp_docs"), lake.completed, "game_id")
    assert valid.count() + rejected.count() == play_rows(parse_pbp(docs)).count()
    v2, r2 = enforce_constraints(lake.games, GAMES)
    assert r2.count() == 0 and v2.count() == lake.games.count()


def test_failed_write_keeps_the_previous_version(spark):
    table = VersionedTable(spark, fresh_dir(spark, "test_failed_write") + "/t")
    table.write(spark.range(5), version=0)
    bad = spark.range(5).select(F.when(F.col("id") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        table.write(bad, version=1)
    assert table.current_version() == 0 and sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 4]


def test_core_plans_stay_in_the_jvm(spark, sf001):
    for fn in (stats.shots_by_strength, stats.team_game_stats, stats.player_game_log, stats.score_state_events):
        plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_completed_games_are_joined_before_parsing(spark, sf001, lake):
    # The plan prints from the root down: the play parse must sit above (run after) the semi-join.
    plan = lake.plays._jdf.queryExecution().optimizedPlan().toString()
    semi = plan.find("LeftSemi")
    parse = plan.find("from_json")
    assert semi != -1 and parse != -1 and parse < semi
