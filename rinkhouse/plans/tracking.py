"""Player tracking feeds: skater and goalie measures per load.

Each endpoint's latest good document per (player, load) is the source; values
are copied as the feed computed them.  The goalie location and five-on-five
bodies carry no player id, so the request column supplies it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import game_id_from_link, parse_body
from rinkhouse.operators.dedup import first_per, latest_document
from rinkhouse.plans.games import GOOD_DOC_SQL
from rinkhouse.schemas import (
    GOALIE_5V5_PAYLOAD,
    GOALIE_DETAIL_PAYLOAD,
    GOALIE_SHOT_LOCATION_PAYLOAD,
    SKATER_COMPARISON_PAYLOAD,
    SKATER_DETAIL_PAYLOAD,
)
from rinkhouse.sources.landing import Landing
from rinkhouse.storage.tables import written

BANDS = ["all", "high", "mid", "long"]


def tracking(landing: Landing, endpoint: str, schema) -> DataFrame:
    """Latest good document of ``endpoint`` per (player_id, load_id), parsed as ``p``."""
    docs = landing.good("tracking_docs").filter(F.col("endpoint") == endpoint)
    latest = latest_document(docs, ["player_id", "load_id"])
    return latest.select("player_id", "load_id", parse_body(schema).alias("p"))


def skater_detail_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per skater and load: record, speeds, bursts, distance and zone time."""
    d = tracking(Landing(spark, landing_dir), "skater-detail", SKATER_DETAIL_PAYLOAD)
    p = F.col("p")
    return d.select(
        "player_id", "load_id",
        p.player.position.alias("position"), p.player.gamesPlayed.alias("games_played"),
        p.player.goals.alias("goals"), p.player.assists.alias("assists"), p.player.points.alias("points"),
        p.topShotSpeed.imperial.alias("top_shot_speed_mph"), p.topShotSpeed.percentile.alias("top_shot_speed_pctile"),
        p.skatingSpeed.speedMax.imperial.alias("max_speed_mph"),
        p.skatingSpeed.burstsOver20.value.alias("bursts_over_20"),
        p.totalDistanceSkated.imperial.alias("total_distance_mi"),
        p.distanceMaxGame.imperial.alias("max_game_distance_mi"),
        p.zoneTimeDetails.offensiveZonePctg.alias("offensive_zone_pctg"),
        p.zoneTimeDetails.neutralZonePctg.alias("neutral_zone_pctg"),
        p.zoneTimeDetails.defensiveZonePctg.alias("defensive_zone_pctg"),
    )


def _first_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per(df, keys, [F.col("pos")])


def skater_shot_areas(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per skater, load and area: detail-feed shots beside comparison-feed shots on goal and goals."""
    landing = Landing(spark, landing_dir)
    keys = ["player_id", "load_id", "area"]
    det = tracking(landing, "skater-detail", SKATER_DETAIL_PAYLOAD) \
        .select("player_id", "load_id", F.posexplode("p.sogDetails").alias("pos", "e")) \
        .select("player_id", "load_id", "pos", F.col("e.area").alias("area"), F.col("e.shots").alias("shots"))
    cmp = tracking(landing, "skater-comparison", SKATER_COMPARISON_PAYLOAD) \
        .select("player_id", "load_id", F.posexplode("p.shotLocationDetails").alias("pos", "e")) \
        .select("player_id", "load_id", "pos", F.col("e.area").alias("area"), F.col("e.sog").alias("sog"),
                F.col("e.goals").alias("goals"), F.col("e.shootingPctg").alias("shooting_pctg"))
    det = _first_by_key(det.filter(F.col("area").isNotNull()), keys).drop("pos")
    cmp = _first_by_key(cmp.filter(F.col("area").isNotNull()), keys).drop("pos")
    return det.join(cmp, keys, "full_outer").select(*keys, "shots", "sog", "goals", "shooting_pctg")


def skater_shot_bands(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per skater, load and distance band: shots, goals and shooting rate (bands overlap)."""
    d = tracking(Landing(spark, landing_dir), "skater-detail", SKATER_DETAIL_PAYLOAD)
    e = d.select("player_id", "load_id", F.explode("p.sogSummary").alias("e"))
    return e.select("player_id", "load_id", F.col("e.locationCode").alias("band"), F.col("e.shots").alias("shots"),
                    F.col("e.goals").alias("goals"), F.col("e.shootingPctg").alias("shooting_pctg"))


def skater_comparison_last10(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per skater and load, the comparison feed's last ten games."""
    d = tracking(Landing(spark, landing_dir), "skater-comparison", SKATER_COMPARISON_PAYLOAD)
    e = d.select("player_id", "load_id", F.posexplode("p.skatingDistanceLast10").alias("i", "e"))
    return e.select(
        "player_id", "load_id", (F.col("i") + 1).cast("int").alias("game_order"),
        game_id_from_link(F.col("e.gameCenterLink")).alias("game_id"),
        F.try_to_date(F.col("e.gameDate"), "yyyy-MM-dd").alias("game_date"),
        F.col("e.playerOnHomeTeam").alias("player_on_home_team"),
        F.col("e.distanceSkated.imperial").alias("distance_mi"), F.col("e.toi").alias("toi_seconds"))


#: Sections of the comparison feed whose numbers are listed one by one.
COMPARISON_SECTIONS = ("shotSpeedDetails", "skatingSpeedDetails", "skatingDistanceDetails", "zoneStarts", "shotLocationTotals")


def _fields(v: F.Column) -> F.Column:
    """The entries of a JSON object, or null for any other value."""
    return v.try_cast("map<string,variant>")


def _by_location(totals: F.Column) -> F.Column:
    """The elements of a list by their location code; of a repeated code, the last one."""
    items = totals.try_cast("array<variant>")
    code = lambda e: F.when(F.schema_of_variant(F.try_variant_get(e, "$.locationCode", "variant")) == "STRING",
                            F.try_variant_get(e, "$.locationCode", "string"))
    coded = F.filter(F.transform(items, lambda e: F.struct(code(e).alias("key"), e.alias("value"))), lambda e: e["key"].isNotNull())
    later = lambda i: F.slice(F.transform(coded, lambda e: e["key"]), i + 2, F.size(coded))
    return F.map_from_entries(F.filter(coded, lambda e, i: ~F.array_contains(later(i), e["key"])))


def comparison_numbers(docs: DataFrame) -> DataFrame:
    """Each number below the comparison sections of ``payload``, however deep, with its section and path.

    One level of all documents is opened at a time, until no objects are left.  Descriptions of single
    shots (``overlay``) and lists are left out, except the shot totals, whose elements go by their location code.
    """
    keys = [c for c in docs.columns if c != "payload"]
    top = docs.select(*keys, F.explode(_fields(F.try_parse_json("payload"))).alias("section", "v")).filter(F.col("section").isin(*COMPARISON_SECTIONS))
    inner = F.when(F.col("section") == "shotLocationTotals", F.coalesce(_by_location(F.col("v")), _fields(F.col("v")))).otherwise(_fields(F.col("v")))
    level = top.select(*keys, "section", F.explode(inner).alias("measure", "v"))
    found = None
    while True:
        level = written(level.filter("NOT (measure = 'overlay' OR endswith(measure, '.overlay'))").withColumn("kind", F.schema_of_variant("v")), "comparison_level")
        number = ~F.col("kind").rlike("^(OBJECT|ARRAY|STRING|BOOLEAN|VOID)")
        numbers = level.filter(number).select(*keys, "section", "measure", F.col("v").try_cast("double").alias("value"))
        found = numbers if found is None else found.unionByName(numbers)
        objects = level.filter(F.col("kind").startswith("OBJECT"))
        if objects.isEmpty():
            return found
        level = objects.select(*keys, "section", "measure", F.explode(_fields(F.col("v"))).alias("key", "v")).select(
            *keys, "section", F.concat_ws(".", "measure", "key").alias("measure"), "v")


def skater_comparison_measures(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per skater and load, every speed bucket, distance, zone start and shot total of the comparison feed as a row."""
    docs = Landing(spark, landing_dir).good("tracking_docs").filter(F.col("endpoint") == "skater-comparison")
    return comparison_numbers(latest_document(docs, ["player_id", "load_id"]).select("player_id", "load_id", "payload"))


def goalie_detail_saves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per goalie and load, saves and save rates with their percentiles by distance band and by rink area."""
    d = tracking(Landing(spark, landing_dir), "goalie-detail", GOALIE_DETAIL_PAYLOAD)

    def part(kind: str, elements: str, name: str) -> DataFrame:
        e = d.select("player_id", "load_id", F.posexplode(f"p.{elements}").alias("pos", "e"))
        return e.select(
            "player_id", "load_id", F.lit(kind).alias("kind"), "pos", F.col(f"e.{name}").alias("location"),
            F.col("e.saves").alias("saves"), F.col("e.savesPercentile").alias("saves_percentile"),
            F.col("e.savePctg").alias("save_pctg"), F.col("e.savePctgPercentile").alias("save_pctg_percentile"),
            F.col("e.goalsAgainst").alias("goals_against"))

    rows = part("band", "shotLocationSummary", "locationCode").unionByName(part("area", "shotLocationDetails", "area"))
    return first_per(rows.filter(F.col("location").isNotNull()), ["player_id", "load_id", "kind", "location"],
                     [F.col("pos").desc()]).drop("pos")


def goalie_detail_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """One row per goalie and load: record and the five rate statistics."""
    d = tracking(Landing(spark, landing_dir), "goalie-detail", GOALIE_DETAIL_PAYLOAD)
    pl, st = F.col("p.player"), F.col("p.stats")
    return d.select(
        "player_id", "load_id", pl.wins.alias("wins"), pl.losses.alias("losses"),
        pl.overtimeLosses.alias("overtime_losses"), pl.gamesPlayed.alias("games_played"),
        pl.goalsAgainstAvg.alias("goals_against_avg"), pl.savePctg.alias("save_pctg"),
        st.goalsAgainstAvg.value.alias("stat_goals_against_avg"), st.gamesAbove900.value.alias("games_above_900"),
        st.goalDifferentialPer60.value.alias("goal_differential_per_60"),
        st.goalSupportAvg.value.alias("goal_support_avg"), st.pointPctg.value.alias("point_pctg"))


def goalie_shot_location_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per goalie, load and area: shots against, saves, goals against and save rate."""
    d = tracking(Landing(spark, landing_dir), "goalie-shot-location-detail", GOALIE_SHOT_LOCATION_PAYLOAD)
    e = d.select("player_id", "load_id", F.explode("p.shotLocationDetails").alias("e"))
    return e.select("player_id", "load_id", F.col("e.area").alias("area"),
                    F.col("e.shotsAgainst").alias("shots_against"), F.col("e.saves").alias("saves"),
                    F.col("e.goalsAgainst").alias("goals_against"), F.col("e.savePctg").alias("save_pctg"))


def goalie_shot_band_pivot(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per goalie and load, shots against and save rate of each band side by side."""
    d = tracking(Landing(spark, landing_dir), "goalie-shot-location-detail", GOALIE_SHOT_LOCATION_PAYLOAD)
    e = d.select("player_id", "load_id", F.posexplode("p.shotLocationTotals").alias("pos", "e")) \
        .select("player_id", "load_id", "pos", F.col("e.locationCode").alias("band"),
                F.col("e.shotsAgainst").alias("shots"), F.col("e.savePctg").alias("save_pctg")) \
        .filter(F.col("band").isin(*BANDS))
    first = _first_by_key(e, ["player_id", "load_id", "band"])
    wide = first.groupBy("player_id", "load_id").pivot("band", BANDS).agg(
        F.first("shots").alias("shots"), F.first("save_pctg").alias("save_pctg"))
    # Goalies whose document lists none of the four bands still get a row of nulls.
    docs = d.select("player_id", "load_id")
    wide = docs.join(wide, ["player_id", "load_id"], "left")
    return wide.select("player_id", "load_id",
                       *[F.col(f"{b}_shots").cast("int").alias(f"shots_{b}") for b in BANDS],
                       *[F.col(f"{b}_save_pctg").alias(f"save_pctg_{b}") for b in BANDS])


def goalie_5v5_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per goalie and load, the four five-on-five measures with league averages."""
    d = tracking(Landing(spark, landing_dir), "goalie-5v5-detail", GOALIE_5V5_PAYLOAD)
    s = F.col("p.savePctg5v5Details")
    return d.select(
        "player_id", "load_id",
        s.savePctg.value.alias("save_pctg"), s.savePctg.leagueAvg.alias("save_pctg_avg"),
        s.savePctgClose.value.alias("save_pctg_close"), s.savePctgClose.leagueAvg.alias("save_pctg_close_avg"),
        s.shots.value.try_cast("int").alias("shots"), s.shots.leagueAvg.alias("shots_avg"),
        s.shotsPer60.value.alias("shots_per_60"), s.shotsPer60.leagueAvg.alias("shots_per_60_avg"))


def goalie_5v5_last10(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per goalie and load, the five-on-five feed's last ten games."""
    d = tracking(Landing(spark, landing_dir), "goalie-5v5-detail", GOALIE_5V5_PAYLOAD)
    e = d.select("player_id", "load_id", F.posexplode("p.savePctg5v5Last10").alias("i", "e"))
    return e.select(
        "player_id", "load_id", (F.col("i") + 1).cast("int").alias("game_order"),
        game_id_from_link(F.col("e.gameCenterLink")).alias("game_id"),
        F.try_to_date(F.col("e.gameDate"), "yyyy-MM-dd").alias("game_date"),
        F.col("e.savePctg").alias("save_pctg"), F.col("e.decision").alias("decision"),
        F.col("e.playerOnHomeTeam").alias("player_on_home_team"))


# DuckDB statements over the landing tables, for the tests.
def _latest_tracking_sql(endpoint: str) -> str:
    return f"""SELECT * EXCLUDE (rn) FROM (
        SELECT * REPLACE (CASE WHEN {GOOD_DOC_SQL} THEN payload END AS payload),
               row_number() OVER (PARTITION BY player_id, load_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM tracking_docs WHERE endpoint = '{endpoint}' AND {GOOD_DOC_SQL}) WHERE rn = 1"""


SKATER_DETAIL_STATS_SQL = f"""WITH d AS ({_latest_tracking_sql('skater-detail')})
SELECT player_id, load_id, payload->>'$.player.position' AS position,
    TRY_CAST(payload->>'$.player.gamesPlayed' AS INTEGER) AS games_played,
    TRY_CAST(payload->>'$.player.goals' AS INTEGER) AS goals, TRY_CAST(payload->>'$.player.assists' AS INTEGER) AS assists,
    TRY_CAST(payload->>'$.player.points' AS INTEGER) AS points,
    TRY_CAST(payload->>'$.topShotSpeed.imperial' AS DOUBLE) AS top_shot_speed_mph,
    TRY_CAST(payload->>'$.topShotSpeed.percentile' AS DOUBLE) AS top_shot_speed_pctile,
    TRY_CAST(payload->>'$.skatingSpeed.speedMax.imperial' AS DOUBLE) AS max_speed_mph,
    TRY_CAST(payload->>'$.skatingSpeed.burstsOver20.value' AS INTEGER) AS bursts_over_20,
    TRY_CAST(payload->>'$.totalDistanceSkated.imperial' AS DOUBLE) AS total_distance_mi,
    TRY_CAST(payload->>'$.distanceMaxGame.imperial' AS DOUBLE) AS max_game_distance_mi,
    TRY_CAST(payload->>'$.zoneTimeDetails.offensiveZonePctg' AS DOUBLE) AS offensive_zone_pctg,
    TRY_CAST(payload->>'$.zoneTimeDetails.neutralZonePctg' AS DOUBLE) AS neutral_zone_pctg,
    TRY_CAST(payload->>'$.zoneTimeDetails.defensiveZonePctg' AS DOUBLE) AS defensive_zone_pctg
FROM d"""

GOALIE_5V5_LAST10_SQL = f"""WITH d AS ({_latest_tracking_sql('goalie-5v5-detail')}),
e AS (SELECT player_id, load_id, unnest(json_extract(payload, '$.savePctg5v5Last10[*]')) AS e,
             generate_subscripts(json_extract(payload, '$.savePctg5v5Last10[*]'), 1) AS game_order FROM d)
SELECT player_id, load_id, game_order::INTEGER AS game_order,
    TRY_CAST(regexp_extract(e->>'$.gameCenterLink', '/(\\d+)/?$', 1) AS BIGINT) AS game_id,
    TRY_CAST(e->>'$.gameDate' AS DATE) AS game_date, TRY_CAST(e->>'$.savePctg' AS DOUBLE) AS save_pctg,
    e->>'$.decision' AS decision, TRY_CAST(e->>'$.playerOnHomeTeam' AS BOOLEAN) AS player_on_home_team
FROM e"""
