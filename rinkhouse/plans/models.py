"""Models learned from the built tables with Spark ML.

* Expected goals: logistic regression of goal against distance, angle, shot
  type and strength, trained on past seasons and applied to the latest.
* Win probability: logistic regression of the home result against the score
  difference and the time left, from every play of completed games.
* Player roles: k-means over standardised skater tracking measures and the
  share of shots taken from each rink area.

Training runs distributed (Spark ML optimisers aggregate gradients across
partitions); no model is fitted on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkhouse.functions import attacked_net_x, clock_seconds
from rinkhouse.operators.joins import small_side
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.stats import score_state_of
from rinkhouse.plans.tracking import SKATER_DETAIL_PAYLOAD, tracking

SCORED_SEASON = 20252026
UNBLOCKED = ["shot-on-goal", "missed-shot", "goal"]


def shot_features(lake: Lake) -> DataFrame:
    """Unblocked shots with distance, angle to the attacked net, type, strength and label."""
    shots = lake.plays.filter(F.col("event_type").isin(*UNBLOCKED) & F.col("distance").isNotNull()
                              & lake.not_shootout()).join(small_side(lake.seasons), "game_id")
    net = attacked_net_x(F.col("home_team_defending_side"), F.col("event_owner_team_id"), F.col("home_team_id"))
    angle = F.degrees(F.atan2(F.abs(F.col("y_coord").cast("double")),
                              F.abs(net - F.col("x_coord")).cast("double")))
    return shots.select(
        "game_id", "event_id", "season", F.col("distance").cast("double").alias("distance"),
        F.coalesce(angle, F.lit(0.0)).alias("angle"),
        F.coalesce("shot_type", F.lit("unknown")).alias("shot_type"),
        F.coalesce("strength", F.lit("unknown")).alias("strength_label"),
        (F.col("event_type") == "goal").cast("double").alias("label"))


def _xg_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCols=["shot_type", "strength_label"], outputCols=["shot_type_i", "strength_i"],
                      handleInvalid="keep", stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=["shot_type_i", "strength_i"], outputCols=["shot_type_v", "strength_v"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["distance", "angle", "shot_type_v", "strength_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=200),
    ])


def expected_goals_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Chance of a goal for every unblocked shot of the latest season, learned from earlier seasons."""
    # The optimiser passes over the training rows many times: keep them materialised.
    shots = shot_features(Lake(spark, landing_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    train = shots.filter(F.col("season") < SCORED_SEASON)
    scored = shots.filter(F.col("season") == SCORED_SEASON)
    model = _xg_pipeline().fit(train)
    out = model.transform(scored)
    return out.select("game_id", "event_id", vector_to_array("probability")[1].alias("xg"))


def win_probability_model(spark: SparkSession, landing_dir: str) -> DataFrame:
    """In-game home win probability for the latest season's plays, learned from earlier seasons."""
    lake = Lake(spark, landing_dir)
    state = score_state_of(lake.plays, "period", "time_remaining")
    games = lake.games.filter(F.col("completed") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
                              & (F.col("home_score") != F.col("away_score"))) \
        .select("game_id", "season", (F.col("home_score") > F.col("away_score")).cast("double").alias("label"))
    left = clock_seconds(F.col("time_remaining"))
    period = F.col("period").cast("double")
    regulation_left = F.greatest(F.lit(0.0), (3.0 - period) * 1200.0 + F.coalesce(left, F.lit(0)).cast("double"))
    diff = (F.col("home_before") - F.col("away_before")).cast("double")
    frac_left = regulation_left / 3600.0
    feats = state.join(small_side(games), "game_id").filter(F.col("period").isNotNull()).select(
        "game_id", "event_id", "season", "label", diff.alias("score_diff"), frac_left.alias("time_left"),
        (diff / F.sqrt(frac_left + 0.01)).alias("pressure"), (period > 3).cast("double").alias("overtime")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=["score_diff", "time_left", "pressure", "overtime"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=200)
    latest = feats.agg(F.max("season")).first()[0]
    model = Pipeline(stages=[assembler, lr]).fit(feats.filter(F.col("season") < latest))
    out = model.transform(feats.filter(F.col("season") == latest))
    return out.select("game_id", "event_id", "score_diff", "time_left",
                      vector_to_array("probability")[1].alias("home_win_prob"))


ROLE_COUNT = 4


def area_shares(details: DataFrame) -> DataFrame:
    """Per skater and load, the share of detail-feed shots from each named rink area."""
    e = details.select("player_id", "load_id", F.explode("p.sogDetails").alias("e")) \
        .select("player_id", "load_id", F.col("e.area").alias("area"),
                F.coalesce(F.col("e.shots"), F.lit(0)).cast("double").alias("shots")) \
        .filter(F.col("area").isNotNull())
    wide = e.groupBy("player_id", "load_id").pivot("area").agg(F.sum("shots"))
    areas = [c for c in wide.columns if c not in ("player_id", "load_id")]
    total = sum((F.coalesce(F.col(f"`{a}`"), F.lit(0.0)) for a in areas), F.lit(0.0))
    shares = [F.when(total > 0, F.coalesce(F.col(f"`{a}`"), F.lit(0.0)) / total).otherwise(F.lit(0.0))
              .alias(f"area_{i}") for i, a in enumerate(areas)]
    return wide.select("player_id", "load_id", *shares)


def player_role_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Playing role of each skater and load by k-means over tracking measures and shot areas.

    Where fewer different skaters were measured than there are roles, each has a role of its own.
    """
    d = tracking(Lake(spark, landing_dir).landing, "skater-detail", SKATER_DETAIL_PAYLOAD)
    p = F.col("p")
    measures = {
        "shot_speed": p.topShotSpeed.imperial, "max_speed": p.skatingSpeed.speedMax.imperial,
        "bursts": p.skatingSpeed.burstsOver20.value.cast("double"), "distance": p.totalDistanceSkated.imperial,
        "oz": p.zoneTimeDetails.offensiveZonePctg, "dz": p.zoneTimeDetails.defensiveZonePctg,
        "points_per_game": p.player.points / F.nullif(p.player.gamesPlayed, F.lit(0)),
    }
    base = d.select("player_id", "load_id", *[c.cast("double").alias(k) for k, c in measures.items()])
    shares = area_shares(d)
    rows = base.join(shares, ["player_id", "load_id"], "left")
    area_cols = [c for c in shares.columns if c.startswith("area_")]
    rows = rows.na.fill(0.0, area_cols).persist(StorageLevel.MEMORY_AND_DISK)
    profile = F.xxhash64(*measures, *area_cols)
    profiles = sorted(r[0] for r in rows.select(profile).distinct().limit(ROLE_COUNT).collect())
    if len(profiles) < ROLE_COUNT:
        role = F.array_position(F.array(*map(F.lit, profiles)).cast("array<bigint>"), profile) - 1
        return rows.select("player_id", F.col("load_id").cast("int"), role.cast("int").alias("role"))
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(measures), outputCols=list(measures), strategy="median"),
        VectorAssembler(inputCols=list(measures) + area_cols, outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="role", k=ROLE_COUNT, seed=7, maxIter=50),
    ])
    model = pipeline.fit(rows)
    return model.transform(rows).select("player_id", F.col("load_id").cast("int"), F.col("role").cast("int"))
