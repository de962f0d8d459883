"""Game, team and player statistics over the built tables.

All jobs aggregate by keys of bounded size (game, team, player, season) with
map-side partial aggregation; per-game windows run after plays were collapsed
to one row per event, so a heavily polled game is no larger than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rinkhouse.functions import attacked_net_x
from rinkhouse.operators.joins import small_side
from rinkhouse.plans.games import GAMES_CTE
from rinkhouse.plans.lake import Lake
from rinkhouse.plans.plays import PLAYS_CTE

UNBLOCKED_TYPES = ["shot-on-goal", "missed-shot", "goal"]
SHOT_ATTEMPT_TYPES = ["shot-on-goal", "missed-shot", "blocked-shot", "goal"]


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def play_strength(spark: SparkSession, landing_dir: str) -> DataFrame:
    """EV/PP/SH label of every stored play with the inputs it was derived from."""
    return Lake(spark, landing_dir).plays.select(
        "game_id", "event_id", "situation_code", "event_owner_team_id", "home_team_id", "strength")


def shot_distance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Distance to the attacked net of every stored play (null where it does not apply)."""
    return Lake(spark, landing_dir).plays.select(
        "game_id", "event_id", "event_type", "zone", "x_coord", "y_coord",
        "home_team_defending_side", "event_owner_team_id", "distance")


def shots_by_strength(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shot attempts of completed regular-season games per strength and type."""
    plays = Lake(spark, landing_dir).plays.filter(F.col("event_type").isin(*SHOT_ATTEMPT_TYPES))
    return plays.groupBy("strength", "event_type").agg(
        F.count("*").alias("shots"), F.avg("distance").alias("avg_distance"))


def team_results(games: DataFrame) -> DataFrame:
    """One row per completed game and club: goals for and against, overtime flag."""
    done = games.filter(F.col("completed") & F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.col("home_score").cast("int").alias("gf"), F.col("away_score").cast("int").alias("ga")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.col("away_score").cast("int").alias("gf"), F.col("home_score").cast("int").alias("ga")),
    )
    return done.select("game_id", "season", "date", "overtime", F.inline(sides))


def team_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Season standings per club from completed games."""
    return standings_of(Lake(spark, landing_dir).games)


def standings_of(games: DataFrame) -> DataFrame:
    r = team_results(games)
    lost = F.col("gf") < F.col("ga")
    out = r.groupBy("season", "team").agg(
        F.count("*").alias("games"),
        _count_if(F.col("gf") > F.col("ga")).alias("wins"),
        _count_if(lost & ~F.col("overtime")).alias("losses_reg"),
        _count_if(lost & F.col("overtime")).alias("losses_ot"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return out.select("season", "team", "games", "wins", "losses_reg", "losses_ot",
                      (2 * F.col("wins") + F.col("losses_ot")).alias("points"), "goals_for", "goals_against")


def team_game_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per game and owning team, counts of the main event types (shootouts excluded)."""
    lake = Lake(spark, landing_dir)
    plays = lake.plays.filter(F.col("event_owner_team_id").isNotNull() & lake.not_shootout())
    t = F.col("event_type")
    return plays.groupBy("game_id", F.col("event_owner_team_id").alias("team_id")).agg(
        _count_if(t == "goal").alias("goals"),
        _count_if(t.isin("shot-on-goal", "goal")).alias("shots_on_goal"),
        _count_if(t == "missed-shot").alias("missed_shots"),
        _count_if(t == "blocked-shot").alias("blocked_shots"),
        _count_if(t == "hit").alias("hits"),
        _count_if(t == "giveaway").alias("giveaways"),
        _count_if(t == "takeaway").alias("takeaways"),
        _count_if(t == "faceoff").alias("faceoffs_won"),
    )


ROLE_COLUMNS = ["goals", "assists", "shots", "hits", "blocks", "faceoff_wins", "faceoff_losses"]


def player_roles(plays: DataFrame) -> DataFrame:
    """One row per (play, player, role) credited by a play, shootout plays excluded."""
    t = F.col("event_type")

    def role(cond, pid, name):
        return F.when(cond & F.col(pid).isNotNull(), F.struct(F.col(pid).alias("player_id"), F.lit(name).alias("role")))

    second_assist = F.col("assist2_player_id").isNotNull() & ~F.col("assist2_player_id").eqNullSafe(F.col("assist1_player_id"))
    roles = F.array_compact(F.array(
        role(t == "goal", "scoring_player_id", "goals"),
        role(t == "goal", "scoring_player_id", "shots"),
        role(t == "goal", "assist1_player_id", "assists"),
        role((t == "goal") & second_assist, "assist2_player_id", "assists"),
        role(t == "shot-on-goal", "shooting_player_id", "shots"),
        role(t == "hit", "hitting_player_id", "hits"),
        role(t == "blocked-shot", "blocking_player_id", "blocks"),
        role(t == "faceoff", "winning_player_id", "faceoff_wins"),
        role(t == "faceoff", "losing_player_id", "faceoff_losses"),
    ))
    return plays.select("game_id", F.inline(roles))


def player_game_log_of(lake: Lake) -> DataFrame:
    plays = lake.plays.filter(lake.not_shootout())
    agg = player_roles(plays).groupBy("game_id", "player_id").agg(
        *[_count_if(F.col("role") == r).alias(r) for r in ROLE_COLUMNS])
    return agg.select("game_id", "player_id", "goals", "assists", (F.col("goals") + F.col("assists")).alias("points"),
                      "shots", "hits", "blocks", "faceoff_wins", "faceoff_losses")


def player_game_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per game and player, scoring and event counts from the stored plays."""
    return player_game_log_of(Lake(spark, landing_dir))


def player_season_scoring(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and player, games with an action and scoring totals, with names."""
    lake = Lake(spark, landing_dir)
    log = player_game_log_of(lake).join(small_side(lake.seasons), "game_id")
    agg = log.groupBy("season", "player_id").agg(
        F.countDistinct("game_id").alias("games"),
        *[F.sum(c).cast("bigint").alias(c) for c in ["goals", "assists", "points", "shots"]])
    names = lake.players.select("player_id", "first_name", "last_name")
    return agg.join(names, "player_id", "left").select(
        "season", "player_id", "first_name", "last_name", "games", "goals", "assists", "points", "shots")


def goalie_game_saves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per game and goalie in net: shots faced, goals, saves and save rate."""
    lake = Lake(spark, landing_dir)
    plays = lake.plays.filter(F.col("goalie_in_net_id").isNotNull() & lake.not_shootout())
    t = F.col("event_type")
    agg = plays.groupBy("game_id", F.col("goalie_in_net_id").alias("goalie_id")).agg(
        _count_if(t.isin("shot-on-goal", "goal")).alias("shots_against"),
        _count_if(t == "goal").alias("goals_against"))
    saves = F.col("shots_against") - F.col("goals_against")
    return agg.select("game_id", "goalie_id", "shots_against", "goals_against", saves.alias("saves"),
                      F.when(F.col("shots_against") > 0, saves / F.col("shots_against")).alias("save_pct"))


def faceoff_results(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and player, faceoffs won and lost."""
    lake = Lake(spark, landing_dir)
    fo = lake.plays.filter(F.col("event_type") == "faceoff").join(small_side(lake.seasons), "game_id")
    sides = F.array_compact(F.array(
        F.when(F.col("winning_player_id").isNotNull(),
               F.struct(F.col("winning_player_id").alias("player_id"), F.lit(1).alias("won"))),
        F.when(F.col("losing_player_id").isNotNull(),
               F.struct(F.col("losing_player_id").alias("player_id"), F.lit(0).alias("won"))),
    ))
    agg = fo.select("season", F.inline(sides)).groupBy("season", "player_id").agg(
        _count_if(F.col("won") == 1).alias("wins"), _count_if(F.col("won") == 0).alias("losses"))
    taken = F.col("wins") + F.col("losses")
    return agg.select("season", "player_id", "wins", "losses", taken.alias("taken"),
                      (F.col("wins") / taken).alias("win_pct"))


def score_state_of(plays: DataFrame, *extra: str) -> DataFrame:
    """Plays with a sort order, each with the score before it (latest earlier goal, else 0-0)."""
    plays = plays.filter(F.col("sort_order").isNotNull())
    earlier = Window.partitionBy("game_id").orderBy("sort_order").rangeBetween(Window.unboundedPreceding, -1)
    goal = F.when(F.col("event_type") == "goal", F.struct("sort_order", "event_id", "home_score", "away_score"))
    last_goal = F.max(goal).over(earlier)
    return plays.select(
        "game_id", "event_id", "sort_order", "event_type", *extra,
        F.coalesce(last_goal.home_score, F.lit(0)).cast("smallint").alias("home_before"),
        F.coalesce(last_goal.away_score, F.lit(0)).cast("smallint").alias("away_before"),
    )


def score_state_events(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every play with the score before it happened."""
    return score_state_of(Lake(spark, landing_dir).plays)


def goals_vs_final_score(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Check each completed game's goal plays against its final score."""
    lake = Lake(spark, landing_dir)
    is_goal = (F.col("event_type") == "goal") & lake.not_shootout()
    per_game = lake.plays.groupBy("game_id").agg(
        F.coalesce(F.max(F.when(is_goal, F.col("home_score"))), F.lit(0)).cast("int").alias("pbp_home"),
        F.coalesce(F.max(F.when(is_goal, F.col("away_score"))), F.lit(0)).cast("int").alias("pbp_away"))
    games = lake.games.filter("completed").select("game_id", "home_score", "away_score", "shootout")
    j = per_game.join(small_side(games), "game_id")
    h, a, so = F.col("home_score").cast("int"), F.col("away_score").cast("int"), F.coalesce("shootout", F.lit(False))
    final_home = F.when(so & (h > a), h - 1).otherwise(h)
    final_away = F.when(so & (a > h), a - 1).otherwise(a)
    out = j.select("game_id", "pbp_home", "pbp_away", final_home.alias("final_home"), final_away.alias("final_away"))
    matches = F.when(F.col("final_home").isNull() | F.col("final_away").isNull(), F.lit(None).cast("boolean")) \
        .otherwise((F.col("pbp_home") == F.col("final_home")) & (F.col("pbp_away") == F.col("final_away")))
    return out.withColumn("matches", matches)


def shot_location_grid(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Shot counts on a 10-foot grid, flipped so every team attacks the +x net."""
    lake = Lake(spark, landing_dir)
    p = lake.plays.filter(
        F.col("event_type").isin(*SHOT_ATTEMPT_TYPES) & F.col("x_coord").isNotNull() & F.col("y_coord").isNotNull()
        & F.col("home_team_defending_side").isNotNull() & F.col("event_owner_team_id").isNotNull()
    ).join(small_side(lake.seasons), "game_id")
    net = attacked_net_x(F.col("home_team_defending_side"), F.col("event_owner_team_id"), F.col("home_team_id"))
    flip = F.when(net == -89, F.lit(-1)).otherwise(F.lit(1))
    x, y = F.col("x_coord").cast("int") * flip, F.col("y_coord").cast("int") * flip
    return p.groupBy(
        "season", "event_type",
        (F.floor(x / 10) * 10).cast("int").alias("x_bin"),
        (F.floor(y / 10) * 10).cast("int").alias("y_bin"),
    ).agg(F.count("*").alias("shots"))


def club_games(games: DataFrame) -> DataFrame:
    """Each game once for its home club and once for its away club."""
    clubs = F.array(F.col("home_team"), F.col("away_team"))
    return games.select(F.explode(clubs).alias("team"), "game_id", "season", "date")


def rest_days(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Days since each club's previous game of the season, and back-to-back flags."""
    g = club_games(Lake(spark, landing_dir).games)
    w = Window.partitionBy("team", "season").orderBy("date", "game_id")
    prev = F.lag(F.struct("game_id", "date")).over(w)
    out = g.select("team", "game_id", "season", "date", prev.alias("prev"))
    rest = F.datediff("date", "prev.date")
    return out.select("team", "game_id", "season", "date", F.col("prev.game_id").alias("prev_game_id"),
                      rest.alias("rest_days"), F.when(rest.isNotNull(), rest == 1).alias("back_to_back"))


def win_streaks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Longest winning run and the run each club ended the season on."""
    r = team_results(Lake(spark, landing_dir).games).withColumn("win", F.col("gf") > F.col("ga"))
    w = Window.partitionBy("season", "team").orderBy("date", "game_id")
    changed = F.coalesce(F.col("win") != F.lag("win").over(w), F.lit(True)).cast("int")
    runs = r.withColumn("run", F.sum(changed).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    lengths = runs.groupBy("season", "team", "run").agg(F.first("win").alias("win"), F.count("*").alias("n"))
    out = lengths.groupBy("season", "team").agg(
        F.sum("n").alias("games"),
        F.coalesce(F.max(F.when(F.col("win"), F.col("n"))), F.lit(0)).cast("int").alias("longest_win_streak"),
        F.max_by(F.when(F.col("win"), F.col("n")).otherwise(-F.col("n")), F.col("run")).cast("int")
        .alias("final_streak"),
    )
    return out


def event_type_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Event types of the stored plays with counts and the first example of each."""
    plays = Lake(spark, landing_dir).plays
    etype = F.coalesce(F.col("event_type"), F.lit("unknown"))
    first = F.min_by(F.struct("game_id", "event_id"),
                     F.struct("game_id", F.col("sort_order").isNull(), "sort_order", "event_id"))
    agg = plays.groupBy(etype.alias("event_type")).agg(
        F.count("*").alias("plays"), F.countDistinct("game_id").alias("games"), first.alias("f"))
    return agg.select("event_type", "plays", "games", F.col("f.game_id").alias("first_game_id"),
                      F.col("f.event_id").alias("first_event_id"))


def special_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per season and shooting team, goals and unblocked attempts at even strength, on the power play and short-handed.

    A blocked shot belongs to the club that blocked it, so it is no attempt of its owner.
    """
    lake = Lake(spark, landing_dir)
    p = lake.plays.filter(F.col("event_owner_team_id").isNotNull() & F.col("event_type").isin(*UNBLOCKED_TYPES)
                          & lake.not_shootout()).join(small_side(lake.seasons), "game_id")
    goal, st = F.col("event_type") == "goal", F.col("strength")
    cols = []
    for label in ("EV", "PP", "SH"):
        cols += [_count_if(goal & (st == label)).alias(f"{label.lower()}_goals"),
                 _count_if(st == label).alias(f"{label.lower()}_attempts")]
    return p.groupBy("season", F.col("event_owner_team_id").alias("team_id")).agg(*cols)


# DuckDB statements of the jobs above over the landing tables, for the tests.
_BASE = f"WITH {GAMES_CTE},{PLAYS_CTE}\n"

PLAY_STRENGTH_SQL = _BASE + """SELECT game_id, event_id, situation_code, event_owner_team_id,
    home_id AS home_team_id, strength FROM plays"""

SHOT_DISTANCE_SQL = _BASE + """SELECT game_id, event_id, event_type, zone, x_coord, y_coord,
    home_team_defending_side, event_owner_team_id, distance FROM plays"""

SHOTS_BY_STRENGTH_SQL = _BASE + """SELECT strength, event_type, count(*) AS shots, avg(distance) AS avg_distance
FROM plays WHERE event_type IN ('shot-on-goal', 'missed-shot', 'blocked-shot', 'goal') GROUP BY ALL"""

TEAM_STANDINGS_SQL = f"WITH {GAMES_CTE}" + """,
res AS (
    SELECT season, home_team AS team, home_score AS gf, away_score AS ga, overtime FROM games
    WHERE completed AND home_score IS NOT NULL AND away_score IS NOT NULL
    UNION ALL
    SELECT season, away_team, away_score, home_score, overtime FROM games
    WHERE completed AND home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE gf > ga) AS wins,
       count(*) FILTER (WHERE gf < ga AND NOT overtime) AS losses_reg,
       count(*) FILTER (WHERE gf < ga AND overtime) AS losses_ot,
       2 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf < ga AND overtime) AS points,
       sum(gf) AS goals_for, sum(ga) AS goals_against
FROM res GROUP BY season, team"""

TEAM_GAME_STATS_SQL = _BASE + """SELECT game_id, event_owner_team_id AS team_id,
    count(*) FILTER (WHERE event_type = 'goal') AS goals,
    count(*) FILTER (WHERE event_type IN ('shot-on-goal', 'goal')) AS shots_on_goal,
    count(*) FILTER (WHERE event_type = 'missed-shot') AS missed_shots,
    count(*) FILTER (WHERE event_type = 'blocked-shot') AS blocked_shots,
    count(*) FILTER (WHERE event_type = 'hit') AS hits,
    count(*) FILTER (WHERE event_type = 'giveaway') AS giveaways,
    count(*) FILTER (WHERE event_type = 'takeaway') AS takeaways,
    count(*) FILTER (WHERE event_type = 'faceoff') AS faceoffs_won
FROM plays WHERE event_owner_team_id IS NOT NULL AND period_type IS DISTINCT FROM 'SO' GROUP BY ALL"""

GOALIE_GAME_SAVES_SQL = _BASE + """SELECT game_id, goalie_in_net_id AS goalie_id,
    count(*) FILTER (WHERE event_type IN ('shot-on-goal', 'goal')) AS shots_against,
    count(*) FILTER (WHERE event_type = 'goal') AS goals_against,
    count(*) FILTER (WHERE event_type = 'shot-on-goal') AS saves,
    CASE WHEN count(*) FILTER (WHERE event_type IN ('shot-on-goal', 'goal')) > 0
         THEN count(*) FILTER (WHERE event_type = 'shot-on-goal')
              / count(*) FILTER (WHERE event_type IN ('shot-on-goal', 'goal')) END AS save_pct
FROM plays WHERE goalie_in_net_id IS NOT NULL AND period_type IS DISTINCT FROM 'SO' GROUP BY ALL"""

PLAYER_GAME_LOG_SQL = _BASE + """, pl AS (SELECT * FROM plays WHERE period_type IS DISTINCT FROM 'SO'),
roles AS (
    SELECT game_id, scoring_player_id AS player_id, 'goal' AS role FROM pl WHERE event_type = 'goal'
    UNION ALL SELECT game_id, scoring_player_id, 'shot' FROM pl WHERE event_type = 'goal'
    UNION ALL SELECT game_id, shooting_player_id, 'shot' FROM pl WHERE event_type = 'shot-on-goal'
    UNION ALL SELECT game_id, assist1_player_id, 'assist' FROM pl WHERE event_type = 'goal'
    UNION ALL SELECT game_id, assist2_player_id, 'assist' FROM pl
        WHERE event_type = 'goal' AND assist2_player_id IS DISTINCT FROM assist1_player_id
    UNION ALL SELECT game_id, hitting_player_id, 'hit' FROM pl WHERE event_type = 'hit'
    UNION ALL SELECT game_id, blocking_player_id, 'block' FROM pl WHERE event_type = 'blocked-shot'
    UNION ALL SELECT game_id, winning_player_id, 'fo_win' FROM pl WHERE event_type = 'faceoff'
    UNION ALL SELECT game_id, losing_player_id, 'fo_loss' FROM pl WHERE event_type = 'faceoff')
SELECT game_id, player_id,
    count(*) FILTER (WHERE role = 'goal') AS goals, count(*) FILTER (WHERE role = 'assist') AS assists,
    count(*) FILTER (WHERE role IN ('goal', 'assist')) AS points, count(*) FILTER (WHERE role = 'shot') AS shots,
    count(*) FILTER (WHERE role = 'hit') AS hits, count(*) FILTER (WHERE role = 'block') AS blocks,
    count(*) FILTER (WHERE role = 'fo_win') AS faceoff_wins, count(*) FILTER (WHERE role = 'fo_loss') AS faceoff_losses
FROM roles WHERE player_id IS NOT NULL GROUP BY ALL"""

SCORE_STATE_EVENTS_SQL = _BASE + """SELECT p.game_id, p.event_id, p.sort_order, p.event_type,
    coalesce((SELECT g.home_score FROM plays g WHERE g.game_id = p.game_id AND g.event_type = 'goal'
              AND g.sort_order < p.sort_order ORDER BY g.sort_order DESC, g.event_id DESC LIMIT 1), 0) AS home_before,
    coalesce((SELECT g.away_score FROM plays g WHERE g.game_id = p.game_id AND g.event_type = 'goal'
              AND g.sort_order < p.sort_order ORDER BY g.sort_order DESC, g.event_id DESC LIMIT 1), 0) AS away_before
FROM plays p WHERE p.sort_order IS NOT NULL"""

EVENT_TYPE_CATALOG_SQL = _BASE + """, typed AS (SELECT coalesce(event_type, 'unknown') AS t, * FROM plays),
firsts AS (SELECT t, min(game_id) AS g FROM typed GROUP BY t)
SELECT typed.t AS event_type, count(*) AS plays, count(DISTINCT game_id) AS games, any_value(firsts.g) AS first_game_id,
    arg_min(event_id, (game_id <> firsts.g, sort_order IS NULL, coalesce(sort_order, 0), event_id)) AS first_event_id
FROM typed JOIN firsts USING (t) GROUP BY typed.t"""

REST_DAYS_SQL = f"WITH {GAMES_CTE}" + """, clubs AS (
    SELECT home_team AS team, game_id, season, date FROM games UNION ALL
    SELECT away_team, game_id, season, date FROM games),
ordered AS (SELECT *, lag(game_id) OVER w AS prev_game_id, lag(date) OVER w AS prev_date
            FROM clubs WINDOW w AS (PARTITION BY team, season ORDER BY date, game_id))
SELECT team, game_id, season, date, prev_game_id, (date - prev_date)::INTEGER AS rest_days,
       CASE WHEN prev_date IS NOT NULL THEN date - prev_date = 1 END AS back_to_back FROM ordered"""

SPECIAL_TEAMS_SQL = f"WITH {GAMES_CTE},{PLAYS_CTE}\n" + """SELECT g.season, p.event_owner_team_id AS team_id,
    count(*) FILTER (WHERE event_type = 'goal' AND strength = 'EV') AS ev_goals,
    count(*) FILTER (WHERE strength = 'EV') AS ev_attempts,
    count(*) FILTER (WHERE event_type = 'goal' AND strength = 'PP') AS pp_goals,
    count(*) FILTER (WHERE strength = 'PP') AS pp_attempts,
    count(*) FILTER (WHERE event_type = 'goal' AND strength = 'SH') AS sh_goals,
    count(*) FILTER (WHERE strength = 'SH') AS sh_attempts
FROM plays p JOIN games g USING (game_id)
WHERE p.event_owner_team_id IS NOT NULL AND p.period_type IS DISTINCT FROM 'SO'
  AND p.event_type IN ('shot-on-goal', 'missed-shot', 'goal')
GROUP BY ALL"""
