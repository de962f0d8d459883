"""Declared payload schemas and the shapes of the output tables.

Payloads are parsed with these explicit schemas (never inferred), kept narrow
so that ``from_json`` materialises only the fields the jobs read.  Fields are
all nullable: a missing key, a JSON null and a value of another type all come
out as null, and unknown keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed club list of the league, in request order.  A club's zero-based
# position is its "team rank", which decides which copy of a game or player
# counts as first.
CLUB_ORDER = [
    "ANA", "BOS", "BUF", "CGY", "CAR", "CHI", "COL", "CBJ",
    "DAL", "DET", "EDM", "FLA", "LAK", "MIN", "MTL", "NSH",
    "NJD", "NYI", "NYR", "OTT", "PHI", "PIT", "SJS", "SEA",
    "STL", "TBL", "TOR", "UTA", "VAN", "VGK", "WSH", "WPG",
]

S, I, L, D, B, V = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.VariantType()


def struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def array_of(**fields: T.DataType) -> T.ArrayType:
    return T.ArrayType(struct(**fields))


LOCALISED = struct(default=S)
TEAM_SIDE = struct(id=I, abbrev=S, score=I)

# One game as it appears in club schedules, daily scores, weekly schedules and
# boxscores.  ``easternUTCOffset`` is a variant so that a missing key (default
# offset) can be told from a JSON null (no time).
GAME_FIELDS = dict(
    id=L, season=I, gameType=I, gameDate=S, startTimeUTC=S, easternUTCOffset=V,
    venue=LOCALISED, gameState=S, homeTeam=TEAM_SIDE, awayTeam=TEAM_SIDE,
    gameOutcome=struct(lastPeriodType=S),
)
GAME = struct(**GAME_FIELDS)

SCHEDULE_PAYLOAD = struct(games=T.ArrayType(GAME))

ROSTER_PLAYER = struct(
    id=L, firstName=LOCALISED, lastName=LOCALISED, positionCode=S,
    birthDate=S, sweaterNumber=I, shootsCatches=S,
)
ROSTER_GROUPS = ["forwards", "defensemen", "goalies"]
ROSTER_PAYLOAD = struct(**{g: T.ArrayType(ROSTER_PLAYER) for g in ROSTER_GROUPS})

PLAY_DETAILS = struct(
    xCoord=I, yCoord=I, zoneCode=S, eventOwnerTeamId=I,
    winningPlayerId=L, losingPlayerId=L, hittingPlayerId=L, hitteePlayerId=L,
    shootingPlayerId=L, shotType=S, goalieInNetId=L, awaySOG=I, homeSOG=I,
    scoringPlayerId=L, scoringPlayerTotal=I, assist1PlayerId=L, assist1PlayerTotal=I,
    assist2PlayerId=L, assist2PlayerTotal=I, awayScore=I, homeScore=I,
    blockingPlayerId=L, playerId=L, reason=S, secondaryReason=S,
)
PENALTY_DETAILS = struct(typeCode=S, descKey=S, duration=I, committedByPlayerId=L, drawnByPlayerId=L)


def pbp_payload(details: T.StructType) -> T.StructType:
    """A play-by-play body whose plays have the given details."""
    play = struct(
        eventId=I, sortOrder=I, periodDescriptor=struct(number=I, periodType=S),
        timeInPeriod=S, timeRemaining=S, situationCode=S, homeTeamDefendingSide=S,
        typeCode=I, typeDescKey=S, details=details,
    )
    return struct(
        id=L, season=I, gameType=I, gameState=S,
        homeTeam=TEAM_SIDE, awayTeam=TEAM_SIDE, plays=T.ArrayType(play),
    )


PBP_PAYLOAD = pbp_payload(PLAY_DETAILS)
PENALTY_PAYLOAD = pbp_payload(T.StructType(PLAY_DETAILS.fields + PENALTY_DETAILS.fields))

SHIFT = struct(
    id=L, gameId=L, playerId=L, period=I, shiftNumber=I, startTime=S, endTime=S,
    duration=S, teamId=I, teamAbbrev=S, typeCode=I, detailCode=I, eventNumber=I,
)
SHIFT_PAYLOAD = struct(data=T.ArrayType(SHIFT))

# Scoreboard feeds.
BOX_PLAYER = struct(playerId=L, toi=S)
BOX_SIDE = struct(forwards=T.ArrayType(BOX_PLAYER), defense=T.ArrayType(BOX_PLAYER), goalies=T.ArrayType(BOX_PLAYER))
BOXSCORE_PAYLOAD = struct(**GAME_FIELDS, playerByGameStats=struct(awayTeam=BOX_SIDE, homeTeam=BOX_SIDE))
SCORE_GOAL = struct(period=I, timeInPeriod=S, playerId=L, assists=array_of(playerId=L), teamAbbrev=S, strength=S)
SCORE_PAYLOAD = struct(currentDate=S, games=T.ArrayType(struct(**GAME_FIELDS, goals=T.ArrayType(SCORE_GOAL))))
WEEK_PAYLOAD = struct(gameWeek=array_of(date=S, games=T.ArrayType(GAME)))

# Player tracking feeds.
MEASURE = struct(imperial=D, metric=D, percentile=D, leagueAvg=struct(imperial=D, metric=D))
STAT = struct(value=D, percentile=D, leagueAvg=D)
SKATER_DETAIL_PAYLOAD = struct(
    player=struct(id=L, position=S, gamesPlayed=I, goals=I, assists=I, points=I),
    topShotSpeed=MEASURE,
    skatingSpeed=struct(speedMax=MEASURE, burstsOver20=struct(value=I, percentile=D)),
    totalDistanceSkated=MEASURE, distanceMaxGame=MEASURE,
    sogSummary=array_of(locationCode=S, shots=I, goals=I, shootingPctg=D),
    sogDetails=array_of(area=S, shots=I),
    zoneTimeDetails=struct(offensiveZonePctg=D, neutralZonePctg=D, defensiveZonePctg=D),
)
SKATER_COMPARISON_PAYLOAD = struct(
    skatingDistanceLast10=array_of(
        gameCenterLink=S, gameDate=S, playerOnHomeTeam=B,
        distanceSkated=struct(imperial=D, metric=D), toi=D),
    shotLocationDetails=array_of(area=S, sog=I, goals=I, shootingPctg=D),
)
GOALIE_DETAIL_PAYLOAD = struct(
    player=struct(id=L, wins=I, losses=I, overtimeLosses=I, gamesPlayed=I, goalsAgainstAvg=D, savePctg=D),
    stats=struct(goalsAgainstAvg=STAT, gamesAbove900=STAT, goalDifferentialPer60=STAT,
                 goalSupportAvg=STAT, pointPctg=STAT),
    shotLocationSummary=array_of(locationCode=S, saves=I, savesPercentile=D, savePctg=D, savePctgPercentile=D,
                                 goalsAgainst=I),
    shotLocationDetails=array_of(area=S, saves=I, savesPercentile=D, savePctg=D, savePctgPercentile=D, goalsAgainst=I),
)
GOALIE_SHOT_LOCATION_PAYLOAD = struct(
    shotLocationDetails=array_of(area=S, shotsAgainst=I, saves=I, goalsAgainst=I, savePctg=D),
    shotLocationTotals=array_of(locationCode=S, shotsAgainst=I, saves=I, goalsAgainst=I, savePctg=D),
)
GOALIE_5V5_PAYLOAD = struct(
    savePctg5v5Last10=array_of(gameCenterLink=S, savePctg=D, gameDate=S, decision=S, playerOnHomeTeam=B),
    savePctg5v5Details=struct(savePctg=STAT, savePctgClose=STAT, shots=STAT, shotsPer60=STAT),
)

# Betting partner odds.
ODDS_SIDE = struct(id=I, abbrev=S, odds=array_of(description=S, value=D, qualifier=S))
ODDS_PAYLOAD = struct(
    currentOddsDate=S, lastUpdatedUTC=S,
    games=array_of(gameId=L, gameType=I, startTimeUTC=S, homeTeam=ODDS_SIDE, awayTeam=ODDS_SIDE),
)


# Output tables: column order and types.  ``key`` is the primary key, ``updates``
# the columns an upsert replaces on conflict, ``required`` the NOT NULL columns
# besides the key and ``max_length`` the VARCHAR/CHAR limits.
_SCALAR = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "SMALLINT": T.ShortType(), "STRING": T.StringType(),
    "DATE": T.DateType(), "BOOLEAN": T.BooleanType(), "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def columns_schema(ddl: str) -> T.StructType:
    """Schema of a ``name TYPE, ...`` column list of scalar types."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SCALAR[typ.upper()]))
    return T.StructType(fields)


class TableSpec:
    def __init__(self, name, ddl, key, updates, required, max_length=None):
        self.name = name
        self.schema = columns_schema(ddl)
        self.columns = [f.name for f in self.schema.fields]
        self.key = list(key)
        self.updates = list(updates)
        self.required = list(required)
        self.max_length = dict(max_length or {})

    @property
    def data_columns(self):
        return [c for c in self.columns if c not in ("created_at", "updated_at")]


GAMES = TableSpec(
    "games",
    "game_id BIGINT, season INT, date DATE, time STRING, location STRING, home_team STRING, "
    "home_score SMALLINT, away_team STRING, away_score SMALLINT, overtime BOOLEAN, "
    "shootout BOOLEAN, completed BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ",
    key=["game_id"],
    updates=["home_score", "away_score", "overtime", "shootout", "completed"],
    required=["season", "date", "home_team", "away_team", "completed"],
    max_length={"home_team": 3, "away_team": 3},
)

PLAYERS = TableSpec(
    "players",
    "player_id BIGINT, first_name STRING, last_name STRING, position STRING, team STRING, "
    "birth_date DATE, jersey_number SMALLINT, shoots STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ",
    key=["player_id"],
    updates=["first_name", "last_name", "position", "team", "birth_date", "jersey_number", "shoots"],
    required=["first_name", "last_name"],
    max_length={"position": 10, "team": 3, "shoots": 5},
)

PLAY_BY_PLAY = TableSpec(
    "play_by_play",
    "game_id BIGINT, event_id INT, sort_order INT, period SMALLINT, period_type STRING, "
    "time_in_period STRING, time_remaining STRING, event_type STRING, type_code SMALLINT, "
    "situation_code STRING, strength STRING, home_team_defending_side STRING, x_coord SMALLINT, "
    "y_coord SMALLINT, zone STRING, event_owner_team_id INT, distance SMALLINT, "
    "winning_player_id BIGINT, losing_player_id BIGINT, hitting_player_id BIGINT, "
    "hittee_player_id BIGINT, shooting_player_id BIGINT, shot_type STRING, goalie_in_net_id BIGINT, "
    "away_sog SMALLINT, home_sog SMALLINT, scoring_player_id BIGINT, scoring_player_total SMALLINT, "
    "assist1_player_id BIGINT, assist1_player_total SMALLINT, assist2_player_id BIGINT, "
    "assist2_player_total SMALLINT, away_score SMALLINT, home_score SMALLINT, "
    "blocking_player_id BIGINT, block_reason STRING, player_id BIGINT, stoppage_reason STRING, "
    "stoppage_secondary_reason STRING, miss_reason STRING, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ",
    key=["game_id", "event_id"],
    updates=[],  # filled below: every non-key data column
    required=["period", "time_in_period", "event_type"],
    max_length={"situation_code": 4, "zone": 1},
)
PLAY_BY_PLAY.updates = [c for c in PLAY_BY_PLAY.data_columns if c not in PLAY_BY_PLAY.key]

SHIFTS = TableSpec(
    "shifts",
    "shift_id BIGINT, game_id BIGINT, player_id BIGINT, period SMALLINT, shift_number SMALLINT, "
    "start_time STRING, end_time STRING, duration STRING, team_id INT, team_abbrev STRING, "
    "type_code SMALLINT, detail_code SMALLINT, event_number INT, created_at TIMESTAMP_NTZ, "
    "updated_at TIMESTAMP_NTZ",
    key=["shift_id"],
    updates=[],
    required=["game_id", "player_id", "period", "start_time", "end_time"],
    max_length={"team_abbrev": 3},
)
SHIFTS.updates = [c for c in SHIFTS.data_columns if c not in SHIFTS.key]

TABLES = {t.name: t for t in (GAMES, PLAYERS, PLAY_BY_PLAY, SHIFTS)}
