"""Table schemas, in the column order of the landed data.

Types follow the loaded tables: 64-bit integers, doubles, strings, dates and
booleans. The required columns are the ones a load refuses to write as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# Player game-log columns as loaded (the staged records add _FETCHED_AT).
PLAYER_GAMES = _schema(
    "AST bigint, BLK bigint, DREB bigint, FANTASY_PTS double, FG3A bigint, FG3M bigint,"
    " FG3_PCT double, FGA bigint, FGM bigint, FG_PCT double, FTA bigint, FTM bigint,"
    " FT_PCT double, GAME_DATE date, GAME_ID string, MATCHUP string, MIN bigint,"
    " OREB bigint, PF bigint, PLAYER_ID bigint, PLAYER_NAME string, PLUS_MINUS bigint,"
    " PTS bigint, REB bigint, SEASON_ID string, STL bigint, TEAM_ABBREVIATION string,"
    " TEAM_ID bigint, TEAM_NAME string, TOV bigint, VIDEO_AVAILABLE boolean, WL string,"
    " _SEASON_TYPE string"
)

# Team game-log columns as loaded.
TEAM_GAMES = _schema(
    "AST bigint, BLK bigint, DREB bigint, FG3A bigint, FG3M bigint, FG3_PCT double,"
    " FGA bigint, FGM bigint, FG_PCT double, FTA bigint, FTM bigint, FT_PCT double,"
    " GAME_DATE date, GAME_ID string, MATCHUP string, MIN bigint, OREB bigint, PF bigint,"
    " PLUS_MINUS bigint, PTS bigint, REB bigint, SEASON_ID string, STL bigint,"
    " TEAM_ABBREVIATION string, TEAM_ID bigint, TEAM_NAME string, TOV bigint,"
    " VIDEO_AVAILABLE boolean, WL string, _SEASON_TYPE string"
)

GAME_LOG_REQUIRED = ("GAME_DATE", "GAME_ID", "_SEASON_TYPE")

# Player directory snapshot.
PLAYER_DIRECTORY = _schema(
    "DISPLAY_FIRST_LAST string, DISPLAY_LAST_COMMA_FIRST string, FROM_YEAR string,"
    " GAMES_PLAYED_FLAG string, OTHERLEAGUE_EXPERIENCE_CH string, PERSON_ID bigint,"
    " PLAYERCODE string, PLAYER_SLUG string, ROSTERSTATUS bigint, TEAM_ABBREVIATION string,"
    " TEAM_CITY string, TEAM_CODE string, TEAM_ID bigint, TEAM_NAME string,"
    " TEAM_SLUG string, TO_YEAR string"
)

DIRECTORY_REQUIRED = ("PERSON_ID",)

# Fields of a PlayerStats record of a box-score document.
PLAYER_BOX_RECORD = _schema(
    "GAME_ID string, TEAM_ID bigint, TEAM_ABBREVIATION string, TEAM_CITY string,"
    " PLAYER_ID bigint, PLAYER_NAME string, NICKNAME string, START_POSITION string,"
    " COMMENT string, MIN string, E_OFF_RATING double, OFF_RATING double,"
    " E_DEF_RATING double, DEF_RATING double, E_NET_RATING double, NET_RATING double,"
    " AST_PCT double, AST_TOV double, AST_RATIO double, OREB_PCT double, DREB_PCT double,"
    " REB_PCT double, TM_TOV_PCT double, EFG_PCT double, TS_PCT double, USG_PCT double,"
    " E_USG_PCT double, E_PACE double, PACE double, PACE_PER40 double, POSS bigint,"
    " PIE double"
)

# Fields of a TeamStats record of a box-score document.
TEAM_BOX_RECORD = _schema(
    "GAME_ID string, TEAM_ID bigint, TEAM_NAME string, TEAM_ABBREVIATION string,"
    " TEAM_CITY string, MIN string, E_OFF_RATING double, OFF_RATING double,"
    " E_DEF_RATING double, DEF_RATING double, E_NET_RATING double, NET_RATING double,"
    " AST_PCT double, AST_TOV double, AST_RATIO double, OREB_PCT double, DREB_PCT double,"
    " REB_PCT double, E_TM_TOV_PCT double, TM_TOV_PCT double, EFG_PCT double, TS_PCT double,"
    " USG_PCT double, E_USG_PCT double, E_PACE double, PACE double, PACE_PER40 double,"
    " POSS bigint, PIE double"
)

# Result sets of a box-score document: record schema and the id fields a record must carry.
BOX_RESULT_SETS = {
    "PlayerStats": (PLAYER_BOX_RECORD, ("GAME_ID", "PLAYER_ID")),
    "TeamStats": (TEAM_BOX_RECORD, ("GAME_ID", "TEAM_ID")),
}

# Landing keys of a box-score document.
BOX_DOC_KEYS = ("season", "game_date", "game_id", "fetched_at")


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
