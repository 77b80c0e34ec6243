"""Schemas of the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
FLAG = BooleanType()
DAY, INSTANT = DateType(), TimestampType()


def _build_schema(*groups: tuple[Iterable[str], DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


BATTING_COUNTERS = [
    "b_pa",
    "b_ab",
    "b_r",
    "b_h",
    "b_d",
    "b_t",
    "b_hr",
    "b_rbi",
    "b_sf",
    "b_hbp",
    "b_w",
    "b_iw",
    "b_k",
    "b_sb",
    "b_cs",
]
PITCHING_COUNTERS = ["p_ipouts", "p_h", "p_r", "p_er", "p_hr", "p_w", "p_k", "p_bfp"]

BATTING_LINES = _build_schema(
    (["gid", "id", "team", "opp", "date_x"], TEXT),
    (["win", *BATTING_COUNTERS], WHOLE),
    (["loaded_at"], INSTANT),
)
PITCHING_LINES = _build_schema(
    (["gid", "id", "team", "opp", "date_p"], TEXT),
    (PITCHING_COUNTERS, WHOLE),
    (["loaded_at"], INSTANT),
)
GAME_INFO = _build_schema(
    (["gid", "date_g"], TEXT),
    (["season"], WHOLE),
    (["visteam", "hometeam", "site", "daynight"], TEXT),
    (["attendance"], WHOLE),
    (["notes"], TEXT),
)

# The 38 metrics of the team-game feature table, in file order, mapped to their number of decimal places.
METRIC_DECIMALS = {
    "total_games": 0,
    "total_runs": 0,
    "rbis": 0,
    "bat_avg": 3,
    "obp": 3,
    "slg": 3,
    "wrc_plus": 0,
    "war": 1,
    "k_pct": 3,
    "bb_pct": 3,
    "bsr": 1,
    "opp_k9": 2,
    "opp_hr9": 2,
    "opp_bb9": 2,
    "era": 2,
    "opp_war": 1,
    "bat_avg_top5": 4,
    "obp_top5": 4,
    "slg_top5": 4,
    "war_top5": 2,
    "wrc_plus_top5": 1,
    "k_pct_top5": 4,
    "bb_pct_top5": 4,
    "opp_k9_top5": 3,
    "opp_bb9_top5": 3,
    "era_top5": 3,
    "opp_war_top5": 2,
    "bat_avg_week": 3,
    "obp_week": 3,
    "slg_week": 3,
    "war_week": 1,
    "wrc_plus_week": 0,
    "k_pct_week": 3,
    "bb_pct_week": 3,
    "opp_k9_week": 2,
    "opp_bb9_week": 2,
    "era_week": 2,
    "opp_war_week": 1,
}
TEAM_METRICS = list(METRIC_DECIMALS)

WIN_STATS = _build_schema(
    (["row_id"], WHOLE),
    (["game_date", "off_team", "def_team"], TEXT),
    *(
        ([name], REAL if decimals else WHOLE)
        for name, decimals in METRIC_DECIMALS.items()
    ),
    (["runs_scored", "win"], WHOLE),
)
WIN_REQUESTS = _build_schema(
    (["request_id"], WHOLE),
    (["requested_at"], INSTANT),
    (["features"], ArrayType(_build_schema((["feature"], TEXT), (["reading"], REAL)))),
)

# The 34 columns of a batted-ball file, in file order.
BATTED_BALLS = _build_schema(
    (["uid"], WHOLE),
    (["home_team"], TEXT),
    (["sz_top", "sz_bot"], REAL),
    (["pitch_type"], TEXT),
    (["release_pos_x", "release_pos_y", "release_pos_z"], REAL),
    (["stand", "p_throws"], TEXT),
    (["inning"], WHOLE),
    (["inning_topbot"], TEXT),
    (["outs_when_up", "balls", "strikes", "pitch_number", "at_bat_number"], WHOLE),
    (["if_fielding_alignment", "of_fielding_alignment"], TEXT),
    (["on_3b", "on_2b", "on_1b"], FLAG),
    (
        [
            "release_speed",
            "spin_axis",
            "release_spin_rate",
            "pfx_x",
            "pfx_z",
            "plate_x",
            "plate_z",
        ],
        REAL,
    ),
    (["hc_x", "hc_y", "launch_speed", "launch_angle"], REAL),
    (["is_hr"], WHOLE),
)
_BALL_FIELDS = drop_fields(BATTED_BALLS, "uid", "is_hr")
BALL_FEATURES = _BALL_FIELDS.fieldNames()
BALL_CATEGORIES = [field.name for field in _BALL_FIELDS if field.dataType == TEXT]
BASES = [field.name for field in _BALL_FIELDS if field.dataType == FLAG]
PITCH_METRICS = [
    field.name for field in _BALL_FIELDS if field.dataType in (WHOLE, REAL)
]

# The feed stores the runner ID for each base, whereas the batted-ball schema only flags whether it is occupied.
PITCH_FEED = _build_schema(
    (["game_pk"], WHOLE),
    (["game_date"], DAY),
    (["description", "events"], TEXT),
    *(
        ([field.name], WHOLE if field.name in BASES else field.dataType)
        for field in _BALL_FIELDS
    ),
    (["des"], TEXT),
    (["loaded_at"], INSTANT),
)
FILE_LINES = _build_schema(
    (["file_name"], TEXT), (["line_no"], WHOLE), (["line_text"], TEXT)
)
SCORE_LOG = _build_schema(
    (["run_id"], WHOLE),
    (["model_name", "split_name"], TEXT),
    (["fold", "example_id", "actual", "predicted"], WHOLE),
    (["probability"], REAL),
    (["logged_at"], INSTANT),
)

TABLES = {
    "batting_lines": BATTING_LINES,
    "pitching_lines": PITCHING_LINES,
    "game_info": GAME_INFO,
    "win_stats": WIN_STATS,
    "win_slate": drop_fields(WIN_STATS, "runs_scored", "win"),
    "win_requests": WIN_REQUESTS,
    "pitch_feed": PITCH_FEED,
    "balls_train": BATTED_BALLS,
    "balls_test": BATTED_BALLS,
    "ball_file_lines": FILE_LINES,
    "score_log": SCORE_LOG,
}

# Spreadsheet-style headers that input files may use instead of the schema's column names.
HEADER_ALIASES = {
    "date_p": "date",
    "date_g": "date",
    "game_date": "Date",
    "off_team": "Offensive Team",
    "def_team": "Defensive Team",
    "total_games": "Total Games",
    "total_runs": "Total Runs",
    "rbis": "RBIs",
    "bat_avg": "AVG",
    "obp": "OBP",
    "slg": "SLG",
    "wrc_plus": "WRC+",
    "war": "WAR",
    "k_pct": "K Percentage",
    "bb_pct": "BB Percentage",
    "bsr": "BSR",
    "opp_k9": "Opposing K/9",
    "opp_hr9": "Opposing HR/9",
    "opp_bb9": "Opposing BB/9",
    "era": "ERA",
    "opp_war": "Opposing War",
    "bat_avg_top5": "AVG/5 Players",
    "obp_top5": "OBP/5 Players",
    "slg_top5": "SLG/5 Players",
    "war_top5": "WAR/5 Players",
    "wrc_plus_top5": "WRC+/5 Players",
    "k_pct_top5": "K Percentage/5 Players",
    "bb_pct_top5": "BB Percentage/5 Players",
    "opp_k9_top5": "Opposing K/9/5 Players",
    "opp_bb9_top5": "Opposing BB/9/5 Players",
    "era_top5": "ERA/5 Players",
    "opp_war_top5": "Opposing WAR/5 Players",
    "bat_avg_week": "AVG/Week",
    "obp_week": "OBP/Week",
    "slg_week": "SLG/Week",
    "war_week": "WAR/Week",
    "wrc_plus_week": "WRC+/Week",
    "k_pct_week": "K Percentage/Week",
    "bb_pct_week": "BB Percentage/Week",
    "opp_k9_week": "Opposing K/9/Week",
    "opp_bb9_week": "Opposing BB/9/Week",
    "era_week": "ERA/Week",
    "opp_war_week": "Opposing WAR/Week",
    "runs_scored": "Runs Scored",
    "win": "Win?",
}
