"""Baseball rate stats computed from box-score counting stats.

``prefix`` selects the input columns: ``"week_"`` reads ``week_b_h`` instead of ``b_h``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fungo.functions.numeric import safe_divide

# Run value of each on-base event in weighted on-base average (wOBA).
WOBA_WEIGHTS = {
    "b_w": 0.69,
    "b_hbp": 0.72,
    "b_h - b_d - b_t - b_hr": 0.89,
    "b_d": 1.27,
    "b_t": 1.62,
    "b_hr": 2.10,
}

# Constants for the simplified wins above replacement (WAR) model.
STOLEN_BASE_RUNS = 0.2
CAUGHT_STEALING_RUNS = 0.4
WOBA_TO_RUNS = 1.15
REPLACEMENT_RUNS_PER_SEASON = 20
GAMES_PER_SEASON = 162
RUNS_PER_WIN = 10
OUTS_PER_NINE_INNINGS = 27


def _batting_fractions(prefix: str) -> dict[str, tuple[str, str]]:
    b = f"{prefix}b_"
    return {
        "bat_avg": (f"{b}h", f"{b}ab"),
        "obp": (f"{b}h + {b}w + {b}hbp", f"{b}ab + {b}w + {b}hbp + {b}sf"),
        "slg": (f"{b}h + {b}d + 2 * {b}t + 3 * {b}hr", f"{b}ab"),
        "k_pct": (f"{b}k", f"{b}pa"),
        "bb_pct": (f"{b}w", f"{b}pa"),
    }


def batting_rates(prefix: str = "") -> dict[str, Column]:
    """Compute batting average, OBP, SLG, strikeout rate and walk rate from aggregated counting stats."""
    return {
        name: safe_divide(*fraction)
        for name, fraction in _batting_fractions(prefix).items()
    }


def game_batting_rates() -> dict[str, Column]:
    """Compute a batter's single-game batting average, OBP and SLG, with null for unknown rates.

    A game with no at-bats counts as one at-bat, so that it lowers the batter's mean.
    """
    fractions = _batting_fractions("")
    at_bats = "if(b_ab = 0, 1, b_ab)"
    return {
        "bat_avg": F.expr(f"({fractions['bat_avg'][0]}) / {at_bats}"),
        "obp": F.try_divide(*map(F.expr, fractions["obp"])),
        "slg": F.expr(f"({fractions['slg'][0]}) / {at_bats}"),
    }


def batting_value_metrics(league_avg: Column) -> dict[str, Column]:
    """Compute wOBA, wRC+, base running runs (BsR) and WAR over the number of games in the ``games`` column."""
    weighted_sum = " + ".join(
        f"{weight}D * ({count})" for count, weight in WOBA_WEIGHTS.items()
    )
    woba = safe_divide(weighted_sum, _batting_fractions("")["obp"][1])
    base_running = STOLEN_BASE_RUNS * F.col("b_sb") - CAUGHT_STEALING_RUNS * F.col(
        "b_cs"
    )
    batting_runs = WOBA_TO_RUNS * (woba - league_avg) * F.col("b_pa")
    replacement_runs = REPLACEMENT_RUNS_PER_SEASON * F.col("games") / GAMES_PER_SEASON
    return {
        "woba": woba,
        "wrc_plus": F.when(league_avg > 0, 100 * woba / league_avg).otherwise(0.0),
        "bsr": base_running,
        "war": (batting_runs + base_running + replacement_runs) / RUNS_PER_WIN,
    }


def pitching_rates(prefix: str = "") -> dict[str, Column]:
    """Compute ERA, K/9, HR/9 and BB/9, named from the batting team's perspective."""
    stat_cols = {"era": "p_er", "opp_k9": "p_k", "opp_hr9": "p_hr", "opp_bb9": "p_w"}
    return {
        name: safe_divide(
            f"{OUTS_PER_NINE_INNINGS} * {prefix}{stat_col}", f"{prefix}p_ipouts"
        )
        for name, stat_col in stat_cols.items()
    }


def pitching_war(era: Column) -> Column:
    """Approximate a pitching staff's WAR, returning 0 until it has allowed an earned run."""
    return F.when(era > 0, (100 - era) / 100).otherwise(0.0)
