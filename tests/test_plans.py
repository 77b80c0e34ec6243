"""Tests for physical plan properties that affect performance at scale."""

import re

from fungo.plans.batted_balls import feed
from fungo.plans.box_scores.features import build_team_game_features
from fungo.plans.box_scores.summaries import summarise
from fungo.plans.scores.queries import score_metrics
from fungo.sources.tables import load


def get_explain_output(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_feature_build_uses_only_equi_joins_and_applies_rank_limit_before_shuffle(
    spark, small_tables, capsys
):
    line_dfs = (
        load(spark, small_tables, name) for name in ("batting_lines", "pitching_lines")
    )
    plan = get_explain_output(build_team_game_features(summarise(*line_dfs)), capsys)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert "row_number(), 5, Partial" in plan


def test_in_play_filter_is_pushed_down_and_free_text_column_is_pruned(
    spark, small_tables, capsys
):
    plan = get_explain_output(
        feed.select_batted_balls(load(spark, small_tables, "pitch_feed")), capsys
    )
    assert "In(description" in re.search("PushedFilters: .*", plan)[0]
    assert "des:" not in re.search("ReadSchema: .*", plan)[0] and "Exchange" not in plan


def test_threshold_metrics_shuffle_once(spark, small_tables, capsys):
    assert (
        len(
            re.findall(
                r"\) Exchange",
                get_explain_output(score_metrics(spark, small_tables), capsys),
            )
        )
        == 1
    )
