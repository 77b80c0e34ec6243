"""Check that each streaming job matches the batch result after a restart that replays a micro-batch."""

from functools import partial

import pytest
from fungo.plans.batted_balls.sql import CONFORMED_BATTED_BALLS
from fungo.plans.box_scores.sql import TEAM_GAME_BATTING
from fungo.sources.tables import load
from fungo.streaming import jobs
from fungo.streaming.sql import DAILY_SCORE_METRICS
from tests.support import assert_same_rows, read_table, run_sql, write_table


def run_stream_with_crash_recovery(create_stream, data_dir, table, work_dir):
    records = read_table(data_dir, table)
    landing_dir = work_dir / "landing"
    store_dir = work_dir / "store"
    for part in (0, 1):
        write_table(landing_dir, table, records[part::3], file_name=f"part-{part}")
    create_stream(str(landing_dir), str(store_dir), files_per_batch=1).catch_up()
    # Delete the last micro-batch's commit to simulate a crash just after its output was written.
    for name in ("1", ".1.crc"):
        (store_dir / "checkpoint" / "commits" / name).unlink()
    write_table(landing_dir, table, records[2::3], file_name="late")
    return create_stream(str(landing_dir), str(store_dir)).catch_up()


@pytest.mark.parametrize(
    ("follow", "table", "statement"),
    [
        pytest.param(
            jobs.follow_batting, "batting_lines", TEAM_GAME_BATTING, id="batting"
        ),
        pytest.param(
            jobs.follow_batted_balls,
            "pitch_feed",
            CONFORMED_BATTED_BALLS,
            id="batted balls",
        ),
        pytest.param(
            jobs.follow_score_metrics,
            "score_log",
            DAILY_SCORE_METRICS,
            id="score metrics",
        ),
    ],
)
def test_restarted_stream_has_no_data_loss_or_duplicates(
    spark, small_tables, tmp_path, follow, table, statement
):
    result_df = run_stream_with_crash_recovery(
        partial(follow, spark), small_tables, table, tmp_path
    )
    assert_same_rows(result_df, run_sql(statement, small_tables))
