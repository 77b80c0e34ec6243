from datetime import date

import pytest

from fungo import cli
from tests.support import read_csv_folder, read_table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_only_specified_options_are_passed_to_job():
    args = vars(
        cli.build_parser().parse_args(
            ["load-months", "feed", "out", "--reload", "2020-02"]
        )
    )
    assert args.pop("job") is cli.COMMANDS["load-months"]
    assert args == {
        "feed_path": "feed",
        "output_folder": "out",
        "reload": [date(2020, 2, 1)],
    }


def test_command_writes_output(small_tables, tmp_path):
    input_paths = [
        f"{small_tables}/{name}.parquet" for name in ("batting_lines", "game_info")
    ]
    assert cli.main(["merge-box-scores", *input_paths, str(tmp_path)]) == 0
    assert len(read_csv_folder(tmp_path)) == len(
        read_table(small_tables, "batting_lines")
    )


def test_known_error_logs_message_and_returns_nonzero_exit_code(
    small_tables, tmp_path, caplog
):
    assert (
        cli.main(
            [
                "score-win",
                str(tmp_path),
                f"{small_tables}/win_slate.parquet",
                str(tmp_path / "out"),
            ]
        )
        == 1
    )
    assert "No saved model" in caplog.text
