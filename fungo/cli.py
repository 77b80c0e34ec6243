"""Baseball analytics on Spark. Inputs are Parquet or headed CSV files or folders."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from fungo.errors import FungoError
from fungo.plans.batted_balls import build, file_profile, files, monthly
from fungo.plans.box_scores import jobs as box_scores
from fungo.plans.box_scores import refresh
from fungo.plans.home_runs import jobs as home_runs
from fungo.plans.wins import scoring, training, workflows
from fungo.session import build_session
from fungo.sources.workspace import scratch_scope
from fungo.streaming import jobs as streams
from fungo.streaming.sinks import StreamingSink

log = logging.getLogger(__name__)


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


COMMANDS: dict[str, Callable[..., DataFrame | StreamingSink]] = {
    "merge-box-scores": box_scores.merge_box_scores,
    "build-features": box_scores.build_features,
    "refresh-features": refresh.refresh_features,
    "train-win": training.train_win_model,
    "train-standard-win": training.train_standard_model,
    "report-win-training": training.report_win_training,
    "evaluate-win": scoring.evaluate_win_model,
    "score-win": scoring.score_win_file,
    "explain-win": scoring.explain_win_file,
    "score-win-requests": scoring.score_win_requests,
    "win-workflow": workflows.run_win_workflow,
    "load-months": monthly.load_months,
    "build-balls": build.build_batted_balls,
    "merge-ball-files": files.merge_ball_files,
    "profile-csv": file_profile.profile_csv_files,
    "build-training-set": home_runs.build_training_set,
    "search-home-run": home_runs.search_home_run_settings,
    "train-home-run": home_runs.train_home_run_model,
    "evaluate-home-run": home_runs.evaluate_home_run_model,
    "score-home-run": home_runs.score_home_run_file,
    "explain-home-run": home_runs.explain_home_run_file,
    "study-home-run": home_runs.run_home_run_study,
    "home-run-workflow": home_runs.run_home_run_workflow,
    "follow-batting": streams.follow_batting,
    "follow-batted-balls": streams.follow_batted_balls,
    "follow-home-run-scores": streams.follow_home_run_scores,
    "follow-score-metrics": streams.follow_score_metrics,
}

# A job's required parameters become positional arguments. Optional parameters become flags only if listed here.
OPTIONS = {
    "first_year": {"type": int, "help": "first season to take"},
    "last_year": {"type": int, "help": "last season to take"},
    "reload": {
        "type": _parse_month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "finished months to load again",
    },
    "strict": {"action": "store_true", "help": "fail on any incomplete row"},
    "first_rows": {
        "type": int,
        "help": "score only this many rows from the start of the file",
    },
    "n_folds": {"type": int, "help": "number of cross-validation folds"},
    "n_candidates": {"type": int, "help": "number of random settings to try"},
    "one_hot": {
        "action": "store_true",
        "help": "write named indicators in place of the home-run rates",
    },
    "label": {
        "help": "column to correlate the others with, and to split histograms by"
    },
    "histograms": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "numeric columns to draw up histograms of",
    },
    "files_per_batch": {"type": int, "help": "most files to take in one batch"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fungo", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.name in OPTIONS:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}", **OPTIONS[parameter.name]
                )
        if signature.return_annotation is StreamingSink:
            subparser.add_argument(
                "--every",
                help='keep running and poll at this interval, such as "1 minute"',
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    trigger_interval = args.pop("every", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fungo").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = job(spark, **args)
            if isinstance(result, StreamingSink):
                result.start(trigger_interval).awaitTermination()
            else:
                result.show()
    except FungoError as exc:
        log.error("%s", exc)
        return 1
    return 0
