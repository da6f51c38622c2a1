"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from platewise.jobs import baskets, follow, load, recommend, sentiment, tables
from platewise.session import create_session_builder

JOBS = {
    "load-businesses": load.load_businesses,
    "load-reviews": load.load_reviews,
    "load-users": load.load_users,
    "load-records": load.load_review_records,
    "build-tables": tables.build_analysis_tables,
    "derive-tables": tables.derive_analysis_tables,
    "recommend": recommend.run_recommender,
    "tune": recommend.run_tuning,
    "tune-and-recommend": recommend.run_tuned_recommender,
    "refresh-users": recommend.refresh_recommender,
    "evaluate-lists": recommend.run_list_evaluation,
    "sentiment": sentiment.run_sentiment,
    "export-baskets": baskets.export_baskets,
    "export-city-baskets": baskets.export_city_baskets,
    "mine-rules": baskets.mine_rules,
    "reviews-to-rules": baskets.run_basket_pipeline,
    "ingest-reviews": follow.ingest_reviews,
    "follow-reviews": follow.stream_reviews,
    "follow-baskets": follow.stream_baskets,
}

OPTIONS = {
    "csv_path": ("--csv", {"help": "CSV file or folder, with headers"}),
    "records_path": (
        "--records",
        {"help": "Parquet table of record_id, file_name and record"},
    ),
    "businesses_path": ("--businesses", {"help": "business file or folder"}),
    "reviews_path": ("--reviews", {"help": "review file or folder"}),
    "users_path": ("--users", {"help": "user file or folder"}),
    "baskets_path": ("--baskets", {"help": "folder for the exported baskets"}),
    "basket_paths": (
        "--baskets",
        {"nargs": "+", "help": "basket text files, folders or globs"},
    ),
    "output_path": ("--output", {"help": "folder to write, which must not exist"}),
    "inbox_path": ("--inbox", {"help": "folder in which Parquet files arrive"}),
    "state_path": (
        "--state",
        {"help": "folder of the stream's tables and checkpoint; reuse it to resume"},
    ),
    "model_path": ("--model", {"help": "folder of a saved model"}),
    "typed_path": (
        "--typed",
        {"help": "folder of the typed tables that build-tables wrote"},
    ),
    "table": (
        "--table",
        {"choices": list(follow.CITY_TABLES), "help": "the table to keep current"},
    ),
    "interval": (
        "--interval",
        {
            "help": "time between batches, such as '1 minute'; catch up and stop if unset"
        },
    ),
    "category": (
        "--category",
        {"help": "text that a business's categories must contain"},
    ),
    "city": ("--city", {"help": "text that a business's city must contain"}),
    "k": ("--top", {"type": int, "help": "length of each list"}),
    "rank": ("--rank", {"type": int, "help": "number of factors"}),
    "reg": ("--reg", {"type": float, "help": "regularisation per rating"}),
    "max_iter": (
        "--iterations",
        {"type": int, "help": "iterations of alternating least squares"},
    ),
    "user_ids": (
        "--for-users",
        {"nargs": "*", "help": "write the lists of these users only"},
    ),
    "business_ids": (
        "--for-restaurants",
        {"nargs": "*", "help": "write the lists of these restaurants only"},
    ),
    "since": (
        "--since",
        {"help": "first UTC day, as yyyy-MM-dd, on which a received review is new"},
    ),
    "ranks": (
        "--ranks",
        {"type": int, "nargs": "+", "help": "numbers of factors to try"},
    ),
    "regs": ("--regs", {"type": float, "nargs": "+", "help": "regularisations to try"}),
    "min_count": (
        "--min-count",
        {
            "type": int,
            "help": "baskets that a set needs; derived from the data if unset",
        },
    ),
    "min_confidence_pct": (
        "--min-confidence",
        {"type": float, "help": "lowest confidence kept, in percent"},
    ),
    "max_set_size": (
        "--max-set-size",
        {"type": int, "help": "fail on a larger frequent set; no limit if unset"},
    ),
    "resume": (
        "--resume",
        {
            "action": "store_true",
            "help": "mine a finished export instead of refusing it",
        },
    ),
    "file_format": (
        "--format",
        {"choices": ["csv", "parquet"], "help": "format of the input tables"},
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Defaults are read from the job signatures so the two stay in sync."""
    parser = argparse.ArgumentParser(
        prog="platewise", description="Restaurant review analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            flag, option_kwargs = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            default = argparse.SUPPRESS if required else parameter.default
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=default,
                **option_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    JOBS[command](
        create_session_builder(f"platewise {command}").getOrCreate(), **arguments
    )
