"""Command-line interface with one subcommand per job, sharing a workspace and settings."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from rarecast.dataset import Dataset
from rarecast.functions.confusion import DEFAULT_THRESHOLD
from rarecast.plans.ingest import destination_counts, split_table
from rarecast.plans.preprocess import export_features_and_labels, preprocess
from rarecast.plans.records import merge_submissions
from rarecast.plans.score import score_table
from rarecast.plans.stages import Stages
from rarecast.queries import discover_queries
from rarecast.session import create_session
from rarecast.settings import Settings, parse_config
from rarecast.sources.models import load_model
from rarecast.sources.published import publish_table
from rarecast.sources.tables import read_table, stream_table
from rarecast.streaming import intake, monitoring, sinks

# Settings and column roles that can be overridden on the command line.
_SETTING_OPTIONS = {
    "seed": {"type": int},
    "test_share": {"type": float},
    "cv_folds": {"type": int},
    "scoring": {},
    "imbalance_strategy": {},
    "candidates": {"nargs": "+"},
    "n_trials": {"type": int},
    "timeout_seconds": {"type": float},
    "direction": {},
}
_ROLE_OPTIONS = {
    "key": {},
    "target": {},
    "numeric": {"nargs": "*"},
    "categorical": {"nargs": "*"},
}

_STREAM_NAMES = ("lines", "scores", "labels", "profile", "confusion")


class Commands(Stages):
    """CLI handlers, including the pipeline stages. Any returned DataFrame is previewed."""

    def split(self, table: str, force: bool) -> DataFrame:
        """Write a train/test split of a Parquet table instead of ingesting raw files."""
        df = self.spark.read.parquet(table)
        roles = self.dataset.roles
        splits = split_table(df, self.workspace, roles, self.settings, force)
        return destination_counts(splits, roles.target)

    def preprocess(self) -> DataFrame:
        """Fit the encoder on the training set and write the test set's feature matrix."""
        splits = self.splits()
        return preprocess(splits.train, splits.test, self.workspace, self.dataset.roles)

    def export(self) -> None:
        """Write the features and labels of both splits as four separate tables."""
        splits = self.splits()
        split_dfs = {"train": splits.train, "test": splits.test}
        export_features_and_labels(split_dfs, self.workspace, self.dataset.roles)

    def score(self, table: str, threshold: float) -> DataFrame:
        """Score a Parquet table with the saved model and write the scores and predicted classes."""
        saved_model = load_model(self.spark, self.workspace)
        return score_table(
            self.spark.read.parquet(table), saved_model, self.workspace, threshold
        )

    def merge(self, data_dir: str) -> DataFrame:
        """Merge the submissions into the workspace's copy of the responses."""
        tables = (
            read_table(self.spark, data_dir, name)
            for name in ("submissions", "responses")
        )
        merged_df = merge_submissions(*tables, self.workspace, self.dataset.roles)
        return merged_df.groupBy("action").count()

    def query(self, name: str, data_dir: str) -> DataFrame:
        """Run a predefined query and write its result."""
        result_df = discover_queries()[name](self.spark, data_dir)
        return publish_table(result_df, f"{self.workspace}/queries/{name}", name)

    def stream(self, name: str, data_dir: str, every: str | None) -> None:
        """Update a streaming table, either once or on a trigger interval."""

        def read_stream(table: str) -> DataFrame:
            return stream_table(self.spark, data_dir, table)

        workspace = self.workspace
        roles = self.dataset.roles
        match name:
            case "lines":
                tables = intake.build_ingest_tables(
                    read_stream("csv_lines"), workspace, self.dataset
                )
            case "scores":
                model = load_model(self.spark, workspace).model
                tables = [
                    intake.submission_scores(
                        read_stream("submissions"), workspace, model
                    )
                ]
            case "labels":
                streams = read_stream("submissions"), read_stream("outcomes")
                tables = [intake.paired_forms(*streams, workspace, roles)]
            case "profile":
                tables = [
                    monitoring.daily_profile(
                        read_stream("submissions"), workspace, roles
                    )
                ]
            case "confusion":
                tables = [
                    monitoring.daily_confusion(
                        read_stream("predictions"), workspace, roles.target
                    )
                ]
        sinks.run_streams(tables, every)


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the settings before starting Spark, then run the command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        dataset, settings = _configuration(args)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rarecast").setLevel(logging.INFO)

    spark = create_session(f"rarecast {args.command}")
    command = getattr(Commands(spark, args.workspace, dataset, settings), args.command)
    result_df = command(**{name: getattr(args, name) for name in args.own})
    if result_df is not None:
        result_df.show(truncate=60)


def _configuration(args: Namespace) -> tuple[Dataset, Settings]:
    provided = {name: value for name, value in vars(args).items() if value is not None}
    roles = {name: provided[name] for name in _ROLE_OPTIONS if name in provided}
    overrides = {name: provided[name] for name in _SETTING_OPTIONS if name in provided}
    config_text = args.config.read_text("utf-8") if args.config else ""
    dataset, settings = parse_config(config_text, roles=roles, **overrides)
    if "raw" in provided:
        dataset.check_layout()
    return dataset, settings


def _build_parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--workspace", required=True, help="the folder for all stored outputs"
    )
    common.add_argument(
        "--config", type=Path, help="a TOML file; the options below override it"
    )
    for name, kwargs in {**_SETTING_OPTIONS, **_ROLE_OPTIONS}.items():
        common.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    raw_dir = {
        "raw": {"help": "the folder under which the raw files lie, at any depth"}
    }
    force = {
        "--force": {
            "action": "store_true",
            "help": "rebuild the splits even if current",
        }
    }
    table = {"help": "the path of a Parquet table"}
    data_dir = {"data_dir": {"help": "the folder with the Parquet tables"}}
    every = {"--every": {"help": "keep running at an interval, such as '5 minutes'"}}
    args_by_command = {
        "ingest": raw_dir | force,
        "split": {"table": table} | force,
        "explore": {"--table": table},
        "preprocess": {},
        "export": {},
        "train": {},
        "tune": {},
        "evaluate": {},
        "all": raw_dir | force,
        "score": {
            "table": table,
            "--threshold": {"type": float, "default": DEFAULT_THRESHOLD},
        },
        "merge": data_dir,
        "query": {"name": {"choices": sorted(discover_queries()), "metavar": "name"}}
        | data_dir,
        "stream": {"name": {"choices": _STREAM_NAMES}} | data_dir | every,
    }
    parser = ArgumentParser(prog="rarecast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, arg_specs in args_by_command.items():
        summary = getattr(Commands, name).__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        arg_names = [
            subparser.add_argument(flag, **kwargs).dest
            for flag, kwargs in arg_specs.items()
        ]
        subparser.set_defaults(own=arg_names)
    return parser
