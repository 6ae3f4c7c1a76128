"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import datetime
import json
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from leadcast.config import DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.models import scoring, training
from leadcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from leadcast.models.sampling import DEFAULT_TEST_FRACTION, OneClassError
from leadcast.models.store import UnknownModelError, load_model
from leadcast.plans import csv_pair, daily, retraining, upserts
from leadcast.registry import discover_queries
from leadcast.schemas import SchemaError
from leadcast.session import build_session, temporary_tables
from leadcast.sinks.predictions import publish_daily_json
from leadcast.sinks.stages import overwrite_table
from leadcast.sources.drop_folder import read_drop_folder, stream_drop_folder
from leadcast.streaming.backfill import await_all
from leadcast.streaming.daily_files import DailyScoring

Arguments = argparse.Namespace

# Subfolder of the daily-file quarantine for malformed CSV lines. Readers of that table skip it.
BAD_LINES_SUFFIX = "_lines"


def feature_rules(text: str) -> FeatureRules:
    """Parse feature rules from a JSON object."""
    return FeatureRules.from_document(json.loads(text))


_DATE_OPTION = {"type": datetime.date.fromisoformat, "default": None}

# Option definitions, keyed by the names used in COMMANDS. Options without a default are required.
OPTIONS = {
    "sessions": {"help": "a Parquet table of sessions, or a raw export ending in .csv"},
    "hits": {"help": "a Parquet table of hits, or a raw export ending in .csv"},
    "sessions-csv": {"help": "the raw export of sessions: a file or a folder of files"},
    "hits-csv": {"help": "the raw export of hits: a file or a folder of files"},
    "drop": {"help": "the folder below which the daily JSON files land"},
    "first-date": {
        **_DATE_OPTION,
        "help": "leave the daily files of earlier dates unread",
    },
    "last-date": {
        **_DATE_OPTION,
        "help": "leave the daily files of later dates unread",
    },
    "rules": {
        "type": feature_rules,
        "default": DEFAULT_RULES,
        "help": 'changes to the feature rules as JSON, such as {"denied_sources": ["dzen"]}',
    },
    "without-robots": {
        "action": "store_true",
        "default": False,
        "help": "learn from people only",
    },
    "kind": {"choices": list(daily.RECORD_SCHEMAS), "help": "which records to read"},
    "output": {"help": "the folder to write results into"},
    "stored": {"help": "the output folder of json-to-json"},
    "table": {"help": "the folder of the table to keep; created if absent"},
    "log": {
        "help": "the prediction log: a folder, table:NAME or a JDBC URL; created if absent"
    },
    "staging": {"help": "the folder for finished stages, from which a restart resumes"},
    "quarantine": {"help": "the folder for rejected input"},
    "data": {
        "help": "a folder of Parquet tables, such as sessions.parquet and hits.parquet"
    },
    "models": {"help": "the folder of saved or exported models"},
    "model": {"default": DEFAULT_MODEL, "help": "the model's name"},
    "run-time": {
        "type": datetime.datetime.fromisoformat,
        "help": "the run's ISO time, UTC unless it has a zone; a restart must give the same",
    },
    "test-share": {
        "type": float,
        "default": DEFAULT_TEST_FRACTION,
        "help": "the share to hold out",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SETTINGS.seed,
        "help": "seeds the split and the fit",
    },
    "depth": {
        "type": int,
        "default": DEFAULT_SETTINGS.max_depth,
        "help": "each tree's depth",
    },
    "trees": {
        "type": int,
        "default": DEFAULT_SETTINGS.tree_count,
        "help": "the most trees to fit",
    },
    "interval": {
        "default": None,
        "help": "such as '1 minute'; without it, catch up and stop",
    },
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
        "help": "see the command 'list'",
    },
    "save-to": {
        "default": None,
        "help": "a folder to write the whole result into, as Parquet",
    },
}


def train(spark: SparkSession, given: Arguments) -> None:
    """Train the classifier, save it under a name and print its evaluation metrics."""
    trained = training.train(
        *_history(spark, given, f"{given.models}/{given.model}/quarantine"),
        given.models,
        given.model,
        given.test_share,
        _settings(given),
        given.rules,
        leave_out_robots=given.without_robots,
    )
    print(json.dumps(trained.scores))


def predict(spark: SparkSession, given: Arguments) -> None:
    """Score sessions and hits and write the Parquet table 'predictions'."""
    model = load_model(spark, given.models, given.model)
    scored = scoring.predict(
        *_history(spark, given, f"{given.output}/quarantine"), model
    )
    overwrite_table(
        scored.select("session_id", "score", "prediction"), given.output, "predictions"
    )


def json_to_json(spark: SparkSession, given: Arguments) -> None:
    """Score the daily files and write one JSON object per date."""
    io_args = _read_drop_files(spark, given), given.output, given.quarantine
    daily.score_files_to_json(spark, *io_args, given.models, given.model)


def publish_json(spark: SparkSession, given: Arguments) -> None:
    """Publish the stored predictions as one named JSON file per date."""
    publish_daily_json(spark, given.stored, given.output)


def json_to_log(spark: SparkSession, given: Arguments) -> None:
    """Score the daily files and write the results to the prediction log."""
    io_args = _read_drop_files(spark, given), given.log, given.quarantine
    daily.json_to_log(spark, *io_args, given.run_time, given.models, given.model)


def csv_to_csv(spark: SparkSession, given: Arguments) -> None:
    """Score the sessions and hits CSV exports and write the results as CSV."""
    io_args = given.sessions_csv, given.hits_csv, given.staging, given.output
    csv_pair.csv_to_csv(spark, *io_args, given.models, given.model)


def csv_to_log(spark: SparkSession, given: Arguments) -> None:
    """Score the sessions and hits CSV exports and write the results to the prediction log."""
    io_args = given.sessions_csv, given.hits_csv, given.staging, given.log
    csv_pair.csv_to_log(spark, *io_args, given.run_time, given.models, given.model)


def retrain(spark: SparkSession, given: Arguments) -> None:
    """Train a new model, then score the daily files with it."""
    io_args = _read_drop_files(spark, given), given.output, given.quarantine
    model_args = given.models, given.model, _settings(given), given.rules
    history = _history(spark, given, f"{given.quarantine}/{BAD_LINES_SUFFIX}")
    retraining.retrain_and_score(*history, *io_args, given.run_time, *model_args)


def ingest(spark: SparkSession, given: Arguments) -> None:
    """Ingest the daily records of one kind into a typed table partitioned by date."""
    daily.ingest(
        spark, _read_drop_files(spark, given), given.kind, given.table, given.quarantine
    )


def merge_sessions(spark: SparkSession, given: Arguments) -> None:
    """Upsert the daily session records into the table of current sessions."""
    history = _read(
        spark, given.sessions, "sessions", f"{given.quarantine}/{BAD_LINES_SUFFIX}"
    )
    upserts.merge_daily_sessions(
        history, _read_drop_files(spark, given), given.table, given.quarantine
    )


def refresh_rates(spark: SparkSession, given: Arguments) -> None:
    """Add hits from new files to the stored counts and write the Parquet table 'hit_features'."""
    history = _read(spark, given.hits, "hits", f"{given.quarantine}/{BAD_LINES_SUFFIX}")
    io_args = _read_drop_files(spark, given), given.table, given.quarantine
    features = upserts.refresh_hit_features(history, *io_args, given.rules)
    overwrite_table(features, given.output, "hit_features", "feature_family")


def watch(spark: SparkSession, given: Arguments) -> None:
    """Stream the daily files and update each date's JSON predictions as they arrive."""
    job = DailyScoring(spark, given.output, given.models, given.model, given.interval)
    await_all(job.start(stream_drop_folder(spark, given.drop)))


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query over a data folder, and show or save its result."""
    result = discover_queries()[given.name](spark, given.data)
    if given.save_to:
        overwrite_table(result, given.save_to, given.name)
    else:
        result.show(truncate=60)


_DROP_FOLDER_OPTIONS = "drop first-date last-date"
_FIT_OPTIONS = "seed depth trees rules"

COMMANDS = {
    train: f"sessions hits models model test-share {_FIT_OPTIONS} without-robots",
    predict: "sessions hits output models model",
    json_to_json: f"{_DROP_FOLDER_OPTIONS} output quarantine models model",
    publish_json: "stored output",
    json_to_log: f"{_DROP_FOLDER_OPTIONS} log quarantine run-time models model",
    csv_to_csv: "sessions-csv hits-csv staging output models model",
    csv_to_log: "sessions-csv hits-csv staging log run-time models model",
    retrain: f"sessions hits {_DROP_FOLDER_OPTIONS} output quarantine run-time models model {_FIT_OPTIONS}",
    ingest: f"{_DROP_FOLDER_OPTIONS} kind table quarantine",
    merge_sessions: f"sessions {_DROP_FOLDER_OPTIONS} table quarantine",
    refresh_rates: f"hits {_DROP_FOLDER_OPTIONS} table quarantine output rules",
    watch: "drop output models model interval",
    query: "name data save-to",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="leadcast", description="Conversion scoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            spec = OPTIONS[option]
            subparser.add_argument(
                f"--{option}", required="default" not in spec, **spec
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name:29} {query_fn.__doc__.splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_tables(spark):
            args.run(spark, args)
    except (SchemaError, UnknownModelError, OneClassError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"leadcast: {error}", file=sys.stderr)
        return 1
    return 0


def _settings(given: Arguments) -> BoostingSettings:
    return BoostingSettings(
        max_depth=given.depth, tree_count=given.trees, seed=given.seed
    )


def _read_drop_files(spark: SparkSession, given: Arguments) -> DataFrame:
    return read_drop_folder(spark, given.drop, given.first_date, given.last_date)


def _history(
    spark: SparkSession, given: Arguments, quarantine_dir: str
) -> list[DataFrame]:
    return [
        _read(spark, getattr(given, kind), kind, quarantine_dir)
        for kind in ("sessions", "hits")
    ]


def _read(spark: SparkSession, path: str, kind: str, quarantine_dir: str) -> DataFrame:
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    print(
        f"Bad lines of {path}, if any, go to {quarantine_dir}/{kind}", file=sys.stderr
    )
    return csv_pair.read_export(spark, path, kind, quarantine_dir)
