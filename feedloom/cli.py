"""CLI that exposes each public function in `commands` as `feedloom <command> --option ...`."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from feedloom import commands
from feedloom.operators.collaborative import NUM_BLOCKS, CANDIDATES_PER_USER
from feedloom.operators.experiments import ARMS, Arm
from feedloom.operators.wide_deep import SHARDS
from feedloom.plans.training import RANKERS
from feedloom.queries.catalog import discover_queries
from feedloom.session import build_session
from feedloom.sources.inputs import open_inputs
from feedloom.sources.scratch import scratch_scope
from feedloom.sources.warehouse import Warehouse
from feedloom.streaming.runner import BATCH_SECONDS


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime."""
    dt = datetime.fromisoformat(text)
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def arms_file(path: str) -> list[Arm]:
    """Load experiment arms from a JSON file and validate their rankers."""
    arms = [Arm(**arm) for arm in json.loads(Path(path).read_text(encoding="utf-8"))]
    if unknown := {arm.ranker for arm in arms} - RANKERS.keys():
        raise argparse.ArgumentTypeError(
            f"unknown rankers {sorted(unknown)}; choose from {list(RANKERS)}"
        )
    return arms


_TIME = {"type": utc_time, "required": True}
OPTIONS = {
    "inputs": {
        "required": True,
        "help": "folder of the source tables, or catalog:DATABASE",
    },
    "warehouse": {"required": True, "help": "shared folder of the stored tables"},
    "run_time": {
        **_TIME,
        "help": "the scheduled time of this run; a retry passes the same",
    },
    "since": {**_TIME, "help": "the end of the last hour that is known to be finished"},
    "as_of": {**_TIME, "help": "the time that decay and age are measured at"},
    "held_out_from": {**_TIME, "help": "behaviour from this time on is not trained on"},
    "day": {"type": date.fromisoformat, "required": True, "help": "a day of the log"},
    "candidates": {
        "type": int,
        "default": CANDIDATES_PER_USER,
        "help": "collaborative candidates per user",
    },
    "als_blocks": {
        "type": int,
        "default": NUM_BLOCKS,
        "help": "about one per five million user-article pairs",
    },
    "segmented": {
        "nargs": "?",
        "const": "with-names",
        "choices": ("with-names", "known-only"),
        "help": "segment Han text by the inputs' dictionaries; unknown stretches are kept as names or left out",
    },
    "shards": {
        "type": int,
        "default": SHARDS,
        "help": "tasks whose networks are averaged after each epoch",
    },
    "approximate": {
        "action": "store_true",
        "help": "search only the nearest cells, for very large channels",
    },
    "model": {"choices": commands.RECIPES, "required": True},
    "ranker": {"choices": RANKERS, "required": True},
    "arms": {
        "type": arms_file,
        "default": ARMS,
        "help": "JSON file with each arm's name, buckets, sources and ranker",
    },
    "raw_log": {
        "required": True,
        "help": "folder with one folder of text files per day",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "days of the log",
    },
    "tfidf": {"nargs": 2, "metavar": ("COUNT_VECTORIZER_PATH", "IDF_PATH")},
    "logistic_regression": {"metavar": "PATH"},
    "word2vec": {
        "nargs": 2,
        "action": "append",
        "metavar": ("CHANNEL", "PATH"),
        "help": "once for every channel",
    },
    "label": {
        "required": True,
        "help": "names this batch of requests, so that a retry answers none twice",
    },
    "independently": {
        "action": "store_true",
        "help": "don't let requests see each other's effects",
    },
    "into": {"choices": commands.TOPIC_STREAMS, "required": True},
    "interval": {
        "type": int,
        "default": BATCH_SECONDS,
        "help": "seconds between batches; 0 stops once caught up",
    },
    "kafka": {
        "metavar": "SERVERS",
        "help": "read the topics from Kafka rather than from files",
    },
    "samples": {
        "required": True,
        "help": "folder in which Parquet files of samples arrive",
    },
    "table": {"choices": commands.TABLES, "required": True},
    "name": {
        "choices": discover_queries(),
        "required": True,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "output": {"help": "new folder for the result"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function and one option per parameter."""
    parser = argparse.ArgumentParser(
        prog="feedloom", description="The Spark jobs of an article recommender."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in vars(commands).items():
        if (
            inspect.isfunction(command)
            and command.__module__ == commands.__name__
            and not name.startswith("_")
        ):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            subparser.set_defaults(command=command)
            for parameter in inspect.signature(command).parameters:
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}", **OPTIONS[parameter]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and clean up its intermediate results."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedloom").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(f"feedloom-{command.__name__}")
    for name, factory in (("inputs", open_inputs), ("warehouse", Warehouse)):
        if name in options:
            options[name] = factory(spark, options[name])
    with scratch_scope():
        command(**options)
