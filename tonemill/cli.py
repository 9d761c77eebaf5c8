"""Command-line interface to list or run queries and jobs, or apply a saved model."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import SparkSession

from tonemill.catalog import Task, discover_tasks
from tonemill.jobs.saved_models import apply_text_model, apply_vector_model
from tonemill.storage import write_table

_MODEL_COMMANDS = {"score": apply_text_model, "answer": apply_vector_model}


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Task] | None = None
) -> None:
    available = available or discover_tasks()
    args = _build_parser(available).parse_args(argv)
    if args.command == "list":
        print("\n".join(f"{name:32}{task.summary}" for name, task in available.items()))
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tonemill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tonemill {args.name}").getOrCreate()
    if args.command in _MODEL_COMMANDS:
        _MODEL_COMMANDS[args.command](spark, args.model, args.input, args.output).show()
        return

    task = available[args.name]
    if task.writes_output:
        result_df = task.run(spark, args.input, args.output, **args.parameters)
    else:
        result_df = task.run(spark, args.input, **args.parameters)
        if args.output:
            result_df = write_table(result_df, f"{args.output}/{args.name}")
    result_df.show()


def _build_parser(task_names: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tonemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query and job")
    run_parser = subparsers.add_parser(
        "run", help="run one of them and show the start of its result"
    )
    run_parser.add_argument("name", choices=task_names, metavar="NAME")
    run_parser.add_argument(
        "--input",
        required=True,
        help="folder of Parquet tables, or of train.csv and test.csv",
    )
    run_parser.add_argument(
        "--output", help="folder for a job's outputs, or for a query's result"
    )
    run_parser.add_argument(
        "--parameters",
        type=json.loads,
        default={},
        help='further arguments as JSON, such as {"positions": [5, 9]} for lookup_rows',
    )
    for name, func in _MODEL_COMMANDS.items():
        model_parser = subparsers.add_parser(name, help=Task(func).summary)
        model_parser.set_defaults(name=name)
        model_parser.add_argument(
            "--model", required=True, help="the model folder of a training job"
        )
        model_parser.add_argument(
            "--input", required=True, help="folder of the tables to score"
        )
        model_parser.add_argument("--output", help="folder for the scores or replies")
    return parser
