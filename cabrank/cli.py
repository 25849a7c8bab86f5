"""Command-line interface for running jobs by name and querying a warehouse with SQL."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType

from pyspark.sql import DataFrame

from cabrank import sql
from cabrank.functions.times import Period
from cabrank.plans import (
    evaluation,
    feature_store,
    features,
    indexing,
    loading,
    reports,
    scoring,
    search,
    training,
    workflow,
    zone_pipeline,
    zones,
)
from cabrank.session import session_builder
from cabrank.sources.warehouse import Warehouse
from cabrank.streaming import jobs as streams

_MODULES = (
    *(loading, features, feature_store, reports),
    *(zones, search, indexing, zone_pipeline),
    *(training, scoring, evaluation),
    *(workflow, streams),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public ``(spark, data_dir) -> DataFrame`` function."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if _is_job(value, module)
    }


def _is_job(value: object, module: ModuleType) -> bool:
    if (
        not inspect.isfunction(value)
        or value.__module__ != module.__name__
        or value.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(value)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _period(text: str) -> Period:
    start, end = text.split("..")
    return Period(
        *(datetime.fromisoformat(bound) if bound else None for bound in (start, end))
    )


# Parsers for job arguments, keyed by the first type in the parameter's annotation.
_ARG_PARSERS = {"str": str, "int": int, "float": float, "Period": _period}


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--save",
        help="a new folder to write the result to as Parquet; default: print its start",
    )
    common_parser.add_argument(
        "--local-cores", type=int, help="run on this machine with so many cores"
    )

    parser = argparse.ArgumentParser(
        prog="cabrank", description="Periods are written as 2015-01-01..2015-03-01."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="Run a SQL statement on a warehouse."
    )
    sql_parser.add_argument("warehouse", help="the --output-dir of earlier jobs")
    sql_parser.add_argument("statement")

    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=description
        )
        job_parser.add_argument("data_dir", help="the folder of input tables")
        if job.__module__ != streams.__name__:
            job_parser.add_argument(
                "--warehouse",
                help="read the trips, zones and predictions that are stored here",
            )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parse := _ARG_PARSERS.get(parameter.annotation.split(" | ")[0]):
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=parse,
                    default=parameter.default,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    command, save_path, local_cores = (
        args.pop(name) for name in ("command", "save", "local_cores")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cabrank").setLevel(logging.INFO)

    spark = session_builder(local_cores).getOrCreate()
    if command == "sql":
        result = sql.query(Warehouse(spark, args["warehouse"]), args["statement"])
    else:
        if warehouse_dir := args.pop("warehouse", None):
            args["data_dir"] = Warehouse(spark, warehouse_dir).over(args["data_dir"])
        result = discover_jobs()[command](spark, **args)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
