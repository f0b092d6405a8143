"""Command-line interface: `python -m flowwarden JOB DATA_DIR [settings]`.

Each job's options are generated from its function's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from flowwarden.plans import (
    database,
    datasets,
    evaluation,
    events,
    firewall,
    intake,
    requests,
    traffic,
    training,
)
from flowwarden.session import build_session
from flowwarden.sources.tables import DataFolder
from flowwarden.streaming import (
    controller,
    event_store,
    forwarding,
    live_path,
    log_follower,
    monitoring,
    scoring,
    sensor,
    tampering,
)

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        sensor,
        log_follower,
        scoring,
        forwarding,
        event_store,
        controller,
        tampering,
        monitoring,
        live_path,
    ),
    *(
        traffic,
        intake,
        datasets,
        training,
        evaluation,
        events,
        requests,
        firewall,
        database,
    ),
)

# Command-line arguments are visible to every user on the host, so credentials are only read from the environment.
_EXCLUDED_OPTIONS = ("secret", "url")


def _is_job(name: str, function: Any) -> bool:
    return not name.startswith("_") and inspect.getfullargspec(function).args == [
        "spark",
        "data_dir",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in `modules` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(name, function)
    }


JOBS = discover_jobs(*_MODULES)


def _get_keyword_only_params(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _get_job_settings(job: Job) -> dict[str, tuple[Any, Any]]:
    """Return each setting's type and default. Dataclasses such as `IngestConfig` are flattened into their fields."""
    settings = {}
    for param in _get_keyword_only_params(job):
        if is_dataclass(param.default):
            settings |= {
                field.name: (field.type, field.default)
                for field in fields(param.default)
            }
        else:
            settings[param.name] = (param.annotation, param.default)
    return {
        name: setting
        for name, setting in settings.items()
        if name not in _EXCLUDED_OPTIONS
    }


def _add_setting(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if hint is bool:
        kwargs: dict[str, Any] = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": (get_args(hint) or [hint])[0],
            "nargs": "*" if get_origin(hint) is tuple else None,
        }
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="flowwarden", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=job)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet table instead of showing it",
        )
        subparser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=PATH",
            help="a table elsewhere",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        for setting, (hint, default) in _get_job_settings(job).items():
            _add_setting(subparser, setting, hint, default)
    return parser


def get_job_kwargs(options: argparse.Namespace) -> dict[str, Any]:
    """Build the selected job's keyword arguments from the parsed options."""
    values, kwargs = vars(options), {}
    for param in _get_keyword_only_params(options.run):
        if is_dataclass(param.default):
            field_names = [
                field.name for field in fields(param.default) if field.name in values
            ]
            kwargs[param.name] = type(param.default)(
                **{name: values[name] for name in field_names}
            )
        elif param.name in values:
            kwargs[param.name] = values[param.name]
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, and show or write its result."""
    options = build_parser(jobs).parse_args(argv)
    spark_conf, table_paths = (
        dict(pair.split("=", 1) for pair in pairs)
        for pairs in (options.conf, options.table)
    )
    spark = build_session(settings=spark_conf)
    result_df = options.run(
        spark, DataFolder(options.data_dir, table_paths), **get_job_kwargs(options)
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=40)
