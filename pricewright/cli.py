"""Command-line interface: `python -m pricewright JOB --inputs FOLDER --output-dir FOLDER`."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Sequence
from typing import Any

from pricewright import plans, streaming
from pricewright.config import Job, parameters_of, run_job
from pricewright.session import build_session
from pricewright.sources.files import read_json
from pricewright.sources.formats import WRITE_OPTIONS
from pricewright.sources.outputs import save_table


def find_jobs() -> dict[str, Job]:
    """Discover public functions in the job packages that take `spark` and `source` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if (
                    is_module_function
                    and not name.startswith("_")
                    and _has_job_signature(member)
                ):
                    jobs[name] = member
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs, parser = find_jobs(), _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; run without arguments for the list")
    if args.describe:
        print(_format_job_help(jobs[args.job]))
        return

    spark = build_session(args.job)
    path_overrides = {"inputs": args.inputs, "output_dir": args.output_dir}
    config = read_json(spark, args.config) if args.config else {}
    config |= {key: value for key, value in path_overrides.items() if value} | dict(
        args.set
    )
    known_keys = {"inputs"}.union(*map(parameters_of, jobs.values()))
    unknown_keys = (
        config.keys() - known_keys
        | dict(args.set).keys() - parameters_of(jobs[args.job]).keys()
    )
    if unknown_keys:
        parser.error(
            f"unknown settings {sorted(unknown_keys)}; see {args.job} --describe"
        )
    if "inputs" not in config:
        parser.error("say where the tables are, with --inputs or in --config")

    result = run_job(spark, jobs[args.job], config)
    if args.save:
        save_table(result, args.save, args.format)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pricewright", description="Run a pricing or demand job."
    )
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave out to list all jobs"
    )
    parser.add_argument(
        "--describe", action="store_true", help="explain the job and its settings"
    )
    parser.add_argument(
        "--config", help="a JSON file with inputs, output_dir and job settings"
    )
    parser.add_argument("--inputs", help="the folder that holds the input tables")
    parser.add_argument(
        "--output-dir", help="where the job keeps its tables, models and state"
    )
    parser.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job setting; may be repeated",
    )
    parser.add_argument(
        "--save", help="write the result here instead of showing its first rows"
    )
    parser.add_argument(
        "--format", choices=WRITE_OPTIONS, default="parquet", help="for --save"
    )
    return parser


def _has_job_signature(function: Job) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source"]


def _setting(text: str) -> tuple[str, Any]:
    """Parse `name=value`, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _format_job_help(job: Job) -> str:
    settings = [
        f"  {name} = {param.default!r}" for name, param in parameters_of(job).items()
    ]
    return "\n".join([inspect.getdoc(job), "", "Settings:", *(settings or ["  none"])])
