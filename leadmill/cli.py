"""Command-line interface: `python -m leadmill <job> --input <folder> --output <folder> [options]`.

A job's keyword-only parameters become its options. Every run prints a final JSON line with its status and metrics
and exits with code 0 or 1, so the same command works for manual and scheduled runs.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from leadmill.connectors.portal_client import Portal
from leadmill.connectors.transport import Service
from leadmill.jobs import JOBS
from leadmill.session import session_builder
from leadmill.settings import DEFAULT_DOWNLOAD_PREFIX
from leadmill.storage.output_folder import OutputFolder

log = logging.getLogger(__name__)

OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def _service_from_env(name: str) -> Service:
    return Service(
        os.environ.get(f"LEADMILL_{name}_URL", ""),
        os.environ.get(f"LEADMILL_{name}_TOKEN", ""),
    )


def _portal() -> Portal:
    return Portal(
        os.environ.get("LEADMILL_PORTAL_URL", ""),
        signin_url=os.environ.get("LEADMILL_PORTAL_SIGNIN_URL", ""),
        download_prefix=os.environ.get(
            "LEADMILL_PORTAL_DOWNLOAD_PREFIX", DEFAULT_DOWNLOAD_PREFIX
        ),
        credentials=_portal_credentials,
    )


def _portal_credentials(account_id: int) -> tuple[str, str] | None:
    """Read an account's email and password from the executor's environment. Called inside a task."""
    credentials = tuple(
        os.environ.get(f"LEADMILL_PORTAL_{field}_{account_id}")
        for field in ("EMAIL", "PASSWORD")
    )
    return credentials if all(credentials) else None


# Service configs contain secrets, so they are read from the environment, never from the command line.
SERVICE_FACTORIES = {
    "crm": lambda: _service_from_env("CRM"),
    "sheets": lambda: _service_from_env("SHEETS"),
    "portal": _portal,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, derived from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="leadmill", description="Run one of the lead jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        parameters = inspect.signature(job).parameters
        if "input_dir" in parameters:
            subparser.add_argument(
                "--input",
                dest="input_dir",
                required=True,
                help="folder of the input tables",
            )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder of the results"
        )
        for parameter in parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name not in SERVICE_FACTORIES
            ):
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    option_kwargs = dict(OPTION_TYPES.get(parameter.annotation, {}))
    if parameter.default is parameter.empty:
        option_kwargs.update(required=True)
    elif parameter.name == "run_time":
        option_kwargs.update(
            default=datetime.now().replace(microsecond=0), help="default: now"
        )
    else:
        option_kwargs.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument(f"--{parameter.name.replace('_', '-')}", **option_kwargs)


def run_job(
    spark: SparkSession, job: Callable, output_dir: str, **options: object
) -> dict:
    """Run a job and return a run summary. If the job takes no `output_dir`, save its result under the job's name."""
    parameters = inspect.signature(job).parameters
    services = {
        name: factory()
        for name, factory in SERVICE_FACTORIES.items()
        if name in parameters
    }
    try:
        if "output_dir" in parameters:
            job(spark, output_dir=output_dir, **options, **services)
        else:
            with OutputFolder(spark, output_dir) as output:
                output.report(
                    job.__name__,
                    rows=output.replace(job.__name__, job(spark, **options)).count,
                )
    except Exception as error:
        log.exception("%s failed", job.__name__)
        return {"job": job.__name__, "status": "error", "message": str(error)}
    output = OutputFolder(spark, output_dir)
    tables = {name: output.locations(name) for name in output.tables}
    return {
        "job": job.__name__,
        "status": "success",
        "reports": output.reports,
        "tables": tables,
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job, print its run summary and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    summary = run_job(session_builder(options["job"].__name__).getOrCreate(), **options)
    print(json.dumps(summary))
    return 0 if summary["status"] == "success" else 1
