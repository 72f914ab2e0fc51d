"""Command-line interface to list jobs, run a job, or build wide tables from a run file."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from idpair.jobs import JOBS, get_job_description
from idpair.plans.run_file import read_run_file
from idpair.plans.runner import run_builds
from idpair.session import build_session
from idpair.storage.parquet import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("idpair").setLevel(logging.INFO)
    options.command(options)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="idpair", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show every job and its purpose").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job and show its first rows"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the source tables"
    )
    run_parser.add_argument("--output", help="the folder for the result")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_parameter,
        metavar="NAME=VALUE",
        help="a further parameter of the job, such as limit=500 or months=[202104,202105]",
    )
    run_parser.set_defaults(command=_run_job)

    build_parser = subparsers.add_parser(
        "build", help="build the unfinished wide tables of a run file"
    )
    build_parser.add_argument("run_file", help="a TOML file of sources and tables")
    build_parser.set_defaults(command=_build_tables)
    return parser


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _list_jobs(_: argparse.Namespace) -> None:
    width = max(map(len, JOBS))
    for name, job in JOBS.items():
        print(f"{name:{width}}  {get_job_description(job)}")


def _run_job(options: argparse.Namespace) -> None:
    job, params = JOBS[options.job], dict(options.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    unknown_params = sorted(set(params) - set(accepted_params))
    if unknown_params:
        raise SystemExit(f"{options.job} takes {accepted_params}, not {unknown_params}")

    job_writes_output = "output" in accepted_params
    if job_writes_output:
        params.setdefault("output", options.output)
    result = job(build_session(options.job), options.data, **params)
    if options.output and not job_writes_output:
        result = write_table(result, options.output)
    result.show()


def _build_tables(options: argparse.Namespace) -> None:
    run_builds(*read_run_file(build_session(), options.run_file)).show(truncate=False)
