"""List, describe and run the jobs from a command line."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from dimhistory.catalog import Job, discover_jobs, parameters
from dimhistory.operators.constraints import ConstraintViolation
from dimhistory.session import build_session
from dimhistory.sources.table import PeriodGapError


def main(
    argv: Sequence[str] | None = None, known: dict[str, Job] | None = None
) -> None:
    known = known or discover_jobs()
    parser = _build_parser(known)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in known.items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "describe":
        print(inspect.getdoc(known[args.job]))
        for name, default in parameters(known[args.job]).items():
            print(f"  --set {name}={json.dumps(default)}")
    else:
        job = known[args.job]
        job_kwargs = dict(args.settings)
        if args.warehouse:
            job_kwargs["warehouse"] = args.warehouse
        if unknown_params := job_kwargs.keys() - parameters(job).keys():
            parser.error(
                f"{args.job} has no parameter {', '.join(sorted(unknown_params))}"
            )
        try:
            _run(job, job_kwargs, args)
        except (ConstraintViolation, PeriodGapError) as error:
            parser.exit(1, f"refused: {error}\n")


def _run(job: Job, job_kwargs: dict[str, object], args: argparse.Namespace) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(build_session(args.cores), args.data, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser(known: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dimhistory", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    describe_parser = subparsers.add_parser(
        "describe", help="explain one job and show its parameters"
    )
    run_parser = subparsers.add_parser("run", help="run one job")
    for subparser in (describe_parser, run_parser):
        subparser.add_argument("job", choices=known, metavar="JOB")

    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--warehouse", help="folder in which the job keeps its tables from run to run"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--cores", type=int, help="run locally on this many threads"
    )
    run_parser.add_argument(
        "--set",
        dest="settings",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job; the value is JSON or plain text",
    )
    return parser


def _parse_setting(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
