"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from classreel.jobs import JOBS
from classreel.plans.outputs import Outputs
from classreel.session import build_session
from classreel.sources.workspace import scratch_scope

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="classreel", description="Run one job on a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = _get_description(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="folder for the job's tables; may be the input folder",
        )
        for param_name, default in _get_job_defaults(job).items():
            _add_options(subparser, param_name, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job. If it takes no ``output_dir``, write its result to a table named after the job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("classreel").setLevel(logging.INFO)

    job = JOBS[args.job]
    spark = build_session(f"classreel {args.job}")
    job_kwargs = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_defaults(job).items()
    }
    with scratch_scope(spark):
        if "output_dir" in inspect.signature(job).parameters:
            job(spark, args.input, args.output, **job_kwargs)
        else:
            Outputs(spark, args.output)[args.job].write(
                job(spark, args.input, **job_kwargs)
            )
    log.info("%s is done; its tables are in %s", args.job, args.output)


def _get_description(obj: Any) -> str:
    return inspect.getdoc(obj).replace("``", "")


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return the default value of each job-specific parameter."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.name not in ("spark", "input_dir", "output_dir")
    }


def _add_options(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option for a job parameter, or a group with one option per field if it is a dataclass."""
    group, fields = parser, {name: default}
    if dataclasses.is_dataclass(default):
        group = parser.add_argument_group(name, _get_description(default))
        fields = dataclasses.asdict(default)
    for field, value in fields.items():
        kwargs = (
            {}
            if value is None
            else {"type": type(value), "default": value, "help": f"default: {value}"}
        )
        group.add_argument(f"--{field.replace('_', '-')}", **kwargs)


def _get_option_value(args: argparse.Namespace, name: str, default: Any) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: getattr(args, field) for field in dataclasses.asdict(default)}
        )
    return getattr(args, name)
