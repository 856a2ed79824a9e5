"""Command-line interface: ``linework JOB [options] INPUT [INPUT ...] OUTPUT``.

The exit status is 0 on success, 1 if the job fails and 2 if the arguments are invalid.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linework.commands import COMMANDS
from linework.session import build_session
from linework.storage.scratch import cleanup_scratch_dirs

_log = logging.getLogger("linework")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="linework", description="Spark jobs on lines of text."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name,
            help=command.summary,
            description=command.summary,
            epilog=command.details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for name, kwargs in command.arguments.items():
            subparser.add_argument(name, **kwargs)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and return its exit status. A caller-provided session is not stopped."""
    try:
        options = vars(build_parser().parse_args(argv))
    except SystemExit as exc:
        return exc.code
    job_name = options.pop("job")
    run_job = options.pop("run")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        if spark is not None:
            run_job(spark, **options)
        else:
            with build_session(f"linework {job_name}") as session:
                try:
                    run_job(session, **options)
                finally:
                    cleanup_scratch_dirs(session)
    except Exception:
        _log.exception("%s failed", job_name)
        return 1
    return 0
