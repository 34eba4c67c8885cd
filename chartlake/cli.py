"""Command-line interface for the jobs: ``python -m chartlake <job> --help``.

A job's options are derived from its function signature. The exit status is 1 when a job fails, so
that a scheduler can retry it; every job is safe to rerun.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from chartlake.jobs import JOBS
from chartlake.session import start_session

log = logging.getLogger(__name__)

# Help text for each option. Options in _DATE_ARGS are dates that default to yesterday (UTC).
_HELP = {
    "videos": "folder of the snapshot table",
    "staged": "folder of a delivery of snapshots, laid out like the snapshot table",
    "categories": "folder of the category table",
    "pages": "Parquet folder of landed pages",
    "landing": "folder in which ORC files of snapshots land and are never rewritten",
    "puts": "Parquet folder in which puts to the keyed store land",
    "rejects": "folder for rejected pages",
    "queue": "folder of the tag queue",
    "backlog": "folder of plain ORC datasets named tags_<day>.orc",
    "stop_words": "Parquet dataset of the words that the word cloud leaves out",
    "keep_days": "for how many days displaced folders are kept",
    "trends": "folder of the answers, series and keyed store",
    "state": "folder of the one-row-per-video table",
    "reports": "folder that the reports were published to",
    "report": "name of a report, such as tags_popular",
    "tags": "tags, joined by semicolons",
    "every": "interval to keep running at, such as '5 minutes' (default: stop once caught up)",
    "source": "folder to read; it is not changed",
    "output": "folder to write to",
    "quarantine": "folder for failing rows",
    "database": "catalog database to declare the tables in",
    "day": "the day to work on",
    "first": "first day of the range",
    "last": "last day of the range",
    "service": "module:name of an InterestService, or the path of a Parquet recording",
    "pause": "seconds between any two requests in the cluster",
    "backoff": "seconds before the first retry; each further wait is twice as long",
    "retries": "how often a failed request is repeated",
    "timeout": "seconds after which a request without a reply has failed (0: never)",
    "url_prefix": "what precedes a video id in a link",
    "name": "package and name of a query, such as reports.top_tags",
    "export": "folder with one <table>.parquet per table",
}
_DATE_ARGS = ("day", "first", "last")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chartlake", description="Jobs over the chart history."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    yesterday = datetime.now(UTC).date() - timedelta(days=1)
    for job_name, job_fn in JOBS.items():
        subparser = subparsers.add_parser(
            job_name, help=job_fn.__doc__, description=job_fn.__doc__
        )
        for param in list(inspect.signature(job_fn).parameters.values())[1:]:
            flag = "--" + param.name.replace("_", "-")
            help_text = _HELP[param.name]
            if param.name in _DATE_ARGS:
                help_text += " (default: yesterday)"
                subparser.add_argument(
                    flag, type=date.fromisoformat, default=yesterday, help=help_text
                )
            elif param.default is param.empty:
                subparser.add_argument(flag, required=True, help=help_text)
            else:
                arg_type = type(param.default)
                subparser.add_argument(
                    flag, type=arg_type, default=param.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job in the active session, or in a new one, and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or start_session(
            f"chartlake {job_name}"
        )
        summary = JOBS[job_name](spark, **options)
        if summary is not None:
            summary.show(100, truncate=80)
    except Exception:
        log.exception("%s failed", job_name)
        return 1
    return 0
