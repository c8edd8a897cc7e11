"""Run one of the text jobs on a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from starloom.llm import jobs
from starloom.session import build_session

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job)
    and job.__module__ == jobs.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument("data_dir")
        job_parser.add_argument("result", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
