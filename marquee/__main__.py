"""Run one job from the command line.

    python -m marquee <job> <folder> [--output PATH] [--show N] [--master URL]

``<job>`` is any function of ``marquee.jobs`` (``python -m marquee --list``
prints them); ``<folder>`` holds the input tables as ``<table>.parquet``.
With ``--output`` the result is written as Parquet to a new folder (the
command refuses to write into an existing one); otherwise ``--show`` rows are
printed.  Under spark-submit the cluster's session is used as configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marquee import jobs
from marquee.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
