"""Run one job from the command line.

    python -m fanpulse JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

JOB is a function name of ``fanpulse.jobs`` (``python -m fanpulse --list``
prints them).  The result is written as Parquet to ``--out`` or shown.
"""

from __future__ import annotations

import argparse
import inspect

from fanpulse import jobs
from fanpulse.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fanpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if "status" in result.columns and result.where("status = 'failed'").limit(1).count():
        # Schedulers see a failed feed by the exit code; what could be ingested has been.
        raise SystemExit(1)


if __name__ == "__main__":
    main()
