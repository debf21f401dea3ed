"""Run one job from the command line.

    python -m starloom <job> <source_folder> [--output FOLDER] [--rows N]

``<job>`` is any job of :mod:`starloom.plans.jobs` (e.g. ``build_warehouse``,
``audit_and_repair``, ``salary_completeness_by_country``).  With ``--output``
the result is written there as Parquet; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from starloom.plans import jobs
from starloom.session import build_session


def job_names() -> list[str]:
    """Jobs that take ``(spark, source_folder)`` and return a DataFrame."""
    names = []
    for name, fn in vars(jobs).items():
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"):
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"] and fn.__annotations__.get("return") == "DataFrame":
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m starloom", description="Run one starloom job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_folder", help="folder holding one <table>.parquet per raw table")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(jobs, args.job)(spark, args.source_folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
