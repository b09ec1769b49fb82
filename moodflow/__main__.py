"""Command line: run one job over a tables folder and write or show its result.

    python -m moodflow JOB TABLES_DIR [--out PATH] [--format parquet|csv|json]
                       [--master URL] [--show N]

JOB is a job function name from ``moodflow.plans`` (for example
``label_window_counts``, ``live_dashboard_view``, ``topic_to_count_tables``).
"""

from __future__ import annotations

import argparse
import sys

from moodflow.plans import archive_jobs, model_jobs, serving_jobs, topic_jobs, upkeep_jobs
from moodflow.session import build_session

MODULES = (archive_jobs, topic_jobs, serving_jobs, upkeep_jobs, model_jobs)


def find_job(name: str):
    """The job function called ``name`` (or ``name_job``) in the plans modules."""
    for module in MODULES:
        for candidate in (name, f"{name}_job"):
            fn = getattr(module, candidate, None)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ \
                    and not candidate.startswith("_"):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result here (default: show it)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master", default=None, help="Spark master URL (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--replace", action="store_true", help="replace an existing --out folder")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"moodflow-{args.job}")
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
