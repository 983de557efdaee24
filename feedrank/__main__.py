"""Command line: run one job over a folder of tables and write its result.

    python -m feedrank recommend_feed_all_users /data/tables --out /data/feed
    python -m feedrank --list

With ``--master`` the job gets a session of its own (for trying it out);
under ``spark-submit`` the submitted session is used.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from feedrank.plans import corpus, evaluation, maintenance, recommend, reports, state, streaming, text

_MODULES = (state, reports, recommend, text, corpus, streaming, maintenance, evaluation)
_HELPERS = {"Tables", "write_table", "feed_table", "blend_sources", "content_lists", "popular_lists",
            "fit_als_top", "feed_builder", "build_feed", "write_verdicts", "reference_sql", "new_run_dir",
            "read_stream_table", "run_month", "split_feedback", "hit_rates"}


def jobs() -> dict:
    """Every table-level job by name."""
    found = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in _HELPERS
                    and getattr(fn, "__module__", "") == module.__name__):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedrank", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="where to write the result as Parquet (default: show 20 rows)")
    parser.add_argument("--master", help="Spark master for a session of its own, such as local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder")
    if args.master:
        from feedrank.session import local_session

        spark = local_session(app=f"feedrank-{args.job}") if args.master.startswith("local") else (
            SparkSession.builder.master(args.master).appName(f"feedrank-{args.job}").getOrCreate())
    else:
        spark = SparkSession.builder.appName(f"feedrank-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
