"""Run one job from the command line.

    python -m logmill <job> <folder> [--show N]
    python -m logmill --list

``folder`` holds the input tables.  The job runs with the active Spark
configuration (``spark-submit`` settings or ``spark-defaults.conf``) and its
first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from logmill.plans import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logmill", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job from --list and the folder holding the input tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"logmill {args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
