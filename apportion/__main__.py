"""Command line: run every allocation report over a folder of tables.

    python -m apportion TABLES_DIR [OUTPUT_DIR] [--awards-csv FOLDER] [--master local[8]]

Outputs go to OUTPUT_DIR, or to a new folder under the session's shared
checkpoint folder.  The folder of each saved report is printed.
"""

from __future__ import annotations

import argparse

from apportion.plans.batch import run_all
from apportion.session import build_session


def main() -> None:
    """Parse arguments, run the batch and print each saved folder."""
    parser = argparse.ArgumentParser(prog="apportion", description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="folder for the saved reports")
    parser.add_argument("--awards-csv", help="folder of CSV award exports to use instead of the award table")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    for name, path in run_all(spark, args.tables, args.output, args.awards_csv).items():
        print(f"{name}\t{path}")
    spark.stop()


if __name__ == "__main__":
    main()
