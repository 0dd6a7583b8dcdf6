"""Stored tables: the input Parquet tables, staged intermediates and reports.

Every input table is one Parquet dataset named after the table inside a base
folder.  Staged tables are written once and read by later jobs, which is also
how a long lineage is cut.  Writers never replace an existing folder: each
run writes to a new folder (see :func:`apportion.session.new_run_dir`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of an allocation analysis and what one row is.
TABLES = {
    "awards": "one award action of a grant export, all columns text",
    "deliveries": "one jurisdiction line of a supply delivery sheet",
    "case_counts": "one region line of a case-count sheet",
    "fund": "fund dollars and facilities of one state or territory",
    "indicators": "one survey estimate for a state or county",
    "codes": "one county of the jurisdiction code table",
    "boundaries": "one state or territory outline",
}


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Load input table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def write_stage(df: DataFrame, path: str) -> str:
    """Save an intermediate table as Parquet; the folder must not exist."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Load a table saved by :func:`write_stage`."""
    return spark.read.parquet(path)


def export_report(df: DataFrame, path: str, fmt: str = "csv", single_file: bool = False) -> str:
    """Write a finished report for sharing, as CSV with a header or Parquet.

    ``single_file`` gathers the report into one file; use it only for
    reports of bounded size, such as one row per jurisdiction.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown report format: {fmt!r}")
    return path
