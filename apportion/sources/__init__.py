"""Sources and sinks: Parquet tables, CSV files, workbooks and reports."""
from apportion.sources.tables import export_report, read_stage, read_table, write_stage

__all__ = [
    "export_report",
    "read_stage",
    "read_table",
    "write_stage",
]
