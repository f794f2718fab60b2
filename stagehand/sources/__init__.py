"""Reading and writing data sets: Parquet/ORC tables, text dumps, databases, exports, generation."""

from stagehand.sources.database import read_database_tables
from stagehand.sources.dump import convert_copy_dump, read_copy_dump, write_copy_dump
from stagehand.sources.export import export_report, lineup_lines, report_lines
from stagehand.sources.generate import generate_dataset
from stagehand.sources.tables import (
    load_requests, load_tables, read_table, table_counts, write_table, write_tables,
)

__all__ = [
    "load_tables", "load_requests", "read_table", "table_counts", "write_table", "write_tables",
    "read_copy_dump", "convert_copy_dump", "write_copy_dump", "read_database_tables", "export_report",
    "report_lines", "lineup_lines", "generate_dataset",
]
