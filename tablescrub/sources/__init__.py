"""Sources and sinks: Parquet table folders and exact-round-trip CSV."""

from tablescrub.sources.csv import read_csv, write_csv
from tablescrub.sources.tables import TableCatalog

__all__ = ["TableCatalog", "read_csv", "write_csv"]
