"""Table readers, payload parsers and sinks."""

from tarmac.sources.tables import Tables, read_csv_table, read_table

__all__ = ["Tables", "read_csv_table", "read_table"]
