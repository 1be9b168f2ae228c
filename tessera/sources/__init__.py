"""Typed table reads and table sinks."""

from tessera.sources.literals import literal_rows
from tessera.sources.sinks import write_and_reload, write_table, write_tables
from tessera.sources.tables import SchemaMismatch, Tables, read_table, table_path

__all__ = ["SchemaMismatch", "Tables", "literal_rows", "read_table", "table_path",
           "write_and_reload", "write_table", "write_tables"]
