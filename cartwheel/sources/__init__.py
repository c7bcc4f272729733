"""Declared schemas and typed readers and writers for the raw tables."""

from cartwheel.sources.schemas import SCHEMAS, schema_of
from cartwheel.sources.tables import (
    load, load_all, read_written, stream, write_table, write_partitions,
)

__all__ = ["SCHEMAS", "schema_of", "load", "load_all", "read_written", "stream",
           "write_table", "write_partitions"]
