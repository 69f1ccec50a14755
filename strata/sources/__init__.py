"""Readers and writers."""

from strata.sources.tables import SCHEMAS, read_table, table_path
from strata.sources.files import (
    existing_partitions,
    read_delimited,
    read_many,
    with_file_position,
    write_partitioned,
)

__all__ = [
    "SCHEMAS", "read_table", "table_path", "existing_partitions",
    "read_delimited", "read_many", "with_file_position", "write_partitioned",
]
