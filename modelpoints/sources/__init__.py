"""Reading the input tables with their declared schemas, and storing results."""

from modelpoints.sources.tables import (
    Lookups,
    check_files,
    check_schema,
    load_lookups,
    read_gmdt,
    read_snapshot,
    read_table,
    table_path,
)
from modelpoints.sources.sinks import (
    replace_partitions,
    write_month_partition,
    write_new_table,
    write_partitioned,
    write_replacing,
)

__all__ = [
    "Lookups",
    "check_files",
    "check_schema",
    "load_lookups",
    "read_gmdt",
    "read_snapshot",
    "read_table",
    "replace_partitions",
    "table_path",
    "write_month_partition",
    "write_new_table",
    "write_partitioned",
    "write_replacing",
]
