"""Sources and sinks: the frame log, stored tables, lookup dimensions."""

from seatrack.sources.dimensions import alias_dimension, broadcast_if_small, flag_dimension
from seatrack.sources.log import read_frames, stream_table
from seatrack.sources.sinks import append_table, drain, overwrite_table, write_metrics
from seatrack.sources.tables import DataFolder, read_table, table_path

__all__ = [
    "DataFolder",
    "alias_dimension",
    "append_table",
    "broadcast_if_small",
    "drain",
    "flag_dimension",
    "overwrite_table",
    "read_frames",
    "read_table",
    "stream_table",
    "table_path",
    "write_metrics",
]
