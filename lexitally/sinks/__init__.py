"""Text sinks for count tables and stored tables maintained across runs."""

from lexitally.sinks.stored import read_stored, replace_partitions
from lexitally.sinks.text import (
    json_tsv_line,
    render_counts,
    tsv_line,
    write_counts,
    write_lines,
)

__all__ = [
    "json_tsv_line", "read_stored", "render_counts", "replace_partitions",
    "tsv_line", "write_counts", "write_lines",
]
