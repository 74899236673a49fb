"""Input tables, text files, stop lists and count output files."""

from lexitally.sources.count_files import parse_count_lines
from lexitally.sources.stop_words import (
    UnknownStopList,
    load_stop_words,
    read_stop_file,
    stop_words_of,
)
from lexitally.sources.tables import SCHEMAS, read_table, table_path
from lexitally.sources.text import (
    corpus_lines,
    read_text_files,
    scan_text_lines,
)

__all__ = [
    "SCHEMAS", "UnknownStopList", "corpus_lines",
    "load_stop_words", "parse_count_lines", "read_stop_file", "read_table",
    "read_text_files", "scan_text_lines", "stop_words_of",
    "table_path",
]
