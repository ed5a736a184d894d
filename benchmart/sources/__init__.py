"""Sources: contributed result files, as a folder tree or as a (path, content) table."""

from benchmart.sources.result_files import (
    RESULT_COLUMNS,
    ingest_provenance,
    ingest_results,
    parse_records,
    read_result_tree,
    validate_result_files,
)

__all__ = [
    "RESULT_COLUMNS",
    "ingest_provenance",
    "ingest_results",
    "parse_records",
    "read_result_tree",
    "validate_result_files",
]
