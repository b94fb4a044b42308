"""Readers and writers: delimited text, other file formats, JDBC, quarantine and audit folders."""

from recordforge.sources.readers import read_csv, read_extract, read_format
from recordforge.sources.sinks import (
    read_text_folder,
    write_audit,
    write_json_document,
    write_quarantine,
    write_table,
)

__all__ = [
    "read_csv",
    "read_extract",
    "read_format",
    "read_text_folder",
    "write_audit",
    "write_json_document",
    "write_quarantine",
    "write_table",
]
