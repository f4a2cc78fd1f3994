"""Sinks: Parquet folders and text-line folders that refuse to overwrite."""

from .files import stored, write_parquet, write_text

__all__ = ["stored", "write_parquet", "write_text"]
