"""Readers of the statement tables and workbooks, and per-account report writers."""

from revline.sources.tables import read_table

__all__ = ["read_table"]
