"""Readers for the landed tables, each with an explicit schema."""

from mailrisk.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
