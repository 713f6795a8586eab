"""Declared schemas and readers for the telemetry tables."""

from playpulse.sources.schemas import SCHEMAS
from playpulse.sources.tables import GameTables, read_table, table_path

__all__ = ["SCHEMAS", "GameTables", "read_table", "table_path"]
