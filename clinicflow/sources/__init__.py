"""Declared schemas, readers and sinks."""

from clinicflow.sources.schemas import TABLES
from clinicflow.sources.tables import Sources, conform, read_sources, read_table

__all__ = ["TABLES", "Sources", "conform", "read_sources", "read_table"]
