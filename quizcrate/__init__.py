"""Export a question bank as one archive per owner, using Apache Spark."""

from quizcrate.rules import ExportRules
from quizcrate.sources.snapshot import Snapshot, load_snapshot, read_tables

__all__ = ["ExportRules", "Snapshot", "load_snapshot", "read_tables"]
