"""Reports, business rules and streaming feeds for book-lending data, built on Apache Spark."""

from lendlake.rules.screening import OverdueMemberError
from lendlake.session import build_session
from lendlake.sources.conform import SchemaError
from lendlake.sources.library import Library, open_library
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.snapshots import ConflictError, SnapshotFolder
from lendlake.sources.warehouse import open_database, save_bucketed

__all__ = [
    "ConflictError",
    "Library",
    "OverdueMemberError",
    "SchemaError",
    "SnapshotFolder",
    "build_session",
    "open_database",
    "open_library",
    "save_bucketed",
    "scratch_scope",
]
