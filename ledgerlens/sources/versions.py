"""Tables that are replaced as a whole, while others go on reading them.

Each run writes a new version into a folder of its own.  The version counts from the moment that an empty marker
file appears in it, which happens at once on any file system or object store.  Readers take the last version with a
marker, so they never see a table half written or missing, and a run that stops early changes nothing.  Earlier
versions stay until someone removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

from ledgerlens.sources.scratch import file_system, hadoop_path

MARKER = "_FINISHED"


def new_version(root: str) -> str:
    """A folder for the next version under ``root``; later ones sort after it."""
    return f"{root.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def finish(spark: SparkSession, version: str) -> None:
    """Make ``version`` the one that readers get."""
    file_system(spark, version).create(hadoop_path(spark, f"{version}/{MARKER}"), False).close()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The last finished version under ``root``, or None."""
    markers = file_system(spark, root).globStatus(hadoop_path(spark, f"{root.rstrip('/')}/version-*/{MARKER}"))
    return max((str(m.getPath().getParent()) for m in markers or []), default=None)
