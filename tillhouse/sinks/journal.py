"""A durable, append-only log of small records. The latest record holds the current state."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from tillhouse.sinks.folder import Folder


class Journal:
    """A log stored as sequentially numbered JSON files in one directory.

    Uses optimistic concurrency control: ``latest`` is read when the journal is opened. If another
    job appends a record after that, ``add`` fails instead of silently overwriting its update.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        latest_file = self._folder.last_name("*.json")
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.latest: dict[str, Any] = (
            self._folder.read_json(latest_file) if latest_file else {}
        )

    def add(self, record: dict[str, Any]) -> None:
        self._folder.add_text(
            f"{self._number + 1:012d}.json", json.dumps(record, indent=1)
        )
        self._number += 1
        self.latest = record
