"""Write-ahead journal for detecting interrupted partition overwrites.

Spark commits partitions one at a time, so a crash mid-commit can leave a state's partition without
data. A job records a journal entry before each rewrite, and its next run checks for a pending entry.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from registry_mart.sources import filesystem


@dataclass(frozen=True)
class RewriteJournal:
    """Journal of rewrites to a dataset. Supports only one writer at a time."""

    spark: SparkSession
    dataset: str

    def interrupted(self) -> Any:
        """Return the entry for a rewrite that started but did not complete, or ``None``."""
        marker_name = self._next_name()
        if not filesystem.exists(self.spark, f"{self._folder}/begun/{marker_name}"):
            return None
        return json.loads(
            filesystem.read_marker(self.spark, f"{self._folder}/begun", marker_name)
        )

    @contextmanager
    def rewriting(self, entry: Any) -> Iterator[None]:
        """Record ``entry`` as pending, and mark it complete if the block exits without an error."""
        filesystem.write_marker(
            self.spark, f"{self._folder}/begun", self._next_name(), json.dumps(entry)
        )
        yield
        self.close()

    def close(self) -> None:
        """Mark the pending entry as complete."""
        filesystem.write_marker(self.spark, f"{self._folder}/ended", self._next_name())

    @property
    def _folder(self) -> str:
        # Dataset readers ignore paths that start with an underscore.
        return f"{self.dataset}/_rewrites"

    def _next_name(self) -> str:
        return str(
            filesystem.find_last_file_number(self.spark, f"{self._folder}/ended") + 1
        )
