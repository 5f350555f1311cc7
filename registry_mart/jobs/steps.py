"""Track completed steps so that a restarted run can resume where it stopped."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from registry_mart.sources import filesystem

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepLog:
    """A directory with one marker file per completed step, containing the step's result as JSON."""

    spark: SparkSession
    folder: str

    def once(self, step: str, action: Callable[[], Any]) -> Any:
        """Return the step's result, running ``action`` only if no earlier attempt completed it.

        A run can be interrupted between the action and the marker write, so the action must be idempotent.
        """
        if filesystem.exists(self.spark, f"{self.folder}/{step}"):
            logger.info("Step %s finished earlier and is skipped", step)
            return json.loads(filesystem.read_marker(self.spark, self.folder, step))
        logger.info("Step %s starts", step)
        result = action()
        filesystem.write_marker(self.spark, self.folder, step, json.dumps(result))
        return result
