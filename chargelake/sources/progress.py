"""Track the completed steps of a long-running job so that it can resume after a restart."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from chargelake.sources import filesystem

RowCounts = dict[str, int]

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunProgress:
    """Record the completed steps of run ``run_id`` under ``folder``. Nothing is persisted without a run ID."""

    spark: SparkSession
    folder: str
    run_id: str | None

    def once(self, step: str, run_step: Callable[[], RowCounts]) -> RowCounts:
        """Call ``run_step`` and return its row counts, or return the saved counts if this run completed ``step``."""
        if self.run_id is None:
            return _run_with_logging(step, run_step)
        step_path = f"{self.folder}/_progress/{self.run_id}/{step}"
        if filesystem.exists(self.spark, f"{step_path}.done"):
            _log.info("skipping %s, which run %s has finished", step, self.run_id)
            return json.loads(filesystem.read_text(self.spark, f"{step_path}.json"))
        counts = _run_with_logging(step, run_step)
        filesystem.write_text(self.spark, f"{step_path}.json", json.dumps(counts))
        filesystem.write_text(self.spark, f"{step_path}.done")
        return counts


def _run_with_logging(step: str, run_step: Callable[[], RowCounts]) -> RowCounts:
    _log.info("starting %s", step)
    start_time = time.monotonic()
    counts = run_step()
    _log.info("finished %s in %.0f s: %s", step, time.monotonic() - start_time, counts)
    return counts
