"""Replace partitions of a plain Parquet table using folder renames that are safe to retry.

Spark cannot overwrite files that it is reading, and a job that fails while replacing partitions leaves a mix of
old and new data. Each batch therefore follows this commit protocol, which writes its rows only once:

1. Write the new partitions under ``_swap/staged``. A failure here leaves the table unchanged.
2. Write a plan to ``_swap/pending`` that marks staging as complete and lists every folder to move.
3. Move the old folders to ``_replaced`` and the staged folders into place. After a failure here, the next
   writer completes the remaining moves.
4. Move the plan to ``_swap/applied``, which is used to detect replayed batches.

Nothing is deleted. Readers ignore ``_replaced``, so it can be emptied whenever no batch is pending.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelake.sources import filesystem
from chargelake.sources.parquet import SUCCESS_MARKER

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SwapPlan:
    """The partition folders that a batch removes from the table, and those it has staged under ``stage``."""

    batch: str
    stage: str
    outgoing: list[str]
    incoming: list[str]


@dataclass(frozen=True)
class PartitionSwap:
    """Stage and commit partition swaps for the table at ``path``. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    partition_by: Sequence[str]

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging folder without repartitioning it, and return the stage ID."""
        stage_id = uuid.uuid4().hex
        df.write.partitionBy(*self.partition_by).option("maxRecordsPerFile", 0).parquet(
            self.staged_path(stage_id)
        )
        return stage_id

    def staged_path(self, stage_id: str) -> str:
        """Return the folder that holds staged rows until they are committed."""
        return self._journal("staged", stage_id)

    def commit(
        self,
        stage_id: str,
        cleared: Collection[str] = (),
        batch_name: str | None = None,
    ) -> None:
        """Swap in the staged partitions, and remove the ``cleared`` folders even if they have no replacement."""
        pattern = "/".join(f"{column}=*" for column in self.partition_by)
        incoming = filesystem.glob_paths(
            self.spark, self.staged_path(stage_id), pattern
        )
        outgoing = filesystem.filter_existing(
            self.spark, self.path, sorted({*cleared, *incoming})
        )
        plan = SwapPlan(batch_name or stage_id, stage_id, outgoing, incoming)
        temp_path = f"{self.staged_path(stage_id)}/_plan"
        filesystem.write_text(self.spark, temp_path, json.dumps(asdict(plan)))
        filesystem.rename(self.spark, temp_path, self._journal("pending"))
        self._carry_out(plan)

    def pending(self) -> SwapPlan | None:
        """Return the plan of an interrupted commit, or ``None`` if there is none."""
        if not filesystem.exists(self.spark, self._journal("pending")):
            return None
        return SwapPlan(
            **json.loads(filesystem.read_text(self.spark, self._journal("pending")))
        )

    def settle(self) -> None:
        """Complete the pending commit, if any."""
        if plan := self.pending():
            self._carry_out(plan)

    def is_applied(self, batch_name: str) -> bool:
        """Return whether the named batch has been fully committed."""
        return filesystem.exists(self.spark, self._journal("applied", batch_name))

    def _carry_out(self, plan: SwapPlan) -> None:
        moves = [
            (folder, f"_replaced/{plan.stage}/{folder}") for folder in plan.outgoing
        ]
        moves += [
            (f"_swap/staged/{plan.stage}/{folder}", folder) for folder in plan.incoming
        ]
        filesystem.move_all(self.spark, self.path, moves)
        if not filesystem.exists(self.spark, f"{self.path}/{SUCCESS_MARKER}"):
            filesystem.write_text(self.spark, f"{self.path}/{SUCCESS_MARKER}")
        filesystem.rename(
            self.spark, self._journal("pending"), self._journal("applied", plan.batch)
        )
        _log.info(
            "batch %s wrote %d partitions of %s",
            plan.batch,
            len(plan.incoming),
            self.path,
        )

    def _journal(self, *path_parts: str) -> str:
        return "/".join([self.path, "_swap", *path_parts])
