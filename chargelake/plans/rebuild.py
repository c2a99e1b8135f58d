"""The end-to-end pipeline, from meter logs to published reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators import quality
from chargelake.plans import bronze, gold, publishing, silver
from chargelake.sources.progress import RunProgress, RowCounts
from chargelake.sources.warehouse import Warehouse

STAGES = ("bronze", "silver", "warehouse", "gold", "reports")


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's layers under a ``root`` directory, and the ``prefix`` of their catalog namespaces."""

    spark: SparkSession
    root: str
    prefix: str = "chargelake"

    @property
    def bronze_dir(self) -> str:
        return f"{self.root}/bronze"

    @property
    def documents_dir(self) -> str:
        return f"{self.root}/bronze_documents"

    @property
    def silver_dir(self) -> str:
        return f"{self.root}/silver"

    @property
    def star_dir(self) -> str:
        return f"{self.root}/star"

    @property
    def reports_dir(self) -> str:
        return f"{self.root}/reports"

    @property
    def pages_dir(self) -> str:
        return f"{self.root}/pages"

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, f"{self.root}/warehouse", self.prefix)


def rebuild(
    lake: Lake,
    source_dir: str,
    *,
    first: str = STAGES[0],
    last: str = STAGES[-1],
    strict: bool = False,
    allow_drift: bool = False,
    run_id: str | None = None,
) -> dict[str, RowCounts]:
    """Run the stages from ``first`` to ``last``, and return each stage's output row counts.

    Each stage reads only the previous stage's output and overwrites its own, so any stage can be rerun.
    A failure stops the downstream stages. Restarting with the same ``run_id`` skips completed stages.
    ``allow_drift`` lets logs with schema drift (a changed header) through to the reports.
    """
    if first not in STAGES or last not in STAGES[STAGES.index(first) :]:
        raise ValueError(
            f"cannot run from {first!r} to {last!r}; the stages are {', '.join(STAGES)}"
        )
    spark = lake.spark
    ingest_options = {"strict": strict, "allow_drift": allow_drift}
    stage_jobs = {
        "bronze": lambda: bronze.ingest_logs(
            spark, source_dir, lake.bronze_dir, **ingest_options
        ).stored_rows,
        "silver": lambda: silver.build_silver(
            spark, lake.bronze_dir, lake.silver_dir, strict=strict
        ),
        "warehouse": lambda: count_table_rows(
            gold.load_silver(lake.warehouse, lake.silver_dir)
        ),
        "gold": lambda: count_table_rows(gold.build_marts(lake.warehouse)),
        "reports": lambda: count_table_rows(
            publishing.publish_reports(lake.warehouse, lake.reports_dir)
        ),
    }
    progress = RunProgress(spark, lake.root, run_id)
    return {
        stage: progress.once(stage, stage_jobs[stage])
        for stage in STAGES[STAGES.index(first) : STAGES.index(last) + 1]
    }


def count_table_rows(tables: dict[str, DataFrame]) -> RowCounts:
    """Return the row count of each table, keyed by table name."""
    return dict(
        quality.get_table_sizes(tables).select("table_name", "n_rows").collect()
    )
