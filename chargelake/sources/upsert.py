"""Retry-safe upserts into a plain partitioned Parquet table.

A table supports one writer at a time. Between writes it is ordinary Parquet that any engine can read.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chargelake.sources import parquet
from chargelake.sources.swap import PartitionSwap

DataFrameTransform = Callable[[DataFrame], DataFrame]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_partition_values(rows: DataFrame, column: str) -> list[str]:
    """Collect the distinct partition values as strings. ``column`` is low-cardinality: dates or bucket numbers."""
    return [
        value
        for (value,) in rows.select(column)
        .distinct()
        .select(col(column).cast("string"))
        .collect()
    ]


def in_partitions(column: str, partitions: Collection[str]) -> Column:
    """Build a predicate matching ``column`` against ``partitions``, as formatted by :func:`get_partition_values`."""
    return col(column).cast("string").isin(list(partitions))


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table at ``path``, partitioned by one non-null column of ``schema``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_column: str

    def read(
        self, partitions: Collection[str] | None = None, *, sliced: bool = False
    ) -> DataFrame:
        """Read the table or the given partitions. An interrupted commit is read as if it had completed.

        With ``sliced``, large row groups are split across tasks, as in :func:`parquet.in_slices`.
        """
        scans = self._scans(partitions)
        return reduce(
            DataFrame.unionByName, map(parquet.in_slices, scans) if sliced else scans
        )

    def merge(
        self, rows: DataFrame, merge_fn: DataFrameTransform, batch_id: int | None = None
    ) -> list[str]:
        """Upsert ``rows`` and return the affected partition values.

        ``merge_fn`` receives the union of the existing and new rows and reduces it to one row per key.
        """
        with cached(rows):
            partitions = get_partition_values(rows, self.partition_column)
            self.merge_into(partitions, rows, merge_fn, batch_id)
        return partitions

    def merge_into(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        merge_fn: DataFrameTransform,
        batch_id: int | None = None,
    ) -> None:
        """Upsert like :meth:`merge`, using precomputed ``partitions`` that must cover all of ``rows``."""
        self.rewrite(
            partitions,
            lambda existing_df: merge_fn(existing_df.unionByName(rows)),
            batch_id,
        )

    def rewrite(
        self,
        partitions: Collection[str],
        transform: DataFrameTransform,
        batch_id: int | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the result of applying ``transform`` to their rows.

        Each ``batch_id`` is applied only once, so a transform can safely increment stored totals.
        """
        self.settle()
        batch_key = None if batch_id is None else str(batch_id)
        if not partitions or (batch_key and self._swap.is_applied(batch_key)):
            return
        rows = transform(self.read(partitions)).select(*self.schema.names)
        stage = self._swap.stage(
            parquet.rebalance_partitions(rows, [self.partition_column])
        )
        self._swap.commit(
            stage,
            [f"{self.partition_column}={value}" for value in partitions],
            batch_key,
        )

    def settle(self) -> None:
        """Complete a write that was interrupted after its rows were staged."""
        self._swap.settle()

    @property
    def _swap(self) -> PartitionSwap:
        return PartitionSwap(self.spark, self.path, [self.partition_column])

    def _scans(self, partitions: Collection[str] | None) -> list[DataFrame]:
        plan = self._swap.pending()
        if plan is None:
            return [self._read(self.path, partitions)]
        staged_path = self._swap.staged_path(plan.stage)
        stale_partitions = {
            folder.partition("=")[2]
            for folder in set(plan.outgoing) - set(plan.incoming)
        }
        stale_partitions.update(
            parquet.list_partition_values(
                self.spark, staged_path, self.partition_column
            )
        )
        return [
            self._read(self.path, partitions, stale_partitions),
            self._read(staged_path, partitions),
        ]

    def _read(
        self,
        path: str,
        partitions: Collection[str] | None,
        exclude: Collection[str] = (),
    ) -> DataFrame:
        if partitions is None:
            partitions = parquet.list_partition_values(
                self.spark, path, self.partition_column
            )
        selected_partitions = set(partitions).difference(exclude)
        return parquet.read_partitions(
            self.spark, path, self.schema, self.partition_column, selected_partitions
        )
