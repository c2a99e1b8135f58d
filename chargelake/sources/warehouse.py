"""Named warehouse tables in the Spark catalog, grouped into namespaces."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chargelake.sources import filesystem
from chargelake.sources.parquet import SUCCESS_MARKER, set_partitions

RAW = "raw"
GOLD = "gold"
CI = "ci"


@dataclass(frozen=True)
class Warehouse:
    """Tables named ``<prefix>_<namespace>.<table>`` and stored under ``<root>/<namespace>/<table>``.

    The tables are external, so their files outlive an in-memory catalog and a later
    application can read them under the same names.
    """

    spark: SparkSession
    root: str
    prefix: str = "chargelake"

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]+", self.prefix):
            raise ValueError(
                f"a namespace prefix takes only letters, digits and underscores: {self.prefix!r}"
            )

    def name(self, namespace: str, table: str) -> str:
        """Return the qualified table name for use in SQL."""
        return f"{self.prefix}_{namespace}.{table}"

    def create_namespace(self, namespace: str) -> None:
        """Create ``namespace`` if it does not exist."""
        location = f"{self.root}/{namespace}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.prefix}_{namespace} LOCATION '{location}'"
        )

    def replace(
        self, namespace: str, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table, creating its namespace if needed, and return the saved table."""
        self.create_namespace(namespace)
        options = {
            "path": self.path(namespace, table),
            "partitionOverwriteMode": "static",
        }
        df.write.saveAsTable(
            self.name(namespace, table), "parquet", "overwrite", partition_by, **options
        )
        return self.spark.table(self.name(namespace, table))

    def replace_partitions(
        self,
        namespace: str,
        table: str,
        df: DataFrame,
        partition_column: str,
        partitions: Collection[str],
    ) -> DataFrame:
        """Overwrite ``partitions`` of an existing table with ``df`` and return the full table."""
        set_partitions(df, self.path(namespace, table), partition_column, partitions)
        if self.spark.catalog.tableExists(self.name(namespace, table)):
            self.spark.catalog.recoverPartitions(self.name(namespace, table))
        return self.read(namespace, table)

    def read(self, namespace: str, table: str) -> DataFrame:
        """Read a table by name. Raise an error if it is missing or its last write failed."""
        name = self.name(namespace, table)
        path = self.path(namespace, table)
        filesystem.require_exists(
            self.spark, f"{path}/{SUCCESS_MARKER}", f"table {name}"
        )
        if not self.spark.catalog.tableExists(name):
            self.create_namespace(namespace)
            self.spark.catalog.createTable(name, path, "parquet")
            if filesystem.list_children(self.spark, path, "*=*"):
                self.spark.catalog.recoverPartitions(name)
        # A warehouse with the same prefix but a different root may have since registered this name.
        return (
            self.spark.table(name)
            if self._lies_at(name, path)
            else self.spark.read.parquet(path)
        )

    def path(self, namespace: str, table: str) -> str:
        """Return the storage location of a table."""
        return f"{self.root}/{namespace}/{table}"

    def _lies_at(self, name: str, path: str) -> bool:
        details = {
            key: value
            for key, value, _ in self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {name}"
            ).collect()
        }
        return filesystem.to_uri(self.spark, details["Location"]) == filesystem.to_uri(
            self.spark, path
        )
