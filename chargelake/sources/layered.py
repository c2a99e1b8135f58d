"""Keyed merge-on-read tables that append each batch without rewriting existing rows.

Rewriting partitions works well for time-ordered keys, but with station keys every batch touches every partition.
Instead, each batch is written as a separate layer and readers merge the layers. Periodically, a batch compacts all
layers into the first layer of a new generation. Older generations are never read again and can be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from chargelake.sources import filesystem, parquet

LAYER_COLUMN = "layer_no"
LAYERS_PER_GENERATION = 32


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table stored as Parquet folders ``<path>/<generation>/<layer>-<batch>``.

    ``combine`` takes rows of ``schema`` plus an increasing :data:`LAYER_COLUMN` and returns one row per key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Merge the layers into one row per key, ignoring partially written layers."""
        return self.combine(self._rows(self._layers())).select(*self.schema.names)

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch as a new layer. Replaying the last ``batch_id``, as a restarted stream does, is a no-op."""
        layer_paths = self._layers()
        last_layer_no, last_batch_name = (
            layer_paths[-1].rpartition("/")[2].split("-", 1)
            if layer_paths
            else (-1, None)
        )
        batch_name = uuid.uuid4().hex if batch_id is None else str(batch_id)
        if batch_name == last_batch_name:
            return
        layer_no = int(last_layer_no) + 1
        generation, layer_offset = divmod(layer_no, LAYERS_PER_GENERATION)

        def add_layer_column(layer_df: DataFrame) -> DataFrame:
            return layer_df.select(
                *self.schema.names, lit(layer_no).cast("long").alias(LAYER_COLUMN)
            )

        if layer_paths and layer_offset == 0:
            df = self.combine(self._rows(layer_paths).unionByName(add_layer_column(df)))
        parquet.overwrite_table(
            add_layer_column(df),
            f"{self.path}/{generation:08}/{layer_no:010}-{batch_name}",
        )

    def _layers(self) -> list[str]:
        for generation in reversed(filesystem.list_children(self.spark, self.path)):
            if markers := filesystem.glob_paths(
                self.spark, self.path, f"{generation}/*/{parquet.SUCCESS_MARKER}"
            ):
                return [
                    f"{self.path}/{marker.rpartition('/')[0]}" for marker in markers
                ]
        return []

    def _rows(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(LAYER_COLUMN, LongType())])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else parquet.create_empty_table(self.spark, schema)
        )
