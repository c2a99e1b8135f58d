"""Reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.sources import filesystem
from chargelake.sources.feeds import feed_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``benchmark``: ``item_id``, ``text``
    - ``pages``: ``page_id``, ``url``, ``html``
    """
    path = feed_path(data_dir, name)
    filesystem.require_exists(spark, path, "corpus table")
    return spark.read.parquet(path)
