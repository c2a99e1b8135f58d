"""Token totals by source, language and tokenizer version, updated incrementally from corpus changes."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from chargelake.llm.tokenizing import Vocabulary, count_tokens
from chargelake.sources import filesystem
from chargelake.sources.scratch import workspace
from chargelake.streaming.batches import StreamingJob

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
MERGE_FACTOR = 8

_KEY_COLUMNS = ("doc_id", "tokenizer_version")
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_docs long, n_tokens long, n_bytes long"
_DELTA_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def count_document_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``n_tokens`` and ``n_bytes`` for each document, with its id, source, language and tokenizer version."""
    versioned = docs.select(
        "doc_id",
        "source",
        "lang",
        lit(vocabulary.version).alias("tokenizer_version"),
        "text",
    )
    return count_tokens(versioned, vocabulary)


@dataclass(frozen=True)
class _Commit:
    """Snapshot manifest listing the applied batch ids and the paths of the delta and totals tables."""

    number: int = 0
    batches: list[str] = field(default_factory=list)
    deltas: list[str] = field(default_factory=list)
    totals: list[str] = field(default_factory=list)


class TokenLedger:
    """A single-writer store of signed per-document deltas and their totals.

    A batch retracts the current count of each affected document and inserts the new one. These deltas are added to
    the previous totals, so no text is ever recounted. Commits are atomic: a batch is written to new directories and
    becomes visible when a small commit file is renamed into place. A failed batch has no effect.

    Compaction is tiered: every ``merge_factor`` tables of deltas in a tier are merged into one in the next. Both the
    tables read per batch and the rewrites per row therefore grow logarithmically with the number of batches.
    """

    def __init__(
        self, spark: SparkSession, ledger_dir: str, merge_factor: int = MERGE_FACTOR
    ) -> None:
        if merge_factor < 2:
            raise ValueError("a merge needs at least two tables")
        self._spark = spark
        self._folder = ledger_dir.rstrip("/")
        self._merge_factor = merge_factor

    def totals(self) -> DataFrame:
        """Return document, token and byte totals per non-empty group, including null sources and languages."""
        return self._read(self._latest().totals, _TOTALS_SCHEMA)

    def documents(self) -> DataFrame:
        """Return the current counts for each document and tokenizer version."""
        return _aggregate_deltas(
            self._read(self._latest().deltas, _DELTA_SCHEMA), "doc_id", *GROUP_COLUMNS
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return True if applied, or False if ``batch_id`` was already committed.

        ``counts`` holds rows from :func:`count_document_tokens`. Each row upserts the counts, source and language for
        its document and tokenizer version. Rows are deduplicated on that key, keeping the one with the most tokens.
        ``deletes`` holds the ``doc_id`` of documents to remove across all versions. Deleting an unknown id is a no-op,
        and a delete takes precedence over an upsert in the same batch.
        Rows with a null id are ignored.
        """
        latest = self._latest()
        if str(batch_id) in latest.batches:
            return False
        empty = self._read([], _DELTA_SCHEMA)
        history = self._read(latest.deltas, _DELTA_SCHEMA)
        with workspace(self._spark, "token-counts") as store:
            deleted_ids = (
                empty if deletes is None else store(deletes.select("doc_id").distinct())
            )
            upserts = (
                empty
                if counts is None
                else store(
                    _to_ledger_entries(counts).join(deleted_ids, "doc_id", "left_anti")
                )
            )
            affected = history.join(
                upserts, list(_KEY_COLUMNS), "left_semi"
            ).unionByName(history.join(deleted_ids, "doc_id", "left_semi"))
            retractions = affected.withColumns({name: -col(name) for name in MEASURES})
            deltas_path = self._write(
                _aggregate_deltas(
                    upserts.unionByName(retractions), "doc_id", *GROUP_COLUMNS
                ).sortWithinPartitions("doc_id")
            )
        changes = self._read([deltas_path], _TOTALS_SCHEMA)
        totals_path = self._write(
            _aggregate_deltas(
                self._read(latest.totals, _TOTALS_SCHEMA).unionByName(changes),
                *GROUP_COLUMNS,
            )
        )
        batch_ids = [*latest.batches, str(batch_id)]
        tables = self._merged(
            [*latest.deltas, deltas_path],
            _digit_sum(len(batch_ids), self._merge_factor),
        )
        self._publish(_Commit(latest.number + 1, batch_ids, tables, [totals_path]))
        return True

    def compact(self) -> None:
        """Compact all deltas to one row per document and version so later batches read less. Totals are unchanged."""
        latest = self._latest()
        self._publish(
            replace(
                latest, number=latest.number + 1, deltas=self._merged(latest.deltas, 1)
            )
        )

    def _merged(self, tables: list[str], max_tables: int) -> list[str]:
        """Merge the newest tables of deltas into one, so that at most ``max_tables`` remain."""
        if len(tables) <= max_tables:
            return tables
        compacted = _aggregate_deltas(
            self._read(tables[max_tables - 1 :], _DELTA_SCHEMA),
            "doc_id",
            *GROUP_COLUMNS,
        )
        return [*tables[: max_tables - 1], self._write(compacted.sort("doc_id"))]

    def _latest(self) -> _Commit:
        commit_files = filesystem.list_children(
            self._spark, f"{self._folder}/commits", "*.json"
        )
        if not commit_files:
            return _Commit()
        return _Commit(
            **json.loads(
                filesystem.read_text(
                    self._spark, f"{self._folder}/commits/{commit_files[-1]}"
                )
            )
        )

    def _publish(self, commit: _Commit) -> None:
        temp_path, commit_path = (
            f"{self._folder}/commits/{name}"
            for name in (uuid.uuid4().hex, f"{commit.number:012}.json")
        )
        if filesystem.exists(self._spark, commit_path):
            raise FileExistsError(
                f"another writer has made {commit_path}; run the batch again"
            )
        filesystem.write_text(self._spark, temp_path, json.dumps(asdict(commit)))
        filesystem.rename(self._spark, temp_path, commit_path)

    def _write(self, df: DataFrame) -> str:
        table = f"tables/{uuid.uuid4().hex}"
        df.write.parquet(f"{self._folder}/{table}")
        return table

    def _read(self, tables: list[str], schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        if not tables:
            return (
                self._spark.range(0)
                .select(*(lit(None).cast(c.dataType).alias(c.name) for c in schema))
                .limit(0)
            )
        paths = [filesystem.escape_glob(f"{self._folder}/{table}") for table in tables]
        return self._spark.read.schema(schema).parquet(*paths)


class TokenTotalsJob(StreamingJob):
    """Updates a :class:`TokenLedger` from a stream of document changes.

    A change has ``doc_id``, ``source``, ``lang``, ``text``, ``is_deleted`` (null is treated as false) and a ``revision``
    number. Batches are applied in arrival order. Within a batch, each document's highest revision is kept, with nulls
    ranked lowest and ties resolved as in :meth:`TokenLedger.commit`. Tokens are counted before any shuffle.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, vocabulary: Vocabulary
    ) -> None:
        super().__init__(spark, output_dir)
        self.ledger = TokenLedger(spark, f"{output_dir}/ledger")
        self._vocabulary = vocabulary

    def handle_batch(self, changes: DataFrame, batch_id: int) -> None:
        revision = coalesce(col("revision").cast("long"), lit(-(1 << 63))).alias(
            "revision"
        )
        is_deleted = coalesce("is_deleted", lit(False)).alias("is_deleted")
        version = lit(self._vocabulary.version).alias("tokenizer_version")
        changes = changes.select(
            "doc_id", "source", "lang", version, revision, is_deleted, "text"
        )
        with workspace(self.spark, "token-changes") as store:
            counts = store(count_tokens(changes, self._vocabulary))
            max_revisions = counts.groupBy("doc_id").agg(
                F.max("revision").alias("revision")
            )
            latest = counts.join(max_revisions, ["doc_id", "revision"], "left_semi")
            self.ledger.commit(
                f"stream-{batch_id}",
                latest.filter(~col("is_deleted")),
                latest.filter("is_deleted"),
            )

    def read(self) -> DataFrame:
        return self.ledger.totals()


def _to_ledger_entries(counts: DataFrame) -> DataFrame:
    measures = [
        coalesce(col(name).cast("long"), lit(0)).alias(name)
        for name in ("n_tokens", "n_bytes")
    ]
    entry = struct(
        *measures,
        *(col(name).cast("string").alias(name) for name in ("source", "lang")),
    )
    keys = col("doc_id").cast("long").alias("doc_id"), coalesce(
        _KEY_COLUMNS[1], lit("")
    ).alias(_KEY_COLUMNS[1])
    deduplicated = (
        counts.filter(col("doc_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max(entry).alias("entry"))
    )
    return deduplicated.select(
        *_KEY_COLUMNS, lit(1).cast("long").alias("n_docs"), "entry.*"
    )


def _digit_sum(number: int, base: int) -> int:
    """Sum the digits of ``number`` in ``base``, which is the table count after tiered compaction of that many batches."""
    return number % base + _digit_sum(number // base, base) if number else 0


def _aggregate_deltas(deltas: DataFrame, *keys: str) -> DataFrame:
    sums = deltas.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in MEASURES))
    return sums.filter(" OR ".join(f"{name} != 0" for name in MEASURES))
