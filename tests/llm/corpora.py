"""Small synthetic corpora and reference implementations for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "x",
    "123 456",
    "É é ñ   𝔘 中文\x00",
    "a\r\na\r\n",
]

# Column names that the operators use for their outputs and intermediate results.
CLASHING_COLUMNS = "node row line lines score length offset words hash mask region component digest kept gone".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions. IDs start at 0 by default."""
    df = table(
        spark,
        "doc_id long, text string",
        zip(range(len(texts)) if ids is None else ids, texts),
    )
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra"))).coalesce(2)


def random_words(
    rng: random.Random, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate ``n_words`` random words from ``alphabet``."""
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random insertions, deletions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in ``text``."""
    return (text or "").translate(_TO_LOWER)


def spaced_words(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def reference_edit_distance(left: Sequence, right: Sequence) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
