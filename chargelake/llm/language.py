"""Language identification with a byte-level recurrent neural network."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, struct, xxhash64

from chargelake.llm.recurrent import PADDING, Network, train
from chargelake.llm.texts import (
    TEXT_INDEX,
    bounds_from_sizes,
    map_texts,
    segment_ids,
    segment_positions,
    text_bytes,
    use_small_batches,
)
from chargelake.sources import filesystem
from chargelake.sources.scratch import materialize

UNDETERMINED = "und"
MAX_TRAINING_DOCS = 8000
EXCERPT_CHARS = 2000

# Texts are split into windows of this many bytes for batched inference, so a long text does not stall the others.
WINDOW_BYTES = 128

# The stride between possible span boundaries, and the context on either side used to label each step.
SPAN_STEP_BYTES = 16
SPAN_CONTEXT_BYTES = 64

_INFERENCE_BATCH_SIZE = 1024
_CHUNK_BYTES = 1 << 22
_TRAINING_WINDOW_BYTES = 40
_TRAINING_BATCH_SIZE = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels in class order. ``network`` is ``None`` if there are no languages."""

    languages: Sequence[str]
    network: Network | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that it can be used to classify unlabelled corpora."""
        if filesystem.exists(spark, path):
            raise FileExistsError(path)
        weights = (
            {name: values.tolist() for name, values in self.network._asdict().items()}
            if self.network
            else {}
        )
        filesystem.write_text(
            spark,
            path,
            json.dumps({"languages": list(self.languages), "weights": weights}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. Its predictions are identical to those of the original."""
        filesystem.require_exists(spark, path, "language model")
        saved = json.loads(filesystem.read_text(spark, path))
        weights = {
            name: np.array(values, np.float32)
            for name, values in saved["weights"].items()
        }
        return cls(tuple(saved["languages"]), Network(**weights) if weights else None)


def fit_language_model(
    docs: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    n_units: int = 8,
    n_steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``, skipping rows with no language or no letters.

    Training uses at most ``max_docs`` documents, taking one excerpt of :data:`EXCERPT_CHARS` characters from anywhere
    in each. Documents are sampled by text hash and balanced across languages, so the model does not depend on row
    order. Eight hidden units per direction are enough for a handful of languages; increase ``n_units`` for more.
    """
    use_small_batches(docs.sparkSession)
    sample = _sample_excerpts(docs.select("text", "lang"), max_docs, seed).toArrow()
    if not len(sample):
        return LanguageModel((), None)

    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    batches = _generate_training_batches(
        sample["excerpt"].combine_chunks().cast(pa.large_string()), classes, rng
    )
    network = train(
        Network.random(n_units, len(languages), rng),
        batches,
        np.linspace(0.04, 0.002, n_steps).tolist(),
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from ``text`` alone by averaging per-byte probabilities over the full text.

    Returns ``doc_id``, ``lang_pred`` (the language with the highest mean probability, with ties broken
    alphabetically), ``score`` (that mean) and ``byte_share`` (the fraction of bytes assigned to that language, which
    is low for mixed-language texts).

    The prediction is ``und``, with a score and share of 0, if the text is null or has no letters, or if the model has
    no languages. Every input row produces one output row, including duplicates and rows with a null id.
    """
    return _with_language(
        docs.select("doc_id", "text"),
        model,
        "lang_pred string, score double, byte_share double",
    )


def detect_language_spans(
    docs: DataFrame, model: LanguageModel, context_bytes: int = SPAN_CONTEXT_BYTES
) -> DataFrame:
    """Segment each text into single-language spans: ``doc_id``, ``start``, ``end``, ``lang_pred``, ``score``.

    Each step of :data:`SPAN_STEP_BYTES` is labelled with the most likely language of the bytes within
    ``context_bytes`` of it (ties are broken alphabetically), so a loanword does not start a new span. Offsets are in
    code points, end exclusive, and the spans cover the full text without gaps. The score is the mean probability
    over the span's bytes.

    No spans are returned if the text is null or has no letters, or if the model has no languages. Duplicate rows and
    rows with a null id are processed normally.
    """
    if context_bytes < 0:
        raise ValueError("the context cannot be negative")
    languages = np.array(model.languages, object)
    network = model.network

    def segment_texts(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
        spans = _compute_spans(network, texts, context_bytes // SPAN_STEP_BYTES)
        return spans | {"lang_pred": languages[spans["label"]]}

    eligible_docs = docs.select("doc_id", "text").filter(
        has_letter("text") & lit(network is not None)
    )
    spans = map_texts(
        eligible_docs,
        segment_texts,
        "start long, end long, lang_pred string, score double",
    )
    return spans.filter(col("end") > col("start"))


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: any) with a score of at least ``min_score``.

    Preserves all columns and requires no shuffle. Texts that are null or have no letters are always dropped. A model
    with no languages cannot classify the remaining rows, so it keeps them all.
    """
    if not model.languages:
        return docs.filter(has_letter("text"))
    rows = docs.select(struct("*").withField("text", lit("")).alias("row"), "text")
    predictions = _with_language(
        rows, model, "text string, lang_pred string, score double"
    )
    is_wanted = col("lang_pred").isin(
        list(model.languages if wanted is None else wanted)
    )
    filtered = predictions.filter(
        is_wanted & (col("score") > 0) & (col("score") >= min_score)
    )
    return filtered.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def has_letter(column_name: str) -> Column:
    """Check whether the column contains a letter in any script. Null input yields null."""
    return col(column_name).rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, max_docs: int, seed: int) -> DataFrame:
    """Sample training excerpts evenly across languages.

    The text hash, scaled by the language's row count, approximates the rank and avoids a per-language sort.
    """
    lang_counts = materialize(docs.groupBy("lang").count(), "language-sizes")
    text_hash = xxhash64("text", lit(seed))
    ranked = docs.join(lang_counts, "lang").withColumn(
        "rank", (text_hash / 2.0**64 + 0.5) * col("count")
    )
    start = pmod(text_hash, greatest(F.length("text") - EXCERPT_CHARS + 1, lit(1))) + 1
    excerpt = col("text").substr(start.cast("int"), lit(EXCERPT_CHARS)).alias("excerpt")
    sampled = ranked.filter((col("rank") <= max_docs) & has_letter("text")).select(
        "rank", "lang", excerpt
    )
    return sampled.distinct().orderBy("rank", "lang").limit(max_docs)


def _with_language(
    docs: DataFrame, model: LanguageModel, output_schema: str
) -> DataFrame:
    languages = np.array([*model.languages, UNDETERMINED], object)
    network = model.network

    def predict_languages(texts: pa.LargeStringArray) -> dict[str, object]:
        labels = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        byte_shares = np.zeros(len(texts))
        eligible = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if network and len(eligible):
            means, label_shares = _pool_predictions(network, texts.take(eligible))
            labels[eligible], scores[eligible] = means.argmax(axis=1), np.minimum(
                means.max(axis=1), 1
            )
            byte_shares[eligible] = label_shares[
                np.arange(len(eligible)), labels[eligible]
            ]
        return {
            "text": texts,
            "lang_pred": languages[labels],
            "score": scores,
            "byte_share": byte_shares,
        }

    return map_texts(docs, predict_languages, output_schema, chunk_bytes=_CHUNK_BYTES)


def _pool_predictions(network: Network, texts: pa.LargeStringArray) -> np.ndarray:
    """Return the mean byte probability and the fraction of bytes with each label, per text and language."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    totals = np.zeros((2, len(texts), len(network.bias)))
    for text_ids, valid_mask, probabilities in _predict_windows(network, data, offsets):
        labels = probabilities == probabilities.max(axis=1, keepdims=True)
        for total, values in zip(totals, (probabilities, labels)):
            np.add.at(
                total,
                text_ids,
                (values * valid_mask[:, None]).sum(axis=0, dtype=np.float32).T,
            )
    return totals / np.diff(offsets)[:, None]


def _compute_spans(
    network: Network, texts: pa.LargeStringArray, radius: int
) -> dict[str, np.ndarray]:
    """Smooth predictions over ``radius`` steps on either side and merge runs with the same ``label`` into spans."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    step_sums = np.concatenate(list(_sum_step_probabilities(network, data, offsets)))
    bounds = bounds_from_sizes(-(-np.diff(offsets) // SPAN_STEP_BYTES))
    text_ids = segment_ids(bounds)
    positions = segment_positions(bounds)
    steps = np.arange(len(step_sums))

    prefix_sums = np.pad(step_sums, ((1, 0), (0, 0))).cumsum(axis=0, dtype=np.float64)
    low = np.maximum(steps - radius, bounds[text_ids])
    high = np.minimum(steps + radius + 1, bounds[text_ids + 1])
    labels = (prefix_sums[high] - prefix_sums[low]).argmax(axis=1)
    run_starts = np.flatnonzero((np.diff(labels, prepend=-1) != 0) | (positions == 0))

    text_starts = offsets[text_ids[run_starts]]
    span_bounds = np.append(
        text_starts + positions[run_starts] * SPAN_STEP_BYTES, len(data)
    )
    char_offsets = bounds_from_sizes((data & 0xC0) != 0x80)
    return {
        TEXT_INDEX: text_ids[run_starts],
        "start": char_offsets[span_bounds[:-1]] - char_offsets[text_starts],
        "end": char_offsets[span_bounds[1:]] - char_offsets[text_starts],
        "label": labels[run_starts],
        "score": np.minimum(
            np.add.reduceat(step_sums[steps, labels], run_starts, dtype=np.float64)
            / np.diff(span_bounds),
            1,
        ),
    }


def _sum_step_probabilities(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the summed probabilities per step and language, in input order."""
    for _, valid_mask, probabilities in _predict_windows(network, data, offsets):
        sums = np.add.reduceat(
            probabilities * valid_mask[:, None],
            np.arange(0, WINDOW_BYTES, SPAN_STEP_BYTES),
        )
        yield sums.transpose(2, 0, 1)[valid_mask[::SPAN_STEP_BYTES].T]


def _predict_windows(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text indices, non-padding mask and per-byte probabilities for each batch of windows."""
    bounds = bounds_from_sizes(-(-np.diff(offsets) // WINDOW_BYTES))
    text_ids = segment_ids(bounds)
    starts = offsets[text_ids] + segment_positions(bounds) * WINDOW_BYTES
    for batch_start in range(0, len(starts), _INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
        windows = _windows(
            data, starts[batch], offsets[text_ids[batch] + 1], WINDOW_BYTES
        )
        yield text_ids[batch], windows != PADDING, network.probabilities(windows)


def _windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PADDING))


def _generate_training_batches(
    texts: pa.LargeStringArray, classes: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows indefinitely, sampling each language with equal probability."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    sizes = np.diff(offsets)
    sampling_weights = sizes / np.bincount(classes, sizes)[classes]
    while True:
        text_ids = rng.choice(
            len(texts),
            _TRAINING_BATCH_SIZE,
            p=sampling_weights / sampling_weights.sum(),
        )
        starts = offsets[text_ids] + rng.integers(sizes[text_ids])
        yield _windows(
            data, starts, offsets[text_ids + 1], _TRAINING_WINDOW_BYTES
        ), classes[text_ids]
