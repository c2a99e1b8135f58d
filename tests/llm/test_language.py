"""Tests for recurrent network gradients and language identification on held-out text."""

import random

import numpy as np
import pytest

from chargelake.llm import language
from chargelake.llm.recurrent import PADDING, Network
from tests.builders import table
from tests.compare import collect_rows
from tests.llm.corpora import documents, random_words

# Two synthetic languages use the same letters in a different order, so byte unigrams cannot distinguish them.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "greek": "αβγδ"}


def generate_text(lang, n_words, seed=0):
    return " ".join(random_words(random.Random(seed), n_words, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(lang, 20, seed), lang)
        for seed, lang in enumerate(["up"] * 200 + ["down", "greek"] * 5, start=1)
    ]
    return table(
        spark,
        "text string, lang string",
        [*rows, (None, "void"), ("12", "void"), ("abc", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_language_model(labelled, max_docs=15)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(param.astype(np.float64) for param in Network.random(3, 2, rng))
    )
    windows = np.array([[1, 2, 0, 1, 2], [2, 2, 1, PADDING, PADDING]]).T
    labels = np.array([0, 1])
    loss, gradients = network.gradients(windows, labels)
    for name, gradient in gradients._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-7
        perturbed_loss, _ = network._replace(
            **{name: getattr(network, name) + step}
        ).gradients(windows, labels)
        assert perturbed_loss - loss == pytest.approx((gradient * step).sum(), rel=1e-3)
    assert network.probabilities(windows)[:3, :, 1] == pytest.approx(
        network.probabilities(windows[:3, 1:])[:, :, 0]
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    mixed_text = f"{generate_text('up', 30_000)} {generate_text('down', 70_000)}"
    texts = [
        *(generate_text(lang, 5) for lang in SYLLABLES),
        generate_text("greek", 5).upper(),
        mixed_text,
        None,
        "",
        "1 + 2\n",
    ]
    rows = language.identify_languages(documents(spark, texts), model).collect()

    assert [row.lang_pred for row in rows] == [
        "up",
        "down",
        "greek",
        "greek",
        "down",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in rows] == pytest.approx(
        [1, 1, 1, 1, 0.7, 0, 0, 0], abs=0.06
    )
    assert rows[4].byte_share == pytest.approx(0.7, abs=0.02)


def test_training_is_independent_of_row_order(labelled, model):
    retrained = language.fit_language_model(labelled.repartition(3), max_docs=15)
    assert retrained.languages == ("down", "greek", "up") and all(
        map(np.array_equal, retrained.network, model.network)
    )


def test_filter_keeps_high_confidence_documents_and_preserves_columns(
    spark, model, labelled
):
    docs_df = documents(
        spark,
        [
            generate_text("up", 9),
            generate_text("down", 9),
            generate_text("up", 9) + generate_text("down", 9),
            None,
            "1",
        ],
    )
    assert (
        collect_rows(language.filter_languages(docs_df, model, min_score=0.8))
        == collect_rows(docs_df)[:2]
    )
    assert (
        collect_rows(
            language.filter_languages(docs_df, model, min_score=0.8, wanted=["down"])
        )
        == collect_rows(docs_df)[1:2]
    )

    untrained = language.fit_language_model(labelled.filter("lang IS NULL"))
    assert (
        collect_rows(language.filter_languages(docs_df, untrained))
        == collect_rows(docs_df)[:3]
    )
    assert {
        row.lang_pred
        for row in language.identify_languages(docs_df, untrained).collect()
    } == {"und"}


def test_spans_align_with_language_boundaries(spark, model):
    segments = {
        lang: generate_text(lang, n_words) + " "
        for lang, n_words in [("greek", 60), ("up", 20_000), ("down", 30)]
    }
    loanword_text = f"{generate_text('up', 30)} αβγ {generate_text('up', 30)}"
    docs_df = documents(
        spark,
        ["".join(segments.values()), loanword_text, "α", "α", None, "", "12"],
        [0, 1, None, None, 4, 5, 6],
    )
    spans = language.detect_language_spans(docs_df, model).collect()

    mixed_spans = [span for span in spans if span.doc_id == 0]
    expected_ends = np.cumsum([len(segment) for segment in segments.values()])
    assert [span.lang_pred for span in mixed_spans] == list(segments) and min(
        span.score for span in mixed_spans
    ) > 0.8
    assert [span.end for span in mixed_spans] == pytest.approx(
        expected_ends, abs=language.SPAN_STEP_BYTES
    )
    assert [0, *(span.end for span in mixed_spans)] == [
        *(span.start for span in mixed_spans),
        expected_ends[-1],
    ]
    assert [span[:4] for span in spans[3:]] == [
        (1, 0, len(loanword_text), "up"),
        *[(None, 0, 1, "greek")] * 2,
    ]

    assert language.detect_language_spans(docs_df.limit(0), model).isEmpty()
    assert language.detect_language_spans(
        docs_df, language.LanguageModel((), None)
    ).isEmpty()


def test_model_save_load_round_trip(spark, model, tmp_path):
    trained_path = str(tmp_path / "trained.json")
    untrained_path = str(tmp_path / "untrained.json")
    model.save(spark, trained_path)
    loaded = language.LanguageModel.load(spark, trained_path)
    assert loaded.languages == model.languages and all(
        map(np.array_equal, loaded.network, model.network)
    )

    language.LanguageModel((), None).save(spark, untrained_path)
    assert language.LanguageModel.load(spark, untrained_path) == language.LanguageModel(
        (), None
    )
    with pytest.raises(FileExistsError):
        model.save(spark, untrained_path)
