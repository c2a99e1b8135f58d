"""Tests for detecting verbatim and re-parameterised benchmark leaks. All questions are synthetic."""

import random
import re

import pytest

from chargelake.llm import decontamination
from tests.builders import table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_words

QUESTION_TEMPLATE = "{} walks {} {} to meet {} and buys {} ripe apples. If {} gives {} of them to {}, how many does {} keep?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "Ann", 12, "Tom", "five", "Ann", "he"
)


def make_benchmark_df(spark, *texts):
    return table(spark, "item_id long, text string", enumerate(texts))


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, decontamination.MAX_BROADCAST_BYTES]
)
def test_detects_changed_values_when_slots_are_consistent(spark, max_broadcast_bytes):
    variant = QUESTION_TEMPLATE.format(
        "Zoë", "1,200.5", "km", "Raj", 7, "Zoë", 7, "Raj", "she"
    )
    texts = [
        f"Exercise:\n{BENCHMARK_ITEM}",
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.title().replace(" ", "\n"),
        variant,
        f"{variant} {variant.replace('Raj', 'Lee')}",
        QUESTION_TEMPLATE.format("Zoë", 4, "km", "Raj", 7, "Kim", 2, "Lee", "she"),
        QUESTION_TEMPLATE.format("Zoë", 4, "km", "Zoë", 7, "Zoë", 2, "Zoë", "she"),
        "Tom walks 3 miles to school, and Ann buys 12 ripe apples.",
    ]
    matches_df = decontamination.find_benchmark_matches(
        documents(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEM, BENCHMARK_ITEM, None, "Tom"),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow", plan)
    assert re.search(
        r"Join \[hash#\w+\], \[hash#\w+\]", plan
    ), "windows must be joined by their hash alone"
    plan_below_join = plan[plan.index("Join [hash#") :].partition("\n")[2]
    assert ("slice(" in plan_below_join) == (
        max_broadcast_bytes == 0
    ), "windows are cut out early only for a shuffle"
    expected = [
        (doc_id, 0, 1.0, n_changed) for doc_id, n_changed in enumerate([0, 0, 0, 8, 8])
    ]
    assert_same_rows(matches_df.drop("n_windows"), expected)


def test_ngram_overlap_matches_brute_force(spark):
    rng = random.Random(12)
    items, texts = (
        [rng.choices(["xa", "xb"], k=rng.randint(0, 30)) for _ in range(n)]
        for n in (8, 30)
    )

    def get_ngrams(words):
        return {tuple(words[start : start + 8]) for start in range(len(words) - 7)}

    expected = [
        (doc_id, item_id, len(overlap), len(overlap) / len(get_ngrams(item)), 0)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (overlap := get_ngrams(text) & get_ngrams(item))
    ]
    docs_df = documents(spark, list(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(spark, *map(" ".join, items))
    assert_same_rows(
        decontamination.find_benchmark_matches(docs_df, benchmark_df), expected
    )


def test_drops_only_documents_containing_benchmark_passages(spark):
    rng = random.Random(13)
    item = random_words(rng, 60, "xyz")
    short_item = random_words(rng, 8, "xyz")
    contaminated = [
        item[20:33],
        short_item,
        random_words(rng, 200_000) + item,
        item[20:33],
    ]
    clean = [
        " ".join(item[20:32]),
        "9 8 7 6 5 4 3 2 1 0 9 8 7 6",
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
    ]
    docs_df = documents(
        spark,
        [*map(" ".join, contaminated), *clean],
        [-1, -2, -3, -1, *range(len(clean) - 2), 99, 99],
    )
    benchmark_df = make_benchmark_df(
        spark,
        " ".join(item),
        " ".join(short_item),
        "1 2 3 4 5 6 7 8 9 10 11 12 13 14",
        "",
    )

    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        docs_df.where("doc_id >= 0"),
    )
    assert (
        decontamination.drop_contaminated(docs_df, make_benchmark_df(spark)).count()
        == docs_df.count()
    )


def test_detects_verbatim_passage_despite_inconsistent_slots(spark):
    template = "A baker has {} trays and {} ovens. " + " ".join(
        random_words(random.Random(15), 20, "xyz")
    )
    docs_df = documents(spark, [template.format(4, 7)])
    benchmark_df = make_benchmark_df(spark, template.format(3, 3))
    assert collect_rows(decontamination.find_leaks(docs_df, benchmark_df)) == [
        (0, 0, 14, 14 / 21, 0)
    ]


def test_multipart_number_counts_as_one_slot(spark):
    numbers = ["twenty-five", "Ninety one", "3/4", "10:30"]
    texts = [
        QUESTION_TEMPLATE.format(
            "Tom", number, "miles", "Ann", number, "Tom", number, "Ann", "he"
        )
        for number in numbers
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, texts), make_benchmark_df(spark, BENCHMARK_ITEM)
    )
    assert_same_rows(
        leaks_df.drop("n_windows"),
        [(doc_id, 0, 1.0, 3) for doc_id in range(len(numbers))],
    )


def test_multiword_name_counts_as_one_slot(spark):
    texts = [
        QUESTION_TEMPLATE.format(
            name_a, 3, "miles", name_b, 12, name_a, "five", name_b, "he"
        )
        + " Next Question"
        for name_a, name_b in [("Mary Ann", "Jean-Luc"), ("Ana Sofía Ruiz", "Lee")]
    ]
    leaks_df = decontamination.find_leaks(
        documents(spark, texts), make_benchmark_df(spark, BENCHMARK_ITEM)
    )
    assert_same_rows(leaks_df.drop("n_windows"), [(0, 0, 1.0, 4), (1, 0, 1.0, 4)])

    leaks_df = decontamination.find_leaks(
        documents(spark, [BENCHMARK_ITEM, texts[0].lower()]),
        make_benchmark_df(spark, texts[0]),
    )
    assert_same_rows(leaks_df.select("doc_id", "n_changed_slots"), [(0, 4), (1, 0)])
