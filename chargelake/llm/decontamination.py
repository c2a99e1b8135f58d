"""Finding benchmark items in a corpus, also where their numbers, names and units were changed.

All of it is DataFrame operations: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    lower,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from chargelake.sources.scratch import materialize

WINDOW = 8
MIN_PASSAGE_WORDS = 13
MIN_COVERAGE = 0.5
MIN_CONSISTENCY = 0.9
MAX_BROADCAST_BYTES = 64 << 20

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Numbers that questions spell out.
_ONES = "one two three four five six seven eight nine".split()
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_COMPOUNDS = [f"{tens} {ones}" for tens in _TENS for ones in _ONES]
NUMBER_WORDS = [
    "zero",
    *_ONES,
    *_TEENS,
    *_TENS,
    *_COMPOUNDS,
    "hundred",
    "thousand",
    "million",
]

# Units of length, mass, volume, time, money, energy and other measures.
UNITS = """mm cm km meter meters metre metres centimeters kilometer kilometers kilometres inch inches foot feet yard
    yards mile miles mg kg gram grams kilogram kilograms ton tons ounce ounces pound pounds lb lbs
    ml liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    $ € £ ¥ cent cents dollar dollars euro euros yen watts kw kwh joules calories volts
    % percent degrees mph kph""".split()

# Words that have a capital only because they open a sentence.
SENTENCE_OPENERS = """a after all an and as at before but by calculate compute determine do does during each every find
    for from given he her his how i if in is it its let no not now of on she so suppose that the their then there these
    they this to we what when where which while who why with you""".split()

# A changed name takes its pronouns with it.
PRONOUNS = "he she him her his hers".split()

_AFTER_DIGITS = chr(ord("9") + 1)

# A value is one token also where it has several parts, as in Mary Ann, twenty-five, 1,200.5, 3/4 and 10:30.
_WORD_END = r"(?![\p{L}\p{M}])"
_NON_NAME_WORDS = "|".join(SENTENCE_OPENERS + _ONES + _TEENS + _TENS)
_NAME_PART = rf"(?=\p{{Lu}}\p{{M}}*\p{{Ll}})(?!(?i:{_NON_NAME_WORDS}){_WORD_END})[\p{{L}}\p{{M}}]++"
_ONES_AFTER_TENS = (
    rf"(?i:(?<=y)(?<=\b(?:{'|'.join(_TENS)}))[\s-](?:{'|'.join(_ONES)}){_WORD_END})"
)
_TOKEN = "|".join(
    [
        rf"(?=\p{{Lu}}[\p{{L}}\p{{M}}]++[ -]\p{{Lu}}){_NAME_PART}(?:[ -]{_NAME_PART}){{1,3}}",
        rf"\p{{L}}[\p{{L}}\p{{M}}]*+{_ONES_AFTER_TENS}?+",
        r"\p{N}++(?:[.,/:]\p{N}++){0,8}",
        "[$€£¥%]",
    ]
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_consistency: float = MIN_CONSISTENCY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """One row for each document and item of ``benchmark`` (``item_id``, ``text``) that share a template window.

    A template is a text's words in lower case, with a typed placeholder for each number, unit and name. Each text is
    read in two views, as its template and word for word, and every run of ``window`` words is hashed and joined.
    Windows of one view that place the item at the same spot of the document form an alignment. It counts only if its
    slots are consistent: one value of the item is always replaced by the same value, and different names by different
    names. ``min_consistency`` is the share of the slots that must be. The word-for-word view has no slots, so a
    verbatim passage counts in any case of letters, and whatever was changed around it.

    Returns ``doc_id``, ``item_id``, the item's different windows that the better view found (``n_windows``) and their
    share (``coverage``), and ``n_changed_slots``, the most values that one alignment has replaced.

    A null text, a text shorter than ``window`` and a row with a null ``doc_id`` match nothing. Repeated rows count
    once, and items with the same words count as that with the smallest id. The items' windows are broadcast if they
    take at most ``max_broadcast_bytes``, and are joined by a shuffle otherwise.
    """
    index = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    row_bytes = 64 + 48 * window + 2 * octet_length(array_join("item_words", ""))
    windows = _windows(
        docs.select("doc_id", "text").filter(col("doc_id").isNotNull()), window
    )
    # Looked up in place, only the windows that match are cut out of their text. A shuffle needs all cut beforehand.
    if (index.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes:
        hits = _slice_windows(windows.join(broadcast(index), "hash"), window)
    else:
        hits = _slice_windows(windows, window).join(index, "hash")

    # A bare equality would become a second join key.
    hits = hits.filter("coalesce(template = item_template, false)")
    places = sequence("item_at", col("item_at") + window - 1)
    pairs = arrays_zip(
        places, col("item_template").alias("kind"), "item_words", "words"
    )
    slots = F.filter(pairs, lambda pair: pair["kind"].isin(NUMBER, NAME, UNIT))

    item = ["doc_id", "item_key", "item_id", "item_windows"]
    alignments = hits.groupBy(*item, "is_general", col("at") - col("item_at")).agg(
        collect_set("item_at").alias("found"),
        array_distinct(flatten(collect_set(slots))).alias("slots"),
    )
    consistent = alignments.filter(
        _count_substitution_conflicts(col("slots"))
        <= size("slots") * (1 - min_consistency) + 1e-9
    )

    def n_found(in_view: Column) -> Column:
        return size(
            array_distinct(flatten(collect_set(when(in_view, sort_array("found")))))
        )

    matches = consistent.groupBy(*item).agg(
        greatest(n_found(col("is_general")), n_found(~col("is_general")))
        .cast("long")
        .alias("n_windows"),
        F.max(
            size(F.filter("slots", lambda slot: slot["item_words"] != slot["words"]))
        ).alias("n_changed_slots"),
    )
    coverage = least(col("n_windows") / col("item_windows"), lit(1.0))
    return matches.select(
        "doc_id", "item_id", "n_windows", coverage.alias("coverage"), "n_changed_slots"
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_PASSAGE_WORDS,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """The rows of :func:`benchmark_matches` that are more than a shared phrase.

    A leak has at least as many windows as a passage of ``min_words``, or ``min_coverage`` of a short item.
    """
    is_leak = (col("n_windows") > min_words - WINDOW) | (
        col("coverage") >= min_coverage
    )
    return find_benchmark_matches(docs, benchmark).filter(is_leak)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the rows, with all their columns, of the documents in which :func:`find_leaks` finds nothing."""
    leaking = materialize(
        find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents"
    )
    return docs.join(leaking, "doc_id", "left_anti").to(docs.schema)


def _to_template_token(token: Column, word: Column) -> Column:
    # Only a token with a capital can be a name, which spares most of them the pattern.
    is_name = (
        (token != word)
        & ~word.isin(SENTENCE_OPENERS)
        & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
    )
    listed = (
        when(word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .otherwise("<pronoun>")
    )
    return (
        when(word.isin(NUMBER_WORDS + UNITS + PRONOUNS), listed)
        .when((word < _AFTER_DIGITS) & (word >= "0"), NUMBER)
        .when(is_name, NAME)
        .otherwise(word)
    )


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """Replace ``text`` by the ``hash`` and ``at`` of each window, with its whole view's ``words`` and ``template``."""
    keys = [name for name in rows.columns if name != "text"]

    def once(value: Column) -> Column:
        """Coming from a generator, a value is worked out once per text and not once per use."""
        return explode(array(value))

    def view(is_general: bool, words: str, template: Column) -> Column:
        return struct(
            lit(is_general).alias("is_general"),
            col(words).alias("words"),
            template.alias("template"),
        )

    texts = (
        rows.select(*keys, once(_tokenize("text")).alias("tokens"))
        .withColumn(
            "lowered",
            once(regexp_replace(lower(array_join("tokens", ";")), r"[\s-]", " ")),
        )
        .withColumn("values", once(split("lowered", ";")))
        .withColumn(
            "plain",
            once(
                expr(
                    "if(contains(lowered, ' '), split(replace(lowered, ' ', ';'), ';'), values)"
                )
            ),
        )
    )
    views = view(False, "plain", col("plain")), view(
        True, "values", zip_with("tokens", "values", _to_template_token)
    )
    viewed = texts.select(*keys, inline(array(*views))).filter(size("words") >= window)
    starts = viewed.withColumn("at", explode(sequence(lit(0), size("words") - window)))
    content = (col("template")[col("at") + step] for step in range(window))
    return starts.withColumn("hash", xxhash64("is_general", *content))


def _slice_windows(windows: DataFrame, window: int) -> DataFrame:
    return windows.withColumns(
        {
            column: F.slice(column, col("at") + 1, window)
            for column in ("words", "template")
        }
    )


def _tokenize(text: str) -> Column:
    return regexp_extract_all(text, lit(_TOKEN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The first occurrence of each window in each item. Templates that are mostly slots are left out."""
    items = benchmark.groupBy(
        md5(array_join(_tokenize("text"), " ")).alias("item_key")
    ).agg(F.min("item_id").alias("item_id"), F.min("text").alias("text"))
    n_slots = size(F.filter("template", lambda word: word.isin(NUMBER, NAME, UNIT)))
    telling = _slice_windows(_windows(items, window), window).filter(
        ~col("is_general") | (4 * n_slots < 3 * window)
    )
    occurrence = row_number().over(Window.partitionBy("item_key", "hash").orderBy("at"))
    return (
        telling.withColumn("occurrence", occurrence)
        .filter("occurrence = 1")
        .select(
            "hash",
            "item_key",
            "item_id",
            count_if(~col("is_general"))
            .over(Window.partitionBy("item_key"))
            .alias("item_windows"),
            *(col(name).alias(f"item_{name}") for name in ("at", "words", "template")),
        )
    )


def _count_substitution_conflicts(slots: Column) -> Column:
    """How many replacements are a second one for the same value, or give a name that another name was given."""

    def surplus(some: Column, side: str) -> Column:
        replacements = array_distinct(
            transform(some, lambda slot: array(slot["item_words"], slot["words"]))
        )
        return size(replacements) - size(array_distinct(some[side]))

    return surplus(slots, "item_words") + surplus(
        F.filter(slots, lambda slot: slot["kind"] == NAME), "words"
    )
