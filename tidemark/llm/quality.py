"""Line-first cleaning of documents.

Every line is judged on its own by a few rules about punctuation, navigation and
boilerplate. Failing lines go; a document that loses too large a part of its text
this way goes as a whole. Base counts of the whole text (repeated passages, words,
symbols) reject what no line shows.

Everything is a column expression: no shuffle, no Python on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import bind, free_name, pieces, words
from tidemark.operators.quality import materialize_columns

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Phrases, in lower case, that mark a line of page furniture.
BOILERPLATE = (
    "accept cookies",
    "all rights reserved",
    "click here",
    "enable javascript",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)


@dataclass(frozen=True)
class LineRules:
    """Thresholds of the line and document rules."""

    #: Symbols, exclamation marks or separators per word from which a line fails.
    marks_per_word: float = 0.3
    #: Words that a line needs before its wording can count as monotonous.
    monotonous_from: int = 10
    #: A line with fewer different words than this share of its words fails.
    least_different: float = 0.25
    #: A line fails if it has a phrase of boilerplate for every so many words; a longer text may mention one.
    words_per_phrase: int = 15
    #: A document goes if it loses more than this share of its characters.
    most_lost: float = 0.5
    #: Base rules: the fewest words, and the most per cent of words in repeated windows.
    least_words: int = 20
    most_repeated_percent: int = 30
    #: Words in a window that is looked for again in the same text.
    window: int = 8


def _count(text: Column, pattern: str) -> Column:
    """How many characters of the text the class ``[pattern]`` has; most texts have none."""
    return F.when(
        text.rlike(f"[{pattern}]"), F.length(F.regexp_replace(text, f"[^{pattern}]+", ""))
    ).otherwise(F.lit(0))


def line_fails(line: Column, rules: LineRules = LineRules()) -> Column:
    """Whether a line breaks a punctuation, navigation or boilerplate rule.

    A blank line never fails: it holds no text that could be lost.
    """

    def judged(w: Column) -> Column:
        n_words = F.size(w)
        marked = _count(line, SYMBOLS + "!") >= rules.marks_per_word * n_words
        monotonous = (n_words >= rules.monotonous_from) & (
            F.size(F.array_distinct(w)) < rules.least_different * n_words
        )
        phrases = "(?i)" + "|".join(BOILERPLATE)
        boilerplate = line.rlike(phrases) & (n_words <= rules.words_per_phrase * F.regexp_count(line, F.lit(phrases)))
        return (n_words > 0) & (marked | monotonous | boilerplate)

    wordless = line.rlike("[^ \\t-\\r]") & ~line.rlike("[\\p{L}\\p{N}]")
    return wordless | bind(words(line), judged)


def _covered(starts: Column, width: int) -> Column:
    """How many positions the windows at the given ascending starts cover."""
    step = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, start: F.struct(
            (start + width).alias("end"),
            (acc["n"] + width - F.greatest(acc["end"] - start, F.lit(0))).alias("n"),
        ),
    )
    return step["n"]


def repeated_words(text_words: Column, width: int) -> Column:
    """Number of words inside windows of ``width`` words that the text holds twice or more."""

    def windows(hashes: Column, offsets: list[int]) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        return F.transform(
            starts, lambda _, i: F.xxhash64(*(F.get(hashes, i + k) for k in offsets))
        )

    def repeats(w: Column) -> Column:
        return F.size(F.array_distinct(w)) < F.size(w)

    def covered(w: Column) -> Column:
        # Equal windows are neighbours once sorted; their places are then put back in order.
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        starts = bind(
            placed,
            lambda s: F.filter(
                s,
                lambda x, i: F.coalesce(x["w"] == F.get(s, i - 1)["w"], F.lit(False))
                | F.coalesce(x["w"] == F.get(s, i + 1)["w"], F.lit(False)),
            ),
        )
        return _covered(F.sort_array(F.transform(starts, lambda x: x["i"])), width)

    # Few texts repeat a window. Where every other word of the windows already tells them
    # apart, the whole windows need no look.
    def counted(hashes: Column) -> Column:
        return F.when(
            repeats(windows(hashes, list(range(0, width, 2)))),
            bind(
                windows(hashes, list(range(width))),
                lambda w: F.when(repeats(w), covered(w)).otherwise(F.lit(0)),
            ),
        ).otherwise(F.lit(0))

    return bind(F.transform(text_words, lambda w: F.xxhash64(w)), counted)


def assess(text: Column, rules: LineRules = LineRules()) -> Column:
    """Measures, verdict and cleaned form of a text, as one struct.

    Null counts as empty text. ``whole`` says that removing the failing lines leaves
    enough of the text, ``cleaned`` is the text without them.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(cut: Column) -> Column:
        return bind(
            F.array_remove(cut, ""),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                (F.length(text) - (F.size(cut) - 1)).cast("long").alias("word_chars"),
                repeated_words(w, rules.window).cast("long").alias("n_repeat_words"),
            ),
        )

    def by_line(lines: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike("[^ \\t-\\r]"))
        duplicates = bind(worded, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        cleaned = F.array_join(F.filter(lines, lambda line: ~line_fails(line, rules)), "\n")
        return F.struct(duplicates.cast("long").alias("n_dup_lines"), cleaned.alias("cleaned"))

    return F.struct(
        bind(pieces(text), measured).alias("words"),
        _count(text, SYMBOLS).cast("long").alias("n_symbols"),
        bind(F.split(text, "\n"), by_line).alias("lines"),
    )


def _judged(documents: DataFrame, name: str, rules: LineRules) -> tuple[DataFrame, dict[str, Column]]:
    """The documents with their assessment in column ``name``, and its parts by name."""
    judged = documents.withColumn(name, assess(F.col("text"), rules))
    got = F.col(name)
    parts = {
        "n_words": got["words"]["n_words"],
        "word_chars": got["words"]["word_chars"],
        "n_symbols": got["n_symbols"],
        "n_dup_lines": got["lines"]["n_dup_lines"],
        "n_repeat_words": got["words"]["n_repeat_words"],
        "cleaned": got["lines"]["cleaned"],
    }
    parts["base_failed"] = (parts["n_words"] < rules.least_words) | (
        100 * parts["n_repeat_words"] > rules.most_repeated_percent * parts["n_words"]
    )
    chars = F.length(F.coalesce("text", F.lit("")))
    whole = chars - F.length(parts["cleaned"]) <= rules.most_lost * chars
    parts["kept"] = ~parts["base_failed"] & whole
    return judged, parts


def measure_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: doc_id, the measures, ``base_failed`` and ``kept``.

    Rows stand for themselves: repeated rows give repeated results, a null id stays
    null, an empty table gives an empty result. Other columns are left out.
    """
    judged, parts = _judged(documents.select("doc_id", "text"), "assessed", rules)
    parts.pop("cleaned")
    return judged.select("doc_id", *(part.alias(name) for name, part in parts.items()))


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents worth keeping, without their failing lines; columns as given."""
    name = free_name(documents, "assessed")
    judged, parts = _judged(documents, name, rules)
    # Else the filter would assess every text a second time.
    return materialize_columns(judged).where(parts["kept"]).withColumn("text", parts["cleaned"]).drop(name)
