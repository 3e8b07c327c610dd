"""Line-first cleaning: judge every line, drop the failures, then judge what is left.

Everything here is column expressions, so whole texts stay in the JVM and nothing is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import SPACE_PATTERN, words

SYMBOLS = "#*$%&|<>"
#: Phrases of site furniture; a line is dropped if a fifth of its words or more are in such phrases.
BOILERPLATE = (
    "javascript", "terms of use", "terms of service", "privacy policy", "cookie policy", "use of cookies",
    "all rights reserved", "lorem ipsum", "click here", "sign in", "log in", "skip to content",
)
BOILERPLATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])"
#: Words per window when looking for repeated passages within a text.
WINDOW = 8


def repeated_words(tokens: Column, hashes: Column, n: int = WINDOW) -> tuple[Column, Column]:
    """Expressions for hashes of all ``n``-word windows of ``tokens``, and for the places
    (sorted) of those windows in ``hashes`` that occur more than once."""
    starts = F.sequence(F.lit(1), F.size(tokens) - (n - 1))
    windows = F.when(F.size(tokens) >= n, F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, n))))
    return windows, F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))


def line_failure(line: Column) -> Column:
    """Why a line with words fails, or null: ``symbols``, ``punctuation``, ``navigation`` or
    ``boilerplate``."""
    n = F.size(words(line))
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    marks = F.regexp_count(line, F.lit(r"[!?.,;:]{2,}"))
    phrases = F.regexp_extract_all(F.lower(line), F.lit(BOILERPLATE_PATTERN), F.lit(0))
    return (
        F.when(symbols * 10 > n, "symbols")
        .when((marks >= 3) & (marks * 5 > n), "punctuation")
        .when((n <= 3) & ~line.rlike(r"[\p{L}\p{N}][^\p{L}\p{N}]*[.!?:;][\"')\]]*[\x20\x09-\x0D]*$"), "navigation")
        .when((F.size(phrases) > 0) & (F.size(words(F.array_join(phrases, " "))) * 5 >= n), "boilerplate")
    )


def clean_lines(docs: DataFrame, min_words: int = 20, most_repeated: float = 0.3, most_lost: float = 0.3) -> DataFrame:
    """Counts, verdict and cleaned text of each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``lost_words`` and ``cleaned_text``.
    A line fails by ``line_failure`` or when it repeats an earlier line of its document.
    A document is dropped when it has under ``min_words`` words, when more than
    ``most_repeated`` of them lie in repeated eight-word windows, or when the failed lines
    held more than ``most_lost`` of them.  A null text counts as empty: it has no words and
    is not kept.  Repeated rows are judged alike.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("tokens", words(F.col("text")))
    rows = rows.withColumn("n_words", F.size("tokens").cast("long"))
    windows, ordered = repeated_words(F.col("tokens"), F.col("windows"))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    rows = rows.select(
        "doc_id", "text", "n_words",
        F.length(F.regexp_replace("text", SPACE_PATTERN, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), has_word).alias("lines"),
        windows.alias("windows"),
    )
    rows = rows.withColumn("distinct_lines", F.array_distinct("lines"))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("ordered", F.when(repeats, ordered)).drop("windows")

    same = lambda x, other: F.coalesce(F.get(F.col("ordered"), other)["h"] == x["h"], F.lit(False))
    twice = F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1))
    rows = rows.withColumn("places", F.array_sort(F.transform(twice, lambda x: x["i"]))).drop("ordered")
    reach = F.transform("places", lambda p, i: F.coalesce(F.least(F.lit(WINDOW), F.get(F.col("places"), i + 1) - p), F.lit(WINDOW)))
    covered = F.aggregate(reach, F.lit(0), lambda a, b: a + b)
    good = F.filter("distinct_lines", lambda line: line_failure(line).isNull())
    rows = rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size("distinct_lines")).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(good, "\n").alias("cleaned_text"),
    )
    rows = rows.withColumn("lost_words", F.col("n_words") - F.size(words(F.col("cleaned_text"))))
    failed = (F.col("n_words") < min_words) | (
        F.col("n_repeat_words") * 100 > round(most_repeated * 100) * F.col("n_words")
    )
    rows = rows.withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & (F.col("lost_words") <= most_lost * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        kept.alias("kept"), "lost_words", "cleaned_text",
    )
