"""Per-document text statistics as DataFrame expressions.

Words are runs of characters other than space and U+0009 to U+000D.  A null text
counts as empty.  Everything runs inside the JVM on one row at a time, so a very
long text costs memory in proportion to its own length only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.frames import evaluate_once

WHITE_SPACE = " \t\n\u000b\f\r"
SYMBOLS = "[#*$%&|<>]"
#: Words in a window that is checked for repetition.
WINDOW = 3


def bound_to(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body refers to it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array for a null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _words_in_repeated_windows(windows: Column, in_order: Column) -> Column:
    """Words inside windows that occur twice or more.

    ``windows`` holds one hash per start, ``in_order`` the same hashes sorted.  Starts of
    repeated windows are found by sorting (hash, start); where only a few hashes repeat,
    the other windows are left out of that sort.
    """
    repeated = F.array_distinct(F.filter(in_order, lambda h, k: h == F.get(in_order, k + 1)))
    pairs = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    candidates = bound_to(repeated, lambda few: F.when(
        F.size(few) <= 32, F.filter(pairs, lambda x: F.array_contains(few, x["h"]))).otherwise(pairs))
    starts = bound_to(F.sort_array(candidates), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"])),
        lambda x: x["i"])))
    # Windows overlap: each start adds only the words that the previous window did not reach.
    covered = F.aggregate(
        starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
        lambda a: a["n"])
    return F.when(F.size(F.array_distinct(in_order)) < F.size(in_order), covered).otherwise(0)


def with_text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns plus counts over the whole text, all bigint.

    n_words; word_chars (code points in words); n_symbols (characters of ``SYMBOLS``);
    n_lines (lines with a word); n_dup_lines (those equal to an earlier line);
    n_repeat_words (words in three-word windows found twice or more, first included);
    n_upper (A-Z); n_distinct_windows.  Windows are compared by 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    parsed = evaluate_once(docs.select(
        *keep, words_of(F.col(text)).alias("_words"), lines.alias("_lines"),
        F.regexp_count(body, F.lit(SYMBOLS)).alias("n_symbols"), F.regexp_count(body, F.lit("[A-Z]")).alias("n_upper")))
    per_start = F.transform("_words", lambda x, i: F.xxhash64(x, *[F.get(F.col("_words"), i + k) for k in range(1, WINDOW)]))
    windows = F.slice(per_start, F.lit(1), F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)))
    counted = evaluate_once(parsed.select(
        *keep, "n_symbols", "n_upper", windows.alias("_windows"),
        F.size("_words").alias("n_words"),
        F.char_length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines")))
    sorted_once = evaluate_once(counted.withColumn("_sorted", F.sort_array("_windows")))
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_upper"]
    return sorted_once.select(
        *keep, *[F.col(c).cast("long").alias(c) for c in counts],
        _words_in_repeated_windows(F.col("_windows"), F.col("_sorted")).cast("long").alias("n_repeat_words"),
        F.size(F.array_distinct("_windows")).cast("long").alias("n_distinct_windows"))
