"""Line-first quality rules, in DataFrame expressions only.

Every line is judged by itself: symbol noise, shouting, navigation bars,
boilerplate and one word over and over fail it.  Failing lines are removed,
and a document that loses too much of its text goes as a whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words.
BLANKS = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

#: A line with one of these phrases is site furniture or a licence notice, not prose.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "sign up for our newsletter",
    "terms of service",
    "terms of use",
)

#: Words around which a menu is built; a short line of nothing else is navigation.
NAVIGATION = ("home", "about", "contact", "login", "log in", "sign up", "sign in", "menu", "search", "next", "previous")

#: A document must keep at least this share of its characters in words.
KEPT_SHARE = 0.5


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, BLANKS + "+"), lambda word: word != "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a window of three words that the text has twice or more.

    Windows are sorted by a 64-bit hash with their positions, so equal ones
    are neighbours and a text of nothing but repeats takes no longer than
    another.
    """
    windows = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def positions(hashes: Column) -> Column:
        return let(
            F.sort_array(F.transform(hashes, lambda window, i: F.struct(window.alias("window"), i.alias("at")))),
            lambda ordered: covered(
                F.filter(
                    ordered,
                    lambda own, i: (own["window"] == F.get(ordered, i + 1)["window"])
                    | (own["window"] == F.get(ordered, i - 1)["window"]),
                )
            ),
        )

    def covered(repeated: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.transform(repeated, lambda own: F.array(own["at"], own["at"] + 1, own["at"] + 2))))
        )

    return let(
        windows,
        lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(positions(hashes)),
    )


def line_passes(line: Column) -> Column:
    """Whether one line reads as prose."""
    n_chars = F.length(F.regexp_replace(line, BLANKS + "+", ""))

    def reads_as_prose(lower: Column) -> Column:
        furniture = reduce(or_, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))
        menu = lower.rlike(rf"^\W*(?:(?:{'|'.join(NAVIGATION)})\b\W*)+$") | (F.regexp_count(line, F.lit(r" [|»›] ")) >= 2)
        stuck = lower.rlike(r"(?<!\S)(\S++)(?: \1){4}(?!\S)")
        return ~furniture & ~menu & ~stuck

    return let(
        n_chars,
        lambda n: (F.regexp_count(line, F.lit(SYMBOLS)) * 20 <= n) & (F.regexp_count(line, F.lit("!!")) * 40 <= n),
    ) & let(F.lower(line), reads_as_prose)


def apply_rules(docs: DataFrame) -> DataFrame:
    """Judge every document; returns ``doc_id``, the counts, ``cleaned_text``, ``base_failed`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    null, empty or blank text has no words, fails the base rules and is not
    kept.  Repeated rows are judged each by itself.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", BLANKS + "+", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("cleaned_text"),
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.length(F.regexp_replace("cleaned_text", BLANKS + "+", ""))
    return counted.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (left >= KEPT_SHARE * F.col("word_chars"))
    )
