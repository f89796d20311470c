"""Line-first cleaning: judge every line, drop the lines that fail, then the documents that lost too much.

Everything is built from SQL functions, one row at a time, so a document costs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What parts words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class CleaningRules:
    """Which lines go, and how little may be left of a document.

    A line goes if it doesn't end like a sentence (``sentence_end``), if more than ``max_marks`` of its
    characters are symbols or exclamation marks, if it is a row of menu entries (``menu_entries`` or more
    ``menu_marks``), or if it holds one of the ``boilerplate`` phrases and at most
    ``boilerplate_chars`` characters. Then a document goes if it has fewer than ``min_words`` words, if
    more than ``max_repeated`` of its words stand in repeated word windows, or if less than
    ``min_kept`` of its text is left.
    """

    sentence_end: str = r"""[.!?:;…。！？]["'”’»)\]]*\s*$"""
    max_marks: float = 0.08
    marks: str = SYMBOLS + "!"
    menu_marks: str = r"\s[|·•»>/]\s"
    menu_entries: int = 3
    boilerplate: tuple[str, ...] = (
        "accept cookies", "use of cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
        "enable javascript", "all rights reserved", "sign up for our newsletter", "click here to", "share this article",
    )
    boilerplate_chars: int = 200
    min_words: int = 50
    max_repeated: float = 0.5
    min_kept: float = 0.7


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def is_filled(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACE)) != ""


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = WINDOW_WORDS) -> Column:
    """Number of words that stand in a ``window``-word run found at least twice in ``words``."""

    def runs(ws: Column) -> Column:
        keyed = F.transform(ws, lambda w, i: F.struct(F.xxhash64(w, *[F.get(ws, i + n) for n in range(1, window)]).alias("run"), i.alias("at")))
        return F.slice(keyed, 1, F.greatest(F.size(ws) - window + 1, F.lit(0)))

    def covered(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(x["run"] == F.get(ordered, i)["run"], F.lit(False))
        hits = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        starts = F.sort_array(F.transform(hits, lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda s, at: F.struct((s["n"] + at + window - F.greatest(s["end"], at)).alias("n"), (at + window).alias("end"))
        return F.aggregate(starts, start, step, lambda s: s["n"])

    def counted(keyed: Column) -> Column:
        alone = F.size(F.array_distinct(F.transform(keyed, lambda x: x["run"]))) == F.size(keyed)
        return F.when(alone, 0).otherwise(bound(F.sort_array(keyed), covered))

    return bound(bound(words, runs), counted)


def line_fails(line: Column, rules: CleaningRules) -> Column:
    """Whether a line with words in it breaks one of the line rules."""
    phrase = "(?i)" + "|".join(rules.boilerplate)
    return (
        ~line.rlike(rules.sentence_end)
        | (count_of(line, rules.marks) > rules.max_marks * F.length(line))
        | line.rlike(f"(?:{rules.menu_marks}.*?){{{rules.menu_entries}}}")
        | ((F.length(line) <= rules.boilerplate_chars) & line.rlike(phrase))
    )


def clean_lines(docs: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Add to each row of ``docs`` (text, any others) its counts, its cleaned text and the verdict.

    New columns, replacing any of the same name: n_words, word_chars (characters in words), n_symbols,
    n_lines and n_dup_lines (lines with a word; those equal to an earlier one), n_repeat_words (see
    ``repeated_words``), base_failed (too few words or too many repeated), clean_text (the lines that
    pass, blank ones included), kept_share (its length next to the text's) and kept. A null text counts
    as empty but stays null; empty texts have a kept_share of 0 and are not kept. Rows are judged alone, so
    repeated rows get the same verdict.
    """
    text = F.coalesce("text", F.lit(""))

    def judged(lines: Column) -> Column:
        full = F.filter(lines, is_filled)
        return F.struct(
            F.size(full).cast("long").alias("n_lines"),
            (F.size(full) - F.size(F.array_distinct(full))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(lines, lambda line: ~is_filled(line) | ~line_fails(line, rules)), "\n").alias("clean_text"),
        )

    def repeats(words: Column) -> Column:
        size = F.length(F.array_join(words, "")).cast("long")
        return F.struct(F.size(words).cast("long").alias("n_words"), size.alias("word_chars"), repeated_words(words).cast("long").alias("n_repeat_words"))

    added = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept_share", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    share = F.when(F.col("n_chars_all") > 0, F.length("judged.clean_text") / F.col("n_chars_all")).otherwise(0.0)
    failed = (F.col("counts.n_words") < rules.min_words) | (F.col("counts.n_repeat_words") > rules.max_repeated * F.col("counts.n_words"))
    measured = docs.select(
        F.struct(*own).alias("own"),
        F.length(text).alias("n_chars_all"),
        count_of(text, SYMBOLS).cast("long").alias("n_symbols"),
        bound(words_of(text), repeats).alias("counts"),
        bound(F.split(text, "\n"), judged).alias("judged"),
    )
    return measured.select(
        "own.*", "counts.n_words", "counts.word_chars", "n_symbols", "judged.n_lines", "judged.n_dup_lines", "counts.n_repeat_words",
        failed.alias("base_failed"),
        F.when(F.col("own.text").isNotNull(), F.col("judged.clean_text")).alias("clean_text"),
        share.alias("kept_share"),
        (~failed & (share >= rules.min_kept)).alias("kept"),
    )
