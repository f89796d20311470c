"""Line-first cleaning against plain counts and on texts made up for each rule."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from gatehouse.llm.line_cleaning import CleaningRules, clean_lines

GOOD = """The old mill by the river was sold again last year, and nobody knows who bought it.
Some say that a baker from the next town wants to grind his own flour there.
Others have seen lorries come and go at night, loaded with planks and window frames.
Whoever it is will have to mend the wheel first, since it has not turned for twenty years."""
# Made-up texts: empty, blank, odd spaces, repeated runs and lines, symbols, one long word.
TEXTS = [None, "", " \n\t", "a b c a b c a b c", "a a a a a", "x\x0by\x0cz\n\nx\x0by\x0cz\n", "# * $ | <>!&%", "w" * 50_000, "é ß 日本 🙂 é ß 日本", GOOD, GOOD]


def plain_counts(text: str) -> tuple:
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    places: dict = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\x0b\f\r")]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    # An own column named like a result gives way to it; any others stay.
    rows = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, counts string")
    found = {r["doc_id"]: r for r in clean_lines(rows).collect()}
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(text or "")
        assert r["counts"] == "x" and r["text"] == text
        assert r["base_failed"] == (r["n_words"] < 50 or r["n_repeat_words"] > 0.5 * r["n_words"])
    assert found[0]["clean_text"] is None and not found[0]["kept"]
    assert found[9]["kept"] and found[9]["clean_text"] == GOOD
    assert clean_lines(rows.limit(0)).collect() == []


@pytest.mark.parametrize("line", ["Home | News | Sports | About us.", "We make use of cookies on this site.", "BUY!! NOW!! CHEAP!! THINGS!!", "no end to this one", "a### b&&& c*** d%%%."])
def test_bad_lines_go_and_take_a_document_that_is_mostly_made_of_them(spark, line):
    some, most = GOOD.replace("\n", f"\n{line}\n", 1), "\n".join([GOOD, *[line] * 40])
    found = clean_lines(spark.createDataFrame([(some,), (most,)], "text string"), CleaningRules(max_repeated=1.0)).select("clean_text", "kept").collect()
    assert found == [(GOOD, True), (GOOD, False)]


def test_rows_are_judged_in_one_pass(spark):
    plan = clean_lines(spark.range(3).withColumn("text", F.lit("a")))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
