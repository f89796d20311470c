"""License statements in documents, found by diagonal voting over word k-grams.

Every run of k words of every document is hashed and joined with the runs of the license templates.
A match votes for the diagonal "place in the document minus place in the template"; a license text
that a document quotes collects votes on one diagonal, or on neighbouring ones where words were
added or left out. Spans with enough of the template's runs are findings if their words, compared
in order with the template's, differ in few places.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII characters that separate words; everything else, after lower-casing, belongs to one.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this far apart belong to one quotation.
DRIFT = 3
#: Share of a template's runs that a span needs, and of its words that must stand there in order.
COVERAGE = 0.6
RUN_WORDS = 3


@dataclass(frozen=True)
class LicenseTemplate:
    label: str
    text: str
    #: A phrase must stand word for word; of other texts ``COVERAGE`` is enough.
    phrase: bool = False

    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())


#: Phrases that name a license.
PHRASES = (
    LicenseTemplate("mit", "mit license", True),
    LicenseTemplate("apache", "apache license", True),
    LicenseTemplate("gpl", "general public license", True),
)
#: Notices as license authors publish them for use in source files and documents.
NOTICES = (
    LicenseTemplate("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    LicenseTemplate("apache-2.0-notice", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    LicenseTemplate("bsd-notice", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    LicenseTemplate("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
)


def _template_runs(spark: SparkSession, templates: tuple[LicenseTemplate, ...], k: int) -> DataFrame:
    """(run hash, places): each k-word run of the templates that use this k, once."""
    rows = []
    for number, template in enumerate(templates):
        words = template.words()
        if min(RUN_WORDS, len(words)) == k:
            rows += [(number, place, *words[place : place + k]) for place in range(len(words) - k + 1)]
    table = spark.createDataFrame(rows, "template int, place int, " + ", ".join(f"w{i} string" for i in range(k)))
    return table.groupBy(F.xxhash64(*[f"w{i}" for i in range(k)]).alias(f"run{k}")).agg(F.collect_list(F.struct("template", "place")).alias(f"hits{k}"))


def _word_edits(template: Column, letters: Column, runs: Column, first: Column, last: Column) -> Column:
    """Words to add, drop or change to turn a span into its template.

    Each word of the template stands for a letter, so that the edit distance of two strings counts
    words. A word of the span outside all of its ``runs`` (place, words) counts as changed.
    """
    words = F.flatten(F.transform(runs, lambda r: F.transform(r["words"], lambda w, i: F.struct((r["place"] + i).alias("place"), w.alias("word")))))
    word_at = F.map_from_entries(F.array_distinct(words))
    # The first letter is a blank, for words that the template lacks.
    letter = lambda word: F.substring(letters, F.coalesce(F.array_position(template, word), F.lit(0)).cast("int") + 1, F.lit(1))
    span = F.transform(F.sequence(first, last), lambda place: letter(F.try_element_at(word_at, place)))
    return F.levenshtein(F.array_join(span, ""), F.array_join(F.transform(template, letter), ""))


def license_spans(docs: DataFrame, templates: tuple[LicenseTemplate, ...] = PHRASES + NOTICES) -> DataFrame:
    """(doc_id, n_words, findings) per document; findings: array of (label, phrase, first, last, coverage).

    ``first`` and ``last`` are word places from 0, ``coverage`` the share of the template's runs that
    stand in the span. Whole texts are read; a null or empty text has no words and no findings. Rows
    that agree in id and text give one row.
    """
    spark = docs.sparkSession
    lengths = [len(t.words()) for t in templates]
    sizes = sorted({min(RUN_WORDS, n) for n in lengths})
    words = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
    shifted = [F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(max(sizes))]
    runs = words.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), F.posexplode_outer(F.arrays_zip(*shifted)).alias("place", "w"))
    for k in sizes:
        inside = F.col("place") <= F.col("n_words") - k
        runs = runs.withColumn(f"run{k}", F.when(inside, F.xxhash64(*[F.col("w")[f"w{i}"] for i in range(k)])))
    runs = runs.withColumn("words", F.array(*[F.col("w")[f"w{i}"] for i in range(max(sizes))])).drop("w")
    for k in sizes:
        # The templates are constants of this module or of the caller's code, a few hundred runs.
        runs = runs.join(F.broadcast(_template_runs(spark, templates, k)), f"run{k}", "left")
    hits = F.concat(*[F.coalesce(f"hits{k}", F.array()) for k in sizes])
    # A document's first place stays without a hit, so that every document has a row.
    met = runs.where(reduce(lambda a, b: a | b, [F.col(f"hits{k}").isNotNull() for k in sizes]) | (F.coalesce("place", F.lit(0)) == 0))
    votes = met.select("row", "doc_id", "n_words", "place", "words", F.explode_outer(hits).alias("hit")).repartition("row").distinct()
    votes = votes.select("row", "doc_id", "n_words", "place", "words", F.col("hit.template").alias("template"), F.col("hit.place").alias("spot"))

    diagonal = F.col("place") - F.col("spot")
    lines = votes.groupBy("row", "doc_id", "n_words", "template", F.when(F.col("template").isNotNull(), diagonal).alias("diagonal")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.collect_list(F.struct("place", "spot", "words")).alias("votes")
    )
    table = F.array(*[F.struct(F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.array(*map(F.lit, t.words())).alias("text"), F.lit(n).alias("words"), F.lit(min(RUN_WORDS, n)).alias("run")) for t, n in zip(templates, lengths)])
    known = lines.withColumn("t", F.get(table, F.col("template")))
    along = Window.partitionBy("row", "doc_id", "template").orderBy("diagonal")
    new = F.col("t.phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT)
    merged = known.withColumn("new", F.coalesce(new, F.lit(True)).cast("int")).withColumn("quote", F.sum("new").over(along))
    quotes = merged.groupBy("row", "doc_id", "n_words", "template", "t", "quote").agg(F.min("first").alias("first"), (F.max("last") + F.first("t.run") - 1).alias("last"), F.flatten(F.collect_list("votes")).alias("votes"))
    # A run of the template counts once, however often the document repeats it.
    coverage = F.size(F.array_distinct(F.transform("votes", lambda v: v["spot"]))) / (F.col("t.words") - F.col("t.run") + 1)
    letters = F.lit(" " + "".join(chr(0x4E00 + i) for i in range(max(lengths))))
    said = F.transform("votes", lambda v: F.struct(v["place"].alias("place"), F.slice(v["words"], 1, F.col("t.run")).alias("words")))
    edits = _word_edits(F.col("t.text"), letters, said, F.col("first"), F.col("last"))
    # Only spans of about the template's length with enough of its runs are compared.
    enough = F.when(F.col("t.phrase"), coverage == 1).when(
        (coverage >= COVERAGE) & (F.col("last") - F.col("first") < 2 * F.col("t.words")), edits <= (1 - COVERAGE) * F.col("t.words")
    )
    finding = F.struct(F.col("t.label").alias("label"), F.col("t.phrase").alias("phrase"), F.col("first").cast("long").alias("first"), F.col("last").cast("long").alias("last"), coverage.alias("coverage"))
    found = quotes.groupBy("row", "doc_id", "n_words").agg(F.array_sort(F.collect_list(F.when(enough, finding))).alias("findings"))
    return found.select("doc_id", "n_words", "findings")


def license_report(spans: DataFrame) -> DataFrame:
    """One flat row per document from :func:`license_spans`: counts and places of phrases, labels and a score."""
    phrases = F.filter("findings", lambda f: f["phrase"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
    return spans.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(F.transform(phrases, lambda f: f["first"])).alias("first_word"),
        F.array_max(F.transform(phrases, lambda f: f["first"])).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("findings")).alias("labels"),
        F.coalesce(F.array_max(F.transform("findings", lambda f: f["coverage"])), F.lit(0.0)).alias("score"),
    )
