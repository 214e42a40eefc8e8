"""License scans by diagonal voting.

Every run of k words in a document is hashed and joined with the hashes of a
few license notices.  A document that holds a notice matches it at many places
with the same offset between document and notice: a diagonal.  Votes are
counted per diagonal, neighbouring diagonals are merged (an inserted or
missing word shifts the offset), and a span counts once it covers enough of the
notice.  Equal hashes vote only if their words are equal too, so a span's cover
counts words that stand there.  All steps are joins, groupings and windows over columns.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm.quality import let, run_hashes

GRAM_WORDS = 4
NEAR_DIAGONALS = 3
MIN_COVER = 0.5
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases whose words, standing one after another, name a license.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"),
           ("cc by", "cc-by"), ("mit license", "mit"))

# Opening or central sentences of public license notices, by label.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache", "distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"))


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII."""
    return F.array_remove(F.split(text, OTHER), "")


def _places(ws: Column, phrase: str) -> Column:
    """Word positions, from 0, where ``phrase`` begins in lower-cased words."""
    def fits(i: Column) -> Column:
        return reduce(and_, (F.get(ws, i + k).eqNullSafe(part) for k, part in enumerate(parts)))

    parts = phrase.split()
    return F.filter(F.array_compact(F.transform(ws, lambda w, i: F.when(w == parts[0], i))), fits)


def phrase_places(rows: DataFrame) -> DataFrame:
    """``doc_id, key`` with word count, places and labels of the named phrases."""
    # A text without a phrase's words in this order, whatever lies between, needs no search by position.
    may = F.col("text").rlike("(?i)" + "|".join(OTHER.join(phrase.split()) for phrase, _ in PHRASES))
    places = lambda ws: F.array(*[_places(ws, phrase) for phrase, _ in PHRASES])
    found = F.when(may, let(words(F.lower("text")), places)) \
        .otherwise(F.array(*[F.array().cast("array<int>") for _ in PHRASES]))
    labels = F.array(*[F.lit(label) for _, label in PHRASES])
    return rows.select("doc_id", F.xxhash64("text").alias("key"), F.size(words(F.col("text"))).cast("long").alias("n_words"),
                       let(found, lambda x: F.struct(F.flatten(x).alias("at"), F.array_compact(F.zip_with(
                           x, labels, lambda p, label: F.when(F.size(p) > 0, label))).alias("labels"))).alias("s"))


def _run_text(ws: Column, i: Column) -> Column:
    """The run of words that begins at ``i``."""
    return F.array_join(F.slice(ws, i + 1, F.lit(GRAM_WORDS)), " ")


def notice_grams(spark: SparkSession) -> DataFrame:
    """``notice, label, n_grams, at, gram, said`` for every run of words of the notices: its place, hash and words."""
    rows = spark.createDataFrame([(i, label, text.split()) for i, (label, text) in enumerate(NOTICES)],
                                 "notice int, label string, ws array<string>")
    n = F.size("ws") - F.lit(GRAM_WORDS - 1)
    runs = F.transform(run_hashes(F.col("ws"), GRAM_WORDS), lambda h, i: F.struct(
        i.alias("at"), h.alias("gram"), _run_text(F.col("ws"), i).alias("said")))
    return rows.select("notice", "label", n.alias("n_grams"), F.inline(runs))


def notice_spans(rows: DataFrame) -> DataFrame:
    """Spans of known notices: ``doc_id, key, label, first_word, last_word, cover``.

    ``cover`` is the share of the notice's word runs found in the span, at
    least ``MIN_COVER``.
    """
    # The notices are constants of this module, a few hundred rows.
    notices = notice_grams(rows.sparkSession)
    known = [r["gram"] for r in notices.select("gram").distinct().collect()]
    # Words are written out only where a notice has the same hash, to compare them too.
    votes = lambda ws: F.array_compact(F.transform(run_hashes(ws, GRAM_WORDS), lambda h, i: F.when(
        h.isin(known), F.struct(i.alias("pos"), h.alias("gram"), _run_text(ws, i).alias("said")))))
    hashed = rows.select("doc_id", F.xxhash64("text").alias("key"), F.inline(let(words(F.lower("text")), votes)))
    hits = hashed.join(F.broadcast(notices), ["gram", "said"])
    of = ["doc_id", "key", "notice", "label", "n_grams"]
    diagonals = hits.withColumn("diagonal", F.col("pos") - F.col("at")).groupBy(*of, "diagonal") \
        .agg(F.min("pos").alias("first"), F.max("pos").alias("last"), F.collect_set("at").alias("at"))
    order = Window.partitionBy("doc_id", "key", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > NEAR_DIAGONALS
    spans = diagonals.withColumn("band", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(order)) \
        .groupBy(*of, "band").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                  F.size(F.array_distinct(F.flatten(F.collect_list("at")))).alias("found"))
    return spans.withColumn("cover", F.col("found") / F.col("n_grams")) \
        .where((F.col("cover") >= MIN_COVER) & (F.col("last") - F.col("first") <= 2 * F.col("n_grams"))) \
        .select("doc_id", "key", "label", F.col("first").cast("long").alias("first_word"),
                (F.col("last") + GRAM_WORDS - 1).cast("long").alias("last_word"), "cover")


def scanned(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices per row of ``docs``.

    Returns ``doc_id, n_words, n_base`` (places of the named phrases),
    ``first_word, last_word`` (their smallest and largest start, null without
    any), ``base_labels, labels`` (sorted, joined by commas; the latter with
    those of notices) and ``score``: 1 with a named phrase, else the best cover
    of a notice.  Null and empty texts have no words and no labels.  Repeated
    rows stay; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    notices = notice_spans(rows).groupBy("doc_id", "key") \
        .agg(F.collect_set("label").alias("more"), F.max("cover").alias("cover")).alias("n")
    base = phrase_places(rows).alias("b")
    joined = base.join(notices, F.col("b.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("b.key") == F.col("n.key")),
                       "left")
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    labels, more = F.col("s.labels"), F.coalesce(F.col("n.more"), F.array().cast("array<string>"))
    return joined.select(
        F.col("b.doc_id").alias("doc_id"), "n_words", F.size("s.at").cast("long").alias("n_base"),
        F.array_min("s.at").cast("long").alias("first_word"), F.array_max("s.at").cast("long").alias("last_word"),
        text_of(labels).alias("base_labels"), text_of(F.concat(labels, more)).alias("labels"),
        F.when(F.size("s.at") > 0, 1.0).otherwise(F.coalesce("n.cover", F.lit(0.0))).alias("score"))
