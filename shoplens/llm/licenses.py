"""License and copyright notices inside documents, found by diagonal voting.

Every notice template is a row of words.  All rolling word k-grams of the
documents are joined by hash to the places where the same k-gram stands in a
template.  A hit at document word d and template word t lies on diagonal
d - t, so a notice that stands in a document puts all its hits on one diagonal,
and a notice with a few words added or dropped puts them on neighbouring ones.
Hits are counted per diagonal, neighbouring diagonals are merged, and a merged
span counts only if enough of the template's words are really there.

Only DataFrame functions run here.  The templates are a fixed list, so their
side of the join is broadcast; no document text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases: every place where their words stand one after another counts.
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Notices as their publishers word them; a document may change a few words.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction",
    "mit-short": "released under the mit license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "gpl-notice": "this program is free software you can redistribute it and or modify it under the terms of "
    "the gnu general public license as published by the free software foundation",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc-license": "this work is licensed under a creative commons attribution",
    "cc0": "to the extent possible under law the author has waived all copyright and related or neighboring rights",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

GRAM = 3  # words per k-gram; a phrase of two words is one k-gram of two


def _template_grams(spark: SparkSession, phrases: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """One row per k-gram of a template: its words, place, label and the template's length."""
    rows = []
    for exact, group in ((True, phrases), (False, notices)):
        for label, text in sorted(group.items()):
            words = text.split()
            size = min(GRAM, len(words))
            for at in range(len(words) - size + 1):
                third = f"'{words[at + 2]}'" if size > 2 else "CAST(NULL AS STRING)"
                rows.append(f"('{words[at]}', '{words[at + 1]}', {third}, '{label}', {at}, {len(words)}, {exact})")
    values = spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(w0, w1, w2, label, at, n_label, exact)")
    return values.withColumn("gram", F.xxhash64("w0", "w1"))


def _labels(condition: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    drift: int = 2,
    min_share: float = 0.75,
) -> DataFrame:
    """Find license phrases and notices in every whole text.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, after lower-casing.  ``phrases`` count wherever their words
    stand one after another.  ``notices`` count when diagonals at most ``drift``
    apart together hold at least ``min_share`` of the notice's words.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of
    all phrases), ``first_word`` and ``last_word`` (smallest and largest start
    of a phrase, words counted from 0; null without one), ``base_labels`` and
    ``labels`` (sorted, comma-joined, empty without one) and ``score`` (largest
    share of a template found in one span).  A null or empty text has no words.
    Repeated rows each get their row.  Other input columns are left out, so
    their names can't clash.
    """
    # Lower-casing maps one non-ASCII sign (Kelvin) to an ASCII letter; keep it apart.
    text = F.lower(F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("K"), F.lit("Å")))
    words = F.filter(F.split(text, WORD_BREAK), lambda w: w != "")
    keyed = docs.select(
        F.col(id_col).alias("id"),
        # With the id this names the row; equal rows have equal results and are counted.
        F.xxhash64(text_col).alias("text_key"),
        words.alias("words"),
    )
    # One place more than there are words: it carries the document itself through the join.
    places = keyed.select(
        "id", "text_key", "words", F.size("words").alias("n_words"),
        F.explode(F.sequence(F.lit(-1), F.size("words") - 1)).alias("place"),
    )
    word = lambda shift: F.get("words", F.col("place") + shift)
    grams = places.select(
        "id", "text_key", "n_words", "place", word(0).alias("d0"), word(1).alias("d1"), word(2).alias("d2")
    ).withColumn("gram", F.when(F.col("place") >= 0, F.xxhash64("d0", "d1")))
    templates = F.broadcast(_template_grams(docs.sparkSession, phrases, notices))
    same = (
        (grams.gram == templates.gram) & (F.col("d0") == F.col("w0")) & (F.col("d1") == F.col("w1"))
        & (F.col("w2").isNull() | (F.col("d2") == F.col("w2")))
    )
    hits = (
        grams.join(templates, same, "left")
        .where((F.col("place") < 0) | F.col("label").isNotNull())
        .select("id", "text_key", "n_words", "place", "label", "at", "n_label", "exact",
                (F.col("place") - F.col("at")).alias("diagonal"))
    )
    doc = ["id", "text_key"]
    # Votes per diagonal.  A row without a label stands for the document and counts its repeats.
    votes = hits.groupBy(*doc, "n_words", "label", "n_label", "exact", "diagonal").agg(
        F.count(F.lit(1)).alias("copies"), F.collect_set("at").alias("found")
    )
    near = Window.partitionBy(*doc, "label").orderBy("diagonal")
    reach = F.when(F.col("exact"), 0).otherwise(F.lit(drift))
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > reach, F.lit(True))
    merged = (
        votes.withColumn("band", F.sum(apart.cast("int")).over(near))
        .groupBy(*doc, "n_words", "label", "n_label", "exact", "band")
        .agg(F.max("copies").alias("copies"), F.min("diagonal").alias("start"),
             F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    )
    # Verify: each k-gram found covers its own words of the template.
    size = F.least(F.lit(GRAM), F.col("n_label"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("found", lambda a: F.sequence(a, a + size - 1)))))
    share = covered / F.col("n_label")
    spans = merged.withColumn("share", F.when(F.col("label").isNotNull(), share)).withColumn(
        "kept", F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(F.lit(min_share))
    )
    base = F.col("kept") & F.col("exact")
    return (
        spans.groupBy(*doc, "n_words")
        .agg(
            F.max(F.when(F.col("label").isNull(), F.col("copies"))).alias("copies"),
            F.count_if(base).alias("n_base"),
            F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
            _labels(base).alias("base_labels"),
            _labels(F.col("kept")).alias("labels"),
            F.coalesce(F.max(F.when(F.col("kept"), F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base",
                "first_word", "last_word", "base_labels", "labels", "score")
    )
