"""Finds licence names and notices in documents by voting along diagonals.

All pairs of neighbouring words of every document are joined with the places where the
pair stands in a phrase or notice.  A place in the document less the place in the phrase
gives a diagonal; a phrase that occurs word for word collects a vote from each of its
pairs on one diagonal.  Longer notices are often edited, so their neighbouring diagonals
are merged, and a notice counts when enough of it is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorloom.sources.tables import read_table

#: Licence names and their labels; they must occur word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of the usual licence notices and their labels; they may be edited.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of"
    " the gnu general public license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except"
    " in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software"
    " and associated documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution 3 0 unported license": "cc-by",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "all rights reserved": "all-rights-reserved",
}

#: Word pairs that tell a notice from those of other licences; a notice that has one counts only with it.
DISTINGUISHING = {"gnu general", "apache license", "attribution 4", "attribution 3", "by nc", "by sa"}

#: Share of a notice's word pairs that must be found.
LEAST_SHARE = 0.6

#: Words that may be missing or added between two parts of one notice.
LARGEST_SHIFT = 3

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Runs of letters and digits in lower case; all characters beyond ASCII count as letters.

    The first or last element is empty if the text begins or ends with a separator.
    """
    return F.split(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS)


def template_pairs(spark: SparkSession) -> DataFrame:
    """Every pair of neighbouring words of the phrases and notices, with its place there."""
    rows = []
    for exact, texts in ((True, PHRASES), (False, NOTICES)):
        for template, (text, label) in enumerate(texts.items()):
            words = text.split()
            pairs = list(zip(words, words[1:]))
            needed = sum(1 << at for at, pair in enumerate(pairs) if " ".join(pair) in DISTINGUISHING)
            rows += [(exact, template, label, len(pairs), needed, at, 1 << at, *pair) for at, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "exact boolean, template int, label string, pairs int, needed long, at int, bit long, first string, second string"
    ).withColumn("pair", F.xxhash64("first", "second"))


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every phrase or notice found: text key, label, whether exact, first word and share found."""
    words = docs.select(F.xxhash64(id_col, text_col).alias("text_key"),
                        text_words(F.col(text_col)).alias("words"))
    pairs = (words.select("text_key", "words", F.posexplode("words").alias("place", "word"))
             .select("text_key", (F.col("place") - (F.get("words", F.lit(0)) == "").cast("int")).alias("place"),
                     "word", F.get("words", F.col("place") + 1).alias("next")))
    templates = F.broadcast(template_pairs(docs.sparkSession))
    votes = (pairs.withColumn("pair", F.xxhash64("word", "next")).join(templates, "pair")
             .where((F.col("word") == F.col("first")) & (F.col("next") == F.col("second")))
             # One bit for each pair of the template: repeated rows cannot vote twice.
             .groupBy("text_key", "exact", "template", "label", "pairs", "needed",
                      (F.col("place") - F.col("at")).alias("diagonal"))
             .agg(F.bit_or("bit").alias("found")))
    phrases = votes.where(F.col("exact") & (F.bit_count("found") == F.col("pairs"))).select(
        "text_key", "label", "exact", F.col("diagonal").alias("first_word"), F.lit(1.0).alias("share"))
    notice = Window.partitionBy("text_key", "template").orderBy("diagonal")
    starts = (F.col("diagonal") - F.lag("diagonal").over(notice) > LARGEST_SHIFT).cast("int")
    notices = (votes.where(~F.col("exact"))
               .withColumn("starts", F.coalesce(starts, F.lit(0)))
               .withColumn("band", F.sum("starts").over(notice))
               .groupBy("text_key", "template", "label", "pairs", "needed", "band")
               .agg(F.bit_or("found").alias("found"), F.min("diagonal").alias("first_word"))
               .withColumn("share", F.bit_count("found") / F.col("pairs"))
               .where((F.col("share") >= LEAST_SHARE) & (F.col("found").bitwiseAND(F.col("needed")) == F.col("needed")))
               .select("text_key", "label", F.lit(False).alias("exact"), "first_word", "share"))
    return phrases.unionByName(notices)


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its words, the licence phrases in it, and all its labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell how often, where
    and which licence names stand in the text; ``labels`` adds those of the notices.
    ``score`` is the largest share of a phrase or notice found, 0 without any.  Null and
    empty texts have no words and no labels.  Every row gets its own result, also when
    rows repeat; columns other than id and text are not read.
    """
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    base = lambda value: F.when(F.col("exact"), value)
    found = license_places(docs, id_col, text_col).groupBy("text_key").agg(
        F.count(base(F.lit(1))).alias("n_base"),
        F.min(base(F.col("first_word"))).cast("long").alias("first_word"),
        F.max(base(F.col("first_word"))).cast("long").alias("last_word"),
        joined(F.collect_set(base(F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    words = text_words(F.col(text_col))
    sized = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("text_key"),
                        F.size(F.array_remove(words, "")).cast("long").alias("n_words"))
    return sized.join(found, "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the licences named in them."""
    return license_labels(read_table(spark, base_dir, "documents"))
