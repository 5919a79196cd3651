"""Find licence notices by votes of their word runs along diagonals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

GRAM_WORDS = 3
DRIFT = 3            # words that an edited notice may gain or lose
LEAST_VOTES = 0.5    # share of a notice's word runs that must be found
LEAST_SIMILARITY = 0.85

# Phrases that name a licence; each place where they stand word for word counts.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Notices of common licences, found with small edits too.
NOTICES = [
    ("agpl-3", "gnu affero general public license version 3"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]


def license_words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str) -> Column:
    """A hash for each run of GRAM_WORDS words, by its start."""
    run = lambda word, at: F.xxhash64(word, *(F.get(words, at + k) for k in range(1, GRAM_WORDS)))
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - GRAM_WORDS + 1, F.lit(0))), run)


def _templates(spark: SparkSession) -> DataFrame:
    """(gram, place, template, label, exact, wanted, length), one row per word run of each text."""
    rows = [F.struct(F.lit(label).alias("label"), F.lit(exact).alias("exact"), F.lit(text).alias("wanted"))
            for exact, texts in ((True, PHRASES), (False, NOTICES)) for label, text in texts]
    texts = spark.range(1).select(F.posexplode(F.array(*rows)).alias("template", "t")).select("template", "t.*", F.split("wanted", " ").alias("words"))
    return texts.select("template", "label", "exact", "wanted", F.size("words").alias("length"),
                        F.posexplode(_grams("words")).alias("place", "gram"))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find licence phrases and notices in whole texts.

    Returns one row per id: ``n_words``; ``n_base``, ``first_word`` and
    ``last_word`` (number of places of a phrase, its smallest and largest
    start); ``base_labels`` and ``labels`` (sorted, comma-joined; the latter with
    notices found by similarity); ``score`` (similarity of the best find, 0
    without one); ``spans`` (label, start word and similarity of each find).
    Null and empty texts have no words and no finds. Repeated rows count once.

    The hash of every run of three words is joined to the notices' runs. Runs
    that fit one notice at one offset vote for that diagonal; diagonals a few
    words apart are one edited notice, whose words are then compared in full.
    """
    # Each document brings one empty run, so that those without finds are in the result.
    runs = (docs.select(F.col(id_column).alias("id"), license_words(F.col(text_column)).alias("words"))
            .select("id", "words", F.posexplode(F.concat(F.array(F.lit(0).cast("long")), _grams("words"))).alias("at", "gram")))
    # The notices are the two lists above, far below any limit for a broadcast.
    found = runs.join(F.broadcast(_templates(docs.sparkSession)), "gram", "left").where("place is not null or at = 0")
    start = F.col("at") - 1 - F.col("place")
    window = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + DRIFT)
    votes = (found.select("id", F.size("words").alias("n_words"), "template", "label", "exact", "wanted", "length", "place",
                          start.alias("start"), F.when(F.col("place").isNotNull(), F.array_join(window, " ")).alias("window"))
             .groupBy("id", "template", "start")
             .agg(F.count_distinct("place").alias("votes"), *(F.max(c).alias(c) for c in ("n_words", "label", "exact", "wanted", "length", "window"))))

    line = Window.partitionBy("id", "template").orderBy("start")
    reach = F.when(F.col("exact"), 0).otherwise(DRIFT)
    group = votes.withColumn("new", F.coalesce(F.col("start") - F.lag("start").over(line) > reach, F.lit(True)).cast("int")) \
        .withColumn("notice", F.sum("new").over(line))
    spans = group.groupBy("id", "template", "notice").agg(
        F.sum("votes").alias("votes"), F.min("start").alias("start"), (F.max("start") - F.min("start")).alias("drift"),
        F.min_by("window", "start").alias("window"),
        *(F.max(c).alias(c) for c in ("n_words", "label", "exact", "wanted", "length")))
    text = F.array_join(F.slice(F.split("window", " "), 1, F.col("length") + F.least("drift", F.lit(DRIFT))), " ")
    similarity = F.greatest(1 - F.levenshtein(text, F.col("wanted")) / F.length("wanted"), F.lit(0.0))
    numbers = lambda words: F.regexp_extract_all(words, F.lit(r"(\b[0-9]+\b)"))
    # Notices of two versions differ in a number alone, so numbers must agree.
    enough = ((F.col("votes") >= F.greatest(LEAST_VOTES * (F.col("length") - GRAM_WORDS + 1), F.lit(1)))
              & (numbers(text) == numbers(F.col("wanted"))))
    spans = spans.withColumn("similarity", F.when(enough, similarity))
    base = F.col("exact") & (F.col("similarity") == 1)
    any_label = base | (~F.col("exact") & (F.col("similarity") >= LEAST_SIMILARITY))
    joined = lambda hit: F.array_join(F.array_sort(F.collect_set(F.when(hit, F.col("label")))), ",")
    return spans.groupBy(F.col("id").alias(id_column)).agg(
        F.max("n_words").cast("long").alias("n_words"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(any_label).alias("labels"),
        F.coalesce(F.max(F.when(any_label, F.col("similarity"))), F.lit(0.0)).alias("score"),
        F.array_sort(F.collect_list(F.when(any_label, F.struct("start", "label", "similarity")))).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table in ``folder``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
