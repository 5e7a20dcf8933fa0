"""License scans by diagonal voting, in DataFrame operations only.

Every pair of successive words is joined to the places where license templates
have it. Pairs that agree on the distance between document and template lie on
one diagonal; a passage that was edited lies on neighbouring ones, which are
merged. A span counts when enough of its template's pairs are there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.common import staged

#: A word in lower case: ASCII letters, digits, and all other characters beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"

#: Phrases that name a license; they count when all of their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Passages of license notices; they may be edited.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache-2.0-notice",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl-notice",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd-notice",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by-4.0-notice",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl-notice",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc-notice",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely": "zlib-notice",
    "Distributed under the Boost Software License, Version 1.0; see accompanying file LICENSE or copy at": "boost-notice",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License": "epl-notice",
    "This is free and unencumbered software released into the public domain": "unlicense-notice",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work": "cc0-notice",
}
#: Stands for a NULL id in joins.
NO_ID = -(2**63)
#: Pairs of these words are too common to vote for a notice.
COMMON = frozenset("a and any in is it not of on or that the this to under use with you".split())


def templates(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The word pairs of all templates: ``template, label, exact, pairs, at, first_word, second_word``."""
    rows = []
    for number, (text, label, exact) in enumerate([*((t, x, True) for t, x in phrases.items()), *((t, x, False) for t, x in notices.items())]):
        words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
        pairs = [(i, a, b) for i, (a, b) in enumerate(zip(words, words[1:])) if exact or not (a in COMMON and b in COMMON)]
        rows += [(number, label, exact, len(pairs), i, a, b) for i, a, b in pairs]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, at int, first_word string, second_word string")


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, least: float = 0.6, drift: int = 3) -> DataFrame:
    """License mentions in every document.

    ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``.
    Words are runs of letters, digits and non-ASCII characters in lower case.
    ``n_base`` counts the places where a phrase stands, ``first_word`` and ``last_word`` are
    the first and last of these, counted in words from 0, or NULL. ``labels`` adds those
    of notices of which the share ``least`` is found on diagonals at most ``drift`` words apart.
    ``score`` is the largest share found of any label's template, 0 without labels. A NULL or empty text has no words. Each input row has its own result row.
    """
    lowered = F.lower(F.coalesce(F.col("text").cast("string"), F.lit("")))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = docs.select(doc.alias("doc"), F.xxhash64("text").alias("digest"), F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)).alias("words"))
    place = ["doc", "digest"]  # equal rows vote as one
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    rolled = rows.select(*place, F.posexplode(pairs).alias("pos", "pair"))
    known = templates(docs.sparkSession, phrases, notices).withColumn("pair", F.xxhash64("first_word", "second_word"))
    # the templates are the arguments of this call: a few hundred pairs
    votes = rolled.join(F.broadcast(known.drop("first_word", "second_word")), "pair")
    diagonal = [*place, "template", "label", "exact", "pairs"]
    lines = staged(votes.groupBy(*diagonal, (F.col("pos") - F.col("at")).alias("diagonal")).agg(F.sort_array(F.collect_set("at")).alias("places")))

    base = lines.filter("exact and size(places) = pairs").groupBy(*place).agg(
        F.count("*").alias("n_base"), F.min("diagonal").cast("long").alias("first_word"), F.max("diagonal").cast("long").alias("last_word"), F.collect_set("label").alias("base")
    )
    in_order = Window.partitionBy(*place, "template").orderBy("diagonal")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(in_order) > drift).cast("int"), F.lit(1))
    merged = lines.filter("not exact").withColumn("new", new).withColumn("span", F.sum("new").over(in_order)).groupBy(*diagonal, "span").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).alias("votes"))
    share = F.col("votes") / F.col("pairs")  # each place of the template counts once
    noticed = merged.withColumn("share", share).filter(F.col("share") >= least).groupBy(*place).agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))

    none = F.array().cast("array<string>")
    result = rows.select(*place, F.size("words").cast("long").alias("n_words")).join(base.join(noticed, place, "full"), place, "left")
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    labels = F.array_union(F.coalesce("base", none), F.coalesce("more", none))
    score = F.when(F.col("base").isNotNull(), 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return result.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word", joined(F.coalesce("base", none)).alias("base_labels"), joined(labels).alias("labels"), score.alias("score"))
