"""Finding licence notices in text by diagonal voting.

Every pair of neighbouring words of a document is joined with the word pairs of
the notices below.  A match votes for its diagonal: the document position at
which the notice would start.  Diagonals that lie next to each other, as edits
leave them, are merged, and a place counts when enough of the notice's pairs
were found there.  In a short notice one word may differ, if the licence's name and
the word "under" are there.  Votes compare the words themselves, not only their hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.columns import computed_once

#: Characters between words, once A-Z are lower-cased: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that count only word for word: phrase and label.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]
#: Notices that may be edited a little: their words and label.
NOTICES = [
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("licensed under a creative commons attribution license", "cc-by"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at "
     "http www apache org licenses license 2 0", "apache-2.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    # The whole terms, found also where their first sentence was edited.
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the "
     "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
     "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
     "and this permission notice shall be included in all copies or substantial portions of the software", "mit"),
]
#: Short notices: their words, label, and the word with which the licence's name starts.
SHORT_NOTICES = [
    (f"licensed under the {terms}{name}", label, first)
    for terms in ("", "terms of the ")
    for name, label, first in [
        ("mit license", "mit", "mit"),
        ("apache license version 2 0", "apache-2.0", "apache"),
        ("apache license 2 0", "apache-2.0", "apache"),
        ("apache 2 0 license", "apache-2.0", "apache"),
        ("bsd license", "bsd", "bsd"),
        ("mozilla public license", "mpl", "mozilla"),
        ("creative commons attribution license", "cc-by", "commons"),
    ]
]
LEAST_FOUND = 0.8
#: Word pairs that a word which differs takes from a short notice.
MOST_MISSING = 2
NEAR_DIAGONALS = 3
#: Word pairs of a notice that one number's bits stand for; longer notices take several numbers.
BITS = 64


def words(text: Column) -> Column:
    """The words of a text in order; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def word_pairs(found: Column) -> Column:
    """Each word with the one that follows it."""
    return F.arrays_zip(found.alias("first"), F.slice(found, F.lit(2), F.size(found)).alias("second"))


def notice_pairs(documents: DataFrame) -> DataFrame:
    """The word pairs of all phrases and notices with their positions: a fixed table."""
    def places(text: str, first: str, second: str = "") -> int:
        """The pairs that start with ``first`` or end with ``second``, as bits."""
        found = text.split()
        return sum(1 << n for n, pair in enumerate(zip(found, found[1:])) if pair[0] == first or pair[1] == second)

    rows = [(n, text, label, exact, name, under) for n, (text, label, exact, name, under) in enumerate(
        [*((*x, True, 0, 0) for x in PHRASES), *((*x, False, 0, 0) for x in NOTICES),
         *((text, label, False, places(text, first), places(text, "under", "under")) for text, label, first in SHORT_NOTICES)])]
    notices = documents.sparkSession.createDataFrame(
        rows, "notice int, text string, label string, exact boolean, name long, under long")
    pairs = notices.withColumn("words", words(F.col("text"))).select(
        "notice", "label", "exact", "name", "under", (F.size("words") - 1).alias("pairs"), F.posexplode(word_pairs(F.col("words"))).alias("at", "pair"))
    return pairs.where("pair.second is not null").select(
        "notice", "label", "exact", "name", "under", "pairs", "at", F.col("pair.first").alias("a"), F.col("pair.second").alias("b"),
        F.xxhash64("pair.first", "pair.second").alias("hash"))


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the licence notices in its whole text.

    Returns the id; ``n_words``; for the exact phrases ``n_base`` (places),
    ``first_word`` and ``last_word`` (their smallest and largest start in words
    from 0, null without any) and ``base_labels``; ``labels`` of phrases and
    notices; and ``score``, the largest share found of any of them (0 to 1).
    Labels are arrays in order, without repeats.  Null and empty texts have no
    words and no places; repeated rows each give a row.
    """
    numbers = [f"found_{n}" for n in range(-(-max(len(text.split()) - 1 for text, *_ in (*PHRASES, *NOTICES, *SHORT_NOTICES)) // BITS))]
    n_found = sum((F.bit_count(x) for x in numbers[1:]), F.bit_count(numbers[0]))
    row = Window.partitionBy("row", "notice").orderBy("diagonal")
    texts = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = computed_once(texts, ["row", "id"], words=words(F.col("text")))
    found = computed_once(found, ["row", "id"], n_words=F.size("words").cast("long"), pairs=word_pairs(F.col("words")))
    pairs = (
        found.select("row", "id", "n_words", F.posexplode_outer("pairs").alias("position", "pair"))
        .select("row", "id", "n_words", "position", F.col("pair.first").alias("first"), F.col("pair.second").alias("second"))
        .withColumn("own", F.xxhash64("first", "second"))
    )
    notices = F.broadcast(notice_pairs(documents))
    same = (F.col("own") == F.col("hash")) & (F.col("first") == F.col("a")) & (F.col("second") == F.col("b"))
    votes = (
        pairs.join(notices, same, "left")
        .where("notice is not null or position is null or position = 0")  # the first word keeps documents without votes
        .groupBy("row", "id", "n_words", "notice", "label", "exact", "name", "under", "pairs", (F.col("position") - F.col("at")).cast("long").alias("diagonal"))
        .agg(*[F.bit_or(F.expr(f"if(at div {BITS} = {n}, shiftleft(1L, at % {BITS}), 0L)")).alias(x) for n, x in enumerate(numbers)])
    )
    whole = n_found == F.col("pairs")
    places = (
        votes.withColumn("apart", (F.col("diagonal") - F.lag("diagonal").over(row) > NEAR_DIAGONALS).cast("int"))
        .withColumn("place", F.sum("apart").over(row))
        .groupBy("row", "id", "n_words", "notice", "label", "exact", "name", "under", "pairs", "place")
        .agg(*[F.bit_or(x).alias(x) for x in numbers], F.count_if(whole).alias("wholes"),
             F.min(F.when(whole, F.col("diagonal"))).alias("first"), F.max(F.when(whole, F.col("diagonal"))).alias("last"))
        .withColumn("share", n_found / F.col("pairs"))
    )
    base = F.col("exact") & (F.col("wholes") > 0)
    named = (F.col("found_0").bitwiseAND(F.col("name")) != 0) & (F.col("found_0").bitwiseAND(F.col("under")) != 0)
    nearly = named & (F.col("pairs") - n_found <= MOST_MISSING)
    verified = base | (~F.col("exact") & ((F.col("share") >= LEAST_FOUND) | nearly))

    def labels(where: Column) -> Column:
        return F.array_sort(F.collect_set(F.when(where, F.col("label"))))

    return places.groupBy("row", "id", "n_words").agg(
        F.coalesce(F.sum(F.when(base, F.col("wholes"))), F.lit(0)).alias("n_base"),
        F.min(F.when(base, F.col("first"))).alias("first_word"), F.max(F.when(base, F.col("last"))).alias("last_word"),
        labels(base).alias("base_labels"), labels(verified).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("id", id_column)
