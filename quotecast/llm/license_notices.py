"""License notices in documents by diagonal voting, in DataFrame operations only.

All rolling two-word grams of all texts are joined to their positions in a table
of notice templates.  A gram at word p that stands at word t of a template votes
for diagonal p - t, the place where the notice would start.  A phrase counts if all
its words follow from there.  An altered notice, with words added, left out or
changed, keeps at least one gram; the words around each diagonal are then compared
with the template, and neighbouring diagonals are merged.  The notice counts if
enough of the template's words are there in order, among them all words that tell
its license from others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize, read_table

# Phrases whose every exact occurrence is reported.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]
# Usual wordings of notices, which may be altered in a text, and the words that must stay.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ""),
    ("bsd", "licensed under the bsd license", "bsd"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc nc"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "commons noncommercial"),
    ("cc-by-nc", "creative commons attribution non commercial 4 0 international license", "commons non commercial"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu 3"),
    ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3 of the license", "gnu 3"),
    ("gpl-3.0", "licensed under the gpl version 3", "gpl 3"),
    ("gpl-3.0", "licensed under the gpl v3", "gpl v3"),
    ("gpl-3.0", "licensed under the gplv3", "gplv3"),
    ("mit", "released under the mit license", "mit"),
    ("mit", "licensed under the mit license", "mit"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "associated"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
    ("mpl-2.0", "licensed under the mozilla public license version 2 0", "mozilla 2"),
]
# Names of other licenses that hold all words of one above.
OTHERS = r"(?<!\S)(?:(?:nc|non ?commercial) (?:sa|nd|share ?alike|no ?deriv[a-z]*)|gnu (?:lesser|library|affero|free documentation))(?!\S)"
# Most words between two words of a notice that follow each other, and between diagonals of one notice.
NEIGHBOURS = 3
LEAST_COVERED = 0.7
# What a word found weighs against a word added, and what one that must stay weighs on top.
WORD, MUST = 1000, 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that separate words: all but digits and letters.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text):
    return F.array_remove(F.split(text, _GAP), "")


def _grams(words):
    """Every word with the one after it; the last one has a null."""
    return F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))


def template_grams(spark, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Positions of all grams of the notices, and the first gram of each phrase, with the words of their template."""
    rows = []
    for number, (label, text, must) in enumerate([*((*p, "") for p in phrases), *notices]):
        words, phrase = text.split(), number < len(phrases)
        for at in range(1 if phrase else len(words) - 1):
            rows.append((number, label, phrase, words, must.split(), at, *words[at : at + 2]))
    table = spark.createDataFrame(rows, "template int, label string, phrase boolean, wanted array<string>, must array<string>, at int, ta string, tb string")
    return table.withColumn("gram", F.xxhash64("ta", "tb"))


def _weight_in_order(around: Column, wanted: Column, must: Column) -> Column:
    """Largest weight, less one for each word added, of words of ``wanted`` that ``around`` has in order.

    At most ``NEIGHBOURS`` others may stand between two of them.
    """
    slots = F.transform(wanted, lambda w, t: F.struct(w.alias("word"), t.alias("at"), F.when(F.array_contains(must, w), MUST + WORD).otherwise(WORD).alias("weight")))
    same = F.flatten(F.transform(around, lambda w, p: F.transform(
        F.filter(slots, lambda s: s["word"] == w), lambda s: F.struct(p.alias("pos"), s["at"].alias("at"), s["weight"].alias("weight"))
    )))

    def extend(chains: Column, word: Column) -> Column:
        near = F.filter(chains, lambda c: (c["at"] < word["at"]) & (c["pos"] < word["pos"]) & (word["pos"] - c["pos"] <= NEIGHBOURS + 1))
        less = F.transform(near, lambda c: c["weight"] - F.greatest(word["pos"] - c["pos"] - (word["at"] - c["at"]), F.lit(0)))
        before = F.coalesce(F.array_max(less), F.lit(0))
        return F.concat(chains, F.array(F.struct(word["pos"].alias("pos"), word["at"].alias("at"), (word["weight"] + before).alias("weight"))))

    none = F.array().cast("array<struct<pos:int,at:int,weight:int>>")
    return F.coalesce(F.array_max(F.transform(F.aggregate(same, none, extend), lambda c: c["weight"])), F.lit(0))


def notice_spans(docs: DataFrame, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Notices found: ``doc_id``, ``label``, ``phrase``, ``start`` (word number) and ``covered`` (share of the template
    and of the words added to it)."""
    words = docs.select("doc_id", _words(F.translate(F.col("text").cast("string"), _UPPER, _LOWER)).alias("words"))
    grams = words.select("doc_id", "words", F.posexplode(_grams(F.col("words")))).select("doc_id", "words", "pos", "col.a", "col.b")
    # The table of templates is a constant of some hundred rows.
    table = F.broadcast(template_grams(docs.sparkSession, phrases, notices))
    same = (F.xxhash64("a", "b") == F.col("gram")) & (F.col("a") == F.col("ta")) & (F.col("b") == F.col("tb"))
    start, n = F.col("pos") - F.col("at"), F.size("wanted")
    # A notice may have as many words added on either side of a gram as its template has.
    begin = F.when(F.col("phrase"), start).otherwise(F.greatest(start - n, F.lit(0)))
    end = F.when(F.col("phrase"), start + n).otherwise(start + 2 * n)
    hits = grams.join(table, same).select(
        "doc_id", "template", "label", "phrase", "wanted", "must", start.cast("long").alias("start"), F.slice("words", begin + 1, end - begin).alias("around")
    )
    # What lacks more distinct words than a notice may lack needs no closer look.
    lacking = F.size(F.array_except("wanted", "around"))
    possible = (lacking <= (1 - LEAST_COVERED) * n + 1e-9) & (F.size(F.array_except("must", "around")) == 0)
    diagonals = materialize(hits.where(F.when(F.col("phrase"), F.col("around") == F.col("wanted")).otherwise(possible)).distinct(), "diagonals")

    exact = diagonals.where("phrase").select("doc_id", "label", "phrase", "start", F.lit(1.0).alias("covered")).distinct()
    around = F.split(F.regexp_replace(F.array_join("around", " "), OTHERS, "other"), " ")
    weighed = diagonals.where("not phrase").withColumn("weight", _weight_in_order(around, F.col("wanted"), F.col("must")))
    found = F.ceil(F.col("weight") % MUST / WORD)
    added = found * WORD - F.col("weight") % MUST
    enough = (F.floor(F.col("weight") / MUST) == F.size("must")) & (found / n >= LEAST_COVERED)
    likely = weighed.where(enough).withColumn("covered", found / (n + added))
    order = Window.partitionBy("doc_id", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > NEIGHBOURS, F.lit(True))
    merged = (
        likely.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "label", "phrase", "span")
        .agg(F.min("start").alias("start"), F.max("covered").alias("covered"))
    )
    return exact.unionByName(merged.select("doc_id", "label", "phrase", F.greatest("start", F.lit(0)).alias("start"), "covered"))


def license_notices(docs: DataFrame) -> DataFrame:
    """License notices of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``; of the fixed phrases, ``n_base`` (places),
    ``first_word`` and ``last_word`` (smallest and largest start, else null) and
    ``base_labels``; ``labels`` of phrases and notices together; and ``score``,
    the largest share found of a template and the words added to it.  One row per
    input row, each judged by its own text, also where ids are null or repeated.  A
    null or wordless text has no notices: counts 0, labels empty, score 0.
    """
    # Notices are found per id and text: rows that repeat both are alike.
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.struct(F.coalesce(F.xxhash64("doc_id"), F.lit(0)), F.sha2(text, 256)).alias("key"))
    spans = notice_spans(keyed.select(F.col("key").alias("doc_id"), "text"))
    base = F.when(F.col("phrase"), F.col("start"))
    found = materialize(
        spans.groupBy(F.col("doc_id").alias("key")).agg(
            F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("covered").alias("score"),
        ),
        "notices",
    )
    counted = keyed.select("doc_id", "key", F.size(_words(F.col("text"))).cast("long").alias("n_words")).join(found, "key", "left")
    return counted.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """License notices of the whole ``documents`` table."""
    return license_notices(read_table(spark, folder, "documents"))
