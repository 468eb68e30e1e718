"""Secrets in documents, with a random forest that removes false positives.

A candidate is a run of at least ``LEAST_LENGTH`` letters, digits and ``+/_=-`` in a
word, which may hold many of them: a token or key, but just as well a checksum, a part of a link or a long
name.  A random forest trained on labelled findings tells them apart by length,
character transitions, dictionary coverage, the path the candidate stands in, and
the neighbouring words.  All steps are DataFrame operations; each row is scanned
and judged where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 20
TREES, DEPTH = 40, 8
SECRET_FROM = 0.5

_RUN = rf"[A-Za-z0-9+/_=\-]{{{LEAST_LENGTH},}}"
# Common parts of names in code and prose.
DICTIONARY = (
    "access account action address admin app archive array asset author auto back base block body book build button cache call card category change "
    "channel check class click client code color column com comment common config connect content control count create custom data date default delete detail "
    "device dialog display doc download edit element email error event example extern field file filter find first form format frame from function "
    "get global group handle header height hidden home html icon image index info input insert instance item java label language last layout level library "
    "line link list load local location login main manage map master media member menu message meta method mode model module name native network next node "
    "note number object online open option order output package page panel parent part path person picture player plugin point position post print process product profile "
    "project property public query read record register release remove report request resource response result return root row save screen script search section select "
    "send server service session set settings show simple single size sort source start state static status step stop store string style submit summary support system table tag "
    "target task template test text the thread time title tool top total track type update upload user value vector version video view web widget width window with word work write"
).split()
SECRET_WORDS = "api apikey auth authorization bearer credential credentials key passphrase passwd password private pwd secret token".split()
HARMLESS_WORDS = "blob build checksum commit digest etag guid hash id md5 rev revision sha sha1 sha256 sha512 uuid version".split()
FEATURES = ["length", "transitions", "digits", "distinct", "covered", "slashes", "dots", "assigned", "secret_words", "harmless_words"]


def _mentions(text: Column, words: list[str]) -> Column:
    return F.regexp_count(text, F.lit(rf"(?i)(?<![a-z0-9])({'|'.join(words)})(?![a-z0-9])")).cast("double")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Candidates with their features: all columns of ``docs`` but ``text``, ``word`` (number), ``candidate`` and ``FEATURES``."""
    others = [c for c in docs.columns if c != "text"]
    words = F.split(F.col("text").cast("string"), r"[\x20\x09-\x0D]+")
    rows = docs.select(*others, words.alias("_w"))
    size = F.greatest(F.size("_w"), F.lit(1))
    pad = F.array(F.lit(""))
    around = F.arrays_zip(
        F.col("_w").alias("here"), F.concat(pad, "_w").alias("before"), F.concat(pad, pad, "_w").alias("earlier"), F.slice("_w", 2, size).alias("after")
    )
    long = rows.select(*others, F.posexplode(around).alias("word", "_c")).where(F.length("_c.here") >= LEAST_LENGTH)
    runs, gaps = F.regexp_extract_all("_c.here", F.lit(_RUN), F.lit(0)), F.split("_c.here", _RUN, -1)
    parted = long.select(*others, "word", "_c", runs.alias("_runs"), gaps.alias("_gaps")).where(F.size("_runs") > 0)
    # Names stand before their values, so the text between two candidates describes the later one.
    # Only the outer candidates see the neighbouring words; each entry holds no more text than its own surroundings.
    n = F.size("_runs")
    first = F.concat_ws(" ", "_c.earlier", "_c.before", F.col("_gaps")[0])
    last = F.concat_ws(" ", F.element_at("_gaps", -1), "_c.after")
    entries = F.arrays_zip(
        F.col("_runs").alias("run"), F.slice("_gaps", 1, n).alias("lead"), F.slice("_gaps", 2, n).alias("rest"),
        F.concat(F.array(first), F.slice("_gaps", 2, n - 1)).alias("context"), F.concat(F.array_repeat(F.lit(""), n - 1), F.array(last)).alias("after"),
    )
    found = parted.select(*others, "word", F.explode(entries).alias("_e")).withColumn("candidate", F.col("_e.run"))

    text, context = F.col("candidate"), F.col("_e.context")
    here = F.concat("_e.lead", text, "_e.rest")
    length = F.length(text).cast("double")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    near = F.concat_ws(" ", context, "_e.after")
    return found.select(
        *others, "word", "candidate",
        length.alias("length"),
        ((F.length(kinds) - 1) / length).alias("transitions"),
        (F.length(F.regexp_replace(text, "[^0-9]", "")) / length).alias("digits"),
        F.size(F.array_distinct(F.split(text, ""))).cast("double").alias("distinct"),
        (1 - F.length(F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / length).alias("covered"),
        F.regexp_count(here, F.lit("/")).cast("double").alias("slashes"),
        F.regexp_count(here, F.lit(r"\.")).cast("double").alias("dots"),
        F.rlike(context, F.lit(r"[=:]\s*[\"']?$")).cast("double").alias("assigned"),
        _mentions(near, SECRET_WORDS).alias("secret_words"),
        _mentions(near, HARMLESS_WORDS).alias("harmless_words"),
    )


def _vectors(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(candidates)


def train_filter(findings: DataFrame) -> RandomForestClassificationModel | None:
    """Train on labelled findings: ``text`` around a candidate and whether it ``is_secret``.

    Rows without label or candidate are left out; if none remains, there is no model.
    """
    labelled = findings.select("text", F.col("is_secret").cast("double").alias("_label")).where("_label is not null")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction", rawPredictionCol="_votes", probabilityCol="_probability",
        numTrees=TREES, maxDepth=DEPTH, seed=3,
    )
    examples = _vectors(find_candidates(labelled))
    return None if examples.isEmpty() else forest.fit(examples)


def scan_secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Candidates of every document of ``docs`` (``doc_id``, ``text``; other columns are ignored), judged by the forest.

    Returns one row per candidate: ``doc_id``, ``word`` (its number between white
    space), ``length``, ``candidate_sha256`` (not the secret itself),
    ``probability`` and ``is_secret``.  Null, empty and harmless texts give no
    rows; repeated rows are judged each.  Without findings to learn from, every
    candidate counts as a secret, with a null ``probability``.
    """
    forest, judged = train_filter(findings), find_candidates(docs.select("doc_id", "text"))
    if forest is None:
        probability, secret = F.lit(None).cast("double"), F.lit(True)
    else:
        judged = forest.transform(_vectors(judged))
        probability = vector_to_array("_probability")[1]
        secret = probability >= SECRET_FROM
    return judged.select(
        "doc_id", F.col("word").cast("long").alias("word"), F.col("length").cast("int").alias("length"),
        F.sha2("candidate", 256).alias("candidate_sha256"), probability.alias("probability"), secret.alias("is_secret"),
    )
