"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, documents, split_words

from quotecast.llm.components import components
from quotecast.llm.exact_duplicates import exact_duplicates
from quotecast.llm.near_duplicates import HASHES, least_matches, minhash, near_duplicates
from quotecast.llm.tables import without
from quotecast.llm.wordhash import BLOCK, shingle_sets, word_hashes


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_all_pairs(spark, seed):
    docs = documents(spark, seed)
    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    group = smallest_reachable(sets, links)
    want = {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    got = near_duplicates(docs)
    assert {tuple(r) for r in got.collect()} == want
    assert len(links) > 20


def test_exact_duplicates_equal_grouping_by_text(spark):
    docs = documents(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r["text"] or ""].append(r["doc_id"])
    want = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(empty).count() == near_duplicates(empty).count() == 0
    rows = [(None, "one two three four five six", None), (5, "one two three four five six", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {(r["doc_id"], r["kept"]) for r in exact_duplicates(odd).collect()} == {(None, False), (5, True)}
    assert {r["doc_id"] for r in near_duplicates(odd).collect()} == {None, 5}
    left = without(odd, lambda texts: texts.limit(1))
    assert left.columns == odd.columns and left.count() == 1


def test_components_of_a_chain(spark):
    links = [(i + 1, i) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    got = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(i, 1) for i in range(1, 61)} | {(100, 100), (101, 100)}


def test_word_hashes_follow_words_across_blocks():
    text = (b"some words of a text " * (3 * BLOCK // 20)).strip()
    hashes, owners = word_hashes([b"", text, b"some"])
    assert len(hashes) == len(text.split()) + 1 and list(np.unique(owners)) == [1, 2]
    assert len(np.unique(hashes)) == 5 and hashes[0] == hashes[-1]


def test_signatures_estimate_similarity():
    words = [b"w%d" % i for i in range(2000)]
    a, b = shingle_sets([b" ".join(words[:1500]), b" ".join(words[300:])])
    equal = (np.equal(*minhash([a, b]))).mean()
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert abs(equal - true) < 4 * (true * (1 - true) / HASHES) ** 0.5
    assert least_matches(1e-4) == sorted(least_matches(1e-4)) and least_matches(1e-2)[-1] > least_matches(1e-6)[-1]
