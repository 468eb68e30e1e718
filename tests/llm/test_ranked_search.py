"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import documents, lower, texts

from quotecast.llm import ranked_search as rs
from quotecast.sources.tables import materialize

ITEMS = "item_id string, text string, doc_id int, score int, term string"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def plain(docs, queries, best=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(x > 0 for x in lengths), sum(lengths)
    df = Counter(w for _, c in held for w in c)
    items = defaultdict(set)
    for item, text, *_ in queries:
        items[item].update(terms(text))
    out = []
    for item, words in items.items():
        scores = []
        for (i, counts), size in zip(held, lengths):
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1)))
                * ((10**9 * counts[w]) // (1000 * counts[w] + 8 * (10 + (90 * size * n) // total)))
                for w in words & set(counts)
            )
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:best])]
    return sorted(out, key=str)


def queries(seed=3):
    """Made-up items: whole documents, single words, repeated and missing ids, unknown words, nothing."""
    own = texts()
    rows = [(f"q{i}", t) for i, t in enumerate(own[:25] + own[-6:])]
    rows += [("word", "x"), ("both", own[0]), ("both", own[1]), ("both", own[1]), (None, own[2]), ("unknown", "zzzzzz"), ("none", None), ("blank", " , ")]
    return [(*r, 1, 2, "t") for r in rows]


@pytest.mark.parametrize("shard_bytes, per_pass", [(rs.SHARD_BYTES, rs.TERMS_PER_PASS), (2000, 300)])
def test_search_equals_scoring_all(spark, shard_bytes, per_pass, monkeypatch):
    monkeypatch.setattr(rs, "_MERGED", 3)
    docs = documents(spark)
    index = materialize(rs.build_index(docs, shard_bytes))
    got = rs.search(index, spark.createDataFrame(queries(), ITEMS), terms_per_pass=per_pass)
    assert sorted(map(tuple, got.collect()), key=str) == plain([(r.doc_id, r.text) for r in docs.collect()], queries())


def test_blocks_are_skipped_and_nothing_is_lost():
    """One shard of many blocks: most blocks of the common terms are never read, and the best stay the same."""
    rng = np.random.default_rng(5)
    n, read = 20_000, []

    class Counted(rs._TermList):
        def read(self, blocks=None):
            read.append(len(self.firsts) if blocks is None else len(blocks))
            return super().read(blocks)

    damping = np.sort(rng.integers(10, 400, n))
    lists, full = [], np.zeros(n, dtype=np.int64)
    for share, weight in [(0.9, 100), (0.7, 300), (0.5, 700), (0.01, 5000), (0.002, 7000), (0.001, 8000)]:
        docs = np.flatnonzero(rng.random(n) < share)
        uses = rng.integers(1, 4, len(docs))
        built = rs._term_lists(np.zeros(uses.sum(), np.int64), np.repeat(docs, uses), 1)
        lists.append(Counted({k: v[0].as_py() for k, v in built.items()}, weight, damping))
        full[docs] += weight * ((1_000_000_000 * uses) // (1000 * uses + 8 * damping[docs]))
    blocks = sum(len(x.firsts) for x in lists)
    docs, scores = rs.search_shard(lists, n, 10)
    assert (full[docs] == scores).all() and sorted(scores)[-10:] == sorted(full)[-10:]
    assert sum(read) < blocks / 4


def test_packing_round_trip():
    values = np.array([0, 1, 127, 128, 16383, 16384, 2**21 - 1, 2**21, 2**28, 2**31, 2**34])
    assert (rs.unpack(rs.pack(values)[0]) == values).all()
    assert not len(rs.unpack(rs.pack(values[:0])[0]))


def test_odd_tables(spark):
    rows = [("a", "one two"), ("a", "one two"), (None, "one"), ("b", None), ("c", "")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    items = spark.createDataFrame([("q", "ONE")], "item_id string, text string")
    got = rs.search(materialize(rs.build_index(docs)), items).orderBy("rank").collect()
    assert [r.doc_id for r in got] == [None, "a", "a"]
    assert rs.search(materialize(rs.build_index(docs.limit(0))), items).count() == 0
    assert rs.search(materialize(rs.build_index(docs)), items.limit(0)).count() == 0
