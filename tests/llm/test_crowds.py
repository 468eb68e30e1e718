"""Crowds of variants: every link is found, without comparing all pairs."""

import random

import pytest
from test_duplicates import shingles, smallest_reachable

from quotecast.llm import near_duplicates as near
from quotecast.llm.crowds import crowd_links


def variants(rng, number, most_edits, words=120):
    """Texts made up for the test: one base text with words replaced, dropped or added."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(number):
        text = list(base)
        for _ in range(rng.randint(0, most_edits)):
            at = rng.randrange(len(text))
            text[at : at + rng.randint(0, 2)] = [f"e{rng.randrange(40)}"] * rng.randint(0, 1)
        out.append(" ".join(text))
    return out


def all_links(texts):
    sets = [shingles(t) for t in texts]
    return [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if 100 * len(a & b) >= 75 * len(a | b)
    ]


@pytest.mark.parametrize("groups", [[(150, 9)], [(60, 8), (50, 8), (40, 3)], [(20, 6)] * 6])
def test_crowd_links_lose_no_link(spark, groups):
    """Also if the crowd holds several groups, so that its centre fits none of them."""
    rng = random.Random(len(groups))
    texts = sorted({t for number, edits in groups for t in variants(rng, number, edits, rng.choice([40, 80]))})
    links = all_links(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = spark.createDataFrame([(7, i, i) for i in range(len(texts))], "bucket long, rep long, component long")
    stars, pairs = crowd_links(rows, docs, 75)
    stars = {(max(r), min(r)) for r in stars.collect()}
    pairs = {(max(r), min(r)) for r in pairs.collect()}
    assert stars <= set(links)
    assert smallest_reachable(range(len(texts)), stars | (pairs & set(links))) == smallest_reachable(range(len(texts)), links)


def test_variants_are_not_compared_pair_by_pair(spark, monkeypatch):
    texts = sorted(set(variants(random.Random(5), 500, 12)))
    compared = []
    likely = near._likely

    def counted(pairs, *args):
        compared.append(pairs.count())
        return likely(pairs, *args)

    monkeypatch.setattr(near, "_likely", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near.near_duplicates(docs).collect()}
    assert got == smallest_reachable(range(len(texts)), all_links(texts))
    assert sum(compared) < 30 * len(texts)
