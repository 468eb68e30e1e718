"""Token alignment against a plain version that encodes each whole text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from corpus import documents, texts

from quotecast.llm import token_alignment as ta

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def odd_texts(seed=1):
    """Made-up texts with strings of special tokens, white space in odd places and characters that one side changes."""
    return texts(seed) + [
        " ", "  two  spaces ", "a <|endoftext|> b</s> <s>c <0x41>", "tab\tand\nline\r\n end ", "▁ under", "x ▁y", "\x00 nul",
        "non breaking   space", "it's we'll 12 345,6 ...", "é ﬁ", "a" * 3000,
    ]


@pytest.fixture(scope="module")
def pair():
    with open(FILES[0], encoding="utf-8") as a, open(FILES[1], "rb") as b:
        return ta.TokenizerPair(a.read(), b.read())


def plain(pair, rows):
    """Expected results, from tokens of whole texts and sets of their ends."""
    per_text, counts = [], Counter()
    for text in rows:
        a = pair.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        whole = (" " + (text or "")).encode()
        if not text or b"".join(pair.bytes_a[i] for i in a) != whole or b"".join(pair.bytes_b[i] for i in b) != whole:
            per_text.append(None)
            continue
        ends = [{int(e): k for k, e in enumerate(np.cumsum([len(known[i]) for i in ids]))} for ids, known in ((a, pair.bytes_a), (b, pair.bytes_b))]
        groups, links, at = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = (ends[0][end] + 1, ends[1][end] + 1)
            groups.append(",".join(map(str, a[at[0] : to[0]])) + "|" + ",".join(map(str, b[at[1] : to[1]])))
            links.append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        counts.update(links)
        per_text.append((len(a), len(b), groups, links))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    out = []
    for i, found in enumerate(per_text):
        if found is None:
            out.append((i, 0, 0, 0, 0, "", 0, 0))
        else:
            n_a, n_b, groups, links = found
            digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
            best = sum(counts[x] == highest[x[1]] for x in links)
            out.append((i, n_a, n_b, len(groups), len(links), digest, best, sum(counts[x] for x in links)))
    return out, counts


def test_alignment_equals_whole_texts(spark, pair):
    rows = odd_texts()
    scored, links = ta.align_tokens(documents(spark, texts_of=odd_texts), *FILES)
    want, counts = plain(pair, rows)
    assert sorted(map(tuple, scored.collect())) == want
    assert {(r.a, r.b): r["count"] for r in links.collect()} == dict(counts)


def test_long_texts_are_cut_between_segments(pair, monkeypatch):
    monkeypatch.setattr(ta, "_PIECE_CHARS", 50)
    for text in filter(None, odd_texts(2)):
        known = ta._Segments(pair)
        numbers = known.numbers(text)
        assert " ".join(list(known)[i] for i in numbers) == text


def test_last_tokens_follow_long_chains():
    a = np.array([*range(2, 2000, 2), 2001, 2003])
    b = np.array([*range(1, 2000, 2), 2001, 2003])
    last = ta.last_tokens(a, b)
    assert set(last[: len(a) - 1]) == {len(a) - 2} and last[len(a) - 1] == last[-1] == len(a) - 1


def test_no_rows_and_text_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert ta.align_tokens(empty, *FILES)[0].count() == 0
    rows = spark.createDataFrame([("x", None), (None, ""), ("y", "a b"), ("y", "a b")], "doc_id string, text string")
    got = ta.align_tokens(rows, *FILES)[0].collect()
    assert sorted((str(r.doc_id), r.n_links, r.count_sum) for r in got) == [("None", 0, 0), ("x", 0, 0), ("y", 2, 4), ("y", 2, 4)]
