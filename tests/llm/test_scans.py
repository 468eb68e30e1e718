"""Benchmark leaks, license notices, token counts and archives against plain versions."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import random
from collections import Counter

import pytest
from corpus import SCHEMA, documents, plain_words, texts

from quotecast.llm.benchmark_leaks import find_leaks
from quotecast.llm.license_notices import NOTICES, PHRASES, license_notices
from quotecast.llm.token_counts import token_counts
from quotecast.llm.web_archive import archived_pages, parse_record, read_archives, read_frames, write_archives

TOKENIZER = "byte_bpe_50k.json"


@pytest.mark.parametrize("words_per_search", [1_000_000, 40])
def test_leaks_equal_search_of_every_window(spark, words_per_search):
    docs = documents(spark)
    held = [t for t in texts() if t and len(t.split()) > 30]
    items = [(1, " ".join(held[0].split()[5:25])), (2, held[-4]), (3, "two words"), (4, None), (5, "!!"), (6, "two words"), (None, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {}
    for r in docs.collect():
        words, hit, found = plain_words(r["text"]), set(), set()
        for item, text in items:
            wanted = plain_words(text)
            n = min(10, len(wanted))
            windows = {tuple(wanted[i : i + n]) for i in range(len(wanted) - n + 1)} if n and item else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        want[r["doc_id"]] = (len(words), hit, sorted(found))
    got = find_leaks(docs, benchmark, words_per_search).collect()
    assert len(got) == len(want) and any(hit for _, hit, _ in want.values())
    for r in got:
        hit = {i for a, b in r["spans"] for i in range(a, b)}
        assert (r["n_words"], hit, r["items"]) == want[r["doc_id"]]
        assert all(a[1] < b[0] for a, b in zip(r["spans"], r["spans"][1:]))


def test_license_phrases_equal_plain_search(spark):
    notices = [
        "x CC BY cc by 4.0", "All rights\nreserved. all rights reserved", "GENERAL public, license", "cc", "cc-by", "rights reserved all",
        "Permission is hereby granted, free of charge, to any new person obtaining a copy of this software and associated documentation files",
        "licensed under the apache license version 2.0", None, "", "cc b", "all rights are reserved",
    ]
    docs = documents(spark, texts_of=lambda _: [*notices, *texts()])
    got = {r["doc_id"]: r for r in license_notices(docs).collect()}
    for r in docs.collect():
        words = plain_words(r["text"])
        places = [(i, label) for label, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        row = got[r["doc_id"]]
        assert (row["n_words"], row["n_base"]) == (len(words), len(places))
        assert (row["first_word"], row["last_word"]) == (min(starts, default=None), max(starts, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places})) and 0 <= row["score"] <= 1
    # One word was added to the first of these notices.
    assert got[6]["labels"] == "mit" and got[6]["score"] < 1 and got[7]["labels"] == "apache-2.0"
    assert license_notices(spark.createDataFrame([], SCHEMA)).count() == 0


def test_altered_short_notices_are_found(spark):
    want = [
        ("This project is licensed under the MIT License", "mit"), ("Released under the terms of the MIT License", "mit"),
        ("Licensed under the Apache License 2.0", "apache-2.0"), ("Licensed under Apache License, Version 2.0", "apache-2.0"),
        ("licensed under a CC BY-NC 4.0 licence", "cc-by,cc-by-nc"),
        # Other licenses, or too little of a notice.
        ("released under the other license", ""), ("licensed under CC BY-NC-SA 4.0", "cc-by"), ("licensed under the apache license version 1.1", ""),
        ("licensed under the GNU Lesser General Public License version 3", "gpl"), ("licensed under the GNU General Public License version 2", "gpl"),
        ("the license of mit", ""), ("released one two three four under one two three four the one two three four mit license", ""),
    ]
    for label, notice, must in NOTICES:
        words = notice.split()
        if len(words) > 9:
            continue
        for i, word in enumerate(words):
            want.append((" ".join(["so", *words[:i], "added", *words[i:], "end"]), label))
            for put in ([], ["changed"]):
                want.append((" ".join(["so", *words[:i], *put, *words[i + 1 :], "end"]), None if word in must.split() else label))
    docs = documents(spark, texts_of=lambda _: [text for text, _ in want])
    got = {r["doc_id"]: r["labels"] for r in license_notices(docs).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(want[:12])] == want[:12]
    assert not [(t, label, got[i]) for i, (t, label) in enumerate(want[12:], 12) if label and label not in got[i].split(",")]


@pytest.mark.parametrize("sizes", [{}, {"chunk": 300, "overlap": 40}, {"chunk": 900, "overlap": 16}])
def test_token_counts_equal_whole_texts(spark, sizes):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rng = random.Random(3)
    parts = ["hello", " ", "  ", "\n\n", "don't", "'re", "'r", "<|endoftext|>", "<|end", "漢字", "é", "123", "!!", "\U0001F600", " x"]
    odd = ["".join(rng.choices(parts, k=k)) for k in (3, 50, 400, 2000, 2001, 2002)] + ["a" * 4000, " " * 4000, "b c " * 100 + "z" * 3000 + " d" * 300]
    docs = documents(spark, texts_of=lambda _: [*odd, odd[-1], *texts()])
    whole = Tokenizer.from_file(path)
    want = {(r["doc_id"], len((r["text"] or "").encode()), len(whole.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect()}
    assert {(r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts(docs, path, **sizes).collect()} == want


def test_archives_round_trip(spark, scratch):
    bodies = ["<p>a</p>", "<p>b</p>", "<p>a</p>", None, "", "é" * 5000, "\r\n\r\n", "<p>a</p>"]
    rows = [(i, None if i == 1 else f"http://example.com/{i}?q=a b\r\nX: é", b, "x") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    archives = write_archives(pages, f"file://{scratch}", archive_bytes=200)
    got = {r["record_id"]: r for r in read_archives(archives, f"file://{scratch}").collect()}
    assert len(got) == len(rows) and archives.count() > 1
    first = {}
    for i, _, body, _ in rows:
        data, row = (body or "").encode(), got[f"urn:x-page:{i}"]
        origin = first.setdefault(data, i)
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row["refers_to"] == (None if origin == i else f"urn:x-page:{origin}")
        assert row["payload"] == (data if origin == i else None)
    assert write_archives(pages.limit(0), f"file://{scratch}").count() == 0


def test_damaged_archives_are_errors():
    good = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\nContent-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n"
    assert parse_record(good)["payload"] == b"x"
    # Deliberately corrupted for the test.
    for bad in (good[:-1], good.replace(b"WARC/1.1", b"WORD/1.1"), good.replace(b": 20", b": 19"), good.replace(b"WARC-Date", b"X-Date")):
        with pytest.raises(ValueError):
            parse_record(bad)
    with pytest.raises(ValueError):
        list(read_frames(io.BytesIO(b"\x5d\x2a\x4d\x18\x10\x00\x00\x00short")))


def test_rows_with_null_and_repeated_ids_are_judged_apart(spark):
    rows = [(1, "all rights reserved"), (1, "cc by x all rights reserved"), (1, "clean"), (None, "licensed under the mit license"), (None, None), (2, "one two three"), (2, "one two three")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_words, r.n_base, r.labels) for r in license_notices(docs).collect())
    assert got == Counter([(1, 3, 1, "reserved"), (1, 6, 2, "cc-by,reserved"), (1, 1, 0, ""), (None, 5, 0, "mit"), (None, 0, 0, ""), (2, 3, 0, ""), (2, 3, 0, "")])
    benchmark = spark.createDataFrame([("a", "one two"), ("b", "rights reserved"), ("c", "mit license")], "item_id string, text string")
    for words_per_search in (100, 2):
        found = find_leaks(docs, benchmark, words_per_search).collect()
        want = [(1, "b"), (1, "b"), (1, ""), (None, "c"), (None, ""), (2, "a"), (2, "a")]
        assert Counter((r.doc_id, ",".join(r["items"])) for r in found) == Counter(want)


def test_pages_without_ids_are_archived(spark, scratch):
    rows = [(1, "u", "<p>a</p>"), (None, "v", "<p>a</p>"), (None, None, None), (2, None, "<p>a</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, scratch).collect())
    assert got == Counter([(1, 8, "response", None), (None, 8, "response", None), (None, 0, "response", None), (2, 8, "revisit", 1)])
