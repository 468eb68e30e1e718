"""Source mix, quality and toxicity models, secret scan and the pipeline on made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from corpus import SCHEMA, documents, split_words

from quotecast.llm import toxicity
from quotecast.llm.quality import quality_scores
from quotecast.llm.secrets import scan_secrets
from quotecast.llm.source_mix import mix_sources
from quotecast.llm.toxicity import telling_words, toxicity_scores


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share by weight, stop at three times the size, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target = dict.fromkeys(names, 0.0)
    left = float(sum(sizes.values()))
    while left > 1e-9:
        room = [s for s in names if target[s] < 3 * sizes[s]]
        total = sum(weight[s] for s in room)
        shares = {s: left * weight[s] / total for s in room}
        left = 0.0
        for s in room:
            target[s] += shares[s]
            left += max(0.0, target[s] - 3 * sizes[s])
            target[s] = min(target[s], 3.0 * sizes[s])
    return target


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "a", "b", "ä", "B", None])) for i in range(3000)]
    rows += [(5000, "w " * 40, "0"), (5001, None, "c"), (5002, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes, taken, targets = {}, {}, {}
    source = {r[0]: r[2] for r in rows}
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        s = source[r["doc_id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        targets[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    assert targets == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_counts_words_and_ignores_other_columns(spark):
    docs = documents(spark)
    want = {r["doc_id"]: len(split_words(r["text"])) for r in docs.collect()}
    assert {r["doc_id"]: r["size"] for r in mix_sources(docs).collect()} == want


def made_up_corpus(spark, n=500):
    """Every fourth text is shouted junk; every fifth holds an insult."""
    rng = random.Random(9)
    syllables = ["ta", "ro", "mi", "ne", "sul", "per", "con"]
    texts = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(20, 60))]
        if i % 5 == 0:
            words[3] = rng.choice(["idiot", "moron"])
        texts.append(" ".join(w.upper() + "!!" for w in words) if i % 4 == 0 else " ".join(words))
    labels = [(i, int(i % 4 != 0), int(i % 5 == 0)) for i in range(n)] + [(3, None, None), (n + 5, 1, 1)]
    return documents(spark, texts_of=lambda _: [*texts, None, ""]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_models_predict_held_out_labels(spark):
    docs, labels = made_up_corpus(spark)
    quality = {r["doc_id"]: r for r in quality_scores(docs, labels).collect()}
    chain = labels.selectExpr("doc_id", "1 - quality as junk", "toxic")
    toxic = {r["doc_id"]: r for r in toxicity_scores(docs, chain, ["junk", "toxic"]).collect()}
    assert len(quality) == len(toxic) == 502 and 0 <= quality[500]["score"] == quality[501]["score"] <= 1
    held = [i for i in range(500) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in quality.items() if r["held_out"] and i < 500} == set(held)
    assert sum(quality[i]["predicted"] == int(i % 4 != 0) for i in held) >= 0.95 * len(held)
    assert sum(toxic[i]["toxic"] == (i % 5 == 0) for i in held) >= 0.95 * len(held)


def test_models_without_labels_or_documents(spark):
    docs, labels = made_up_corpus(spark, 20)
    assert {r["score"] for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert {r["p_toxic"] for r in toxicity_scores(docs, labels.limit(0), ["toxic"]).collect()} == {0.5}
    assert quality_scores(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_telling_words_are_chosen_for_each_category(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MOST_WORDS", 3)
    # Five words go with junk, and more strongly than the one that goes with toxic.
    rows = [(int(i < 50), int(i % 10 == 0), [1, 2, 3, 4, 5] * (i < 50) + [99] * (i % 10 == 0)) for i in range(100)]
    labelled = spark.createDataFrame(rows, "junk int, toxic int, words array<long>")
    assert telling_words(labelled, ["junk", "toxic"]).tolist() == [1, 2, 3, 99]


def test_secret_scan_tells_keys_from_checksums(spark):
    rng = random.Random(2)

    def text(kind):
        value = "".join(rng.choices("0123456789abcdef", k=40))
        return ['the token = "%s" of it', "see commit %s for it", "api_key: %s here", "file /static/%s/a.png is"][kind] % value

    # Made-up findings and credentials.
    findings = spark.createDataFrame([(text(i % 4), i % 2 == 0) for i in range(400)] + [(None, True), ("x", None)], "text string, is_secret boolean")
    docs = documents(spark, texts_of=lambda _: [text(i % 4) for i in range(40)] + [None, "", "plain words"])
    got = scan_secrets(docs, findings).collect()
    assert {(r["doc_id"], r["is_secret"]) for r in got} == {(i, i % 2 == 0) for i in range(40)}
    assert {r["length"] for r in got if r["is_secret"]} == {40}


def test_secret_scan_judges_every_candidate_of_a_word(spark):
    # Made-up findings and credentials.
    rng = random.Random(3)

    def value(n=24):
        return "".join(rng.choices("ABCDEFGHabcdefgh0123456789", k=n))

    names = ["id", "api_key", "id", "token"]
    findings = spark.createDataFrame([(f'the "{names[i % 4]}":"{value()}" of it', i % 2 == 1) for i in range(400)], "text string, is_secret boolean")
    plain, key, token = value(), value(), value()
    texts = [f'{{"id":"{plain}","api_key":"{key}"}}', f'"api_key":"{key}","id":"{plain}","token":"{token}"', f"{key};{plain}&{key}"]
    got = scan_secrets(documents(spark, texts_of=lambda _: texts), findings).collect()
    name = {hashlib.sha256(v.encode()).hexdigest(): v for v in (plain, key, token)}
    found = [sorted((name[r["candidate_sha256"]], r["is_secret"]) for r in got if r["doc_id"] == i) for i in range(3)]
    assert found[0] == sorted([(plain, False), (key, True)])
    assert found[1] == sorted([(plain, False), (key, True), (token, True)])
    assert [v for v, _ in found[2]] == sorted([key, plain, key])
    assert {(r["word"], r["length"]) for r in got} == {(0, 24)}


def test_secret_scan_without_findings_or_documents(spark):
    none = spark.createDataFrame([], "text string, is_secret int")
    docs = spark.createDataFrame([(1, "token=Zk3vQ9xT7bN1mW5cR8yL2pD6"), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, r.probability, r.is_secret) for r in scan_secrets(docs, none).collect()] == [(1, None, True)]
    assert scan_secrets(docs.limit(0), none).count() == 0
