"""Small made-up documents with odd rows, and plain versions of the word rules."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, n_words int, component_id string, rank int, label string, key string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def texts(seed=1):
    """Texts of many kinds: prose, copies, near copies, blanks, one word, no ASCII, one very long."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefghijklmnopäéñ", k=rng.randint(2, 9))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choices(vocabulary, k=n))

    base = prose(120)
    out = [prose(rng.randint(1, 90)) for _ in range(40)] + [base] * 6
    for changes in (1, 2, 3, 4, 6, 8, 12):
        for _ in range(4):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            out.append(" ".join(words))
    out += [None, "", " \n\t ", "word", "Word", "two words", "TWO  words", "漢字 \U0001F600 é", "a b", base.upper(), "x " * 900, prose(9000)]
    return out


def documents(spark, seed=1, texts_of=texts):
    """The texts as a table with further columns whose names operators use themselves."""
    rows = [(i, t, [None, "b", "a", "ä"][i % 4], 1, "x", 2, "y", "z") for i, t in enumerate(texts_of(seed))]
    return spark.createDataFrame(rows, SCHEMA)
