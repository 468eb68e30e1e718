"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers cut the same bytes.  Where tokens of both end at the same byte, the
text falls into groups that match as a whole.  Groups are the connected components
of overlapping tokens, found by pointer jumping: every token points at the
overlapping token of the other side that reaches farthest to the right, and
following two pointers at once doubles the distance until all tokens of a group
point at its last one.

Neither tokenizer joins bytes across a single space between two other characters,
so a text is cut there into segments and each distinct segment of a block of
documents is encoded and aligned once.  How often two tokens are linked is counted
over the corpus by Spark, and each block then gets the counts of its own links.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.sources.tables import materialize, read_table

# Texts of one block share a list of links.  Aligned segments stay in memory until there are too many.
BLOCK_CHARS = 1 << 21
KNOWN_SEGMENTS = 200_000
_ALIGNED_AT_ONCE = 1 << 14
_PIECE_CHARS = 1 << 20
_SEGMENT_END = re.compile(r"(?<=\S) (?=\S)")
_SEPARATORS = ",|;\n"
_B_BITS = 32


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenizerPair:
    """A byte-level BPE (``a``) and a SentencePiece model (``b``) with the bytes of all their tokens."""

    def __init__(self, definition: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=True)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(alphabet[c] for c in token) if all(c in alphabet for c in token) else token.encode()
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the SentencePiece model has pieces that go on after a space")
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in known], dtype=np.int64) for known in (self.bytes_a, self.bytes_b))
        size = max(len(self.bytes_a), len(self.bytes_b))
        self.names = [[f"{i}{mark}" for i in range(size)] for mark in _SEPARATORS]

    def _same(self, ids_a: Iterable[int], ids_b: Iterable[int], text: str) -> bool:
        """Whether the tokens of both sides give back ``text``."""
        want = text.encode()
        return b"".join(map(self.bytes_a.__getitem__, ids_a)) == want == b"".join(map(self.bytes_b.__getitem__, ids_b))

    def encode(self, segments: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Tokens of every segment with a space before it, and whether both sides give back its bytes."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in segments], add_special_tokens=False)]
        ids_b = self.b.encode(segments, num_threads=1) if segments else []
        same = np.ones(len(segments), dtype=bool)
        if segments and not self._same(chain.from_iterable(ids_a), chain.from_iterable(ids_b), " " + " ".join(segments)):
            for i, segment in enumerate(segments):
                same[i] = self._same(ids_a[i], ids_b[i], " " + segment)
        return ids_a, ids_b, same


@lru_cache(maxsize=2)
def _pair(definition: str, model: bytes) -> TokenizerPair:
    """The tokenizers of a worker process."""
    return TokenizerPair(definition, model)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token of ``a`` and then of ``b``, the last ``a`` token of its group.

    Takes the ascending byte offsets where the tokens end; both must end at the
    same last byte.
    """
    n = len(ends_a)
    to_b = np.searchsorted(ends_b, ends_a)
    # A token of a that no overlapping token outreaches ends its group and points at itself.
    to = np.concatenate([np.where(ends_b[to_b] > ends_a, n + to_b, np.arange(n)), np.searchsorted(ends_a, ends_b)])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


class _Segments(dict):
    """Numbers of distinct segments, with the tokens, links and group texts of each."""

    def __init__(self, pair: TokenizerPair):
        super().__init__()
        self.pair, self.texts = pair, []
        self.same = np.empty(0, dtype=bool)
        self.n_a, self.n_b, self.links, self.codes = (np.empty(0, dtype=np.int64) for _ in range(4))

    def __missing__(self, segment: str) -> int:
        self[segment] = number = len(self)
        return number

    def numbers(self, text: str | None) -> array:
        """The numbers of the segments of ``text``, new ones included."""
        out = array("I")
        for piece in text_pieces(text or ""):
            out.extend(map(self.__getitem__, _SEGMENT_END.split(piece)))
        return out

    def align(self) -> None:
        """Encode and align the segments that got their numbers since the last call."""
        new = list(islice(self, len(self.texts), None))
        parts = [self._align(self.pair, new[at : at + _ALIGNED_AT_ONCE]) for at in range(0, len(new), _ALIGNED_AT_ONCE)]
        for i, name in enumerate(("same", "n_a", "n_b", "links", "codes")):
            setattr(self, name, np.concatenate([getattr(self, name), *(p[i] for p in parts)]))
        for *_, texts in parts:
            self.texts += texts

    def links_of(self, numbers: np.ndarray) -> np.ndarray:
        """The links of the given segments, one after the other."""
        sizes = self.links[numbers]
        firsts = (np.cumsum(self.links) - self.links)[numbers]
        return self.codes[np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]

    def _align(self, pair: TokenizerPair, segments: list[str]) -> tuple:
        ids_a, ids_b, same = pair.encode(segments)
        for i in np.flatnonzero(~same).tolist():
            ids_a[i], ids_b[i] = [], []
        n_a = np.array([len(x) for x in ids_a], dtype=np.int64)
        n_b = np.array([len(x) for x in ids_b], dtype=np.int64)
        a = np.fromiter(chain.from_iterable(ids_a), np.int64, n_a.sum())
        b = np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
        if not len(a):
            return same, n_a, n_b, n_a, a, [""] * len(segments)
        ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
        last = last_tokens(ends_a, ends_b)
        roots = np.unique(last)
        # Tokens whose ranges end together: the last ones of each group.
        codes = (a[roots] << _B_BITS) | b[np.searchsorted(ends_b, ends_a[roots])]
        links = np.diff(np.searchsorted(roots, np.concatenate([[0], np.cumsum(n_a)])))
        return same, n_a, n_b, links, codes, self._group_texts(pair, a, b, np.searchsorted(roots, last), n_a + n_b)

    @staticmethod
    def _group_texts(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, groups: np.ndarray, sizes: np.ndarray) -> list[str]:
        """Per segment, the ids of its groups as text: ``a1,a2|b1;a3|b2,b3``."""
        order = np.argsort(groups * 2 + (np.arange(len(groups)) >= len(a)), kind="stable")
        group, side = groups[order], order >= len(a)
        mark = np.zeros(len(order), dtype=np.int64)
        mark[:-1][side[1:] > side[:-1]] = 1
        mark[:-1][group[1:] != group[:-1]] = 2
        filled = sizes > 0
        mark[np.cumsum(sizes[filled]) - 1] = 3
        names, ids = pair.names, np.concatenate([a, b])[order]
        lines = "".join([names[m][i] for m, i in zip(mark.tolist(), ids.tolist())]).split("\n")
        out = [""] * len(filled)
        for i, line in zip(np.flatnonzero(filled).tolist(), lines):
            out[i] = line
        return out


def text_pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``_PIECE_CHARS`` that end where a segment ends, without the spaces between; nothing if empty."""
    at = 0
    while len(text) - at > 2 * _PIECE_CHARS:
        cut = _SEGMENT_END.search(text, at + _PIECE_CHARS)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.end()
    if text:
        yield text[at:]


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _align_block(known: _Segments, block: int, ids: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
    """One row per document, with the places of its links among the block's distinct ones; then a row with these."""
    held = [known.numbers(t) for t in texts]
    known.align()
    sizes = np.array([len(own) for own in held])
    flat = np.concatenate([np.frombuffer(own, np.uint32) if own else np.empty(0, np.uint32) for own in held])
    ends = np.cumsum(sizes)

    def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(values))
        return np.diff(total[ends], prepend=0)

    # One segment that doesn't come back as it was takes the tokens of the whole text away.
    whole = per_text(~known.same[flat], ends) == 0
    flat, sizes = flat[np.repeat(whole, sizes)], np.where(whole, sizes, 0)
    ends = np.cumsum(sizes)
    n_a, n_b, links = (per_text(values[flat], ends) for values in (known.n_a, known.n_b, known.links))
    codes, places, uses = np.unique(known.links_of(flat), return_inverse=True, return_counts=True)
    places = places.astype(np.uint32)

    digests, kept = [], []
    for end, size, last, n in zip(ends.tolist(), sizes.tolist(), np.cumsum(links).tolist(), links.tolist()):
        digest = hashlib.sha256()
        for at in range(end - size, end, _PIECE_CHARS):
            part = ";".join([known.texts[i] for i in flat[at : min(end, at + _PIECE_CHARS)].tolist()])
            digest.update((part if at == end - size else ";" + part).encode())
        digests.append(digest.hexdigest() if size else "")
        kept.append(places[last - n : last].tobytes())
    columns = [pa.array(np.full(len(texts) + 1, block, dtype=np.int64)), pa.concat_arrays([ids, pa.nulls(1, ids.type)])]
    columns += [pa.array([*values.tolist(), None], pa.int64()) for values in (n_a, n_b, links, links)]
    columns += [pa.array([*digests, None], pa.string()), pa.array([*kept, None], pa.binary())]
    columns += [pa.array([None] * len(texts) + [values], pa.list_(pa.int64())) for values in (codes, uses)]
    return pa.RecordBatch.from_arrays(columns, ["block", "doc_id", *_COUNTS, "groups_sha256", "links", "codes", "uses"])


def _align(definition, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(definition.value, model.value)
        known, block = _Segments(pair), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                full = np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_CHARS, side="right")
                end = max(int(full), at + 1)
                part = batch.slice(at, end - at)
                yield _align_block(known, block, part.column(0), part.column(1).to_pylist())
                at, block = end, block + 1
                if len(known) > KNOWN_SEGMENTS:
                    known = _Segments(pair)

    return run


def _score(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document of a block, its links that are the best of their ``b`` token, and the sum of all their counts."""
    order = np.argsort(counts["code"].to_numpy())
    held = [np.frombuffer(places, np.uint32) for places in documents["links"].to_pylist()]
    out = documents.select(["doc_id", *_COUNTS, "groups_sha256"])
    for name, column in (("n_best", "best"), ("count_sum", "count")):
        values = counts[column].to_numpy()[order]
        out = out.append_column(name, pa.array([int(values[own].sum()) for own in held], pa.int64()))
    return out


def align_tokens(docs: DataFrame, byte_bpe_file: str, sentencepiece_file: str) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Side ``a`` is a byte-level BPE of the ``tokenizers`` library, side ``b`` a
    SentencePiece model that puts a space before a text; ``a`` gets the same
    space.  Strings of special tokens inside texts are plain text.

    Returns two tables.  The first has one row per input row: ``doc_id``, the
    tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` (of the
    groups' ids as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links that are the most
    frequent of their ``b`` token, ties included) and ``count_sum`` (the links'
    corpus-wide counts).  The second is the dictionary: ``a``, ``b``, ``count`` and
    ``best`` for every linked pair of ids.

    Null and empty texts, and those whose tokens don't give back their bytes, have
    no tokens: zeros and an empty ``groups_sha256``.  Repeated rows count again.
    """
    spark = docs.sparkSession
    with open(byte_bpe_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    with open(sentencepiece_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    aligned = materialize(
        docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
            _align(definition, model),
            f"block long, doc_id {kind}, {_DOCUMENT}, links binary, codes array<long>, uses array<long>",
        ),
        "aligned",
    )
    links = aligned.where("codes is not null").select("block", F.explode(F.arrays_zip("codes", "uses")).alias("link"))
    links = links.select(F.col("block").alias("of_block"), F.col("link.codes").alias("code"), F.col("link.uses").alias("n"))
    counts = links.groupBy("code").agg(F.sum("n").alias("count")).withColumn("b", F.col("code").bitwiseAND((1 << _B_BITS) - 1))
    counts = materialize(counts, "link-counts")
    # One row per id of the second vocabulary, whatever the size of the corpus.
    highest = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "b").select("code", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    own = links.join(counts, "code").select("of_block", "code", "count", F.col("best").cast("long").alias("best"))
    scored = (
        aligned.where("links is not null")
        .drop("codes", "uses")
        .groupBy("block")
        .cogroup(own.groupBy("of_block"))
        .applyInArrow(_score, f"doc_id {kind}, {_DOCUMENT}, n_best long, count_sum long")
    )
    return scored, counts.select(F.shiftright("code", _B_BITS).alias("a"), "b", "count", "best")


def document_alignment(spark, folder: str) -> DataFrame:
    """Alignment of the whole ``documents`` table with the two tokenizers in ``TOKENIZER_DIR``."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents")
    return align_tokens(docs.withColumn("doc_id", F.col("doc_id").cast("long")), *files)[0]
