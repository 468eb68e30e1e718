"""Ranked word search over all documents: an index in shards, searched by block maxima.

The index holds, per shard of documents, the list of documents of every term, in
compressed blocks.  Documents of a shard are numbered by their length, so the first
document of a block is its shortest, and with the block's most frequent use it bounds
what any document of the block can score.  Such bounds hold whatever the totals of
the corpus are, so an index stays valid when shards are added.

A search takes a query's lists in the order of their bounds.  Lists are read whole
while a document found in none before could still come among the best
(the essential lists).  In the others only documents found so far matter, and the
bounds of the blocks that hold them rule out most before anything is decompressed.
Every shard gives its best documents, and Spark merges these.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.wordhash import FOLD, pieces
from quotecast.sources.tables import materialize, read_table

SHARD_BYTES = 1 << 25
BLOCK = 128
BEST = 10
# Terms of all queries that one pass over the index looks for; more queries take more passes.
TERMS_PER_PASS = 1_000_000
# Shards whose results are merged at first; these results are merged afterwards.
_MERGED = 1000
_MOST_TASKS = 10_000
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_LISTS = "firsts array<int>, most array<int>, ends array<int>, data binary"


# ---- lists of documents -----------------------------------------------------


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative numbers under 2**35 in groups of seven bits, and the bytes each takes."""
    size = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in (7, 14, 21, 28))
    starts = np.cumsum(size) - size
    out = np.zeros(size.sum(), dtype=np.uint8)
    for k in range(int(size.max(initial=0))):
        has = size > k
        more = np.where(size[has] > k + 1, 128, 0)
        out[starts[has] + k] = (values[has] >> (7 * k)) & 127 | more
    return out, size


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that :func:`pack` packed."""
    if not len(data):
        return np.empty(0, dtype=np.int64)
    ends = np.flatnonzero(data < 128)
    starts = np.concatenate([[0], ends[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def _term_lists(terms: np.ndarray, docs: np.ndarray, n_terms: int) -> dict[str, pa.Array]:
    """Columns ``df, firsts, most, ends, data`` of the lists of all terms, from one entry per word of a shard."""
    entries, uses = np.unique((terms.astype(np.int64) << 32) | docs, return_counts=True)
    term, doc = entries >> 32, entries & 0xFFFFFFFF
    df = np.bincount(term, minlength=n_terms)
    term_starts = np.cumsum(df) - df
    block_starts = np.flatnonzero((np.arange(len(term)) - term_starts[term]) % BLOCK == 0)
    step = np.diff(doc, prepend=0)
    step[block_starts] = 0
    data, size = pack(np.stack([step, uses], axis=1).ravel())
    byte_ends = np.cumsum(size)[1::2]
    list_ends = np.concatenate([[0], byte_ends[term_starts + df - 1]])
    blocks = np.concatenate([[0], np.cumsum(-(-df // BLOCK))]).astype(np.int32)
    block_ends = byte_ends[np.append(block_starts[1:], len(term)) - 1] - list_ends[term[block_starts]]

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(blocks), pa.array(values.astype(np.int32)))

    packed = pa.Array.from_buffers(pa.binary(), n_terms, [None, pa.py_buffer(list_ends.astype(np.int32)), pa.py_buffer(data)])
    return {
        "df": pa.array(df), "firsts": lists(doc[block_starts]), "most": lists(np.maximum.reduceat(uses, block_starts)),
        "ends": lists(block_ends), "data": packed,
    }


class _Shard:
    """Documents and words gathered for one shard of the index."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.lengths, self.words, self.size = [], [], array("I"), 0

    def add(self, ids: pa.Array, texts: list[bytes]) -> None:
        self.ids.append(ids)
        for text in texts:
            before = len(self.words)
            for piece in pieces(text.translate(FOLD)):
                self.words.extend([self.numbers.setdefault(w, len(self.numbers)) for w in piece.split()])
            self.lengths.append(len(self.words) - before)
            self.size += len(text)

    def rows(self, number: int) -> Iterator[pa.RecordBatch]:
        """One row for the documents and one for each term."""
        ids, lengths = pa.concat_arrays(self.ids), np.array(self.lengths, dtype=np.int64)
        by_length = np.argsort(lengths, kind="stable")
        place = np.empty(len(by_length), dtype=np.int64)
        place[by_length] = np.arange(len(by_length))
        ids = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids.take(pa.array(by_length)))
        columns = {"df": pa.array([int((lengths > 0).sum())])}
        columns |= {name: pa.nulls(1, pa.list_(pa.int32())) for name in ("firsts", "most", "ends")}
        columns |= {"data": pa.nulls(1, pa.binary()), "ids": ids, "lengths": pa.array([lengths[by_length]])}
        yield self._batch(number, pa.nulls(1, pa.string()), columns)
        if self.numbers:
            lists = _term_lists(np.frombuffer(self.words, np.uint32), np.repeat(place, lengths), len(self.numbers))
            n = len(self.numbers)
            lists |= {"ids": pa.nulls(n, ids.type), "lengths": pa.nulls(n, pa.list_(pa.int64()))}
            yield self._batch(number, pa.array(list(self.numbers), pa.binary()).cast(pa.string()), lists)

    @staticmethod
    def _batch(number: int, terms: pa.Array, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        shard = pa.array(np.full(len(terms), number, dtype=np.int64))
        return pa.RecordBatch.from_arrays([shard, terms, *columns.values()], ["shard", "term", *columns])


def _build(shard_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, _Shard()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                shard.add(part.column(0), [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()])
                if shard.size >= shard_bytes:
                    yield from shard.rows(number)
                    number, shard = number + 1, _Shard()
        if shard.ids:
            yield from shard.rows(number)

    return run


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of all whole texts of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Terms are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A-Z are lower-cased.  Each shard has one row with its documents (null
    ``term``) and one for each term.  A null text has no terms.  Rows that repeat a
    ``doc_id`` or have none are documents of their own.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _build(shard_bytes), f"shard long, term string, df long, {_LISTS}, ids array<{kind}>, lengths array<long>"
    )


# ---- search -----------------------------------------------------------------


class _TermList:
    """A term's documents in one shard, with what each adds to a score."""

    def __init__(self, row: dict, weight: int, damping: np.ndarray):
        self.firsts, self.most, self.ends = (np.asarray(row[c], dtype=np.int64) for c in ("firsts", "most", "ends"))
        self.data, self.df = np.frombuffer(row["data"], np.uint8), row["df"]
        self.weight, self.damping = weight, damping
        self.bounds = self._gains(self.firsts, self.most)
        self.bound = int(self.bounds.max())
        self.whole = None

    def _gains(self, docs: np.ndarray, uses: np.ndarray) -> np.ndarray:
        return self.weight * ((1_000_000_000 * uses) // (1000 * uses + 8 * self.damping[docs]))

    def blocks_of(self, docs: np.ndarray) -> np.ndarray:
        """The block in which each document would be; -1 before the first."""
        return np.searchsorted(self.firsts, docs, side="right") - 1

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their gains, of all blocks or of ``blocks`` (ascending) alone."""
        if self.whole is not None:
            return self.whole
        data, firsts = self.data, self.firsts
        sizes = np.full(len(firsts), BLOCK)
        sizes[-1] = self.df - BLOCK * (len(firsts) - 1)
        if blocks is not None:
            wanted = np.zeros(len(firsts), dtype=bool)
            wanted[blocks] = True
            data, firsts, sizes = data[np.repeat(wanted, np.diff(self.ends, prepend=0))], firsts[blocks], sizes[blocks]
        steps, uses = unpack(data).reshape(-1, 2).T
        docs = np.cumsum(steps)
        docs += np.repeat(firsts - docs[np.cumsum(sizes) - sizes], sizes)
        found = docs, self._gains(docs, uses)
        if blocks is None:
            self.whole = found
        return found


def _floor(scores: np.ndarray, best: int) -> int:
    """The score that a document needs to come among the best; at least 1."""
    return max(1, int(np.partition(scores, -best)[-best])) if len(scores) >= best else 1


def search_shard(lists: list[_TermList], n_docs: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``best`` of a shard, ties included, with their scores."""
    lists = sorted(lists, key=lambda x: -x.bound)
    left = np.append(np.cumsum([x.bound for x in lists][::-1])[::-1], 0)
    scores, floor, at = np.zeros(n_docs, dtype=np.int64), 1, 0
    while at < len(lists) and left[at] >= floor:
        docs, gains = lists[at].read()
        scores[docs] += gains
        floor, at = _floor(scores, best), at + 1
    docs = np.flatnonzero((scores > 0) & (scores + left[at] >= floor))
    scores, rest = scores[docs], lists[at:]
    bounds = [np.where((b := x.blocks_of(docs)) >= 0, x.bounds[b], 0) for x in rest]
    possible = scores + sum(bounds, np.zeros(len(docs), dtype=np.int64))
    for i, entry in enumerate(rest):
        stay = possible >= floor
        docs, scores, possible = docs[stay], scores[stay], possible[stay]
        bounds = [b[stay] for b in bounds]
        blocks = entry.blocks_of(docs)
        found, gains = entry.read(np.unique(blocks[blocks >= 0])) if (blocks >= 0).any() else (docs[:0], docs[:0])
        if len(found):
            place = np.minimum(np.searchsorted(found, docs), len(found) - 1)
            gained = np.where(found[place] == docs, gains[place], 0)
            scores, possible = scores + gained, possible + gained
        possible = possible - bounds[i]
        floor = max(floor, _floor(scores, best))
    stay = scores >= floor
    return docs[stay], scores[stay]


def _search(queries, documents: int, words: int, best: int):
    """Search one shard for all queries; ``queries`` holds the weight and the terms of each."""

    def run(shard: pa.Table) -> pa.Table:
        weights, terms_of = queries.value
        own = shard.filter(shard["number"].is_null())
        ids = own["ids"].combine_chunks().flatten()
        lengths = own["lengths"].combine_chunks().flatten().to_numpy()
        damping = 10 + (90 * lengths * documents) // words
        id_order = np.empty(len(ids), dtype=np.int64)
        id_order[pc.sort_indices(ids).to_numpy()] = np.arange(len(ids))
        lists = {
            row["number"]: _TermList(row, weights[row["number"]], damping)
            for row in shard.filter(shard["number"].is_valid()).select(["number", "df", "firsts", "most", "ends", "data"]).to_pylist()
        }
        found = []
        for query, terms in enumerate(terms_of):
            present = [lists[t] for t in terms.tolist() if t in lists]
            if present:
                docs, scores = search_shard(present, len(ids), best)
                first = np.lexsort([id_order[docs], -scores])[:best]
                found.append((np.full(len(first), query), docs[first], scores[first]))
        query, docs, scores = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        number = pa.array(np.full(len(query), own["shard"][0].as_py(), dtype=np.int64))
        return pa.table([number, pa.array(query), ids.take(pa.array(docs)), pa.array(scores)], ["shard", "query", "doc_id", "score"])

    return run


def _ranked(found: DataFrame, best: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _search_pass(index: DataFrame, queries: DataFrame, documents: int, words: int, shards: int, best: int) -> DataFrame:
    """Best documents of the queries given as ``item_id``, ``term``, ``df``, which fit in memory."""
    spark = index.sparkSession
    rows = queries.toArrow().combine_chunks()
    items, terms = (rows[c].combine_chunks().dictionary_encode(null_encoding="encode") for c in ("item_id", "term"))
    item, term = items.indices.to_numpy(), terms.indices.to_numpy()
    weights = np.zeros(len(terms.dictionary), dtype=np.int64)
    for t, df in set(zip(term.tolist(), rows["df"].to_pylist())):
        weights[t] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    order = np.argsort(item, kind="stable")
    terms_of = np.split(term[order], np.flatnonzero(np.diff(item[order])) + 1)[: len(items.dictionary)]
    shared = spark.sparkContext.broadcast((weights, terms_of))
    numbers = spark.createDataFrame(pa.table([terms.dictionary, pa.array(np.arange(len(weights)))], ["term", "number"]))
    wanted = index.join(F.broadcast(numbers), "term").select("shard", "number", "df", "firsts", "most", "ends", "data", "ids", "lengths")
    own = index.where("term is null").select(
        "shard", F.lit(None).cast("long").alias("number"), "df", "firsts", "most", "ends", "data", "ids", "lengths"
    )
    kind = index.schema["ids"].dataType.elementType.simpleString()
    # A shard is little data but much work, so tasks aren't formed by their size.
    dealt = own.unionByName(wanted).repartition(min(shards, _MOST_TASKS), "shard")
    found = dealt.groupBy("shard").applyInArrow(
        _search(shared, documents, words, best), f"shard long, query long, doc_id {kind}, score long"
    )
    merged = _ranked(found.withColumn("shard", F.col("shard") % _MERGED), best, "query", "shard")
    names = spark.createDataFrame(pa.table([items.dictionary, pa.array(np.arange(len(terms_of)))], ["item_id", "query"]))
    return _ranked(merged, best, "query").join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search(index: DataFrame, queries: DataFrame, best: int = BEST, terms_per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """The ``best`` documents of ``index`` for every item of ``queries`` (``item_id``, ``text``; other columns are ignored).

    ``index`` is a stored result of :func:`build_index`.  A document scores, for each
    distinct term of the item, ``w * ((1000000000 * tf) div (1000 * tf + 8 * m))``: ``tf`` is
    the term's uses in it, ``m`` is 10 plus 90 times its length over the mean length, and
    ``w`` is ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for ``df`` of ``N`` documents.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, only of documents that
    score above 0; equal scores rank by ascending ``doc_id``, null last.  Rows that share an
    ``item_id`` are one item with the terms of all.  Items without a known term have no rows.
    """
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    totals = index.where("term is null").agg(F.sum("df"), F.sum(size), F.count("*")).first()
    folded = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = queries.select("item_id", F.explode(F.regexp_extract_all(folded, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    terms = materialize(terms, "query-terms")
    known = index.select("term", "df").join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("df"))
    terms = materialize(terms.join(known, "term").select("item_id", "term", "df"), "known-terms")
    passes = max(1, -(-terms.count() // terms_per_pass))
    found = None
    for i in range(passes):
        part = _search_pass(index, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), *(t or 1 for t in totals), best)
        found = part if found is None else found.unionByName(part)
    return found


def benchmark_search(spark, folder: str) -> DataFrame:
    """The ten best of all ``documents`` for every ``benchmark`` item."""
    docs = read_table(spark, folder, "documents")
    index = materialize(build_index(docs.withColumn("doc_id", F.col("doc_id").cast("long"))), "word-index")
    return search(index, read_table(spark, folder, "benchmark"))
