"""Benchmark decontamination by Wu-Manber search over words.

Every benchmark item is cut into windows of ten consecutive words.  All windows
are searched at once, with pairs of neighbouring words as the blocks of the
algorithm: a shift table says how far the search may jump after a block, so text
that shares no word pair with a benchmark is read at every ninth word only.  Where
the shift is zero, the windows that end in this block are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.tables import numbered
from quotecast.llm.wordhash import FOLD, pieces
from quotecast.sources.tables import read_table

WINDOW = 10
# Benchmark words that one search holds in memory (about 1 GB in each Python worker).
WORDS_PER_SEARCH = 2_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


class WindowSearch:
    """Searches windows of one length.  ``windows`` maps word tuples to the items that hold them."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], list[str]]):
        self.length, self.windows = length, windows
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], list[tuple[bytes, ...]]] = defaultdict(list)
        for window in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shift[block] = min(self.shift.get(block, self.jump), length - end)
            self.ending[window[-self.block :]].append(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and window of every occurrence, in order."""
        shift, jump, block, length = self.shift, self.jump, self.block, self.length
        end = length
        while end <= len(words):
            last = tuple(words[end - block : end])
            step = shift.get(last, jump)
            if step:
                end += step
                continue
            here = tuple(words[end - length : end])
            for window in self.ending[last]:
                if window == here:
                    yield end - length, window
            end += 1


def build_searches(items: list[tuple[str, bytes]]) -> list[WindowSearch]:
    """One search for each window length: ``WINDOW``, and those of shorter items."""
    by_length: dict[int, dict[tuple[bytes, ...], list[str]]] = defaultdict(lambda: defaultdict(list))
    for item, text in items:
        words = words_of(text)
        length = min(WINDOW, len(words))
        for at in range(len(words) - length + 1 if length else 0):
            held = by_length[length][tuple(words[at : at + length])]
            if item not in held[-1:]:
                held.append(item)
    return [WindowSearch(length, dict(windows)) for length, windows in by_length.items()]


def search_text(text: bytes, searches: list[WindowSearch]) -> tuple[int, list[list[int]], set[str]]:
    """Number of words, merged spans of hit words, and items found in one text."""
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    before, carried = 0, []
    longest = max((s.length for s in searches), default=1)
    for piece in pieces(text):
        words = carried + words_of(piece)
        for search in searches:
            for at, window in search.find(words):
                spans.append((before + at, before + at + search.length))
                items.update(search.windows[window])
        # The last words stay, for windows that cross into the next piece.
        kept = min(longest - 1, len(words))
        before += len(words) - kept
        carried = words[len(words) - kept :]
    return before + len(carried), merge_spans(spans), items


def merge_spans(spans) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _scan(searches):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = searches.value
        for batch in batches:
            found = [search_text(t or b"", tables) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([spans for _, spans, _ in found], pa.list_(pa.list_(pa.int64()))),
                    pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "spans", "items"],
            )

    return run


def _searches(benchmark: DataFrame, words_per_search: int) -> Iterator[list[WindowSearch]]:
    """The benchmark in groups of whole items of about ``words_per_search`` words."""
    held, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null and text is not null")
    for item, text in rows.toLocalIterator():
        data = text.encode()
        held.append((item, data))
        size += len(words_of(data))
        if size >= words_per_search:
            yield build_searches(held)
            held, size = [], 0
    yield build_searches(held)


def _found(documents: DataFrame, searches) -> DataFrame:
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(_scan(searches), f"doc_id {kind}, n_words long, spans array<array<long>>, items array<string>")


def find_leaks(docs: DataFrame, benchmark: DataFrame, words_per_search: int = WORDS_PER_SEARCH) -> DataFrame:
    """Benchmark passages in every document of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges inside occurrences,
    as ``[start, end)``) and ``items`` (ids of the benchmark items found, sorted
    as text), one row per input row.  Items of fewer than ten words are searched
    as a whole; items without words, text or id are left out.  A null text has
    no words.  A benchmark too large for one search is searched in several, each
    over all documents.
    """
    documents = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    searches = [docs.sparkSession.sparkContext.broadcast(s) for s in _searches(benchmark, words_per_search)]
    if len(searches) == 1:
        return _found(documents, searches[0])
    # What the searches find in a row is put together by its number, since ids may be null or repeated.
    rows = numbered(documents).select(F.struct("row", "doc.doc_id").alias("doc_id"), "doc.text")
    found = _found(rows, searches[0])
    for search in searches[1:]:
        found = found.unionByName(_found(rows, search))
    joined = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Grow the last span while the next one touches it.
    merged = F.aggregate(
        "spans",
        F.array().cast("array<array<bigint>>"),
        lambda out, s: F.when((F.size(out) > 0) & (s[0] <= F.element_at(out, -1)[1]), F.concat(
            F.slice(out, 1, F.size(out) - 1), F.array(F.array(F.element_at(out, -1)[0], F.greatest(F.element_at(out, -1)[1], s[1])))
        )).otherwise(F.concat(out, F.array(s))),
    )
    return joined.select("doc_id.doc_id", "n_words", merged.alias("spans"), "items")


def leak_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages, and a digest of the items found."""
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return find_leaks(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """Leaks of the ``benchmark`` table into the whole ``documents`` table."""
    return leak_report(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
