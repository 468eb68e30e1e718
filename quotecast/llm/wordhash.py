"""Vectorised 64-bit hashes of words, word shingles and bytes for Arrow batches.

Words are the runs of bytes between ASCII white space of the UTF-8 text, so a
word is hashed from its bytes and two equal words have equal hashes in every
process.  A word's hash is a polynomial over random 64-bit byte codes, read off
running sums, so NumPy hashes all words of a block of texts at once.  Texts are
handled in blocks of about ``BLOCK`` bytes, cut only at white space: memory does
not follow the length of a text.
"""

from __future__ import annotations

import re

import numpy as np

BLOCK = 1 << 18
SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BASE = int(_rng.integers(1, 2**62)) * 8 + 3
_SHINGLE_CODES = _rng.integers(1, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SEPARATOR = re.compile(rb"[\x20\x09-\x0d]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# ASCII letters are lower-cased; every other ASCII byte but digits becomes a space.
FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * BLOCK)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base % 2**64, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def pieces(text: bytes):
    """``text`` in pieces of about ``BLOCK`` bytes that end where a word ends."""
    at = 0
    while len(text) - at > 2 * BLOCK:
        cut = _SEPARATOR.search(text, at + BLOCK)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def blocks(texts: list[bytes]):
    """Yield ``(text numbers, their pieces)`` of about ``BLOCK`` bytes, in order."""
    numbers, held, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in pieces(text):
            numbers.append(i)
            held.append(piece)
            size += len(piece)
            if size >= BLOCK:
                yield numbers, held
                numbers, held, size = [], [], 0
    if held:
        yield numbers, held


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in a byte array."""
    space = np.ones(len(data) + 2, dtype=np.int8)
    space[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space))
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of every span."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and each word's text number."""
    hashes, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for numbers, held in blocks(texts):
        data = np.frombuffer(b"\n".join(held), dtype=np.uint8)
        starts, ends = word_spans(data)
        firsts = np.cumsum([0] + [len(p) + 1 for p in held[:-1]])
        hashes.append(span_hashes(data, starts, ends))
        owners.append(np.asarray(numbers)[np.searchsorted(firsts, starts, side="right") - 1])
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its five-word shingles.

    A text of one to four words has one shingle, the whole of it; a text without
    words has none.
    """
    words, owners = word_hashes(texts)
    bounds = np.searchsorted(owners, np.arange(len(texts) + 1))
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        own = words[lo:hi]
        n = len(own)
        if n == 0:
            out.append(own)
            continue
        width = min(n, SHINGLE_WORDS)
        h = np.full(n - width + 1, width, dtype=np.uint64)
        for k in range(width):
            h += own[k : n - width + 1 + k] * _SHINGLE_CODES[k]
        out.append(np.unique(mix(h)))
    return out
