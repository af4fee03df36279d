"""Whole texts as flat byte and word arrays, for use inside Spark tasks.

An Arrow column of strings is one run of UTF-8 bytes plus offsets.  The helpers below cut it into
words and hash words, word n-grams and lines for many documents at once, without a loop over words.
Words never reach across documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
"""Texts are handled in slices of about this size, which bounds a task's memory; one text is never cut."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

ANY_BYTE = np.arange(256)
LOWER_CASE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
"""Maps the bytes of A-Z to a-z."""
WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
"""Letters, digits and every character beyond ASCII."""
SPACED_BYTES = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])
"""Everything but ASCII white space."""


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``most`` bytes; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def spans_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that ``inside`` accepts, and each document's first run."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    starts = np.flatnonzero(within[1:-1] & (~within[:-2] | edge[:-1]))
    ends = np.flatnonzero(within[1:-1] & (~within[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    held = values >> np.uint64(33)
    found = values ^ held
    for factor in (np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)):
        found *= factor
        np.right_shift(found, np.uint64(33), out=held)
        found ^= held
    return found


def prefix_sums(data: np.ndarray, folded: np.ndarray = ANY_BYTE) -> np.ndarray:
    """Running polynomial sums, from which the hash of any span follows in constant time."""
    if len(_powers[0]) <= len(data):
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(len(data) + SLICE_BYTES, base)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    sums = np.zeros(len(data) + 1, np.uint64)
    held = _BYTE_VALUES[folded].take(data)
    held *= _powers[0][: len(data)]
    np.cumsum(held, out=sums[1:])
    return sums


def prefix_sums_of(values: np.ndarray) -> np.ndarray:
    """The same for a run of hashes, such as the words of texts, in place of bytes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers[0][: len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes give equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def ngrams(words: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words inside one document, and the index of each run's first word."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _BASE + words[i : i + count]
    sizes = np.diff(first)
    left = np.repeat(first[1:], sizes) - np.arange(first[0], first[-1])
    at = np.flatnonzero(left[:count] >= n)
    return mixed(total[at]), at


def character_ngrams(sums: np.ndarray, data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """:func:`span_hashes` of all runs of ``n`` characters inside one document, each run's and each document's first character."""
    powers, first = _powers[1], offsets
    if data.max(initial=0) >= 128:
        edges = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        first = np.searchsorted(edges[:-1], offsets)
        sums, powers = sums.take(edges), powers.take(edges)
    count = len(sums) - n
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), first
    inside = np.ones(len(sums), bool)
    for i in range(1, n):
        inside[(first[1:] - i)[first[1:] >= i]] = False
    at = np.flatnonzero(inside[:count])
    runs = sums[n:] - sums[:-n]
    runs *= powers[:count]
    return mixed(runs).take(at), at, first


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each document's run of positions."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def text_key(text: str = "text"):
    """Two hashes that stand for a whole text in joins; a null text counts as an empty one."""
    text = F.coalesce(F.col(text), F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def texts_of(documents: DataFrame) -> DataFrame:
    """The columns that the operators read: ``doc_id`` and ``text``, null texts as empty ones."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def sent_if_small(frame: DataFrame) -> DataFrame:
    """``frame``, to be broadcast in a join if it has at most 2,000,000 rows and 64 MB; else it is joined by a shuffle."""
    size = F.octet_length(F.to_json(F.struct(*frame.columns)))
    rows, held = frame.select(size.alias("size")).limit(BROADCAST_ROWS + 1).agg(F.count("*"), F.sum("size")).first()
    return F.broadcast(frame) if rows <= BROADCAST_ROWS and (held or 0) <= BROADCAST_BYTES else frame


def unused(frame: DataFrame, *names: str) -> list[str]:
    """``names``, each made longer until ``frame`` has no column of that name in any case."""
    taken = {c.lower() for c in frame.columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        found.append(name)
    return found
