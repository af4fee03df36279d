"""Alignment of two tokenizers: which tokens of one stand for the same bytes as which of the other.

Both token runs of a text are intervals of its bytes.  Sorted by start, with the running maximum of their ends,
they fall into groups where a start reaches that maximum: there both tokenizers cut.  Within a group the tokens
that share bytes are paired.

A text falls into units at single spaces after a plain character, where both tokenizers always cut.  Each distinct
unit is tokenized and aligned once per slice of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.llm import vocabularies as vc
from roadpulse.sources import read_table

_SLICE = 1 << 22
_BEFORE_CUT = tx.SPACED_BYTES & (np.arange(256) < 128)


def _filled(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and where each list starts."""
    first = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(x) for x in lists], out=first[1:])
    return np.fromiter((i for x in lists for i in x), np.int64, int(first[-1])), first


def _covering(ids: np.ndarray, first: np.ndarray, tokens: pa.Array, units: pa.LargeStringArray) -> np.ndarray:
    """Whether the joined bytes of each unit's tokens are the unit."""
    joined = tokens.take(pa.array(ids))
    ends, data = _buffers(joined)
    unit_ends, unit_data = _buffers(units)
    whole = np.diff(ends[first]) == np.diff(unit_ends)
    if not whole.all():
        at = np.flatnonzero(whole)
        parts = np.concatenate([np.zeros(0, np.int64), *(np.arange(first[i], first[i + 1]) for i in at)])
        kept = np.concatenate([[0], np.cumsum(np.diff(first)[at])])
        whole[at] = _covering(ids[parts], kept, tokens, units.take(pa.array(at)))
        return whole
    wrong = np.flatnonzero(data != unit_data)
    whole[np.searchsorted(unit_ends, wrong, "right") - 1] = False
    return whole


def _buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of an array of long strings that is no slice."""
    held = strings.buffers()
    offsets = np.frombuffer(held[1], np.int64)[: len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(held[2], np.uint8)[: offsets[-1]] if held[2] is not None else np.zeros(0, np.uint8)


@dataclass
class Aligned:
    """The distinct units of a slice of texts, tokenized both ways and aligned."""

    whole: np.ndarray
    """Whether both tokenizers give a unit's own bytes."""
    sizes: np.ndarray
    """Tokens A, tokens B and groups of each unit."""
    written: pa.LargeStringArray
    """The groups of each unit as text."""
    unit: np.ndarray
    """The unit of each pair of tokens that share bytes."""
    a: np.ndarray
    b: np.ndarray
    together: np.ndarray
    """Whether the two tokens of a pair end at the same byte."""


class Aligner:
    """Tokenizes and aligns units; A is a byte-level vocabulary, B one of pieces."""

    def __init__(self, byte_file: str, piece_file: str):
        self.bytes, self.pieces = vc.byte_encoding(byte_file), vc.piece_encoding(piece_file)
        self.tokens = [vc.byte_tokens(byte_file), vc.piece_tokens(piece_file)]
        self.space = self.tokens[1].index(b" ", 259)
        self.sizes = [vc.lengths_of(t) for t in self.tokens]
        self.arrays = [pa.array(t, pa.large_binary()) for t in self.tokens]
        self.most = max(map(len, self.tokens))
        self.numbers = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.most)], pa.large_string())

    def units(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The units of texts that each begin with a space, and each text's first one."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & _BEFORE_CUT[data[:-1]]
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        every = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
        return every.dictionary_encode(), np.searchsorted(starts, offsets)

    def align(self, units: pa.LargeStringArray) -> Aligned:
        """Groups and pairs of tokens of distinct units."""
        texts = units.to_pylist()
        ids_a, first_a = _filled([self.bytes.encode_ordinary(t) for t in texts])
        ids_b, first_b = _filled([found if t != " " else [self.space] for t, found in zip(texts, self.pieces.encode([t[1:] for t in texts], num_threads=1), strict=True)])
        whole = _covering(ids_a, first_a, self.arrays[0], units) & _covering(ids_b, first_b, self.arrays[1], units)
        of_a, of_b = np.repeat(np.arange(len(texts)), np.diff(first_a)), np.repeat(np.arange(len(texts)), np.diff(first_b))
        ids_a, of_a, ids_b, of_b = ids_a[whole[of_a]], of_a[whole[of_a]], ids_b[whole[of_b]], of_b[whole[of_b]]
        ends_a, ends_b = np.cumsum(self.sizes[0][ids_a]), np.cumsum(self.sizes[1][ids_b])
        starts_a, starts_b = ends_a - self.sizes[0][ids_a], ends_b - self.sizes[1][ids_b]

        side = np.repeat([0, 1], [len(ids_a), len(ids_b)])
        start, end = np.concatenate([starts_a, starts_b]), np.concatenate([ends_a, ends_b])
        order = np.lexsort((side, start))
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= np.maximum.accumulate(end[order])[:-1]
        group = np.cumsum(opens)
        placed = np.lexsort((side[order], group))
        order, group = order[placed], group[placed]
        unit = np.concatenate([of_a, of_b])[order]

        mark = np.full(len(order), 2)
        mark[:-1][group[1:] == group[:-1]] = 0
        mark[:-1][(group[1:] == group[:-1]) & (side[order][1:] != side[order][:-1])] = 1
        numbers, data = _buffers(self.numbers.take(pa.array(mark * self.most + np.concatenate([ids_a, ids_b])[order])))
        ends = numbers[np.searchsorted(unit, np.arange(len(texts) + 1))]
        written = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(data))

        low, high = np.searchsorted(ends_b, starts_a, "right"), np.searchsorted(starts_b, ends_a, "left")
        a = np.repeat(np.arange(len(ids_a)), high - low)
        b = np.arange(len(a)) - np.repeat(np.cumsum(high - low) - high, high - low)
        sizes = np.stack([np.bincount(x, minlength=len(texts)) for x in (of_a, of_b, unit[np.append(True, group[1:] != group[:-1])[: len(group)]])])
        return Aligned(whole, sizes, written, of_a[a], ids_a[a], ids_b[b], ends_a[a] == ends_b[b])


def _slices(batch: pa.RecordBatch, column: int, aligner: Aligner) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Aligned]]:
    """First row, the units and each text's first one, whether each text has tokens, and the alignment of the units."""
    for row, data, offsets in tx.slices(batch.column(column), _SLICE):
        units, first = aligner.units(data, offsets)
        found, index = aligner.align(units.dictionary), units.indices.to_numpy()
        whole = (tx.per_document(~found.whole[index], first) == 0) & (np.diff(offsets) > 1)
        yield row, index, first, whole, found


def _with_space(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", F.concat(F.lit(" "), F.coalesce("text", F.lit(""))).alias("text"))


def _files(byte_file: str | None, piece_file: str | None) -> tuple[str, str]:
    return byte_file or vc.path_of(vc.BYTE_FILE), piece_file or vc.path_of(vc.PIECE_FILE)


def count_links(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How often each token of A ends together with each token of B, in all texts: ``a``, ``b`` and ``links``.

    Of two tokens that end together one is the end of the other, so the two vocabularies alone bound the number of
    rows: at most one for each beginning that can be cut off a token, some hundred thousand, however many texts.
    """
    files = _files(byte_file, piece_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*files)
        for batch in batches:
            for _, index, first, whole, found in _slices(batch, 0, aligner):
                times = np.bincount(index[np.repeat(whole, np.diff(first))], minlength=len(found.whole))
                some = found.together & (times[found.unit] > 0)
                pairs, at = np.unique(found.a[some] << 32 | found.b[some], return_inverse=True)
                columns = [pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(at, times[found.unit[some]], len(pairs)).astype(np.int64)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["a", "b", "links"])

    return _with_space(documents).select("text").mapInArrow(run, "a long, b long, links long").groupBy("a", "b").agg(F.sum("links").alias("links"))


def align(documents: DataFrame, byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Both token runs of each whole text, cut into groups that cover the same bytes.

    Reads ``doc_id`` and ``text``.  A token of A and one of B are linked if they end at the same byte.  A text that
    is null, empty or not given back byte by byte by both vocabularies has no tokens.

    Returns one row per row of ``documents``: ``doc_id``, ``n_a``, ``n_b`` and ``n_groups``, ``n_overlaps`` (pairs
    of tokens that share bytes), ``n_links``, ``n_best`` (links of a pair that no other token of A beats for its
    token of B in all texts), ``count_sum`` (over links, how often their pair is linked in all texts) and ``groups``:
    the ids of A and of B in each group, as ``1,2|3;4|5,6``.
    """
    files = _files(byte_file, piece_file)
    counts = count_links(documents, *files).toPandas().sort_values(["a", "b"])
    pairs, links = (counts["a"].to_numpy() << 32) | counts["b"].to_numpy(), counts["links"].to_numpy()
    best = (counts["links"] == counts.groupby("b")["links"].transform("max")).to_numpy()
    sent = documents.sparkSession.sparkContext.broadcast((pairs, links, best))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, (pairs, links, best) = Aligner(*files), sent.value
        for batch in batches:
            for row, index, first, whole, found in _slices(batch, 1, aligner):
                count = len(found.whole)
                unit = found.unit[found.together]
                at = np.searchsorted(pairs, found.a[found.together] << 32 | found.b[found.together])
                at = np.minimum(at, max(len(pairs) - 1, 0)) if len(pairs) else at[:0]
                unit = unit[: len(at)]
                total = np.zeros(count, np.int64)
                np.add.at(total, unit, links[at])
                values = [*found.sizes, np.bincount(found.unit, minlength=count), np.bincount(unit, minlength=count),
                          np.bincount(unit[best[at]], minlength=count), total]
                sums = [np.where(whole, tx.per_document(v[index], first), 0) for v in values]
                ends, data = _buffers(found.written.take(pa.array(index)))
                groups = [bytes(data[a : b - 1]) if w else b"" for a, b, w in zip(ends[first[:-1]], ends[first[1:]], whole, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(whole)), *map(pa.array, sums), pa.array(groups, pa.binary()).cast(pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_overlaps", "n_links", "n_best", "count_sum", "groups"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return _with_space(documents).mapInArrow(run, f"doc_id {kind}, {', '.join(f'{n} long' for n in names[1:-1])}, groups string")


def document_alignments(spark, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, with a digest of the groups."""
    found = align(read_table(spark, tables_dir, "documents"))
    return found.withColumn("groups_sha256", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")).drop("groups")
