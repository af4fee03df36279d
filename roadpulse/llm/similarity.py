"""Similar short and long texts: shingle sets, MinHash signatures, banded candidates and exact links.

Texts that agree in all values of one band of their signatures meet in a bucket.  Buckets with equal members
count once.  A bucket is compared inside tasks, in blocks of bounded size, and gives for each text a number of
links and one edge towards its component, so that large groups of copies never become lists of pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.llm.storage import Tables

BLOCK = 1000
"""Texts of a bucket that are compared with as many others in one task."""
ROUND = 10
"""Bands whose buckets are dealt at a time, which bounds the disk that this takes."""
_ROWS = 1 << 16
"""Texts whose buckets a task deals at a time."""
_PAIRS = 1 << 19
"""Buckets with their texts that a task is dealt at a time."""
_BAND_AT = 58
"""A bucket's upper bits hold its band, so that the least bucket is also that of the first band."""
_FEW = 16
"""Texts of a bucket that is compared beside others with the same first text."""
_CHUNK = 4096
_SHINGLES = 1 << 17
"""Shingles of pairs that are compared at a time."""
SLICE = 1 << 16
"""Bytes of text that are hashed at a time, so that the arrays stay in the processor's cache."""
_PIECE = 1 << 22
"""Bytes of text whose shingle sets a task holds while it compares small buckets."""


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of 64-bit values as binary cells, which pass through Spark whole."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def unpacked(cells: pa.Array) -> np.ndarray:
    """The values of all cells of :func:`packed`, one after the other; no cell is null."""
    offsets = np.frombuffer(cells.buffers()[1], np.int32)[cells.offset : cells.offset + len(cells) + 1]
    return np.frombuffer(cells.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].view(np.uint64)


@dataclass(frozen=True)
class Shingles:
    """How texts are compared: runs of ``size`` words or characters, ``bands`` of ``rows`` MinHash values each."""

    size: int
    words: bool
    threshold: float
    rows: int
    bands: int

    def sets(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shingle hashes, each text's first one, and a hash of each text as compared; a shorter text is one shingle."""
        folded = tx.prefix_sums(data, tx.LOWER_CASE)
        if self.words:
            starts, ends, first = tx.spans_of(data, offsets, tx.WORD_BYTES)
            units = tx.span_hashes(folded, starts, ends)
            whole = tx.prefix_sums_of(units)
            texts = tx.span_hashes(whole, first[:-1], first[1:])
            grams, at = tx.ngrams(units, first, self.size)
        else:
            texts = tx.span_hashes(folded, offsets[:-1], offsets[1:])
            grams, at, first = tx.character_ngrams(folded, data, offsets, self.size)
        sizes = np.diff(first)
        short = np.flatnonzero((sizes > 0) & (sizes < self.size))
        if len(short):
            place = np.searchsorted(at, first[short])
            grams, at = np.insert(grams, place, texts[short]), np.insert(at, place, first[short])
        return grams, np.searchsorted(at, first), texts

    def signatures(self, grams: np.ndarray, first: np.ndarray) -> np.ndarray:
        """MinHash values, one row per text; texts without shingles get zeros."""
        count = self.rows * self.bands
        factors = np.random.default_rng(3).integers(1, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        found = np.zeros((len(first) - 1, count), np.uint32)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            short = (grams >> np.uint64(32)).astype(np.uint32)
            held, starts, least = np.empty_like(short), first[some], np.empty((count, len(some)), np.uint32)
            for i, factor in enumerate(factors):
                np.multiply(short, factor, out=held)
                np.minimum.reduceat(held, starts, out=least[i])
            found[some] = least.T
        return found

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """One bucket for each band of each signature."""
        values = signatures.reshape(len(signatures), self.bands, self.rows).astype(np.uint64)
        total = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), values.shape[:2]).copy()
        for i in range(self.rows):
            total = tx.mixed(total * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
        return total >> np.uint64(64 - _BAND_AT) | np.arange(self.bands, dtype=np.uint64) << np.uint64(_BAND_AT)

    def sketch(self, text: str):
        """A column of ``text_id`` (a hash of the text as compared; null if nothing is left of it) and its ``buckets``."""
        kind = pa.struct([("text_id", pa.int64()), ("buckets", pa.binary())])

        @F.arrow_udf("struct<text_id:bigint,buckets:binary>")
        def sketched(texts: pa.Array) -> pa.Array:
            parts = []
            for _, data, offsets in tx.slices(texts, SLICE):
                grams, first, ids = self.sets(data, offsets)
                buckets = packed(self.buckets(self.signatures(grams, first)), np.arange(len(ids) + 1) * self.bands)
                parts.append(pa.StructArray.from_arrays([pa.array(ids.view(np.int64), mask=np.diff(first) == 0), buckets], fields=list(kind)))
            return pa.concat_arrays(parts) if parts else pa.array([], kind)

        return sketched(text)


def with_buckets(batches: Iterator[pa.RecordBatch], shingles: Shingles) -> Iterator[pa.RecordBatch]:
    """Inside a task: batches with the ``buckets`` of their last column, a text, in that column's place.

    Rows of one ``id`` have equal texts; those that stand close together get their buckets once, the others null.
    """
    for batch in batches:
        if not len(batch):
            continue
        once = np.unique(batch.column("id").to_numpy(), return_index=True)[1]
        once.sort()
        parts = []
        for _, data, offsets in tx.slices(batch.column(batch.num_columns - 1).take(pa.array(once)), SLICE):
            grams, first, _ = shingles.sets(data, offsets)
            parts.append(shingles.buckets(shingles.signatures(grams, first)))
        sizes = np.zeros(len(batch) + 1, np.int64)
        sizes[once + 1] = shingles.bands
        cells = packed(np.concatenate(parts), np.cumsum(sizes))
        cells = pc.if_else(pa.array(sizes[1:] > 0), cells, None)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], cells], [*batch.schema.names[:-1], "buckets"])


def overlaps(grams: np.ndarray, first: np.ndarray, rows: np.ndarray, bits: np.uint64) -> np.ndarray:
    """How many shingles each two of the different texts ``rows`` share, from products of 0/1 matrices of bounded width.

    Shingles leave their upper ``bits`` free, which suffice for a row's number: one plain sort brings equal ones together.
    """
    owner = np.repeat(np.arange(len(rows), dtype=np.uint64), first[rows + 1] - first[rows])
    keys = np.concatenate([grams[first[r] : first[r + 1]] for r in rows]) << bits | owner
    keys.sort()
    values = keys >> bits
    same = values[1:] == values[:-1]
    total = np.zeros((len(rows), len(rows)), np.float32)
    if len(rows) == 2:
        total[0, 1] = total[1, 0] = np.count_nonzero(same)
        return total
    keep = np.append(False, same) | np.append(same, False)
    owner = (keys[keep] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    column = np.cumsum(~np.append(False, same)[keep]) - 1
    width = min(_CHUNK, int(column[-1]) + 1) if len(column) else 1
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(rows), width), np.float32)
        held[owner[part], column[part] - low] = 1
        total += held @ held.T
    return total


def common(grams: np.ndarray, first: np.ndarray, left: np.ndarray, right: np.ndarray, bits: np.uint64) -> np.ndarray:
    """How many shingles each text of ``left`` shares with that of ``right``; shingles leave their upper ``bits`` free."""
    if not len(left):
        return np.zeros(0, np.int64)
    texts = np.stack([left, right], 1).ravel()
    sizes = first[texts + 1] - first[texts]
    ends = np.cumsum(sizes)
    keys = grams[np.arange(ends[-1]) + np.repeat(first[texts] - ends + sizes, sizes)]
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint64) >> np.uint64(1) << (np.uint64(64) - bits), sizes)
    keys.sort()
    same = np.append(0, np.cumsum(keys[1:] == keys[:-1]))
    return same[ends[1::2] - 1] - same[ends[::2] - sizes[::2]]


def _linked(shingles: Shingles, prune: Callable | None, counted: bool):
    """A task function: texts in order of their buckets and blocks, to links and edges.

    Shingles and signatures are made for many small buckets at once; only the comparison goes bucket by bucket.
    """

    def compared(grams, first, texts, signatures, buckets, block, band, crossing, bits):
        """Which of a bucket's texts are linked, but for pairs that meet in an earlier band."""
        pairs = np.triu(np.ones((len(block), len(block)), bool), 1)
        if crossing:
            pairs &= block[:, None] != block[None, :]
        for earlier in range(band if counted else 0):
            pairs &= buckets[:, earlier][:, None] != buckets[:, earlier][None, :]
        if prune and pairs.any():
            pairs = prune(signatures, pairs, shingles.threshold)
        linked = np.zeros_like(pairs)
        rows = np.flatnonzero(pairs.any(0) | pairs.any(1))
        if len(rows):
            rows_of = texts[rows]
            sizes = first[rows_of + 1] - first[rows_of]
            both = overlaps(grams, first, rows_of, bits)
            linked[np.ix_(rows, rows)] = both >= shingles.threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-6
            linked &= pairs
        return linked | linked.T

    def alike(grams, first, left, right, bits):
        """Which texts of ``left`` are linked to that of ``right``; sets of too different sizes cannot be."""
        sizes = np.diff(first)
        low, both = np.minimum(sizes[left], sizes[right]), sizes[left] + sizes[right]
        linked = low >= shingles.threshold * (both - low) - 1e-6
        some = np.flatnonzero(linked)
        cuts = np.flatnonzero(np.diff(np.cumsum(both[some]) // _SHINGLES)) + 1
        for part in np.split(some, cuts):
            shared = common(grams, first, left[part], right[part], bits)
            linked[part] = shared >= shingles.threshold * (both[part] - shared) - 1e-6
        return linked

    def roots(linked: np.ndarray) -> np.ndarray:
        """The first text that each one is connected to."""
        root = np.arange(len(linked))
        while True:
            lower = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(1))
            if (lower == root).all():
                return root
            root = lower[lower]

    def links_of(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
        # A text stands in a bucket of several bands, but its shingles are made once.
        _, once, text = np.unique(table["id"].to_numpy(), return_index=True, return_inverse=True)
        parts = [shingles.sets(d, o) for _, d, o in tx.slices(table["text"].take(pa.array(once)), SLICE)]
        # Signatures tell which pairs met before and which to drop unseen; who only asks what is connected needs neither.
        signatures = buckets = np.zeros((len(table), 0), np.uint32)
        if counted or prune:
            signatures = np.concatenate([shingles.signatures(grams, first) for grams, first, _ in parts])
            signatures = signatures[text]
            buckets = shingles.buckets(signatures)
        # The text's number takes the upper bits of each shingle, so one sort gives all sets.
        bits = np.uint64((len(table) * _FEW).bit_length())
        number = np.arange(len(once) + 1, dtype=np.uint64) << (np.uint64(64) - bits)
        grams = np.concatenate([p[0] for p in parts]) >> bits
        grams |= np.repeat(number[:-1], np.concatenate([np.diff(p[1]) for p in parts]))
        grams.sort()
        grams = grams[np.append(True, grams[1:] != grams[:-1])[: len(grams)]]
        first = np.searchsorted(grams, number)
        grams &= (np.uint64(1) << (np.uint64(64) - bits)) - np.uint64(1)

        ids, copies, block, band, low, high = (table[c].to_numpy() for c in ("id", "copies", "block", "band", "low", "high"))
        found = []
        ends = np.append(starts[1:], len(table))
        if not counted and not prune:
            def meet(left: np.ndarray, right: np.ndarray) -> np.ndarray:
                """Compare pairs of rows, those of equal texts once, and keep the links."""
                pairs, pair = np.unique(text[left] * len(once) + text[right], return_inverse=True)
                linked = alike(grams, first, pairs // len(once), pairs % len(once), bits)[pair]
                a, b = left[linked], right[linked]
                found.extend([(ids[b], ids[a], copies[a]), (ids[a], ids[a], copies[b])])
                return linked

            # Two texts that are both linked to the first one of their bucket are connected, so only other pairs are left.
            sizes = ends - starts
            few = (sizes <= _FEW) & (low[starts] == high[starts])
            near = np.zeros(len(table), bool)
            at = np.repeat(starts, sizes)
            row = np.flatnonzero((np.arange(len(table)) != at) & np.repeat(few, sizes))
            near[row] = meet(at[row], row)
            others = [(starts[few & (sizes == n), None] + 1, np.triu_indices(n - 1, 1)) for n in range(3, _FEW + 1)]
            left, right = (np.concatenate([(start + pairs[side]).ravel() for start, pairs in others]) for side in (0, 1))
            some = ~(near[left] & near[right])
            meet(left[some], right[some])
            starts, ends = starts[~few], ends[~few]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            linked = compared(grams, first, text[start:end], signatures[start:end], buckets[start:end], block[start:end],
                              band[start], low[start] != high[start], bits)
            some = np.flatnonzero(linked.any(1))
            if len(some):
                found.append((ids[start + some], ids[start + roots(linked)[some]], linked[some] @ copies[start:end]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
            sizes = pc.fill_null(pc.binary_length(table["text"]), 0).to_numpy()
            piece = np.append(0, np.cumsum(sizes, dtype=np.int64))[starts] // _PIECE
            for a, b in pairwise([*np.flatnonzero(np.diff(piece, prepend=-1)).tolist(), len(starts)]):
                end = starts[b] if b < len(starts) else len(table)
                yield links_of(table.slice(starts[a], end - starts[a]), starts[a:b] - starts[a])

        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            if not len(table):
                continue
            keys = [table[c].to_numpy() for c in ("bucket", "low", "high")]
            starts = np.append(0, np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1)
            if len(starts) > 1:
                yield from finished(table.slice(0, starts[-1]), starts[:-1])
            waiting = table.slice(starts[-1])
        if waiting is not None and len(waiting):
            yield from finished(waiting, np.zeros(1, np.int64))

    return run


def _dealt(bands: int, low: int, parts: int):
    """A task function: texts with their buckets, to those of ``ROUND`` bands from ``low`` on, dealt to ``parts`` by their value."""

    def deal(ids: list[np.ndarray], buckets: list[np.ndarray]) -> pa.RecordBatch:
        some = np.concatenate(buckets)
        pairs = np.stack([some.ravel(), np.repeat(np.concatenate(ids).view(np.uint64), some.shape[1])], 1)
        part = (pairs[:, 0] % np.uint64(parts)).astype(np.uint16)
        ends = np.append(0, np.cumsum(np.bincount(part, minlength=parts)))
        cells = packed(pairs[np.argsort(part, kind="stable")], ends * 2)
        held = np.flatnonzero(np.diff(ends))
        return pa.RecordBatch.from_arrays([pa.array(held.astype(np.int32)), cells.take(pa.array(held))], ["part", "pairs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, buckets = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            buckets.append(unpacked(batch.column(1)).reshape(-1, bands)[:, low : low + ROUND].copy())
            if sum(map(len, ids)) >= _ROWS:
                yield deal(ids, buckets)
                ids, buckets = [], []
        if sum(map(len, ids)):
            yield deal(ids, buckets)

    return run


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and buckets, in order of their parts, to those of buckets with two different texts or more.

    Of each bucket seen so far one text is held, so a bucket of any size passes through.
    """

    def merged(held: np.ndarray, sent: np.ndarray, waiting: list[np.ndarray]):
        pairs = np.concatenate([held, *waiting])
        sent = np.append(sent, np.zeros(len(pairs) - len(sent), bool))
        order = np.argsort(pairs[:, 0])
        pairs, sent = pairs[order], sent[order]
        new = np.append(True, pairs[1:, 0] != pairs[:-1, 0])
        starts = np.flatnonzero(new)
        differs = ~new & np.append(False, pairs[1:, 1] != pairs[:-1, 1])
        shared = np.logical_or.reduceat(differs | sent, starts)
        out = pairs[np.repeat(shared, np.diff(np.append(starts, len(pairs)))) & ~sent].view(np.int64)
        return pairs[starts], shared, pa.RecordBatch.from_arrays([pa.array(out[:, 1]), pa.array(out[:, 0])], ["id", "bucket"])

    none = np.zeros((0, 2), np.uint64), np.zeros(0, bool)
    (held, sent), waiting, current = none, [], None
    for batch in batches:
        for row, part in enumerate(batch.column(0).to_pylist()):
            if waiting and (part != current or sum(map(len, waiting)) >= max(_PAIRS, len(held))):
                held, sent, found = merged(held, sent, waiting)
                waiting = []
                yield found
            if part != current:
                (held, sent), current = none, part
            waiting.append(unpacked(batch.column(1).slice(row, 1)).reshape(-1, 2))
    if waiting:
        yield merged(held, sent, waiting)[2]


def meeting(sketches: DataFrame, shingles: Shingles, tables: Tables) -> DataFrame:
    """``id`` and ``bucket`` of all texts in buckets where others stand too.

    ``sketches`` has ``id`` and ``buckets``; rows may repeat, and it may be dropped afterwards.
    Buckets travel in blocks, a few bands at a time: there are many for each text, and hardly any is shared.
    """
    spark = sketches.sparkSession
    sketches = sketches.select("id", "buckets").where("buckets is not null")
    parts = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), sketches.count() * ROUND // _PAIRS)
    found = []
    for low in range(0, shingles.bands, ROUND):
        dealt = sketches.mapInArrow(_dealt(shingles.bands, low, min(parts, 1 << 16)), "part int, pairs binary")
        found.append(tables.keep(dealt.repartition("part").sortWithinPartitions("part").mapInArrow(_met, "id long, bucket long").distinct()))
    members = tables.keep(reduce(DataFrame.union, found))
    tables.drop(*found)
    return members


def find_links(dealt: DataFrame, copies: DataFrame | None, texts_of: Callable[[DataFrame], DataFrame], shingles: Shingles, tables: Tables,
               prune: Callable | None = None, counted: bool = True) -> DataFrame:
    """Links between distinct texts of at least the threshold's Jaccard similarity.

    ``dealt`` is the result of :func:`meeting`, and ``copies`` has ``id`` and ``copies``, one row per distinct
    text (without it, each counts as one); ``texts_of`` gives ``id`` and ``text`` of the ids in a frame.  Returns ``id``, ``root`` (an id
    that the text is connected to) and ``links`` (copies of other texts that it is linked to); the sum of ``links``
    over an id counts each linked row once.  Without ``counted``, ``links`` is no such count, as links inside a
    component are left out or repeated, which takes less work and is enough for components.
    """
    groups = (dealt.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("members"))
              .groupBy("n", "first", "members").agg(F.min("bucket").alias("bucket"))
              .select("bucket", "n", F.when(F.col("n") <= _FEW, F.col("first")).otherwise(F.col("bucket")).alias("near")))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = dealt.join(groups, "bucket")
    members = (members.withColumn("copies", F.lit(1).cast("long")) if copies is None else members.join(copies, "id"))
    members = (members.withColumn("band", F.shiftright("bucket", _BAND_AT).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("id", "bucket"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("id", "copies", "band", "near", "bucket", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    members = tables.keep(members)
    tables.drop(dealt)
    texts = tables.keep(texts_of(tables.keep(members.select("id").distinct())).select("id", "text"))
    # Small buckets with the same first text often share others, so they are compared in one place; large ones are spread.
    links = tables.keep(members.join(texts, "id").repartition("near", "low", "high").sortWithinPartitions("near", "bucket", "low", "high", "id")
                        .mapInArrow(_linked(shingles, prune, counted), "id long, root long, links long"))
    tables.drop(members, texts)
    return links


def components(edges: DataFrame, tables: Tables) -> DataFrame:
    """The connected component of every ``id`` in ``edges`` (``id``, ``root``), named by its smallest id.

    Each round lets every id take the smallest label around it, then that label's own label; rounds end when
    no label changes.  The state is written after each, so a lost executor costs one round at most.
    """
    edges = edges.select("id", "root").where("id <> root").distinct()
    edges = tables.keep(edges.union(edges.select("root", "id")).distinct())
    labels = tables.keep(edges.groupBy("id").agg(F.min("root").alias("low")).select("id", F.least("id", "low").alias("label")))
    while True:
        near = (edges.join(labels.withColumnRenamed("id", "root"), "root").groupBy("id").agg(F.min("label").alias("near")))
        lower = labels.join(near, "id").select("id", "label", F.least("label", "near").alias("lower"))
        jumped = labels.select(F.col("id").alias("lower"), F.col("label").alias("jump"))
        lower = tables.keep(lower.join(jumped, "lower").select("id", F.least("lower", "jump").alias("label"), (F.least("lower", "jump") < F.col("label")).alias("moved")))
        tables.drop(labels)
        labels = lower
        if lower.where("moved").isEmpty():
            tables.drop(edges)
            return lower.select("id", "label")
