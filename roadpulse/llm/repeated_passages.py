"""Repeated passages: remove every byte inside a long string that also stands elsewhere in the corpus.

A suffix array of the whole corpus would be one huge sort.  Here each long string is represented by one anchor:
the position of its smallest hash, which is the same wherever the string stands.  Only suffixes at anchors that
share their first bytes can belong to one repeat, so small suffix arrays, one for each such group, are enough.
Each is scanned with a stack into its tree of common-prefix intervals; within an interval the suffixes are
extended to the left, which gives the maximal repeats with all their occurrences, not only neighbouring ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.session import materialize
from roadpulse.sources import read_table

LENGTH = 200
"""Bytes that a string must have to count as repeated."""
GRAM = 64
"""Bytes that suffixes of one group share."""
BLOCK = 2000
"""Different surroundings of one group that a task compares with as many others."""

_KEY = ["key", "key2"]


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """For each anchor: its text, its hash, a hash of its piece, and where the piece starts, the anchor in it, its size.

    A piece is all strings of ``length`` bytes that one anchor represents, laid together.
    """
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 6
    sums = tx.prefix_sums(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = tx.span_hashes(sums, at, at + GRAM)
    below = np.uint64((1 << len(data).bit_length()) - 1)
    width = length - GRAM + 1
    ranked = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    ranked[: len(grams)] = (grams & ~below) | at.astype(np.uint64)
    blocks = ranked.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings])
    anchor = (least & below).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:strings]
    inside = np.arange(strings) + length <= offsets[text + 1]
    first = inside.copy()
    first[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    last = inside.copy()
    last[:-1] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[1:]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + length
    middle = anchor[start]
    piece = tx.mixed(tx.span_hashes(sums, start, end) + (middle - start).astype(np.uint64))
    return text[start], grams[middle], piece, start - offsets[text[start]], middle - start, end - start


def _anchored(documents: DataFrame, length: int) -> DataFrame:
    """One row per anchor of each text: the text's key, the hashes of anchor and piece, and the piece's place."""
    schema = "key long, key2 long, gram long, piece long, start int, left int, size int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.slices(batch.column(2)):
                owner, grams, piece, start, left, size = anchors(data, offsets, length)
                at = pa.array(owner + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(x.view(np.int64)) for x in (grams, piece)),
                     *(pa.array(x.astype(np.int32)) for x in (start, left, size))],
                    ["key", "key2", "gram", "piece", "start", "left", "size"])

    return documents.select(*_KEY, "text").mapInArrow(run, schema)


def shared_start(a: bytes, b: bytes) -> int:
    """Bytes that two strings have in common from their start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_intervals(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The tree of common-prefix intervals over sorted ``strings``: shared bytes, first and last (exclusive) place."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(strings) + 1):
        shared = shared_start(strings[i - 1], strings[i]) if i < len(strings) else -1
        first = i - 1
        while stack and stack[-1][0] > shared:
            depth, first = stack.pop()
            yield depth, first, i
        if shared >= 0 and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeats(pieces: list[tuple[bytes, int]], length: int) -> list[list[tuple[int, int]]]:
    """For each piece (bytes, place of its anchor) the ranges of it that also stand in another piece.

    Every interval of the sorted suffixes is extended to the left: its members are sorted by the bytes before
    the anchor, read backwards, where the longest extension shared with any other member is that of a neighbour.
    """
    order = sorted(range(len(pieces)), key=lambda i: pieces[i][0][pieces[i][1] :])
    suffixes = [pieces[i][0][pieces[i][1] :] for i in order]
    before = [pieces[i][0][: pieces[i][1]][::-1] for i in order]
    found: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for depth, first, last in prefix_intervals(suffixes):
        members = sorted(range(first, last), key=before.__getitem__)
        shared = [0, *(shared_start(before[a], before[b]) for a, b in zip(members, members[1:], strict=False)), 0]
        for place, member in enumerate(members):
            reach = max(shared[place], shared[place + 1])
            if reach + depth >= length:
                anchor = pieces[order[member]][1]
                found[order[member]].append((anchor - reach, anchor + depth))
    return found


def _compared(length: int):
    schema = pa.schema([("piece", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        held: list[dict] = []
        for _, group in groupby(rows, key=lambda r: (r["gram"], r["low"], r["high"])):
            different = list({r["piece"]: r for r in group}.values())
            if len(different) > 1:
                for row, ranges in zip(different, repeats([(r["bytes"], r["left"]) for r in different], length), strict=True):
                    held += [{"piece": row["piece"], "first": a, "last": b} for a, b in ranges]
            if len(held) > 20_000:
                yield pa.RecordBatch.from_pylist(held, schema)
                held = []
        yield pa.RecordBatch.from_pylist(held, schema)

    return run


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where each text (by ``key`` and ``key2``) holds strings that also stand elsewhere: ``first``, ``last`` (exclusive)."""
    shared = _anchored(documents, length).groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    found = materialize(_anchored(documents, length).join(shared, "gram"))
    pieces = materialize(found.groupBy("gram", "piece").agg(F.count("*").alias("n"), F.min(F.struct(*_KEY, "start", "left", "size")).alias("at")))
    groups = pieces.groupBy("gram").agg(F.count("*").alias("pieces")).where("pieces > 1")

    wanted = pieces.join(groups, "gram").select("gram", "piece", "pieces", "at.*")
    wanted = wanted.groupBy(*_KEY).agg(F.collect_list(F.struct("gram", "piece", "pieces", "start", "left", "size")).alias("wanted"))
    blocks = F.ceil(F.col("pieces") / BLOCK).cast("int")
    cut = (documents.select(*_KEY, F.encode("text", "utf-8").alias("text")).join(wanted, _KEY)
           .select("text", F.explode("wanted").alias("w"))
           .select("w.gram", "w.piece", "w.pieces", "w.left", F.substring("text", F.col("w.start") + 1, F.col("w.size")).alias("bytes"))
           .withColumn("block", F.pmod("piece", blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("gram", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "piece", "left", "bytes"))
    place = ["gram", "low", "high"]
    partly = cut.repartition(*place).sortWithinPartitions(*place).mapInArrow(_compared(length), "piece long, first int, last int")
    whole = pieces.where("n > 1").select("piece", F.lit(0).alias("first"), F.col("at.size").alias("last"))
    ranges = partly.union(whole).groupBy("piece").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    return (found.join(ranges, "piece").select(*_KEY, "start", F.explode("ranges").alias("r"))
            .select(*_KEY, (F.col("start") + F.col("r.first")).alias("first"), (F.col("start") + F.col("r.last")).alias("last")))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each text without the bytes inside strings of ``length`` bytes that start more than once in the corpus.

    Reads ``doc_id`` and ``text``, as UTF-8; a null text counts as an empty one.  Strings do not cross
    documents, may overlap, and are judged on the texts as given, so of copies none is kept.

    Returns one row per row of ``documents``: ``doc_id``, ``n_bytes``, ``removed`` (ranges of bytes, the end
    exclusive, that neither meet nor overlap) and ``kept`` (the other bytes).
    """
    texts = tx.texts_of(documents).withColumns({"key": F.xxhash64("doc_id", "text"), "key2": F.xxhash64(F.lit(1), "doc_id", "text")})
    ranges = repeated_ranges(texts, length).groupBy(*_KEY).agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("ranges"))

    @F.arrow_udf("struct<removed:array<struct<first:int,last:int>>,kept:binary>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, ranges, strict=True):
            data, removed, kept, at = text.as_py(), [], [], 0
            for part in found.as_py() or []:
                if removed and part["first"] <= removed[-1]["last"]:
                    removed[-1]["last"] = max(removed[-1]["last"], part["last"])
                else:
                    removed.append(part)
            for part in removed:
                kept.append(data[at : part["first"]])
                at = part["last"]
            rows.append({"removed": removed, "kept": b"".join([*kept, data[at:]])})
        span = pa.struct([("first", pa.int32()), ("last", pa.int32())])
        return pa.array(rows, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    data = F.encode("text", "utf-8")
    return (texts.join(ranges, _KEY, "left").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), cut(data, "ranges").alias("cut"))
            .select("doc_id", "n_bytes", "cut.removed", "cut.kept"))


def document_repeats(spark, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, with a digest of what does not."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
