"""Benchmark decontamination: find passages of test items inside training documents by winnowing.

Of every ``window - GRAM + 1`` neighbouring hashes of ``GRAM`` words, the smallest is kept as a fingerprint.
Two texts that share ``window`` words in a row share all hashes there, so they keep the same smallest one:
no shared window is missed.  Fingerprints carry the words around them; after the join on the fingerprint
these are compared word by word, which extends a hit to the windows that truly occur.

A bit map of fixed size over the benchmark's fingerprints goes to every task, so that of the documents'
fingerprints only possible hits are shuffled.  It never removes a true hit, whatever the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.session import materialize
from roadpulse.sources import read_table

WINDOW = 10
GRAM = 6
"""Words in a fingerprint."""
SLOTS = 1 << 23
"""Bits of the map that is sent to every task: 1 MB."""

_SCHEMA = "row long, id string, n_words long, print long, start int, words array<bigint>"


def _winnowed(words, first, window, outside):
    """(document, hash, first word shown, words shown) of each fingerprint; ``outside`` stands beyond a text's ends."""
    grams, at = tx.ngrams(words, first, GRAM)
    document = np.searchsorted(first, at, "right") - 1
    span = window - GRAM + 1
    count = len(grams) - span + 1
    if count <= 0:
        return document[:0], grams[:0], at[:0], np.zeros((0, 1), np.int64)
    low, best = grams[:count].copy(), np.arange(count)
    for i in range(1, span):
        later = grams[i : i + count] <= low
        low[later] = grams[i : i + count][later]
        best[later] = np.flatnonzero(later) + i
    chosen = np.unique(best[document[:count] == document[span - 1 :]])
    return _shown(words, first, document[chosen], grams[chosen], at[chosen] - span + 1, window + span - 1, outside)


def _shown(words, first, document, grams, starts, length, outside):
    around = starts[:, None] + np.arange(length)
    there = (around >= first[document][:, None]) & (around < first[document + 1][:, None])
    values = np.where(there, words[np.clip(around, 0, len(words) - 1)].view(np.int64), outside)
    return document, grams, starts, values


def _of_length(words, first, n):
    """The same for every run of ``n`` words, for windows shorter than a fingerprint's reach."""
    grams, at = tx.ngrams(words, first, n)
    return _shown(words, first, np.searchsorted(first, at, "right") - 1, grams + np.uint64(n), at, n, 0)


def _prints(window: int, short: list[int], slots: np.ndarray | None):
    """A task function from (row, id, text) to one row per text and one per fingerprint.

    With ``slots`` the texts are documents, whose fingerprints are kept if the map has them; without, they
    are benchmark items, of which those under ``window`` words are one window each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.slices(batch.column(2)):
                starts, ends, first = tx.spans_of(data, offsets, tx.WORD_BYTES)
                words = tx.span_hashes(tx.prefix_sums(data, tx.LOWER_CASE), starts, ends)
                sizes = np.diff(first)
                groups = [_winnowed(words, first, window, -1 if slots is None else -2)]
                for n in short if slots is not None else np.unique(sizes[(sizes > 0) & (sizes < window)]):
                    groups.append(_of_length(words, first, int(n)))
                    if slots is None:
                        groups[-1] = tuple(x[sizes[groups[-1][0]] == n] for x in groups[-1])
                own = batch.slice(row, len(sizes))
                yield _rows(own, np.arange(len(sizes)), sizes, None, None, None)
                for document, grams, at, shown in groups:
                    if slots is not None:
                        hit = slots[(grams % np.uint64(SLOTS)).astype(np.int64)]
                        document, grams, at, shown = document[hit], grams[hit], at[hit], shown[hit]
                    if len(grams):
                        yield _rows(own, document, sizes, grams.view(np.int64), (at - first[document]).astype(np.int32), shown)

    return run


def _rows(own, document, sizes, grams, starts, shown):
    n = len(document)
    if shown is not None:
        lists = pa.ListArray.from_arrays(pa.array((np.arange(n + 1) * shown.shape[1]).astype(np.int32)), pa.array(shown.ravel()))
    at = pa.array(document)
    return pa.RecordBatch.from_arrays([
        own.column(0).take(at), own.column(1).take(at), pa.array(sizes[document].astype(np.int64)),
        pa.nulls(n, pa.int64()) if grams is None else pa.array(grams),
        pa.nulls(n, pa.int32()) if starts is None else pa.array(starts),
        pa.nulls(n, pa.list_(pa.int64())) if shown is None else lists,
    ], ["row", "id", "n_words", "print", "start", "words"])


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's words that lie in a passage of ``window`` words of a benchmark item.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other columns are
    ignored.  Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.  An item
    of fewer words is one passage; an item or document without words, null ones included, has none.

    Returns one row per document row: ``doc_id``, ``n_words``, ``hits`` (passages found, as sorted distinct
    ``start`` and ``end`` word positions) and ``item_ids`` (distinct, as text, sorted).  Repeated documents
    each get their row; repeated items count once by ``item_id``.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    spark = documents.sparkSession
    items = (benchmark.select(F.lit(0).cast("long").alias("row"), F.col("item_id").cast("string").alias("id"), "text")
             .mapInArrow(_prints(window, [], None), _SCHEMA).where("print is not null"))
    items = materialize(items.groupBy("print", "words").agg(F.collect_set("id").alias("item_ids")))
    short = [r[0] for r in items.select(F.size("words")).where(F.size("words") < window).distinct().collect()]
    taken = items.select(F.pmod("print", F.lit(SLOTS)).cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    slots = np.zeros(SLOTS, bool)
    slots[taken.astype(np.int64)] = True
    ids = documents.schema["doc_id"].dataType
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("id"), "text")
    sent = spark.sparkContext.broadcast(np.packbits(slots))
    found = materialize(rows.mapInArrow(_with_map(window, short, sent), _SCHEMA))

    length = F.least(F.lit(window), F.size("words"))
    same = F.expr(f"""filter(sequence(0, size(words) - least({window}, size(words))),
        i -> slice(words, i + 1, least({window}, size(words))) = slice(item_words, i + 1, least({window}, size(words))))""")
    hits = (found.where("print is not null")
            .join(items.withColumnRenamed("words", "item_words"), "print")
            .where(F.size("words") == F.size("item_words"))
            .select("row", "item_ids", "start", length.alias("length"), F.explode(same).alias("i"))
            .select("row", "item_ids", F.struct((F.col("start") + F.col("i")).alias("start"),
                                                (F.col("start") + F.col("i") + F.col("length")).alias("end")).alias("hit"))
            .groupBy("row").agg(F.array_sort(F.collect_set("hit")).alias("hits"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")))
    return (found.where("print is null").join(hits, "row", "left")
            .select(F.col("id").cast(ids).alias("doc_id"), "n_words",
                    F.coalesce("hits", F.expr("array()").cast("array<struct<start:int,end:int>>")).alias("hits"),
                    F.coalesce("item_ids", F.expr("array()").cast("array<string>")).alias("item_ids")))


def _with_map(window, short, sent):
    def run(batches):
        slots = np.unpackbits(sent.value).astype(bool)
        yield from _prints(window, short, slots)(batches)

    return run


def covered(hits: str = "hits"):
    """The number of positions that lie in any of the sorted ``start``-``end`` ranges of ``hits``."""
    return F.aggregate(
        hits, F.struct(F.lit(0).alias("to"), F.lit(0).cast("long").alias("n")),
        lambda done, x: F.struct(F.greatest(done["to"], x["end"]).alias("to"),
                                 (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], done["to"]))).alias("n")),
        lambda done: done["n"])


def benchmark_overlap(spark, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of benchmark items, and a digest of those items."""
    found = find_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", covered().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a passage of a benchmark item; all columns and other rows stay."""
    found = find_passages(documents.select(F.struct("doc_id", tx.text_key()).alias("key"), "text")
                          .select(F.to_json("key").alias("doc_id"), "text"), benchmark)
    bad, = tx.unused(documents, "_bad")
    hit = found.where(F.size("hits") > 0).select(F.col("doc_id").alias(bad)).distinct()
    return documents.join(hit, F.to_json(F.struct("doc_id", tx.text_key())) == F.col(bad), "left_anti")
