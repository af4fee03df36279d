"""Quality rules: base rules on counts, then an isolation forest on rule statistics.

The forest is grown on all documents labelled good, each tree on its part of them.  A document whose statistics
few random splits set apart from those has short paths and a high anomaly score; the score above which documents
are rejected is calibrated on all labelled documents of both kinds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.llm.storage import Tables
from roadpulse.sources import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
TREES = 128
LEAST_ROWS = 256
"""Good documents that each tree is grown on, if there are so many; more where there are more than all trees need."""
DEPTH = 12
"""The most splits above a leaf; the rows that a leaf still holds count as the splits they would take."""
MARGIN = 0.25
"""How far splits may fall beyond the values of good documents, as a share of the range of all labelled ones."""
FALSE_REJECTS = 0.002
"""The share of good labelled documents that the calibrated threshold may reject."""

_SYMBOLS = np.array([chr(b) in "#*$%&|<>" for b in range(256)])
_KINDS = {
    "upper": np.array([65 <= b <= 90 for b in range(256)]),
    "marks": np.array([33 <= b <= 126 and not chr(b).isalnum() and chr(b) not in ".,+@()#*$%&|<>" for b in range(256)]),
}
_CHARACTERS = np.array([not 128 <= b < 192 for b in range(256)])
_LINES = np.array([b != 10 for b in range(256)])


def counts_of(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The base counts of each text, and its rule statistics as one row of shares per text."""
    def per_text(kind):
        return tx.per_document(kind[data], offsets)

    starts, ends, first = tx.spans_of(data, offsets, tx.SPACED_BYTES)
    sums = tx.prefix_sums(data)
    n_words = np.diff(first)
    characters = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_CHARACTERS[data], out=characters[1:])
    word_chars = tx.per_document(characters[ends] - characters[starts], first)

    line_starts, line_ends, first_line = tx.spans_of(data, offsets, _LINES)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_of = np.repeat(np.arange(len(n_words)), np.diff(first_line))
    lines = tx.span_hashes(sums, line_starts, line_ends)
    keys = tx.mixed(lines[filled] + tx.mixed(line_of[filled].astype(np.uint64)))
    _, kept = np.unique(keys, return_index=True)
    n_lines = np.bincount(line_of[filled], minlength=len(n_words))
    n_dup_lines = n_lines - np.bincount(line_of[filled][kept], minlength=len(n_words))

    words = tx.span_hashes(sums, starts, ends)
    grams, at = tx.ngrams(words, first, 3)
    own = tx.mixed(grams + tx.mixed(np.searchsorted(first, at, "right").astype(np.uint64)))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    twice = np.zeros(len(own), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[at[twice] + i] = True
    n_repeat_words = tx.per_document(repeated, first)

    n_symbols = per_text(_SYMBOLS)
    some = np.maximum(word_chars, 1)
    shares = [np.sqrt(n_symbols / some), n_dup_lines / np.maximum(n_lines, 1), n_repeat_words / np.maximum(n_words, 1),
              np.minimum(word_chars / np.maximum(n_words, 1), 30) / 30, *(per_text(k) / some for k in _KINDS.values())]
    return dict(zip(COUNTS, (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words), strict=True)), np.stack(shares, 1)


def base_failed(n_words, n_repeat_words):
    """The base rules: too few words, or over half of them in repeated runs of three."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED_PERCENT * n_words)


def _expected(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def grow_tree(rows: np.ndarray, low: np.ndarray, high: np.ndarray, seed: int) -> list[tuple[int, float, int, int, float]]:
    """Random splits of ``rows``: feature, split, both children and, for leaves, the share of the expected path.

    Splits may fall beyond the rows' values, by up to ``MARGIN`` of the range from ``low`` to ``high``, so that a
    statistic which never varies among ``rows`` still sets other documents apart.
    """
    random, nodes = np.random.default_rng(seed), []
    usual = max(_expected(len(rows)), 1e-9)

    def grow(depth: int, rows: np.ndarray) -> int:
        node = len(nodes)
        nodes.append((0, np.inf, node, node, (depth + _expected(len(rows))) / usual))
        if depth < DEPTH and len(rows) > 1:
            reach = MARGIN * (high - low)
            least, most = np.maximum(rows.min(0) - reach, low), np.minimum(rows.max(0) + reach, high)
            varied = np.flatnonzero(most > least)
            if len(varied):
                feature = int(random.choice(varied))
                split = random.uniform(least[feature], most[feature])
                above = rows[:, feature] > split
                left = grow(depth + 1, rows[~above])
                nodes[node] = (feature, split, left, grow(depth + 1, rows[above]), 0.0)
        return node

    grow(0, rows)
    return nodes


class IsolationForest:
    """Trees of random splits; ``score`` is near 1 for rows that they isolate early."""

    def __init__(self, trees: list[list[tuple[int, float, int, int, float]]]):
        self.trees = [tuple(np.array(x) for x in zip(*nodes, strict=True)) for nodes in trees]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores from 0 to 1, in steps of 0.00001."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, left, right, path in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = np.where(rows[every, feature[node]] > split[node], right[node], left[node])
            total += path[node]
        return np.round(2 ** (-total / len(self.trees)), 5)


def calibrated(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, false_rejects: float = FALSE_REJECTS) -> float:
    """The score above which most bad rows lie, while at most ``false_rejects`` of the good ones do.

    ``scores`` are distinct and sorted; ``good`` and ``bad`` count the rows with each of them.
    """
    if not good.sum():
        return 1.0
    if not bad.sum():
        return float(scores[-1])
    up_to = np.cumsum(good)
    least = np.searchsorted(up_to, np.ceil((up_to[-1] - 1) * (1 - false_rejects)), "right")
    caught = (1 - np.cumsum(bad) / bad.sum()) - (1 - up_to / up_to[-1])
    return float(scores[least + int(np.argmax(caught[least:]))])


def labelled_shares(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``quality`` and rule statistics of every labelled document that passes the base rules."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    labelled = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.slices(batch.column(1)):
                counts, shares = counts_of(data, offsets)
                passed = ~base_failed(counts["n_words"], counts["n_repeat_words"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(shares)).filter(pa.array(passed)),
                     pa.array(list(shares[passed]), pa.list_(pa.float64()))], ["doc_id", "shares"])

    # Texts become a few numbers before they meet their labels, so no text is shuffled.
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, shares array<double>").join(labelled, "doc_id")


def _grown(good: DataFrame, count: int, low: np.ndarray, high: np.ndarray) -> IsolationForest:
    """Deal every good row to one tree, or to as many as it takes to give each tree ``LEAST_ROWS``."""
    def run(rows: pa.Table) -> pa.Table:
        tree, shares = rows.column("tree")[0].as_py(), np.stack(rows.column("shares").to_numpy())
        nodes = grow_tree(shares[np.lexsort(shares.T)], low, high, tree)
        return pa.table(dict(zip(names, map(pa.array, zip(*nodes, strict=True)), strict=True)) | {"tree": pa.array([tree] * len(nodes), pa.int64()), "node": pa.array(range(len(nodes)))}).select(["tree", "node", *names])

    names = ["feature", "split", "below", "above", "path"]
    times = min(TREES, -(-TREES * LEAST_ROWS // count))
    step = 2 * F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(TREES // 2)) + 1
    dealt = (good.select(F.xxhash64("doc_id").alias("first"), step.alias("step"), "shares", F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias("i"))
             .select(F.pmod(F.pmod("first", F.lit(TREES)) + F.col("i") * F.col("step"), F.lit(TREES)).alias("tree"), "shares"))
    nodes = dealt.groupBy("tree").applyInArrow(run, "tree long, node long, feature long, split double, below long, above long, path double")
    found = nodes.toPandas().sort_values(["tree", "node"])
    return IsolationForest([list(part[names].itertuples(index=False, name=None)) for _, part in found.groupby("tree")])


def fit_rules(documents: DataFrame, labels: DataFrame) -> tuple[IsolationForest, float] | None:
    """Grow the forest on every document labelled good, and calibrate it on every labelled one.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are left out.  Returns None if no
    good document is labelled: then only the base rules hold.
    """
    tables = Tables(documents.sparkSession, "quality")
    rows = tables.keep(labelled_shares(documents, labels))
    places = range(4 + len(_KINDS))
    count, *ends = rows.agg(F.count_if(F.col("quality") == 1), *(end(F.col("shares")[i]) for end in (F.min, F.max) for i in places)).first()
    if not count:
        tables.drop(rows)
        return None
    forest = _grown(rows.where("quality = 1"), count, *np.array(ends).reshape(2, -1))
    sent = documents.sparkSession.sparkContext.broadcast(forest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                scores = sent.value.score(np.stack(batch.column(1).to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["quality", "score"])

    scored = rows.select("quality", "shares").mapInArrow(run, "quality int, score double")
    found = scored.groupBy("score").agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") != 1).alias("bad")).toPandas().sort_values("score")
    tables.drop(rows)
    return forest, calibrated(*(found[c].to_numpy() for c in ("score", "good", "bad")))


def _judged(batch_text: pa.Array, model) -> Iterator[tuple[int, pd.DataFrame]]:
    for row, data, offsets in tx.slices(batch_text):
        counts, shares = counts_of(data, offsets)
        failed = base_failed(counts["n_words"], counts["n_repeat_words"])
        scores = model[0].score(shares) if model else np.zeros(len(failed))
        yield row, pd.DataFrame(counts | {"base_failed": failed, "anomaly": scores, "kept": ~failed & (scores <= (model[1] if model else 1))})


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule counts and the verdict of each document row.

    Reads ``doc_id`` and ``text``; a null text has no words, and texts of under 50 words fail.  Returns
    ``doc_id``, the counts, ``base_failed``, ``anomaly`` (0 to 1) and ``kept``, one row per row of
    ``documents``, repeated ones included.
    """
    sent = documents.sparkSession.sparkContext.broadcast(fit_rules(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _judged(batch.column(1), sent.value):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(found)), *(pa.array(found[c]) for c in found)], ["doc_id", *found])

    kept = documents.select("doc_id", "text")
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, {counts}, base_failed boolean, anomaly double, kept boolean")


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with all their columns."""
    sent = documents.sparkSession.sparkContext.broadcast(fit_rules(documents, labels))
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found in _judged(batch.column(at), sent.value):
                yield batch.slice(row, len(found)).filter(pa.array(found["kept"]))

    return documents.mapInArrow(run, documents.schema)
