"""Toxicity: a factorization machine over the hashed terms of a whole text.

Besides one weight per term, each term has a short vector; the product of two terms' vectors is the weight of
their meeting in one text.  So an insult can count for more beside a mention of a group than alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import text as tx
from roadpulse.sources import read_table

SLOTS = 1 << 20
LABELLED_ROWS = 20_000
"""At most this many labelled documents are used to fit the machine."""
TERMS = 256
"""Hashed terms that get weights for themselves: those whose share differs most between toxic and other documents."""
PAIRS = 64
"""Pairs that bring in more terms: those that tell the two kinds apart together, and more clearly than either term alone."""
PAIRED_TERMS = 2048
"""Pairs are looked for among so many terms, the most frequent ones of toxic documents."""
LEAST_DOCUMENTS = 5
LEAST_APART = 5
"""Standard errors by which a term's share must differ between the two kinds to count."""


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every word of the texts, in lower case, and each text's first word."""
    starts, ends, first = tx.spans_of(data, offsets, tx.WORD_BYTES)
    words = tx.span_hashes(tx.prefix_sums(data, tx.LOWER_CASE), starts, ends)
    return (words % np.uint64(SLOTS)).astype(np.int32), first


def _apart(found: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """By how many standard errors shares differ between the two kinds; 0 for what is too rare to tell."""
    spread = np.sqrt((found.sum(0) + 1) / sizes.sum() * (1 / sizes).sum())
    return np.where(found.sum(0) >= LEAST_DOCUMENTS, np.abs(found[1] / sizes[1] - found[0] / sizes[0]) / spread, 0)


def choose_terms(slots: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The terms that tell toxic documents apart, alone or in pairs; each document's terms are given once."""
    found = np.stack([np.bincount(slots[toxic[owner] == k], minlength=SLOTS) for k in (0, 1)])
    sizes = np.maximum(np.bincount(toxic, minlength=2), 1)
    alone = _apart(found, sizes)
    chosen = np.argsort(-alone, kind="stable")[:TERMS]
    chosen = chosen[alone[chosen] >= LEAST_APART]

    often = np.argsort(-found[1], kind="stable")[:PAIRED_TERMS]
    often = often[found[1][often] >= LEAST_DOCUMENTS]
    place = np.full(SLOTS, -1)
    place[often] = np.arange(len(often))
    known = place[slots] >= 0
    owner, column = owner[known], place[slots[known]]
    together = np.zeros((2, len(often), len(often)), np.float32)
    for low in range(0, len(toxic), 2000):
        part = slice(*np.searchsorted(owner, [low, low + 2000]))
        x = np.zeros((min(2000, len(toxic) - low), len(often)), np.float32)
        x[owner[part] - low, column[part]] = 1
        for k in (0, 1):
            rows = x[toxic[low : low + 2000] == k]
            together[k] += rows.T @ rows
    pairs = np.triu(_apart(together, sizes), 1)
    # A word beside a telling one tells as much; only what the two say beyond that counts.
    pairs[pairs < np.maximum(LEAST_APART + 1, 1.5 * np.maximum(alone[often][:, None], alone[often][None, :]))] = 0
    best = np.argsort(-pairs, axis=None, kind="stable")[:PAIRS] if len(often) else np.zeros(0, np.int64)
    both = np.unravel_index(best[pairs.ravel()[best] > 0], pairs.shape)
    return np.unique(np.concatenate([chosen, *(often[b] for b in both)]))


class FactorizationMachine:
    """Logistic regression on terms and on pairs of terms, fitted by full-batch gradient steps."""

    def __init__(self, rows: list[np.ndarray], toxic: np.ndarray, rank: int = 4, steps: int = 200, decay: float = 1e-4, seed: int = 5):
        owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        slots = np.concatenate([*rows, np.zeros(0, np.int32)])
        sizes = np.maximum(np.bincount(toxic, minlength=2), 1)
        chosen = choose_terms(slots, owner, toxic)
        self.count = len(chosen)
        self.term = np.full(SLOTS, self.count, np.int32)
        self.term[chosen] = np.arange(self.count)
        x = np.zeros((len(rows), self.count + 1), np.float32)
        x[owner, self.term[slots]] = 1
        x[:, self.count] = 0
        random = np.random.default_rng(seed)
        held = [np.zeros(1, np.float32), np.zeros(self.count + 1, np.float32), random.normal(0, 0.01, (self.count + 1, rank)).astype(np.float32)]
        slow, square = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held]
        share = (len(rows) / (2 * sizes))[toxic].astype(np.float32)
        for step in range(1, steps + 1):
            met = x @ held[2]
            score = held[0] + x @ held[1] + 0.5 * ((met**2).sum(1) - x @ (held[2] ** 2).sum(1))
            wrong = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / len(rows)
            of_term = x.T @ wrong
            slopes = [wrong.sum(keepdims=True), of_term + decay * held[1],
                      x.T @ (wrong[:, None] * met) - of_term[:, None] * held[2] + decay * held[2]]
            for value, slope, mean, power in zip(held, slopes, slow, square, strict=True):
                mean += 0.1 * (slope - mean)
                power += 0.001 * (slope**2 - power)
                value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.999**step)) + 1e-8)
        self.bias, self.weight, self.factors = held

    def score(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability that each text is toxic; a term counts once in a text."""
        terms = self.term[slots]
        at = np.flatnonzero(terms < self.count)
        pairs = np.unique((np.searchsorted(first, at, "right") - 1) * (self.count + 1) + terms[at])
        owner, terms = np.divmod(pairs, self.count + 1)
        count = len(first) - 1
        total = self.bias + np.bincount(owner, self.weight[terms], count)
        for factor in self.factors.T:
            met = np.bincount(owner, factor[terms], count)
            total += 0.5 * (met**2 - np.bincount(owner, factor[terms] ** 2, count))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> FactorizationMachine | None:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their id; equal texts count once.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are left out.  Returns None without labels.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.slices(batch.column(1)):
                slots, first = terms_of(data, offsets)
                sets = [np.unique(slots[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], ["toxic", "terms"])

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
    found = rows.mapInArrow(run, "toxic int, terms binary").toPandas().sort_values(["terms", "toxic"]).drop_duplicates("terms", keep="last")
    if not len(found):
        return None
    return FactorizationMachine([np.frombuffer(t, np.int32) for t in found["terms"]], found["toxic"].to_numpy())


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Each document's probability of being toxic, learned from ``labels``.

    Reads ``doc_id`` and ``text`` only; a null text counts as an empty one, which gets the score of a text
    without known terms.  Returns ``doc_id`` and ``score``, one row per row of ``documents``.  Without any
    label every score is 0.
    """
    sent = documents.sparkSession.sparkContext.broadcast(fit(documents, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tx.slices(batch.column(1)):
                scores = sent.value.score(*terms_of(data, offsets)) if sent.value else np.zeros(len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(scores)), pa.array(scores.astype(float))], ["doc_id", "score"])

    read = documents.select("doc_id", "text")
    return read.mapInArrow(run, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by their id; their labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Score every document with a machine that never saw the labels of the held-out fifth."""
    scored = score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(~held_out()))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
