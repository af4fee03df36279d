"""Near-duplicate documents: a Jaccard join on five-word shingles with Bayesian pruning of candidates.

Candidates compare their MinHash values a few at a time.  From the values that agree so far follows the
probability that the similarity reaches the threshold; a pair is dropped as soon as it falls below a
tolerance.  What is left is verified on the full shingle sets.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import similarity as sim
from roadpulse.llm import text as tx
from roadpulse.llm.storage import Tables
from roadpulse.sources import read_table

WORD_SHINGLES = sim.Shingles(size=5, words=True, threshold=0.8, rows=5, bands=25)
"""A pair at the threshold is missed with probability 5e-5, one at 0.9 with 1e-10."""
TOLERANCE = 1e-6
STEP = 25


@cache
def least_agreeing(seen: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """The fewest of ``seen`` agreeing values that leave the threshold a posterior probability of ``tolerance``.

    With all similarities equally likely beforehand, the posterior is a beta distribution, integrated here.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    for agreeing in range(seen + 1):
        density = agreeing * np.log(x) + (seen - agreeing) * np.log1p(-x)
        density = np.exp(density - density.max())
        if density[x >= threshold].sum() >= tolerance * density.sum():
            return agreeing
    return seen


def prune(signatures: np.ndarray, pairs: np.ndarray, threshold: float) -> np.ndarray:
    """Drop pairs whose signatures, compared in steps, leave the threshold too unlikely."""
    left, right = np.nonzero(pairs)
    agreeing = np.zeros(len(left), np.int32)
    for seen in range(STEP, signatures.shape[1] + 1, STEP):
        part = np.ascontiguousarray(signatures[:, seen - STEP : seen])
        for low in range(0, len(left), 1 << 16):
            some = slice(low, low + (1 << 16))
            agreeing[some] += (part[left[some]] == part[right[some]]).sum(1, dtype=np.int32)
        likely = agreeing >= least_agreeing(seen, threshold)
        left, right, agreeing = left[likely], right[likely], agreeing[likely]
    kept = np.zeros_like(pairs)
    kept[left, right] = True
    return kept


def group_documents(documents: DataFrame) -> DataFrame:
    """The near-duplicate class of each document.

    Reads ``doc_id`` and ``text``.  Texts are compared as words in lower case; those of under five words as one
    shingle.  Two documents are linked if their shingle sets have a Jaccard similarity of at least 0.8, and a
    class is a connected component.

    Returns one row per row of ``documents``: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of the class)
    and ``n_links`` (other rows that the document is linked to).  A document without words or without an id is
    alone: its class is its own id.
    """
    return _grouped(documents).drop("_key")


def _grouped(documents: DataFrame, tables: Tables | None = None) -> DataFrame:
    """The same, with a hash of each row's text, as an id may stand on different texts."""
    tables = tables or Tables(documents.sparkSession, "near_duplicates")
    sketched = tables.keep(documents.select("doc_id", tx.text_key().alias("_key"), WORD_SHINGLES.sketch("text").alias("s")).select("doc_id", "_key", "s.*"))
    worded = sketched.where("text_id is not null and doc_id is not null").withColumnRenamed("text_id", "id")
    items = tables.keep(worded.groupBy("id").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id")))

    def texts_of(ids: DataFrame) -> DataFrame:
        """A document id may stand on rows with different texts; the row whose text has the id is taken."""
        wanted = tx.sent_if_small(tables.keep(ids.join(items.select("id", "doc_id"), "id")))
        rows = documents.select("doc_id", "text").join(wanted, "doc_id")
        repeated = sketched.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select("doc_id")
        repeated = tx.sent_if_small(tables.keep(repeated))
        once = rows.join(repeated, "doc_id", "left_anti")
        again = (rows.join(repeated, "doc_id", "left_semi").where(WORD_SHINGLES.sketch("text")["text_id"] == F.col("id"))
                 .dropDuplicates(["id"]))
        return once.select("id", "text").union(again.select("id", "text"))

    links = sim.find_links(sim.meeting(worded.select("id", "buckets"), WORD_SHINGLES, tables), items.select("id", "copies"), texts_of, WORD_SHINGLES, tables, prune)
    found = sim.components(links, tables).join(items.select("id", "doc_id"), "id")
    classes = found.join(found.groupBy("label").agg(F.min("doc_id").alias("class_id")), "label").select("id", "class_id")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (items.select("id", "copies", "doc_id").join(classes, "id", "left").join(counted, "id", "left")
             .select(F.col("id").alias("text_id"), F.coalesce("class_id", "doc_id").alias("class_id"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    alone = F.col("doc_id").isNull()
    return (sketched.select("doc_id", "_key", F.when(~alone, F.col("text_id")).alias("text_id")).join(known, "text_id", "left")
            .select("doc_id", "_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many documents it is linked to."""
    return group_documents(read_table(spark, tables_dir, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with the first document of each near-duplicate class only; all columns stay.

    Of rows that repeat an id and a text, one is kept.
    """
    tables = Tables(documents.sparkSession, "near_duplicates")
    grouped = tables.keep(_grouped(documents, tables))
    one, key = tx.unused(documents, "_id", "_key")
    dropped = grouped.where("class_id <> doc_id").select(F.col("doc_id").alias(one), F.col("_key").alias(key)).distinct()
    dropped = tx.sent_if_small(tables.keep(dropped))
    kept = documents.join(dropped, (F.col("doc_id") == F.col(one)) & (tx.text_key() == F.col(key)), "left_anti")
    repeated = grouped.where("doc_id is not null").groupBy(F.col("doc_id").alias(one)).agg(F.count("*").alias(key)).where(F.col(key) > 1).select(one)
    repeated = tx.sent_if_small(tables.keep(repeated))
    once = kept.join(repeated, F.col("doc_id") == F.col(one), "left_anti")
    return once.union(kept.join(repeated, F.col("doc_id") == F.col(one), "left_semi").dropDuplicates(["doc_id", "text"]))
