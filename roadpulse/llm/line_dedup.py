"""Line deduplication: keep one line of each group of similar lines across all documents.

Lines are compared as sets of character shingles.  Exact copies fall together first; the rest meet in MinHash
buckets, are verified exactly, and a union of their links gives groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.llm import similarity as sim
from roadpulse.llm import text as tx
from roadpulse.llm.storage import Tables
from roadpulse.sources import read_table

CHARACTER_SHINGLES = sim.Shingles(size=5, words=False, threshold=0.8, rows=6, bands=20)
"""A pair at the threshold is missed with probability 0.002, one at 0.9 with 3e-7.

With longer runs of characters, a changed word would set apart lines that are copies of each other."""

_PLACE = ["_doc", "_key", "_line"]
_SLICE = 4 << 20
"""Bytes of documents that a task cuts into lines at a time."""


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Inside a task: documents to their lines that hold more than white space, with a hash of each in lower case."""
    for batch in batches:
        for row, _, offsets in tx.slices(batch.column("text"), _SLICE):
            documents = batch.slice(row, len(offsets) - 1)
            split = pc.split_pattern(documents.column("text"), "\n")
            lines, document = split.flatten(), pc.list_parent_indices(split).to_numpy()
            number = np.arange(len(lines)) - np.searchsorted(document, document)
            filled = pa.array(np.flatnonzero(~pc.or_(pc.ascii_is_space(lines), pc.equal(lines, "")).to_numpy(zero_copy_only=False)))
            lines, document = lines.take(filled), pa.array(document).take(filled)
            # Letters beyond ASCII may change their length in lower case; all others are folded as they are hashed.
            other = pc.invert(pc.string_is_ascii(lines))
            lower = [line.decode(errors="replace").lower() for line in lines.filter(other).cast(pa.binary()).to_pylist()]
            lower = pc.replace_with_mask(lines, other, pa.array(lower, lines.type))
            ids = [tx.span_hashes(tx.prefix_sums(data, tx.LOWER_CASE), ends[:-1], ends[1:]) for _, data, ends in tx.slices(lower, sim.SLICE)]
            ids = np.concatenate(ids or [np.zeros(0, np.uint64)]).view(np.int64)
            key = pa.StructArray.from_arrays([documents.column(c).take(document) for c in ("a", "b")], ["a", "b"])
            place = pa.StructArray.from_arrays([documents.column("doc_id").take(document), key, pa.array(number, pa.int32()).take(filled)], _PLACE)
            yield pa.RecordBatch.from_arrays([pa.array(ids), place, lines], ["id", "place", "line"])


def line_buckets(documents: DataFrame) -> DataFrame:
    """``id``, ``place`` and ``buckets`` of each line that holds more than white space.

    Whole documents pass into the tasks, which cut them: that takes far less work than a row for each line.
    """
    kind = documents.schema["doc_id"].dataType
    place = StructType().add("_doc", kind).add("_key", StructType().add("a", "long").add("b", "long")).add("_line", "integer")
    whole = documents.select("doc_id", tx.text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text")).select("doc_id", "key.*", "text")
    return whole.mapInArrow(lambda batches: sim.with_buckets(_lines(batches), CHARACTER_SHINGLES),
                            StructType().add("id", "long").add("place", place).add("buckets", "binary"))


def repeated_lines(documents: DataFrame, tables: Tables | None = None) -> DataFrame:
    """The places (document id and text, line number) of all lines but the first of each group of similar ones.

    Lines are similar at a Jaccard similarity of 0.8 of their runs of five characters; the first line is that of
    the smallest document id.  Rows that repeat an id and a text are one document.
    """
    tables = tables or Tables(documents.sparkSession, "line_dedup")
    sketches = tables.keep(line_buckets(documents))
    places = sketches.select("id", "place")

    def texts_of(ids: DataFrame) -> DataFrame:
        """The lines themselves, each from its first place, so that only the documents of these are split again."""
        first = places.join(tx.sent_if_small(ids), "id", "left_semi").groupBy("id").agg(F.min("place").alias("place")).select("id", "place.*")
        wanted = tables.keep(first.groupBy("_doc", "_key").agg(F.collect_list(F.struct("id", "_line")).alias("wanted")))
        whole = documents.select(F.col("doc_id").alias("doc"), tx.text_key().alias("key"), "text")
        whole = whole.join(tx.sent_if_small(wanted), F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("key") == F.col("_key")))
        split = whole.select(F.split("text", "\n", -1).alias("lines"), F.explode("wanted").alias("wanted"))
        return split.select("wanted.id", F.col("lines")[F.col("wanted._line")].alias("text")).dropDuplicates(["id"])

    members = sim.meeting(sketches, CHARACTER_SHINGLES, tables)
    links = sim.find_links(members, None, texts_of, CHARACTER_SHINGLES, tables, counted=False)
    groups = sim.components(links, tables)
    label = F.coalesce("label", "id").alias("label")
    found = places.join(tx.sent_if_small(groups), "id", "left").select(label, "place")
    several = tables.keep(found.groupBy("label").agg(F.count("*").alias("lines")).where("lines > 1").select("label"))
    found = tables.keep(found.join(tx.sent_if_small(several), "label"))
    firsts = tables.keep(found.groupBy("label").agg(F.min("place").alias("first")))
    repeated = tables.keep(found.join(tx.sent_if_small(firsts), "label").where(~F.col("place").eqNullSafe(F.col("first"))).select("place.*"))
    tables.drop(links, sketches, several, found, firsts)
    return repeated


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` cut down to its first and unrepeated lines; all rows and columns stay.

    Lines of white space only are left as they are, and so are null and empty texts.  A text all of whose lines
    stand in earlier documents becomes empty.
    """
    tables = Tables(documents.sparkSession, "line_dedup")
    repeated = repeated_lines(documents, tables)
    doc, key, gone, left = tx.unused(documents, "_doc", "_key", "_gone", "_left")
    places = tables.keep(repeated.groupBy(F.col("_doc").alias(doc), F.col("_key").alias(key)).agg(F.collect_set("_line").alias(gone)))
    tables.drop(repeated)
    joined = documents.join(tx.sent_if_small(places), F.col("doc_id").eqNullSafe(F.col(doc)) & (tx.text_key() == F.col(key)), "left")
    lines = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains(gone, i))
    # A column of its own, so that texts are cut once and not again for the test of what is left.
    joined = joined.withColumn(left, F.when(F.col(gone).isNotNull(), F.array_join(lines, "\n")))
    text = F.when(F.col(gone).isNull(), F.col("text")).when(F.col(left).rlike("\\S"), F.col(left)).otherwise("")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns))


def deduplicated_lines(spark, tables_dir: str) -> DataFrame:
    """Every document with one line of each group of similar lines kept in the whole table."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text")


def documents_with_new_lines(documents: DataFrame) -> DataFrame:
    """The same, without the documents of which no text is left."""
    return without_repeated_lines(documents).where(F.col("text").rlike("\\S"))
