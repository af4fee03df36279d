"""Packing: lay tokenized documents into sequences of a fixed length with little padding.

Each document is cut into full sequences and a rest.  The rests of one group of documents are placed by
first-fit decreasing: longest first, each into the first sequence with room for it, which a tournament tree
over the room left in every sequence finds in logarithmic time.  Groups are filled from randomly dealt
documents and packed independently, so tasks never wait for each other and sources are mixed.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm import vocabularies as vc
from roadpulse.sources import read_table

LENGTH = 1024
END_ID = 0
"""The id put after every document."""
GROUP_TOKENS = 8_000_000
"""Documents are gathered up to about so many tokens, then packed: 32 MB of ids."""

_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]


class Sequences:
    """A tournament tree over the room left in sequences; each node holds the most room below it."""

    def __init__(self, most: int, length: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.room = [length] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` tokens into the first sequence with room; returns its number and the room it had."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        had = room[node]
        room[node] = had - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found, had


def first_fit_decreasing(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; equal sizes keep their order, full pieces stand alone."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    full = sizes == length
    rest = np.flatnonzero(~full)
    sequences = Sequences(len(rest), length)
    for i in rest[np.argsort(-sizes[rest], kind="stable")]:
        sequence[i], had = sequences.place(int(sizes[i]))
        offset[i] = length - had
    used = int(sequence[rest].max()) + 1 if len(rest) else 0
    sequence[full] = used + np.arange(full.sum())
    return sequence, offset


def _packed(doc_ids: pa.Array, texts: list[bytes], length: int, base: int) -> tuple[list[pa.RecordBatch], int]:
    tokens = np.array([len(t) // 4 for t in texts])
    counts = -(-tokens // length)
    owner = np.repeat(np.arange(len(texts)), counts)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    sizes = np.minimum(length, tokens[owner] - start)
    sequence, offset = first_fit_decreasing(sizes, length)
    order = np.lexsort((offset, sequence))
    batches = []
    for part in (order[i : i + 2048] for i in range(0, len(order), 2048)):
        ids = [texts[o][4 * s : 4 * (s + n)] for o, s, n in zip(owner[part], start[part], sizes[part], strict=True)]
        columns = [doc_ids.take(pa.array(owner[part])), *map(pa.array, (start[part], sizes[part], tokens[owner[part]], base + sequence[part], offset[part])), pa.array(ids, pa.binary())]
        batches.append(pa.RecordBatch.from_arrays(columns, _COLUMNS))
    return batches, base + int(sequence.max()) + 1


def pack(documents: DataFrame, length: int = LENGTH, vocabulary: str | None = None) -> DataFrame:
    """Tokenize whole texts and lay them into sequences of at most ``length`` tokens.

    Reads ``doc_id`` and ``text``; a null text counts as an empty one, which is its end id alone.  Every row
    is packed, repeated rows too.  ``vocabulary`` is a byte-level tokenizer file, by default the one in the folder
    that the environment variable TOKENIZER_DIR names; its special tokens count as such where a text holds them.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its ids before the piece), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (in the sequence) and ``token_ids`` (32-bit, little-endian).
    """
    vocabulary = vocabulary or vc.path_of(vc.BYTE_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vc.byte_encoding(vocabulary).encode
        next_id = TaskContext.get().partitionId() << 40
        ids, texts, held = [], [], 0
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                texts.append(array("I", [*encode(text.as_py() or "", allowed_special="all"), END_ID]).tobytes())
                ids.append(batch.column(0).slice(row, 1))
                held += len(texts[-1]) // 4
                if held >= GROUP_TOKENS:
                    packed, next_id = _packed(pa.concat_arrays(ids), texts, length, next_id)
                    yield from packed
                    ids, texts, held = [], [], 0
        if texts:
            yield from _packed(pa.concat_arrays(ids), texts, length, next_id)[0]

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = documents.select("doc_id", "text").repartition(parts)
    return dealt.mapInArrow(run, f"doc_id {dealt.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
                                 "sequence_id long, offset long, token_ids binary")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    return pack(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
