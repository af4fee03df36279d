"""Line deduplication against a comparison of all lines with all others, on invented text."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from roadpulse.llm import line_dedup, similarity

PARTS = "ka lo mi nu re sa ti vo we xy ban dor fel gim hul jop".split()


def line(pick, n):
    return " ".join("".join(pick.choice(PARTS) for _ in range(pick.randint(1, 4))) for _ in range(n))


def documents():
    """Lines with one to many words, copies with changed words or case, and lines that many documents share."""
    pick = random.Random(8)
    known = [line(pick, pick.choice([1, 2, 8, 30, 80])) for _ in range(120)]
    found = {}
    for i in range(150):
        rows = []
        for _ in range(pick.randint(0, 6)):
            words = pick.choice(known[:5] if pick.random() < 0.3 else known).split(" ")
            for _ in range(pick.choice([0, 0, 1, 2])):
                words[pick.randrange(len(words))] = pick.choice(PARTS)
            rows.append(" ".join(words).upper() if pick.random() < 0.1 else " ".join(words))
        found[i] = "\n".join([*rows, ""] if i % 7 == 0 else rows)
    return {**found, 150: None, 151: "", 152: " \n\t\n", 153: found[1]}


def shingles(text):
    text = text.lower()
    return {text[i : i + 5] for i in range(max(len(text) - 4, 1))}


def kept_lines(texts):
    """Each text with the first line of every group of similar lines, all pairs compared."""
    places = [(i, n, row) for i, text in sorted(texts.items()) for n, row in enumerate((text or "").split("\n")) if row.strip()]
    sets = {row: shingles(row) for _, _, row in places}
    group = {row: row for row in sets}

    def root(row):
        while group[row] != row:
            row = group[row]
        return row

    for a, b in combinations(sets, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            group[root(a)] = root(b)
    first = {}
    for i, n, row in places:
        first.setdefault(root(row), (i, n))
    gone = {(i, n) for i, n, row in places if first[root(row)] != (i, n)}
    return {i: [row for n, row in enumerate((text or "").split("\n")) if (i, n) not in gone] for i, text in texts.items()}


def test_groups_of_similar_lines_match_all_pairs(spark, monkeypatch):
    texts = documents()
    plain = kept_lines(texts)
    frame = spark.createDataFrame([(i, t, i, "x", "y") for i, t in texts.items()], "doc_id long, text string, _doc int, _key string, _gone string")
    for block in (similarity.BLOCK, 7):
        monkeypatch.setattr(similarity, "BLOCK", block)
        found = line_dedup.without_repeated_lines(frame)
        assert found.columns == frame.columns
        rows = {r.doc_id: r.text for r in found.collect()}
        for i, lines in plain.items():
            whole = any(row.strip() for row in lines)
            assert [r for r in (rows[i] or "").split("\n") if r.strip()] == [r for r in lines if r.strip()], i
            assert not whole or rows[i] == "\n".join(lines)
    assert rows[150] is None and rows[152] == " \n\t\n"


def test_empty_table(spark):
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_a_text_of_several_buckets_is_cut_into_shingles_once():
    cut = []

    class Counted(similarity.Shingles):
        def sets(self, data, offsets):
            cut.append(len(offsets) - 1)
            return super().sets(data, offsets)

    texts = {1: "the same line of text", 2: "the same line of text!", 3: "something else altogether", 4: "one more", 5: "and the last"}
    rows = [{"id": i, "copies": 1, "band": b, "bucket": b, "block": 0, "low": 0, "high": 0, "text": texts[i]}
            for b, ids in enumerate([(1, 2), (1, 2, 3), (1, 3), (4, 5)]) for i in ids]
    compare = similarity._linked(Counted(size=5, words=False, threshold=0.8, rows=6, bands=20), None, False)
    links = {(r["id"], r["root"]) for batch in compare(iter([pa.RecordBatch.from_pylist(rows)])) for r in batch.to_pylist()}
    assert links == {(1, 1), (2, 1)}
    assert sum(cut) == 5


def test_buckets_with_two_texts_are_found_in_any_number_of_blocks(monkeypatch):
    pick = np.random.default_rng(4)
    pairs = np.stack([pick.integers(0, 300, 900), pick.integers(0, 200, 900)], 1).astype(np.uint64)
    pairs[:200, 0] = 7
    pairs[200:300] = 1000, 5
    blocks = [(part, block) for part in (0, 1) for block in np.array_split(pairs[pairs[:, 0] % 2 == part], 9)]
    cells = pa.concat_arrays([similarity.packed(block, np.array([0, block.size])) for _, block in blocks])
    batch = pa.RecordBatch.from_arrays([pa.array([part for part, _ in blocks], pa.int32()), cells], ["part", "pairs"])
    texts = {}
    for bucket, text in pairs.tolist():
        texts.setdefault(bucket, set()).add(text)
    for most in (1 << 19, 60):
        monkeypatch.setattr(similarity, "_PAIRS", most)
        found = {(r["bucket"], r["id"]) for out in similarity._met(iter([batch.slice(0, 7), batch.slice(7)])) for r in out.to_pylist()}
        assert found == {(bucket, text) for bucket, held in texts.items() if len(held) > 1 for text in held}


def test_pairs_of_several_buckets_are_compared_once(monkeypatch):
    compared = []
    common = similarity.common

    def counted(grams, first, left, right, bits):
        compared.extend(zip(left.tolist(), right.tolist(), strict=True))
        return common(grams, first, left, right, bits)

    monkeypatch.setattr(similarity, "common", counted)
    monkeypatch.setattr(similarity, "overlaps", None)
    texts = {1: "one line of the text", 2: "quite another line..", 3: "quite another line.!", 4: "one line of the text!", 5: "none of the others at all, and far too long for them"}
    rows = [{"id": i, "copies": 1, "band": b, "bucket": b, "block": 0, "low": 0, "high": 0, "text": texts[i]}
            for b, ids in enumerate([(1, 2, 3, 4), (1, 2, 3), (2, 3, 4, 5), (1, 4)]) for i in ids]
    compare = similarity._linked(line_dedup.CHARACTER_SHINGLES, None, False)
    links = {(r["id"], r["root"]) for batch in compare(iter([pa.RecordBatch.from_pylist(rows)])) for r in batch.to_pylist()}
    assert links == {(1, 1), (4, 1), (2, 2), (3, 2)}
    assert not any(4 in pair for pair in compared)


def test_lines_that_differ_in_case_are_one(spark):
    texts = {1: "\n ΟΔΟΣ ΑΒΓ\n\t\nÉCOLE", 2: "école\n οδος αβγ\nnew", 3: None, 4: "", 5: "NEW\n"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(frame).collect()}
    assert found == {1: texts[1], 2: "new", 3: None, 4: "", 5: ""}
