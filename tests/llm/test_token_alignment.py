"""Alignment of two tokenizers against a plain restatement, token by token."""

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from roadpulse.llm import token_alignment, vocabularies

TEXTS = [
    "The quick brown fox.", "  two  spaces \n\n lines\tand tabs  ", "", None, " ", "a", "   x  y", "café naïve 你好 \U0001f600 end",
    "holds a ▁ mark", "ends <|endoftext|> here </s> <s>", "The quick brown fox.", "don't I'll 1234567 x=1;y(2)", "\x00\x01 odd", "w" * 5000 + " " + "lo " * 4000,
]


def restated():
    """Each text's tokens as (id, end), from the libraries that the files belong to."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    tokens = vocabularies.byte_tokens(f"{folder}/byte_bpe_50k.json"), vocabularies.piece_tokens(f"{folder}/piece_bpe_32k.model")
    for text in TEXTS:
        runs = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        if text and any(b"".join(map(known.__getitem__, run)) != f" {text}".encode() for known, run in zip(tokens, runs, strict=True)):
            runs = [[], []]
        placed = []
        for known, run in zip(tokens, runs, strict=True):
            ends, at = [], 0
            for i in run:
                at += len(known[i])
                ends.append((i, at))
            placed.append(ends)
        yield placed


def test_alignment_matches_a_plain_restatement(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.doc_id: r for r in token_alignment.align(documents).collect()}
    plain = list(restated())
    links = [[(i, j) for i, end in a for j, other in b if end == other] if len(a) < 100 else
             [(dict((e, i) for i, e in a)[e], j) for j, e in b if e in {e for _, e in a}] for a, b in plain]
    counts = Counter(pair for row in links for pair in row)
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(most.get(j, 0), n)
    for i, (a, b) in enumerate(plain):
        cuts = sorted({e for _, e in a} & {e for _, e in b})
        groups = []
        for low, high in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(t) for t, e in run if low < e <= high) for run in (a, b)) if len(a) < 100 else None)
        assert (found[i].n_a, found[i].n_b, found[i].n_groups) == (len(a), len(b), len(cuts))
        if None not in groups:
            assert found[i].groups == ";".join(groups)
        assert found[i].n_links == len(links[i]) and found[i].count_sum == sum(counts[p] for p in links[i])
        assert found[i].n_best == sum(counts[p] == most[p[1]] for p in links[i])
        assert found[i].n_overlaps == len(a) + len(b) - len(cuts)
    assert found[8].n_a == 0 and found[9].n_a > 0


def test_empty_table(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string")).collect() == []
