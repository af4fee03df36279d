"""Tokenizer files, loaded once in each Python process."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import sentencepiece
import tiktoken

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def path_of(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, and the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


@cache
def byte_encoding(file: str) -> tiktoken.Encoding:
    """A byte-level vocabulary from its JSON file, with its special tokens.

    Its ids follow the order of its merges, so this encoder, which is several times faster than the file's own
    library, gives the same ids.
    """
    with open(file, encoding="utf-8") as held:
        stored = json.load(held)
    of = _byte_of_character()
    ranks = {bytes(of[c] for c in token): i for token, i in stored["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks={t: i for t, i in ranks.items() if i not in special.values()}, special_tokens=special)


@cache
def byte_tokens(file: str) -> list[bytes]:
    """The bytes of each id."""
    encoding = byte_encoding(file)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


@cache
def piece_encoding(file: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=file)


@cache
def piece_tokens(file: str) -> list[bytes]:
    """The bytes of each id: its text with spaces for their marks, or its one byte."""
    pieces = piece_encoding(file)
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(pieces.get_piece_size())]


def lengths_of(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(t) for t in tokens], np.int64)
