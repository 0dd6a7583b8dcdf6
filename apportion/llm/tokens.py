"""Byte-level tokenizers from a rank file, shipped to tasks by value."""

from __future__ import annotations

import base64
import os

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How this vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file of a megabyte or so; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """Tokenizer of a rank file's content; build it once per task."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
