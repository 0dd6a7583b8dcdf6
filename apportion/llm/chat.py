"""Conversations as token sequences with a loss mask.

Every turn is assembled from separately encoded pieces with reserved ids
between them::

    <|im_start|> role \\n text <|im_end|> \\n

The reserved ids lie outside the tokenizer's vocabulary, so no content can
produce them.  In the rendered text, control strings that occur in content are
escaped by a backslash after their first character, which reading back
removes.  Prefix sums of the piece lengths give each turn's place in its
conversation and the stretch that carries loss: the text of assistant turns.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apportion.llm.tokens import encoding

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPED = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Break every control opening ``<|`` by a backslash; texts that hold ``<\\|`` get one more."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: backslashes are doubled and line breaks written as ``\\n``."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return _ROLE_ESCAPED.sub(lambda found: "\n" if found[1] == "n" else found[1], role)


def reserved_ids(ranks: bytes) -> tuple[int, int]:
    """Ids of the turn's start and end, after the vocabulary and one spare id."""
    first = encoding(ranks).max_token_value + 2
    return first, first + 1


def format_conversations(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Token sequence of every turn, in order of conversation and turn within each task.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Returns ``conv_id``, ``role``, ``tokens``, ``start`` (tokens of the
    conversation before this turn) and ``loss_from`` and ``loss_to`` (bounds
    of the loss in ``tokens``; equal where there is none).  A conversation is
    the concatenation of its turns and lies in one task, which passes over it
    turn by turn, however long it is.

    Null roles and texts are empty.  Null turns come first; equal turns follow
    by role, then text.  Rows without a conversation id form one conversation.
    A line break in a role is escaped.  Other columns are ignored.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ordinary = encoding(shared.value).encode_ordinary
        start, end = reserved_ids(shared.value)
        for batch in batches:
            pieces = [([start], ordinary(escape(escape_role(role))), ordinary("\n"), ordinary(escape(text)), [end], ordinary("\n"))
                      for role, text in zip(batch["role"], batch["text"])]
            sums = np.cumsum([[len(p) for p in row] for row in pieces], axis=1).reshape(len(pieces), 6)
            learned = batch["role"].to_numpy() == LEARNED_ROLE
            batch["tokens"] = [np.concatenate(row).astype(np.int32) for row in pieces]
            batch["loss_from"] = sums[:, 2]
            batch["loss_to"] = np.where(learned, sums[:, 3], sums[:, 2])
            yield batch.drop(columns="text")

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, offset = None, 0
        for batch in batches:
            sizes = batch["tokens"].map(len).to_numpy(np.int64)
            before = np.cumsum(sizes) - sizes
            first = (batch["conv"] != batch["conv"].shift()).to_numpy()
            first[:1] = batch["conv"].iloc[:1] != current
            opened = np.maximum.accumulate(np.where(first, np.arange(len(batch)), -1))
            batch["start"] = before - np.where(opened >= 0, before[opened], -offset)
            if len(batch):
                current, offset = batch["conv"].iloc[-1], int(batch["start"].iloc[-1] + sizes[-1])
            yield batch[["conv", "role", "tokens", "start", "loss_from", "loss_to"]]

    encoded = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), F.col("turn").cast("string").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).mapInPandas(encode, "conv string, turn string, role string, tokens array<int>, loss_from int, loss_to int")
    placed = (encoded.repartition("conv").sortWithinPartitions("conv", F.col("turn").cast("long"), "role", "tokens")
              .mapInPandas(place, "conv string, role string, tokens array<int>, start long, loss_from int, loss_to int"))
    conv_id = F.when(F.col("conv") != "", F.col("conv")).cast(turns.schema["conv_id"].dataType)
    return placed.select(conv_id.alias("conv_id"), "role", "tokens", "start", "loss_from", "loss_to")


def read_back(formatted: DataFrame, ranks: bytes) -> DataFrame:
    """Decode formatted conversations: one row of counts and digests per conversation.

    Reads the result of :func:`format_conversations` as it comes, before any
    step that changes the order of its rows.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(ranks)
    columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = encoding(shared.value).decode
        start, end = reserved_ids(shared.value)
        current, state = None, None

        def closed() -> list[tuple]:
            return [] if state is None else [(current or None, state[0], state[1].hexdigest(), state[2],
                                              state[3].hexdigest(), state[4])]

        for batch in batches:
            rows = []
            for conv, tokens, low, high in zip(batch["conv"], batch["tokens"], batch["loss_from"], batch["loss_to"]):
                if state is None or conv != current:
                    rows += closed()
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                opened, ended = (int(np.flatnonzero(tokens == mark)[0]) for mark in (start, end))
                body, rest = decode(tokens[opened + 1:ended].tolist()), decode(tokens[ended + 1:].tolist())
                role, text = map(unescape, body.split("\n", 1))
                role = unescape_role(role)
                learned = unescape(decode(tokens[low:high].tolist()))
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode("utf-8"))
                state[2] += len(learned)
                state[3].update(learned.encode("utf-8"))
                state[4] += len(START) + len(body) + len(END) + len(rest)
            yield pd.DataFrame(rows, columns=columns)
        yield pd.DataFrame(closed(), columns=columns)

    found = formatted.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "tokens",
                             "loss_from", "loss_to").mapInPandas(
        digest, "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.select(F.col("conv").cast(formatted.schema["conv_id"].dataType).alias("conv_id"), *columns[1:])
