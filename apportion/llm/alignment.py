"""Alignment of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into tokens.  Where a token of each ends at
the same byte, the text falls into groups that correspond.  The arrays of
token ends are compared at the current shift between their indexes: stretches
where every token has a counterpart are jumped with steps that double as long
as both arrays agree; an irregular group is resolved by itself and changes the
shift.

A pair of tokens that share bytes is a link.  How often a pair of token ids is
linked in the whole corpus tells which id of one vocabulary stands for an id
of the other, for example to carry embeddings over to a new tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from apportion.llm.common import staged
from apportion.llm.tokens import encoding, read_ranks
from apportion.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
# A pair of ids as one number is a * PAIR_BASE + b; both vocabularies have fewer ids.
PAIR_BASE = 1 << 16
# Stands for a stretch whose bytes the piece tokenizer changes.
CHANGED = -1
# Encoded stretches of text that a task remembers before it starts afresh.
REMEMBERED = 200_000
# Bytes of text that are aligned in one go; a longer text is one by itself.
BYTES_AT_ONCE = 1_000_000
# So many of the most frequent pairs go to every task, 20 MB at most; the others are joined.
FREQUENT_PAIRS = 1 << 20

# No token of either vocabulary goes on over a space between other characters,
# so the stretches between such spaces are encoded by themselves.
_SPACES = re.compile(r"\s ")
_STRETCH_END = re.compile(r"(?<=\S) ")

_ADDED = StructType([StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()),
                     StructField("groups", StringType()), StructField("pairs", ArrayType(LongType())),
                     StructField("times", ArrayType(LongType()))])


def read_model(path: str | None = None) -> bytes:
    """Content of a piece model of half a megabyte; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def inner_tokens(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Indexes of the tokens on both sides that end inside a group, so that others of their side follow in it.

    ``a`` and ``b`` are the ends of the tokens; they rise to the same last end.
    """
    inner_a, inner_b = [], []
    i = j = 0
    while i < len(a):
        step = 8
        while i < len(a) and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        if i < len(a):
            end_a, end_b = a[i], b[j]
            while end_a != end_b:
                if end_a < end_b:
                    inner_a.append(i)
                    i += 1
                    end_a = a[i]
                else:
                    inner_b.append(j)
                    j += 1
                    end_b = b[j]
            i, j = i + 1, j + 1
    return inner_a, inner_b


class _Aligner:
    """Encodes and aligns stretches of text with both tokenizers, and puts texts together from them.

    Both sides end a token where a stretch ends, so a stretch that comes again is aligned once.
    """

    def __init__(self, ranks: bytes, model: bytes):
        self.bytes_bpe = encoding(ranks)
        self.piece_bpe = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.piece_bpe.vocab_size())
        self.pieces = [bytes([int(self.piece_bpe.id_to_piece(i)[1:-1], 16)]) if self.piece_bpe.is_byte(i)
                       else self.piece_bpe.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.a_sizes = np.array([len(token) for token in self.bytes_bpe.decode_tokens_bytes(range(self.bytes_bpe.n_vocab))])
        self.b_sizes = np.array(list(map(len, self.pieces)))
        # Every id as text with each sign that may follow it; a line break ends a stretch.
        self.n_ids = max(len(self.a_sizes), len(self.b_sizes))
        self.words = np.array([f"{i}{sign}" for sign in ",|;\n" for i in range(self.n_ids)], object)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Tokens of a and b, groups and links of each stretch, and the links' pairs end to end.
        self.sizes, self.pairs = array("q"), array("q")

    def _learn(self, stretches: list[str]) -> None:
        spaced = [" " + s for s in stretches]
        # The piece tokenizer puts a space before a text, but none before an empty one.
        b_lists = [b or [self.piece_bpe.piece_to_id("▁")] for b in self.piece_bpe.encode(stretches, num_threads=1)]
        kept = [b"".join(map(self.pieces.__getitem__, b)) == s.encode() for s, b in zip(spaced, b_lists)]
        for stretch, same in zip(stretches, kept):
            if not same:
                self.known[stretch] = CHANGED
        stretches, spaced, b_lists = (list(compress(part, kept)) for part in (stretches, spaced, b_lists))
        if not stretches:
            return
        a_lists = list(map(self.bytes_bpe.encode_ordinary, spaced))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64) for lists in (a_lists, b_lists))
        n_a, n_b = (np.fromiter(map(len, lists), np.int64) for lists in (a_lists, b_lists))
        a_ends, b_ends = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        inner_a, inner_b = (np.array(side, np.int64) for side in inner_tokens(a_ends.tolist(), b_ends.tolist()))
        a_last, b_last = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        a_last[inner_a], b_last[inner_b] = 0, 0

        # A link ends where the first of its two tokens ends.
        link_a = np.append(np.arange(len(a)), np.searchsorted(a_ends, b_ends[inner_b]))
        link_b = np.append(np.searchsorted(b_ends, a_ends), inner_b)
        order = np.argsort(link_a, kind="stable")
        stretch_of_a = np.repeat(np.arange(len(stretches)), n_a)

        # Tokens of a stand before those of b in each group.
        b_before = np.append(0, np.flatnonzero(b_last) + 1)[np.cumsum(a_last) - a_last]
        a_before = (np.flatnonzero(a_last) + 1)[np.cumsum(b_last) - b_last]
        sign = 2 * b_last
        sign[n_b.cumsum() - 1] = 3
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + b_before] = a + self.n_ids * a_last
        words[np.arange(len(b)) + a_before] = b + self.n_ids * sign

        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches))))
        self.groups += "".join(self.words[words].tolist()).split("\n")[:-1]
        self.sizes.frombytes(np.stack([n_a, n_b, np.bincount(stretch_of_a, a_last).astype(np.int64),
                                       np.bincount(stretch_of_a[link_a])], axis=1).tobytes())
        self.pairs.frombytes((a[link_a] * PAIR_BASE + b[link_b])[order].tobytes())

    def _find(self, texts: list[str | None]) -> list[list[int]]:
        """The stretches of a space and each text; none where the piece tokenizer changes bytes."""
        cut = [[] if not text else _STRETCH_END.split(text) if _SPACES.search(" " + text) else text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self._forget()
        self._learn([s for s in set(chain.from_iterable(cut)) if s not in self.known])
        found = [list(map(self.known.__getitem__, stretches)) for stretches in cut]
        return [[] if CHANGED in stretches else stretches for stretches in found]

    def __call__(self, texts: list[str | None]) -> list[pa.Array]:
        """The added columns."""
        found = self._find(texts)
        stretches = np.fromiter(chain.from_iterable(found), np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, found)))
        sizes, all_pairs = np.array(self.sizes).reshape(-1, 4), np.array(self.pairs)
        n_a, n_b, n_groups = (np.bincount(text, sizes[stretches, k], len(texts)).astype(np.int64) for k in range(3))
        counts = sizes[stretches, 3]
        first = (sizes[:, 3].cumsum() - sizes[:, 3])[stretches] - (counts.cumsum() - counts)
        links = all_pairs[np.repeat(first, counts) + np.arange(counts.sum())]
        # Pairs fit in 32 bits, so one number holds text and pair.
        keys, times = np.unique((np.repeat(text, counts) << 32) + links, return_counts=True)
        offsets = np.append(0, np.bincount(keys >> 32, minlength=len(texts)).cumsum()).astype(np.int32)
        groups = [";".join(map(self.groups.__getitem__, stretches)) for stretches in found]
        return [*map(pa.array, (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                pa.ListArray.from_arrays(offsets, keys & 0xFFFFFFFF), pa.ListArray.from_arrays(offsets, times)]


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with, instead of the text, the groups in which the tokens of both tokenizers correspond.

    ``ranks`` is the content of a rank file (side a), ``model`` of a piece
    model (side b).  A space is put before each text, as the piece tokenizer
    does.  Strings of special tokens are plain text.  Added are the numbers of
    tokens ``n_a`` and ``n_b`` and of groups ``n_groups``; ``groups``, the ids
    written as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct linked id pairs as
    a * PAIR_BASE + b, and ``times``, the number of links of each.

    Null and empty texts, and texts whose bytes the piece tokenizer changes,
    have no tokens: zeros, an empty text and empty arrays.  Repeated rows are
    treated alike, each by itself.  Columns of ``docs`` with the names of added
    ones are replaced.
    """
    others = [c for c in docs.columns if c != text_col and c not in _ADDED.names]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = _Aligner(ranks, model)
        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(len(others))), 0).to_numpy())
            start = 0
            while start < len(ends):
                stop = max(start + 1, np.searchsorted(ends, BYTES_AT_ONCE + (ends[start - 1] if start else 0)))
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *aligned(part.column(len(others)).to_pylist())],
                                                 names=[*others, *_ADDED.names])
                start = stop

    schema = StructType([*docs.select(*others).schema, *_ADDED])
    return docs.select(*others, F.col(text_col).alias("_text")).mapInArrow(align, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Links of each id pair in the whole corpus: ``pair``, ``links`` and ``best``, if no pair of its b id has more."""
    pairs = (aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
             .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links")))
    counted = staged(pairs, "token-pairs").withColumn("b_id", F.col("pair") % PAIR_BASE)
    most = counted.groupBy("b_id").agg(F.max("links").alias("most"))
    return counted.join(most, "b_id").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, row_col: str) -> DataFrame:
    """Per row of ``aligned``: ``n_links``, ``n_best`` (links of the best pairs) and ``count_sum``.

    ``row_col`` tells the rows apart.  Rows without links are left out.  The
    most frequent pairs, a fixed number, are broadcast; only what they leave
    over is shuffled by pair.
    """
    counts = staged(pair_counts(aligned), "token-pair-counts")
    frequent = staged(counts.orderBy(F.desc("links"), "pair").limit(FREQUENT_PAIRS), "frequent-token-pairs")
    links = aligned.select(row_col, F.explode(F.arrays_zip("pairs", "times")).alias("p")).select(
        row_col, F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    rare = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(
        counts.join(F.broadcast(frequent.select("pair")), "pair", "left_anti"), "pair")
    scores = [known.groupBy(row_col).agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("links")).alias("count_sum"))
        for known in (links.join(F.broadcast(frequent), "pair"), rare)]
    return scores[0].union(scores[1]).groupBy(row_col).agg(
        *(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens, groups, links and link scores of every document under both tokenizers.

    ``groups_sha256`` is the digest of the groups as text.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, read_ranks(), read_model())
    saved = staged(aligned.withColumn("row", F.monotonically_increasing_id()).withColumn(
        "groups_sha256", F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")).drop("groups"), "aligned-documents")
    scores = score_links(saved, "row")
    return saved.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
