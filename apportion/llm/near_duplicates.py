"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once.  The hash range is cut
into bins, the smallest hash of each bin is the signature, and an empty bin
borrows from a bin that a fixed random probe order picks (optimal
densification).  Runs of signature values form bands; documents that agree on
a band share a bucket.  Every bucket is searched as stars: each member is
compared only with a fixed number of hubs, the member that meets the most
documents over all buckets and some drawn at random, so the pairs grow with the
members and not with their square.  A pair becomes a link only when the full
shingle sets are similar enough; linked documents form components.

Two similar documents may both differ from all hubs.  The members of buckets
that still hold several components are therefore joined on their rarest
shingles: sets that overlap enough must share one of these, whereas the words
of a common template are not among them.

Documents with equal shingle sets are one node from the start, so thousands
of exact copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.common import mixed, shingle_set, staged
from apportion.sources.tables import read_table

BINS = 128
# A pair at the bar shares no bucket with at most this probability.
MISSED = 1e-6
# Random draws make the same member a hub in all buckets that a group shares.
DRAWN_HUBS = 5
# The low bits of a shingle select the counter of the documents that hold it.
COUNTER_BITS = 20
# Slots of 64 marks in the bitmap of the ids whose texts are needed; a few megabytes.
ID_SLOTS = 1 << 18
# Pairs from the stars whose signatures agree on a share of bins this far below
# the bar are left to the join on rare shingles.
SLACK_PERCENT = 25
# Bytes of the parity bitmap of a shingle set.
PARITY_BYTES = 256

# Start of each bin in the 64-bit hash range, and for each bin the order in
# which it probes the others when it is empty.
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) * np.uint64(2**64 // BINS)
_PROBES = np.random.default_rng(20).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Densified one-permutation signature of a sorted, non-empty hash set."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    values = np.where(filled, shingles[np.minimum(first, len(shingles) - 1)], np.uint64(0))
    if not filled.all():
        source = _PROBES[np.arange(BINS), filled[_PROBES].argmax(axis=1)]
        values = np.where(filled, values, values[source])
    return values


def band_rows(percent: int) -> int:
    """Signature values in a band: as many as still bring nearly all pairs at the bar together."""
    equal = percent / 100
    return next(rows for rows in (8, 4, 2, 1) if rows == 1 or (1 - equal**rows) ** (BINS // rows) <= MISSED)


def band_keys(values: np.ndarray, size: int) -> np.ndarray:
    """One bucket key per band of ``size`` values of a signature."""
    rows = values.reshape(-1, size)
    key = np.arange(len(rows), dtype=np.uint64)
    for k in range(size):
        key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def parity(shingles: np.ndarray) -> bytes:
    """Bitmap with each bit flipped once by every shingle that falls on it.

    Shingles that two sets share cancel out, so their bitmaps never differ in
    more bits than the sets differ in shingles.
    """
    bits = np.bincount((mixed(shingles) % np.uint64(8 * PARITY_BYTES)).astype(np.int64), minlength=8 * PARITY_BYTES)
    return np.packbits((bits & 1).astype(np.uint8)).tobytes()


def _fingerprints(words: int, percent: int):
    size = band_rows(percent)

    @F.pandas_udf("n_shingles long, content binary, bands array<long>, sketch binary, parity binary")
    def fingerprint(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, words)
            if len(shingles):
                values = signature(shingles)
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(values, size),
                             values.astype(np.uint8).tobytes(), parity(shingles)))
            else:
                rows.append((0, None, None, None, None))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "bands", "sketch", "parity"])

    return fingerprint


def _promising(percent: int):
    @F.pandas_udf("boolean")
    def promising(hubs: pd.Series, members: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, BINS) for side in (hubs, members))
        return pd.Series(100 * (a == b).sum(axis=1) >= (percent - SLACK_PERCENT) * BINS)

    return promising


def _possible(percent: int):
    """Whether two sets can be similar enough by their sizes and parity bitmaps; never wrong about a similar pair."""
    @F.pandas_udf("boolean")
    def possible(hubs: pd.Series, members: pd.Series, sizes: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, PARITY_BYTES) for side in (hubs, members))
        differing = np.bitwise_count(a ^ b).sum(axis=1, dtype=np.int64)
        return pd.Series((100 + percent) * differing <= (100 - percent) * sizes.to_numpy())

    return possible


def _similar(words: int, percent: int):
    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hub_text, hub = None, None
        for hubs, members in batches:
            out = []
            for a, b in zip(hubs, members):
                if a != hub_text:
                    hub_text, hub = a, shingle_set(a, words)
                other = shingle_set(b, words)
                both = len(np.intersect1d(hub, other, assume_unique=True))
                out.append(100 * both >= percent * (len(hub) + len(other) - both))
            yield pd.Series(out, dtype=bool)

    return similar


def bucket_members(nodes: DataFrame) -> DataFrame:
    """One row per node and bucket shared with other nodes.

    ``reach`` is the summed size of the buckets a node lies in.
    """
    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = staged(buckets.join(sizes, "bucket"), "dedup-buckets")
    return shared.drop("size").join(shared.groupBy("node").agg(F.sum("size").alias("reach")), "node")


def star_edges(members: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (hub, node): the hubs of each bucket with its other members.

    Left out are pairs whose numbers of shingles alone rule out the similarity.
    """
    ranks = [F.col("reach"), *(F.xxhash64("node", F.lit(draw)) for draw in range(DRAWN_HUBS))]
    hubs = members.groupBy("bucket").agg(F.array_distinct(F.array(*(
        F.max_by(F.struct(F.col("node").alias("hub"), F.col("n_shingles").alias("hub_shingles")), F.struct(rank, "node"))
        for rank in ranks))).alias("hubs")).select("bucket", F.inline("hubs"))
    return (members.join(hubs, "bucket").where("node != hub")
            .where(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles"))
            .select("hub", "node").distinct())


def unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Nodes, with their components, of the buckets that hold several components."""
    placed = (members.select("node", "bucket").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(several.where("low != high"), "bucket", "left_semi").select("node", "component").distinct()


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` (id, text) without most rows whose id is not among the first column of ``ids``.

    A bitmap of fixed size, marked by the hashes of the ids, goes to every
    task, so only texts that a following join needs are shuffled.  It never
    leaves out an id that is needed.
    """
    slot, bit = (f"pmod(xxhash64(id), {ID_SLOTS})", "cast(pmod(xxhash64(id, 1), 64) as int)")
    marked = ids.toDF("id").selectExpr(f"{slot} as slot", f"shiftleft(1L, {bit}) as mark").groupBy("slot").agg(F.bit_or("mark").alias("marks"))
    return (texts.withColumn("slot", F.expr(slot)).join(F.broadcast(marked), "slot")
            .where(F.expr(f"getbit(marks, {bit}) = 1")).select("id", "text"))


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """Counters of fixed number: how many texts hold a shingle, or more where shingles share a counter."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _counter(shingle_set(text, words)), 1)
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": filled, "texts": counts[filled]})

    summed = (texts.select("text").mapInPandas(count, "counter int, texts long")
              .groupBy("counter").agg(F.sum("texts").alias("texts")).toArrow())
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[summed["counter"].to_numpy()] = summed["texts"].to_numpy()
    return counts


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64((1 << COUNTER_BITS) - 1)).astype(np.int64)


def rare_shingle_edges(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Every pair (hub, node) of different components that can be similar enough.

    ``texts`` holds node, component and text.  With shingles in one order for
    all texts, rarest first, two sets that overlap in m shingles share one among
    the first n - m + 1 of each.  The smaller set of a similar pair overlaps in a
    larger part of itself than the other, so fewer of its shingles count.
    """
    counts = shingle_counts(texts, words)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, at, sizes, rest, as_smaller = [], [], [], [], []
            for row, text in enumerate(batch["text"]):
                shingles = shingle_set(text, words)
                n, held = len(shingles), counts[_counter(shingles)]
                larger, smaller = n + 1 + -percent * n // 100, n + 1 + -2 * percent * n // (100 + percent)
                first = np.lexsort((shingles, held))[:larger]
                # A shingle that no other text holds joins nothing.
                place = np.flatnonzero(held[first] > 1)
                found.append(shingles[first[place]].view(np.int64))
                at.append(np.full(len(place), row))
                sizes.append(np.full(len(place), n))
                rest.append(n - place)
                as_smaller.append(place < smaller)
            if found:
                rows = np.concatenate(at)
                yield pd.DataFrame({"shingle": np.concatenate(found), "node": batch["node"].to_numpy()[rows],
                                    "component": batch["component"].to_numpy()[rows], "size": np.concatenate(sizes),
                                    "rest": np.concatenate(rest), "as_smaller": np.concatenate(as_smaller)})

    rows = staged(texts.mapInPandas(rarest, "shingle long, node long, component long, size int, rest int, as_smaller boolean"),
                  "dedup-shingles")
    smaller = rows.where("as_smaller").select("shingle", F.col("node").alias("hub"), F.col("component").alias("hub_component"),
                                              F.col("size").alias("hub_size"), F.col("rest").alias("hub_rest"))
    # The first shingle that both hold leaves room for all the others they share.
    return (rows.join(smaller, "shingle").where("component != hub_component and (hub_size < size or hub_size = size and hub < node)")
            .where((100 + percent) * F.least("rest", "hub_rest") >= percent * (F.col("size") + F.col("hub_size")))
            .select("hub", "node").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; component is the smallest node.

    Alternates the large-star and small-star steps: each points neighbours at
    the smallest node seen nearby, until every node points at its component.
    """
    edges = staged(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = staged(low.select("a", F.col("low").alias("b")).union(small).distinct(), "components")
        pending = edges.select(F.col("b").alias("a")).join(edges, "a", "left_semi").union(
            edges.groupBy("a").count().where("count > 1").select("a"))
        if pending.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near-duplicates of every document.

    Returns ``id_col``, ``n_shingles``, ``component_id`` and ``kept``, one row
    per input row.  Two documents are linked when their sets of ``words``-word
    shingles have a Jaccard similarity of at least ``percent`` per cent.
    ``component_id`` is the smallest id that links reach; the document with
    that id is kept.

    A null, empty or blank text has no shingles and is linked with nothing.
    Rows without an id are linked with nothing, have no component and are
    kept.  Rows that repeat an id share one fate.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = staged(rows.select("id", _fingerprints(words, percent)("text").alias("p")).select("id", "p.*"), "dedup-prints")
    known = prints.where("content is not null and id is not null")
    nodes = known.groupBy("content").agg(F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                                         F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
                                         F.first("parity").alias("parity"))
    sketches = staged(nodes.select("node", "n_shingles", "sketch", "parity"), "dedup-sketches")
    texts = rows.where("id is not null")

    def similar_pairs(edges: DataFrame, likely: Column, sketch: str) -> DataFrame:
        own = sketches.select("node", F.col("n_shingles").alias("own_size"), F.col(sketch).alias("own"))
        other = sketches.select(F.col("node").alias("hub"), F.col("n_shingles").alias("hub_size"), F.col(sketch).alias("other"))
        # Saved, so that its size is known and only the texts it needs are shuffled.
        chosen = staged(edges.join(own, "node").join(other, "hub").where(likely).select("hub", "node"), "dedup-pairs")
        pairs = (chosen.join(texts_of(texts, chosen.select("node")).toDF("node", "member_text"), "node")
                 .join(texts_of(texts, chosen.select("hub")).toDF("hub", "hub_text"), "hub"))
        return pairs.where(_similar(words, percent)("hub_text", "member_text")).select(
            F.col("hub").alias("a"), F.col("node").alias("b"))

    members = staged(bucket_members(nodes), "dedup-members")
    links = staged(similar_pairs(star_edges(members, percent), _promising(percent)("other", "own"), "sketch"), "dedup-links")
    left = staged(unsettled(members, connected_components(links)), "dedup-left")
    left_texts = staged(texts_of(texts, left.select("node")).toDF("node", "text").join(left, "node"), "dedup-texts")
    rest = similar_pairs(rare_shingle_edges(left_texts, words, percent),
                         _possible(percent)("other", "own", F.col("own_size") + F.col("hub_size")), "parity")
    components = connected_components(links.union(rest))
    classes = (known.groupBy("content").agg(F.min("id").alias("node")).join(components, "node", "left")
               .select("content", F.coalesce("component", "node").alias("component")))
    found = prints.join(classes, "content", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate component left."""
    dropped = link_near_duplicates(docs, words, percent, id_col, text_col).where("not kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose two-word shingles overlap by 80 per cent or more."""
    return link_near_duplicates(read_table(spark, base_dir, "documents"), words=2)
