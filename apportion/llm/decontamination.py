"""Benchmark items in documents, also with numbers, names and units changed.

Texts are reduced to templates: numbers, names and units become typed slots
and other words stay as they are.  A document that shares enough windows of
template words with a benchmark item holds that item or a re-parameterised
copy of it.  The slots decide which: every original value must have been
replaced by the same new value throughout that copy, as someone rewriting a
question would do.  Similar sentences elsewhere in the document have other
values, so each copy is judged by the windows that lie where it puts them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.common import mixed, window_hashes
from apportion.sources.tables import read_table

# Units that become a slot after a number.
UNITS = """%, mm, cm, m, km, in, inch, inches, ft, foot, feet, yard, yards, mile, miles, mg, g, kg, gram, grams,
oz, ounce, ounces, lb, lbs, pound, pounds, ton, tons, ml, l, liter, liters, litre, litres, gallon, gallons, s, sec,
second, seconds, min, minute, minutes, h, hr, hour, hours, day, days, week, weeks, month, months, year, years, mph,
kmh, dollar, dollars, cent, cents, euro, euros, degree, degrees, percent"""

WINDOW = 8
LEAST_WORDS = 5
FILTER_BITS = 24

_UNITS = frozenset(unit.strip() for unit in UNITS.replace("\n", " ").split(","))
_NAME, _ENDS, _NUMBER, _UNIT = (np.uint64(1 << k) for k in range(4))
_FLAGS = np.uint64(15)
_SLOTS = [np.uint64(k) for k in (2, 3, 4)]
_EDGES = re.compile(r"^[^\w%]+|[^\w%]+$")


class WordCodes(dict):
    """Hash of a word with flags in the low bits, remembered for frequent words."""

    def __missing__(self, word: str) -> int:
        core = _EDGES.sub("", word)
        flags = 2 * (word[-1:] in ".!?:;" or word[-2:-1] in (".", "!", "?"))
        if any(c.isdigit() for c in core):
            flags |= 4
        elif core.lower() in _UNITS:
            flags |= 8
        elif core[:1].isupper() and core[1:].islower():
            flags |= 1
        if len(self) >= 1 << 18:
            self.clear()
        code = self[word] = xxhash.xxh3_64_intdigest(core.lower()) & ~15 | flags
        return code


def template(text: str | None, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Template code and slot value of every word; the value is 0 where a word stays.

    A capitalised word is a name unless it starts the text or a sentence.
    """
    words = (text or "").split()
    code = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    ended = np.concatenate([[True], (code[:-1] & _ENDS) > 0])[:len(code)]
    counted = np.concatenate([[False], (code[:-1] & _NUMBER) > 0])[:len(code)]
    value = code & ~_FLAGS
    slot = np.select([(code & _NUMBER) > 0, ((code & _UNIT) > 0) & counted, ((code & _NAME) > 0) & ~ended], _SLOTS, np.uint64(0))
    return np.where(slot > 0, slot, value), np.where(slot > 0, value, np.uint64(0))


def template_windows(text: str | None, size: int, codes: WordCodes,
                     exact: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, hashes, slot values) of the windows in which most words are not slots.

    With ``exact``, those of all other windows, hashed with their original words:
    their templates alone would match too much.
    """
    code, value = template(text, codes)
    if len(code) < size:
        return np.empty(0, int), np.empty(0, np.uint64), np.empty((0, size), np.uint64)
    literal = np.convolve(value == 0, np.ones(size, int), "valid")
    at = np.flatnonzero((2 * literal > size) != exact)
    if exact:
        code = np.where(value > 0, value, code)
    return at, window_hashes(code, size)[at], np.lib.stride_tricks.sliding_window_view(value, size)[at]


# Words put in or left out may shift the windows of a copy by so many places.
SHIFT = WINDOW


def best_copy(place: np.ndarray, item_place: np.ndarray, new: np.ndarray, old: np.ndarray,
              least: float) -> tuple[int, int, int] | None:
    """(windows matched, slot values, changed values) of the truest copy of an item in a document, or None.

    Each match pairs a document window with an item window.  A copy is a run of
    matches with one distance between the two places, or nearly one.  Matches
    all over the document, the first of each item window, count as a copy too.
    """
    order = np.lexsort((place, place - item_place))
    place, item_place, new, old = place[order], item_place[order], new[order], old[order]
    offset = place - item_place
    starts = np.unique(offset)
    low, high = np.searchsorted(offset, starts - SHIFT), np.searchsorted(offset, starts + SHIFT, "right")
    views = [np.lexsort((place, item_place))]
    for start, a, b in zip(starts, low, high):
        if b - a >= least:
            near = np.arange(a, b)
            views += [near[offset[a:b] == start], near[np.lexsort((np.abs(offset[a:b] - start), item_place[a:b]))]]
    best = None
    for view in views:
        _, first = np.unique(item_place[view], return_index=True)
        chosen = view[first]
        if len(chosen) < least:
            continue
        held = old[chosen] != 0
        pairs = set(zip(old[chosen][held].tolist(), new[chosen][held].tolist()))
        if len(pairs) == len({a for a, _ in pairs}):
            rank = (len(chosen), -sum(a != b for a, b in pairs), len(pairs))
            best = rank if best is None else max(best, rank)
    return best and (best[0], best[2], -best[1])


def _bit(hashes: np.ndarray) -> np.ndarray:
    return mixed(hashes) >> np.uint64(64 - FILTER_BITS)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Windows of every benchmark item: size, exact, item, position, number of windows, hash, slots.

    An item without any mostly literal window has ``exact`` ones, of its original words.
    """
    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"], batch["text"]):
                size = min(WINDOW, len((text or "").split()))
                if size >= LEAST_WORDS:
                    at, hashes, slots = template_windows(text, size, codes)
                    exact = not len(at)
                    if exact:
                        at, hashes, slots = template_windows(text, size, codes, exact)
                    rows += [(size, exact, item, k, len(at), h, s) for k, h, s in
                             zip(at, hashes.view(np.int64), slots.view(np.int64))]
            yield pd.DataFrame(rows, columns=["size", "exact", "item", "item_pos", "windows", "window", "item_slots"])

    return (benchmark.select(F.col(id_col).cast("long").alias("item"), F.col(text_col).alias("text"))
            .where("item is not null and text is not null")
            .mapInPandas(windows, "size int, exact boolean, item long, item_pos int, windows int, window long, item_slots array<long>"))


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """Bit map of fixed size with the bits of all benchmark windows set."""
    @F.pandas_udf("long")
    def bit(hashes: pd.Series) -> pd.Series:
        return pd.Series(_bit(hashes.to_numpy(np.int64).view(np.uint64)).astype(np.int64))

    filled = (windows.select(bit("window").alias("bit")).groupBy(F.shiftright("bit", 3).alias("byte"))
              .agg(F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")).toPandas())
    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    table[filled["byte"].to_numpy(int)] = filled["bits"].to_numpy(int)
    return table


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    Returns ``id_col``, ``item_id``, the item's ``windows``, those ``matched``,
    ``slots`` (distinct slot values compared) and ``changed`` (those with a new
    value; 0 for an unchanged copy), all of the truest copy.  An item counts as
    found when at least ``coverage`` of its windows occur and each of its slot
    values has one counterpart throughout.  Items made mostly of numbers,
    units and names are found with their original words only.

    Items of fewer than five words are too common to be evidence and are
    never reported; null and empty texts match nothing.  Rows without an id
    cannot be reported.  Repeated items are reported each; rows that repeat an
    id count as one document.  Other columns are ignored.

    The benchmark's windows go to the tasks as a bit map of fixed size, which
    lets through the windows that may match; an exact join decides.
    """
    windows = benchmark_windows(benchmark)
    table = _filter_bits(windows)
    kinds = [tuple(row) for row in windows.select("size", "exact").distinct().collect()]

    def matching(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = WordCodes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                # Texts that share an id lie far apart.
                start = xxhash.xxh3_64_intdigest(text) >> 34 << 32
                for size, exact in kinds:
                    at, hashes, slots = template_windows(text, size, codes, exact)
                    bit = _bit(hashes)
                    maybe = np.flatnonzero(table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    rows += [(doc, size, exact, start + k, h, s) for k, h, s in zip(
                        at[maybe].tolist(), hashes[maybe].view(np.int64), slots[maybe].view(np.int64))]
            yield pd.DataFrame(rows, columns=["id", "size", "exact", "place", "window", "slots"])

    found = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .where("id is not null and text is not null")
             .mapInPandas(matching, "id long, size int, exact boolean, place long, window long, slots array<long>"))

    @F.pandas_udf("matched int, slots int, changed int")
    def copies(place: pd.Series, item_place: pd.Series, new: pd.Series, old: pd.Series, windows: pd.Series) -> pd.DataFrame:
        rows = [best_copy(p, i, n.reshape(len(p), -1), o.reshape(len(p), -1), coverage * w) or (None, None, None)
                for p, i, n, o, w in zip(place, item_place, new, old, windows)]
        return pd.DataFrame(rows, columns=["matched", "slots", "changed"], dtype="Int32")

    match = F.struct("place", F.col("item_pos").cast("long").alias("item_place"), F.col("slots").alias("new"),
                     F.col("item_slots").alias("old"))
    matches = (found.join(windows, ["size", "exact", "window"]).groupBy("id", "item", "windows")
               .agg(F.countDistinct("item_pos").alias("occurring"), F.collect_list(match).alias("m"))
               .where(F.col("occurring") >= coverage * F.col("windows")))
    judged = matches.select("id", "item", "windows", copies(
        "m.place", "m.item_place", F.flatten("m.new"), F.flatten("m.old"), "windows").alias("copy"))
    return judged.where("copy.matched is not null").select(
        F.col("id").alias(id_col), F.col("item").alias("item_id"), "windows", "copy.matched", "copy.slots", "copy.changed")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_benchmark_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
