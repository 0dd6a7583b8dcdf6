"""Secrets in documents, judged by who else has them.

Each document is searched for assigned secrets, cloud access keys and long hex
runs, and for long mixed runs of letters and digits that might be a secret
without its name.  The hashes of all candidates are counted over the whole
corpus by distinct owners: a value that many owners have is a copied example,
one that a single owner has looks live.  A nameless run counts as a secret
only if somewhere in the corpus the same value is assigned to a secret's name.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from apportion.llm.common import staged
from apportion.sources.tables import read_table

KINDS = ("assign", "access", "hex", "bare")
MASK = "[SECRET]"

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_BARE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")

_SPANS = ArrayType(StructType([StructField("start", IntegerType()), StructField("kind", IntegerType()),
                               StructField("end", IntegerType()), StructField("value", LongType())]))


def candidates(text: str | None) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, hash of the secret value) of every candidate, in order.

    Positions count code points; ``kind`` indexes KINDS.  Within a kind,
    matches are leftmost and do not overlap.
    """
    text = text or ""
    found = [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    named = {(end - len(value), end) for _, _, end, value in found}
    found += [(m.start(), 3, m.end(), m[0]) for m in _BARE.finditer(text)
              if m.span() not in named and re.search(r"\d", m[0]) and re.search(r"[A-Za-z]", m[0])]
    return [(start, kind, end, xxhash.xxh3_64_intdigest(value) - 2**63) for start, kind, end, value in sorted(found)]


@F.pandas_udf(_SPANS)
def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([candidates(text) for text in texts])


def _digest_text(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, common_owners: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """Secrets of every document, one row per input row.

    Returns ``id_col`` and ``secrets``, an array of (start, kind, end, value,
    owners, live) in order of position; ``value`` is a hash, ``owners`` the
    number of distinct owners whose documents hold it, and ``live`` is true
    below ``common_owners``.  A null or empty text has no secrets.  All rows
    without an owner count as one owner.  Rows that repeat an id are judged
    each by its own text.  Other columns are ignored.
    """
    found = staged(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(owner_col).cast("string"), F.lit(""))
                               .alias("owner"), _candidates(F.col(text_col)).alias("spans")), "secret-candidates")
    values = found.select("id", "owner", F.explode("spans").alias("span")).select("id", "owner", "span.value", "span.kind")
    owners = (values.groupBy("value", "owner").agg(F.min("kind").alias("kind")).groupBy("value")
              .agg(F.count("*").alias("owners"), (F.min("kind") < 3).alias("named")).where("named").drop("named"))
    judged = (values.groupBy("id", "value").agg(F.lit(1).alias("one")).join(owners, "value").groupBy("id")
              .agg(F.map_from_entries(F.collect_list(F.struct("value", "owners"))).alias("known")))
    named = found.join(judged.withColumnRenamed("id", "judged_id"), F.col("id").eqNullSafe(F.col("judged_id")), "left")
    spans = F.transform(
        F.filter("spans", lambda s: F.map_contains_key("known", s["value"])),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                           s["value"].alias("value"), F.element_at("known", s["value"]).alias("owners"),
                           (F.element_at("known", s["value"]) < common_owners).alias("live")))
    return named.select(F.col("id").alias(id_col), spans.alias("secrets"))


def mask_secrets(docs: DataFrame, common_owners: int = 3, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``[SECRET]`` in the text.

    Widely copied examples stay.  Every row and column stays, and texts
    without live secrets are unchanged.
    """
    live = (find_secrets(docs, common_owners, id_col, text_col, owner_col)
            .select(F.col(id_col).alias("_secret_id"), F.explode("secrets").alias("s")).where("s.live")
            .groupBy("_secret_id").agg(F.collect_set("s.value").alias("_secret_values")))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, values: pd.Series) -> pd.Series:
        out = []
        for text, live_values in zip(texts, values):
            if text and live_values is not None:
                chosen, parts, at = set(live_values), [], 0
                for start, _, end, value in candidates(text):
                    if value in chosen and end > at:
                        parts += [text[at:max(start, at)], MASK if start >= at else ""]
                        at = end
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = docs.join(live, F.col(id_col).eqNullSafe(F.col("_secret_id")), "left")
    return joined.select(*[masked(F.col(c), "_secret_values").alias(c) if c == text_col else F.col(c)
                           for c in docs.columns])


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all positions, and how many look live."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_digest_text(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        _digest_text(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.transform("secrets", lambda s: s["owners"]).alias("owners"))
