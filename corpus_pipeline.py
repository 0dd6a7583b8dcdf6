"""From raw documents to training batches.

Stages, in order: documents of low quality go, one document of each group of
near-duplicates stays, documents that hold benchmark items go, live-looking
secrets are masked, and what is left is packed into padded batches.  Every
stage is saved before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.llm.common import staged
from apportion.llm.decontamination import drop_contaminated
from apportion.llm.near_duplicates import drop_near_duplicates
from apportion.llm.packing import pack
from apportion.llm.quality import score_quality, train_quality
from apportion.llm.secret_scan import mask_secrets
from apportion.llm.tokens import read_ranks
from apportion.sources.tables import read_table

# A document with a lower probability of being good is rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose quality score reaches LEAST_QUALITY.

    Null and empty texts are scored like others; repeated rows share one fate.
    """
    model = train_quality(docs, read_table(spark, base_dir, "labels"))
    return score_quality(docs, model, out_col="_quality").where(f"_quality >= {LEAST_QUALITY}").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles.

    Null and empty texts and rows without an id stay; rows that repeat an id share one fate.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item.

    Null and empty texts and rows without an id stay; if one of the rows that repeat an id holds an item, all go.
    """
    return drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with live-looking secrets masked in their texts.

    Null texts stay null; every row is judged by its own text.
    """
    return mask_secrets(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences of all documents, dealt into padded batches.

    Null and empty texts have no tokens and no row; repeated rows are packed each.
    """
    return pack(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", remove_benchmark_items),
    ("secret scan", mask_live_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
