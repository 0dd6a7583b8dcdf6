"""Recipient name resolution: one organisation for many spellings.

The same organisation appears as ``Acme Health, Inc.``, ``ACME HEALTH INC``
and ``Acme Health``.  A resolution key upper-cases the name, spells ``&`` as
``AND``, turns punctuation into spaces, drops a leading ``THE`` and trailing
legal-form words, and collapses spaces.  Names with the same key are one
organisation; its display name is the spelling used on the most award rows
(ties to the smallest text).

Everything is built-in expressions and partial aggregations: award rows are
first reduced to one row per spelling, the key is computed on those, and the
display name is chosen with ``min_by`` inside the aggregation rather than by
sorting a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.plans.awards import cleaned_awards

# Legal-form words dropped from the end of an organisation name.  CO and PA
# are not among them: they also stand for a county, Colorado and Pennsylvania.
LEGAL_FORMS = ("INC", "INCORPORATED", "LLC", "LLP", "LP", "PLLC", "PC", "LTD",
               "LIMITED", "CORP", "CORPORATION", "COMPANY")


def organisation_key(name: Column | str) -> Column:
    """Resolution key of a recipient name; null stays null.

    A name without letters or digits is its own key.
    """
    c = F.col(name) if isinstance(name, str) else name
    s = F.upper(c)
    s = F.regexp_replace(s, "&", " AND ")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}]+", " ")
    s = F.regexp_replace(s, r"^\s+|\s+$", "")
    s = F.regexp_replace(s, r"^THE\s+", "")
    forms = "|".join(LEGAL_FORMS)
    s = F.regexp_replace(s, rf"(\s+({forms}))+$", "")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.when(s != "", s).otherwise(c)


def resolve_recipients(awards: DataFrame, name: str = "recipient_name",
                       amount: str = "award_amount") -> DataFrame:
    """One row per recipient spelling with its organisation.

    Columns: the spelling, its records and dollars, the organisation key,
    display name, number of spellings, records and dollars of the whole
    organisation.  Dollar totals skip missing amounts.
    """
    # Totals per spelling first; the key is then computed once per spelling.
    variants = (awards.where(F.col(name).isNotNull())
                .groupBy(name)
                .agg(F.count(F.lit(1)).alias("name_records"),
                     F.sum(amount).alias("name_dollars"))
                .withColumn("organisation_key", organisation_key(name)))
    orgs = variants.groupBy("organisation_key").agg(
        F.min_by(F.col(name), F.struct(-F.col("name_records"), F.col(name))).alias("organisation"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("name_records").alias("organisation_records"),
        F.sum("name_dollars").alias("organisation_dollars"))
    joined = variants.alias("v").join(
        orgs.alias("o"), F.col("v.organisation_key").eqNullSafe(F.col("o.organisation_key")))
    return joined.select(
        F.col(f"v.{name}"), "v.name_records", "v.name_dollars", "v.organisation_key",
        "o.organisation", "o.spellings", "o.organisation_records", "o.organisation_dollars")


def recipient_name_resolution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation of every recipient spelling in the cleaned awards."""
    return resolve_recipients(cleaned_awards(spark, base_dir))
