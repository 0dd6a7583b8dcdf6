"""Group totals, frequency tables and shares of a total.

Totals follow spreadsheet rules by default: a group with any missing amount
has a missing total, so an unparsed dollar value is visible in the report
instead of silently lowering a sum.  ``skip_nulls=True`` gives Spark's usual
behaviour.  Every aggregation here is a plain ``groupBy().agg()``; Spark plans
it as a partial aggregation before the shuffle and a final one after it, so a
key holding a large share of the rows costs one pre-aggregated row per map
task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str, skip_nulls: bool = False) -> Column:
    """Sum of a column; null if any value in the group is null (unless skipped)."""
    c = _col(c)
    if skip_nulls:
        return F.sum(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def order_by_total(df: DataFrame, total: str, keys: Sequence[str]) -> DataFrame:
    """Largest total first, missing totals last, ties broken by the keys."""
    return df.orderBy(F.col(total).desc_nulls_last(),
                      *[F.col(k).asc_nulls_last() for k in keys])


def breakdown(df: DataFrame, keys: Sequence[str], amount: str = "award_amount",
              count_name: str | None = "num_records", total_name: str = "total_dollars",
              skip_nulls: bool = False, sort: bool = True) -> DataFrame:
    """Row count and total by keys, largest total first.

    Null keys form their own group.  ``count_name=None`` leaves out the count.
    """
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    aggs.append(strict_sum(amount, skip_nulls).alias(total_name))
    out = df.groupBy(*keys).agg(*aggs)
    return order_by_total(out, total_name, keys) if sort else out


def with_share(df: DataFrame, value: str, share_name: str = "pct") -> DataFrame:
    """Add each row's percentage of the column total.

    The total is one scalar subquery over ``df`` (missing if any value is),
    evaluated once and inlined as a literal, so no window over the whole
    table and no join is needed.  The subquery keeps every column of ``df``
    referenced, so its plan is identical to the main one and Spark reuses the
    main aggregation's shuffle instead of computing ``df`` twice.
    Percentages are computed in doubles as ``100 * value / total``.
    """
    kept = [F.max(c).alias(c) for c in df.columns if c != value]
    summary = df.agg(F.struct(strict_sum(value).alias("total"), *kept).alias("s"))
    total = summary.scalar().getField("total")
    pct = F.try_divide(F.lit(100.0) * F.col(value).cast("double"), total.cast("double"))
    return df.withColumn(share_name, pct)


def share_breakdown(df: DataFrame, keys: Sequence[str], amount: str = "award_amount",
                    count_name: str | None = "num_records",
                    total_name: str = "total_dollars", share_name: str = "pct") -> DataFrame:
    """:func:`breakdown` plus each group's share of the overall total."""
    return with_share(breakdown(df, keys, amount, count_name, total_name),
                      total_name, share_name)


def value_counts(df: DataFrame, key: str, count_name: str = "n") -> DataFrame:
    """Frequency table ordered by key (missing key last)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .orderBy(F.col(key).asc_nulls_last()))


def flagged_share(df: DataFrame, flag: Column, flag_name: str, amount: str = "award_amount",
                  total_name: str = "sumtotal", share_name: str = "pct") -> DataFrame:
    """Split a total between flagged rows and the rest, with shares.

    One row per flag value present; a null flag is its own row.
    """
    grouped = (df.withColumn(flag_name, flag)
               .groupBy(flag_name).agg(strict_sum(amount).alias(total_name)))
    return with_share(grouped, total_name, share_name).orderBy(F.col(flag_name).asc_nulls_last())


def concentration_by(df: DataFrame, group: str, member: str, amount: str = "award_amount",
                     count_name: str = "members", total_name: str = "total_dollars") -> DataFrame:
    """How concentrated each group's amount is among its members.

    Members are compared exactly (a missing value is one member) and count
    when their net amount, missing amounts skipped, is positive.  Per group:
    the number of such members, their total, the largest member's share and
    the Herfindahl index (the sum of squared shares: 1 when one member gets
    everything, 1/n for n equal ones).  Two grouped aggregations, each
    pre-aggregated on the map side, so a group or member holding most rows
    reaches each shuffle as one row per task.
    """
    per_member = (df.groupBy(group, member).agg(F.sum(amount).alias("__net"))
                  .where(F.col("__net") > 0))
    d = F.col("__net").cast("double")
    per_group = per_member.groupBy(group).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum("__net").alias(total_name),
        F.max(d).alias("__top"),
        F.sum(d * d).alias("__squares"))
    whole = F.col(total_name).cast("double")
    return per_group.select(
        group, count_name, total_name,
        (F.col("__top") / whole).alias("top_share"),
        (F.col("__squares") / (whole * whole)).alias("hhi"))
