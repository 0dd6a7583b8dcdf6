"""Descending ranks with gaps: 1 + the number of rows with a larger value.

Ties share the lowest rank and leave a gap; Infinity ranks first; null and NaN
get no rank.  Two plans compute the same numbers:

* :func:`rank_descending` uses Spark's ``rank()`` window.  Without
  ``partition_by`` the window runs in one task, so it is meant for tables
  whose size is bounded by the number of jurisdictions (scorecards rank at
  most one row per state) or for partitions of such a size.
* :func:`rank_descending_distributed` never gathers a table into one task.
  It counts rows per distinct value, deals the values to range partitions,
  takes running counts within each and adds the counts of all larger ones.
  A value held by a third of all rows is one pre-aggregated row, and the
  partitions are balanced by distinct values.
  Use it for tables that grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apportion.session import new_run_dir
from apportion.sources.tables import read_stage, write_stage

# A value on more than one in this many rows is joined by broadcast.
HEAVY_SHARE = 1000


def rankable(df: DataFrame, column: str) -> Column:
    """The column with NaN turned into null, so it takes no rank."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def rank_descending(df: DataFrame, specs: Mapping[str, str],
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Add one ``bigint`` rank column per ``{output: value column}`` pair."""
    ranks = {}
    for out, column in specs.items():
        v = rankable(df, column)
        w = Window.partitionBy(*partition_by).orderBy(v.desc_nulls_last())
        ranks[out] = F.when(v.isNotNull(), F.rank().over(w)).cast("bigint")
    return df.withColumns(ranks)


def with_value_ranks(rows: DataFrame, folder: str, value: str = "value") -> DataFrame:
    """Rows of (``metric``, ``value``, ...) with the ``rank`` of their value within the metric and its ``ties``.

    ``rows`` may carry a column ``n``, the number of equal rows that each one
    stands for.  ``folder`` is a new folder for the saved counts.  Values are
    doubles, neither null nor NaN.
    """
    spark = rows.sparkSession
    n = F.sum("n") if "n" in rows.columns else F.count(F.lit(1))

    # Rows per distinct value (partial aggregation absorbs hot values); a
    # bucket is one range partition of the values.
    counts = read_stage(spark, write_stage(
        rows.groupBy("metric", F.col(value).alias("value")).agg(n.alias("ties"))
        .repartitionByRange("metric", "value").withColumn("bucket", F.spark_partition_id()), f"{folder}/counts"))

    # Rows above each value inside its bucket, and in all buckets of larger values.
    within = Window.partitionBy("metric", "bucket").orderBy(F.col("value").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("metric").orderBy(F.col("bucket").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("metric", "bucket").agg(F.sum("ties").alias("rows"))
               .withColumn("above", F.coalesce(F.sum("rows").over(before), F.lit(0))).drop("rows"))
    lookup = read_stage(spark, write_stage(
        counts.withColumn("nearer", F.coalesce(F.sum("ties").over(within), F.lit(0))).join(offsets, ["metric", "bucket"])
        .select("metric", F.col("value").alias(value), "ties",
                (F.lit(1) + F.col("above") + F.col("nearer")).cast("bigint").alias("rank")),
        f"{folder}/ranks"))

    # A value held by more than its share of rows would send them all to one
    # task of the join.  At most HEAVY_SHARE values in all are that frequent,
    # so they are broadcast and their rows stay where they are.
    total = lookup.agg(F.sum("ties")).first()[0] or 0
    heavy = F.col("ties") > F.lit(total / HEAVY_SHARE)
    frequent = lookup.where(heavy).withColumnsRenamed({"rank": "_rank", "ties": "_ties"})
    marked = rows.join(F.broadcast(frequent), ["metric", value], "left")
    found = (F.col("_rank").alias("rank"), F.col("_ties").alias("ties"))
    return (marked.where("_rank is null").select(*rows.columns).join(lookup.where(~heavy), ["metric", value])
            .select(*rows.columns, "rank", "ties")
            .union(marked.where("_rank is not null").select(*rows.columns, *found)))


def rank_correlations(pairs: DataFrame, folder: str) -> DataFrame:
    """Spearman's correlation of ``x`` and ``y`` for each ``metric``, and the number of rows, ``places``.

    Equal values share their mean rank.  Rows where either value is null or NaN
    don't count; a metric without other rows is left out.  The correlation is
    null if x or y has fewer than two distinct values.  Rows are first counted
    by their values, and no window covers more than one range of values.
    """
    spark = pairs.sparkSession
    x, y = (F.col(c).cast("double") for c in ("x", "y"))
    counted = read_stage(spark, write_stage(
        pairs.select("metric", x.alias("x"), y.alias("y")).where("x is not null and y is not null and not isnan(x) and not isnan(y)")
        .groupBy("metric", "x", "y").agg(F.count(F.lit(1)).alias("n")), f"{folder}/pairs"))
    places = F.broadcast(counted.groupBy("metric").agg(F.sum("n").alias("places")))
    ranked = counted
    for side in ("x", "y"):
        # The mean rank of ties, measured from the middle of all ranks.
        ranked = with_value_ranks(ranked, f"{folder}/{side}", side).withColumn(
            f"rank_{side}", F.col("rank") + (F.col("ties") - 1) / 2.0).drop("rank", "ties")
    middle = (F.col("places") + 1) / 2.0
    a, b = F.col("rank_x") - middle, F.col("rank_y") - middle
    sums = ranked.join(places, "metric").groupBy("metric", "places").agg(
        F.sum(a * b * F.col("n")).alias("ab"), F.sum(a * a * F.col("n")).alias("aa"), F.sum(b * b * F.col("n")).alias("bb"))
    correlation = F.col("ab") / (F.sqrt("aa") * F.sqrt("bb"))
    return sums.select("metric", "places", F.when((F.col("aa") > 0) & (F.col("bb") > 0), F.greatest(
        F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))


def rank_descending_distributed(df: DataFrame, specs: Mapping[str, str]) -> DataFrame:
    """Same result as :func:`rank_descending` without a single-task window.

    The input is checkpointed to the shared checkpoint folder first, so that
    the row ids used to put ranks back on their rows are stable if a task is
    recomputed after an executor is lost.  The counts per value are saved once
    in range order, so every later step sees the same buckets.
    """
    if not specs:
        return df
    spark = df.sparkSession
    folder = new_run_dir(spark, "ranks")
    rid = "__rid"
    base = df.withColumn(rid, F.monotonically_increasing_id()).checkpoint(eager=True)

    # Long form: one (row, metric, value) per rankable value.
    entries = [F.struct(F.lit(out).alias("metric"), rankable(base, col).cast("double").alias("value"))
               for out, col in specs.items()]
    long = (base.select(rid, F.explode(F.array(*entries)).alias("e"))
            .select(rid, "e.metric", "e.value")
            .where(F.col("value").isNotNull()))

    ranked = with_value_ranks(long, f"{folder}/values")
    wide = ranked.groupBy(rid).agg(*[
        F.max(F.when(F.col("metric") == out, F.col("rank"))).alias(out) for out in specs])
    return base.join(wide, rid, "left").drop(rid)


def rank_spread(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add ``|rank_a - rank_b|`` columns, one per ``{output: (a, b)}``."""
    return df.withColumns({out: F.abs(F.col(a) - F.col(b)).cast("bigint")
                           for out, (a, b) in pairs.items()})
