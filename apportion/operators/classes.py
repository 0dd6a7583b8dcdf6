"""Equal-interval map classes with round edges.

A choropleth shades each area by the class of its value.  The classes have a
"nice" width: with ``cell = (max - min) / n`` and ``b = 10^floor(log10(cell))``
the step is ``b``, ``2b``, ``5b`` or ``10b`` as ``cell / b`` is at most 1.4,
2.8, 7 or more, and both ends extend to multiples of the step.  Each class is
closed on the left; the top edge belongs to the last class.  A single
distinct value forms one class ``[v, v]``; null and non-finite values get no
class.

The class parameters are computed once, in a one-row table from a global
aggregate, and attached to every row as one struct-valued scalar subquery:
Spark runs it once and inlines the result, with no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cell-to-base ratios at which the step grows from b to 2b, 5b and 10b.
STEP_LIMITS = (1.4, 2.8, 7.0)


def _finite(column: str):
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def class_parameters(df: DataFrame, measure: str, n: int = 5) -> DataFrame:
    """One row: ``lo``, ``step``, ``classes`` and the min and max finite values."""
    stats = df.agg(F.min(_finite(measure)).alias("min_v"), F.max(_finite(measure)).alias("max_v"))
    cell = (F.col("max_v") - F.col("min_v")) / F.lit(float(n))
    with_cell = stats.withColumn("cell", F.when(cell > 0, cell))
    with_base = with_cell.withColumn(
        "base", F.pow(F.lit(10.0), F.floor(F.log10("cell")).cast("double")))
    r = F.col("cell") / F.col("base")
    with_step = with_base.withColumn(
        "step", F.when(r <= STEP_LIMITS[0], F.col("base"))
                 .when(r <= STEP_LIMITS[1], F.col("base") * 2.0)
                 .when(r <= STEP_LIMITS[2], F.col("base") * 5.0)
                 .otherwise(F.col("base") * 10.0))
    bounded = with_step.withColumns({
        "lo": F.floor(F.col("min_v") / F.col("step")).cast("double") * F.col("step"),
        "hi": F.ceil(F.col("max_v") / F.col("step")).cast("double") * F.col("step"),
    })
    return bounded.withColumn(
        "classes", F.round((F.col("hi") - F.col("lo")) / F.col("step")).cast("int")
    ).select("min_v", "max_v", "lo", "step", "classes")


def value_classes(df: DataFrame, measure: str, n: int = 5, index_name: str = "class_index",
                  lower_name: str = "class_lower", upper_name: str = "class_upper") -> DataFrame:
    """Add class index (from 1) and class edges of ``measure`` to each row."""
    params = class_parameters(df, measure, n)
    packed = params.select(F.struct(*params.columns).alias("p")).scalar()
    with_params = df.withColumn("__p", packed)
    lo, step = F.col("__p.lo"), F.col("__p.step")
    v = _finite(measure)
    k = F.least(F.greatest(F.floor((v - lo) / step).cast("int") + 1, F.lit(1)), F.col("__p.classes"))
    single = F.col("__p.min_v") == F.col("__p.max_v")
    none_i = F.lit(None).cast("int")
    none_d = F.lit(None).cast("double")
    out = with_params.withColumns({
        index_name: F.when(v.isNull(), none_i).when(single, F.lit(1)).otherwise(k),
        lower_name: F.when(v.isNull(), none_d).when(single, v)
                     .otherwise(lo + (k - 1).cast("double") * step),
        upper_name: F.when(v.isNull(), none_d).when(single, v)
                     .otherwise(lo + k.cast("double") * step),
    })
    return out.select(*df.columns, index_name, lower_name, upper_name)
