"""Map tables: state outlines with scorecard measures and map classes.

A map layer keeps the outlines of the contiguous states and DC (Alaska and
Hawaii are drawn separately), attaches the scorecard by state id with a left
join so every outline stays, and adds equal-interval classes of dollars per
case for shading.  Ranks stay as computed over all states; the classes cover
only the mapped rows.  Geometry is carried as opaque bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.operators.classes import value_classes
from apportion.operators.joins import join_boundaries
from apportion.operators.scope import keep_keys
from apportion.plans.awards import AwardSource, jurisdiction_order_frame
from apportion.plans.scorecards import fund_scorecard_frame, grant_scorecard_frame
from apportion.sources.tables import read_table

# States drawn in their own insets rather than on the contiguous map.
NON_CONTIGUOUS = ("AK", "HI")

MAP_CLASSES = 5


def map_layer_frame(boundaries: DataFrame, codes: DataFrame, scorecard: DataFrame,
                    measure: str = "dollars_percase", n: int = MAP_CLASSES) -> DataFrame:
    """Contiguous-state outlines with the scorecard attached and classes added."""
    states = jurisdiction_order_frame(codes).select("state")
    shapes = (keep_keys(boundaries, states, "STUSPS", "state")
              .where(~F.col("STUSPS").isin(*NON_CONTIGUOUS)))
    layer = join_boundaries(shapes, scorecard, "STATEFP", "geoid")
    return value_classes(layer, measure, n)


def grant_map_layer(spark: SparkSession, base_dir: str,
                    source: AwardSource | None = None) -> DataFrame:
    """Map table of the grant scorecard, classed by dollars per case."""
    return map_layer_frame(read_table(spark, base_dir, "boundaries"),
                           read_table(spark, base_dir, "codes"),
                           grant_scorecard_frame(spark, base_dir, source))


def fund_map_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map table of the fund scorecard, classed by dollars per case."""
    return map_layer_frame(read_table(spark, base_dir, "boundaries"),
                           read_table(spark, base_dir, "codes"),
                           fund_scorecard_frame(spark, base_dir))


def boundary_join_audit(spark: SparkSession, base_dir: str,
                        source: AwardSource | None = None) -> DataFrame:
    """Mapped outlines that received no grant scorecard row."""
    return (grant_map_layer(spark, base_dir, source).where(F.col("state_name").isNull())
            .select("STATEFP", "STUSPS"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _map_layer_sql(scorecard_ctes: str) -> str:
    return f"""{scorecard_ctes},
shapes AS (SELECT * FROM boundaries WHERE STUSPS IN (SELECT state FROM codes51)
           AND STUSPS NOT IN ('AK', 'HI')),
layer AS (SELECT b.*, card.* EXCLUDE (geoid) FROM shapes b LEFT JOIN card ON b.STATEFP = card.geoid),
fin AS (SELECT CASE WHEN isfinite(dollars_percase) THEN dollars_percase END AS v FROM layer),
p0 AS (SELECT min(v) AS min_v, max(v) AS max_v FROM fin),
p1 AS (SELECT *, CASE WHEN (max_v - min_v) / 5.0 > 0 THEN (max_v - min_v) / 5.0 END AS cell FROM p0),
p2 AS (SELECT *, pow(10.0, CAST(floor(log10(cell)) AS DOUBLE)) AS base FROM p1),
p3 AS (SELECT *, CASE WHEN cell / base <= 1.4 THEN base WHEN cell / base <= 2.8 THEN base * 2.0
                      WHEN cell / base <= 7.0 THEN base * 5.0 ELSE base * 10.0 END AS step FROM p2),
p4 AS (SELECT *, CAST(floor(min_v / step) AS DOUBLE) * step AS lo,
                 CAST(ceil(max_v / step) AS DOUBLE) * step AS hi FROM p3),
p AS (SELECT min_v, max_v, lo, step, CAST(round((hi - lo) / step) AS INT) AS classes FROM p4),
kk AS (SELECT layer.*, p.*, CASE WHEN isfinite(dollars_percase) THEN dollars_percase END AS v,
              least(greatest(CAST(floor((CASE WHEN isfinite(dollars_percase) THEN dollars_percase END - lo)
                                        / step) AS INT) + 1, 1), classes) AS k
       FROM layer, p)
SELECT STATEFP, STUSPS, NAME, ALAND, geometry, state_name, total_dollars, casecount, dollars_percase,
       censuspop2018, dollars_percapita, casecount_rank, dollars_percase_rank,
       rankspread_casecount_dollarspercase, pop_rank, dollars_percapita_rank,
       rankspread_population_dollarsperpop,
       CASE WHEN v IS NULL THEN NULL WHEN min_v = max_v THEN 1 ELSE k END AS class_index,
       CASE WHEN v IS NULL THEN NULL WHEN min_v = max_v THEN v ELSE lo + CAST(k - 1 AS DOUBLE) * step END AS class_lower,
       CASE WHEN v IS NULL THEN NULL WHEN min_v = max_v THEN v ELSE lo + CAST(k AS DOUBLE) * step END AS class_upper
FROM kk"""


def _layer_sqls() -> tuple[str, str]:
    from apportion.plans.scorecards import FUND_SCORECARD_CTES_SQL, GRANT_SCORECARD_CTES_SQL

    return _map_layer_sql(GRANT_SCORECARD_CTES_SQL), _map_layer_sql(FUND_SCORECARD_CTES_SQL)


GRANT_MAP_LAYER_SQL, FUND_MAP_LAYER_SQL = _layer_sqls()
BOUNDARY_JOIN_AUDIT_SQL = (f"SELECT STATEFP, STUSPS FROM ({GRANT_MAP_LAYER_SQL}) "
                           "WHERE state_name IS NULL")
