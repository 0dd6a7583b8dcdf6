"""Supply deliveries: case counts joined to delivery sheets, and scorecards of
items delivered per person and per case.

Deliveries and case counts come from different spreadsheets, so jurisdiction
names are joined on a normalised key (lower-cased, trimmed of every kind of
white space).  The join is a left join that keeps every delivery line: a name
with several case rows gives several lines, and a null name matches a null
name, as in the source tools.  States and localities are ranked together.

Both delivery tables grow with the data, so the scorecards rank with the
distributed plan (:func:`apportion.operators.ranking.rank_descending_distributed`)
rather than a whole-table window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.arith import rate_per, ratio
from apportion.functions.text import normalize_key
from apportion.operators.columns import drop_columns, move_to_front
from apportion.operators.joins import join_on, unmatched_rows
from apportion.operators.ranking import rank_descending_distributed
from apportion.session import new_run_dir
from apportion.sources.tables import export_report, read_stage, read_table, write_stage

# Supply items of the delivery sheet: short name used in report columns,
# and the delivery column it comes from.
SUPPLY_ITEMS = {
    "n95": "n95_respirators",
    "vent": "ventilator",
    "surgical_masks": "surgical_masks",
    "face_shield": "face_shield",
    "surgical_gowns": "surgical_gowns",
    "coveralls": "coveralls",
    "gloves": "gloves",
}

# Older case count of the delivery sheet, superseded by the case-count sheet.
STALE_CASE_COLUMN = "cases_cdc_apr9"

MERGED_FRONT = ["name", "state_or_local", "casecount", "censuspop2010", "cases_per_100k"]


# --- frames ---------------------------------------------------------------

def prepare_cases_frame(case_counts: DataFrame) -> DataFrame:
    """Normalised region name and latest count, one row per sheet row."""
    return case_counts.select(normalize_key("region_2").alias("name"),
                              F.col("latest").alias("term_case_counts"))


def merge_deliveries_frame(deliveries: DataFrame, cases: DataFrame) -> DataFrame:
    """Left-join case counts to delivery lines and add cases per 100,000."""
    lines = deliveries.withColumn("name", normalize_key("name"))
    counts = cases.select("name", F.col("term_case_counts").alias("casecount"))
    joined = join_on(lines, counts, [("name", "name")], "left")
    rated = joined.withColumn("cases_per_100k", rate_per("casecount", "censuspop2010"))
    return drop_columns(move_to_front(rated, MERGED_FRONT), [STALE_CASE_COLUMN])


def merged_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lines with case counts and cases per 100,000."""
    cases = prepare_cases_frame(read_table(spark, base_dir, "case_counts"))
    return merge_deliveries_frame(read_table(spark, base_dir, "deliveries"), cases)


def unmatched_frame(merged: DataFrame) -> DataFrame:
    """Merged lines without a case count (no match, or only null counts)."""
    return unmatched_rows(merged, "casecount", keep=["name", "state_or_local"])


def supply_scorecard_frame(merged: DataFrame) -> DataFrame:
    """Respirators and ventilators per person, per case and per case rate."""
    ratios = {
        "n95_percapita": ratio("n95_respirators", "censuspop2010"),
        "n95_percase": ratio("n95_respirators", "casecount"),
        "n95_bycases100k": ratio("n95_respirators", "cases_per_100k"),
        "vent_percapita": ratio("ventilator", "censuspop2010"),
        "vent_percase": ratio("ventilator", "casecount"),
        "vent_bycases100K": ratio("ventilator", "cases_per_100k"),
    }
    scored = merged.withColumns(ratios).withColumns({
        "n95_respirators_DELIVERED": F.col("n95_respirators"),
        "ventilators_DELIVERED": F.col("ventilator"),
    })
    ranked = rank_descending_distributed(scored, {
        "cases_per_100k_rank": "cases_per_100k",
        "n95_percapita_rank": "n95_percapita",
        "n95_percase_rank": "n95_percase",
        "n95_bycases100k_rank": "n95_bycases100k",
        "vent_percapita_rank": "vent_percapita",
        "vent_percase_rank": "vent_percase",
        "vent_bycases100K_rank": "vent_bycases100K",
    })
    return ranked.select(
        "name", "casecount", "censuspop2010", "cases_per_100k", "cases_per_100k_rank",
        "n95_respirators_DELIVERED", "n95_percapita_rank", "n95_percase_rank",
        "n95_bycases100k_rank", "n95_percapita", "n95_bycases100k", "n95_percase",
        "ventilators_DELIVERED", "vent_percapita_rank", "vent_percase_rank",
        "vent_bycases100K_rank", "vent_percapita", "vent_percase", "vent_bycases100K")


def supply_rank_matrix_frame(merged: DataFrame) -> DataFrame:
    """Ranks of every item per person and per case beside the base ranks."""
    ratios = {}
    for item, column in SUPPLY_ITEMS.items():
        ratios[f"__{item}_percapita"] = ratio(column, "censuspop2010")
        ratios[f"__{item}_percase"] = ratio(column, "casecount")
    specs = {"population_rank": "censuspop2010"}
    specs.update({f"{item}_percapita_rank": f"__{item}_percapita" for item in SUPPLY_ITEMS})
    specs["totalcases_rank"] = "casecount"
    specs.update({f"{item}_percase_rank": f"__{item}_percase" for item in SUPPLY_ITEMS})
    ranked = rank_descending_distributed(merged.withColumns(ratios), specs)
    return ranked.select("name", "casecount", "censuspop2010", *specs)


# Items compared with a split of deliveries in proportion to case counts.
GAP_ITEMS = {"n95": "n95_respirators", "vent": "ventilator"}


def case_gap_frame(merged: DataFrame) -> DataFrame:
    """Units delivered against a split in proportion to case counts.

    States and localities are compared only with their own kind (the
    normalised ``state_or_local``; a missing kind is its own group).  Within
    a kind, the lines with a case count share the units delivered to them in
    proportion to their cases: ``case_share`` is a line's share of those
    cases, ``<item>_expected`` its proportional units and ``<item>_gap`` the
    units delivered above (positive) or below (negative) that.  Missing item
    values are skipped in the pools; lines without a case count keep their
    row with no share, expectation or gap.

    The merged lines and the few per-kind pools are saved first: the merge
    runs once, and Spark broadcasts the pools by their known size instead of
    shuffling all lines on a handful of kinds.
    """
    spark = merged.sparkSession
    run = new_run_dir(spark, "supply_case_gap")
    lines = read_stage(spark, write_stage(
        merged.withColumn("state_or_local", normalize_key("state_or_local")), f"{run}/lines"))
    pools = (lines.where(F.col("casecount").isNotNull())
             .groupBy("state_or_local")
             .agg(F.sum("casecount").alias("__cases"),
                  *[F.sum(column).alias(f"__{item}") for item, column in GAP_ITEMS.items()]))
    pools = read_stage(spark, write_stage(pools, f"{run}/pools"))
    joined = join_on(lines, pools, [("state_or_local", "state_or_local")], "left")
    share = F.try_divide(F.col("casecount").cast("double"), F.col("__cases").cast("double"))
    out = joined.withColumn("case_share", share)
    cols = ["name", "state_or_local", "casecount", "case_share"]
    for item, column in GAP_ITEMS.items():
        expected = F.col(f"__{item}").cast("double") * F.col("case_share")
        out = out.withColumns({f"{item}_expected": expected,
                               f"{item}_gap": F.col(column).cast("double") - expected})
        cols += [column, f"{item}_expected", f"{item}_gap"]
    return out.select(*cols)

# --- jobs -----------------------------------------------------------------

def prepare_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reduce the case sheet to name and count; save it for later jobs."""
    prepared = prepare_cases_frame(read_table(spark, base_dir, "case_counts"))
    return read_stage(spark, write_stage(prepared, new_run_dir(spark, "prepare_cases")))


def merge_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the merged delivery table and report lines left without a count."""
    run = new_run_dir(spark, "merge_deliveries")
    merged = read_stage(spark, write_stage(merged_deliveries(spark, base_dir), f"{run}/merged"))
    export_report(unmatched_frame(merged), f"{run}/unmatched_report")
    return merged


def unmatched_cases_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery lines that got no case count from the name join."""
    return unmatched_frame(merged_deliveries(spark, base_dir))


def supply_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard of respirators and ventilators, exported as a CSV report."""
    run = new_run_dir(spark, "supply_scorecard")
    card = read_stage(spark, write_stage(
        supply_scorecard_frame(merged_deliveries(spark, base_dir)), f"{run}/table"))
    export_report(card, f"{run}/report")
    return card


def supply_rank_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank matrix of all seven items, exported as a CSV report."""
    run = new_run_dir(spark, "supply_rank_matrix")
    matrix = read_stage(spark, write_stage(
        supply_rank_matrix_frame(merged_deliveries(spark, base_dir)), f"{run}/table"))
    export_report(matrix, f"{run}/report")
    return matrix


def supply_case_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Respirators and ventilators delivered above or below a case-proportional split."""
    return case_gap_frame(merged_deliveries(spark, base_dir))

def deliveries_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised delivery names held by more than one line (they multiply joins)."""
    names = read_table(spark, base_dir, "deliveries").select(normalize_key("name").alias("name"))
    return (names.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") >= 2))


def name_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw jurisdiction name of both sheets with its join key."""
    raw = (read_table(spark, base_dir, "case_counts").select(F.col("region_2").alias("raw"))
           .unionByName(read_table(spark, base_dir, "deliveries").select(F.col("name").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.withColumn("key", normalize_key("raw"))


def supply_totals_by_kind(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units of every item delivered to states and to localities.

    The scorecards rank states and localities together; this table shows how
    each item was split between the two kinds of jurisdiction.  One row per
    normalised ``state_or_local`` value (a missing kind is its own row) with
    the number of sheet lines, the 2010 population covered and the units of
    each item, missing values skipped, plus each kind's percentage of all
    units of the item.
    """
    lines = read_table(spark, base_dir, "deliveries").withColumn(
        "state_or_local", normalize_key("state_or_local"))
    sums = [F.sum(col).alias(item) for item, col in SUPPLY_ITEMS.items()]
    kinds = lines.groupBy("state_or_local").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("censuspop2010").alias("censuspop2010"), *sums)
    # All item totals in one scalar subquery; it keeps every column of
    # ``kinds`` referenced so its plan matches the main one and Spark reuses
    # the grouped shuffle.
    others = [c for c in kinds.columns if c not in SUPPLY_ITEMS]
    totals = kinds.agg(F.struct(*[F.sum(item).alias(item) for item in SUPPLY_ITEMS],
                                *[F.max(c).alias(c) for c in others])).scalar()
    shares = {f"{item}_pct": F.try_divide(F.lit(100.0) * F.col(item).cast("double"),
                                          totals.getField(item).cast("double"))
              for item in SUPPLY_ITEMS}
    return kinds.withColumns(shares).orderBy(F.col("state_or_local").asc_nulls_last())


# --- reference SQL (DuckDB, over the input tables as views) -----------------

# Unicode White_Space characters, as a regular-expression class for DuckDB.
WHITESPACE_CLASS_SQL = (r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def key_sql(column: str) -> str:
    """:func:`apportion.functions.text.normalize_key` as DuckDB SQL."""
    ws = WHITESPACE_CLASS_SQL
    return f"regexp_replace(lower({column}), '^{ws}+|{ws}+$', '', 'g')"


def ratio_sql(numerator: str, denominator: str) -> str:
    """:func:`apportion.functions.arith.ratio` as DuckDB SQL."""
    n = f"CAST({numerator} AS DOUBLE)"
    d = f"CAST({denominator} AS DOUBLE)"
    return (f"(CASE WHEN {d} = 0 THEN CASE WHEN {n} > 0 THEN 'inf'::DOUBLE "
            f"WHEN {n} < 0 THEN '-inf'::DOUBLE WHEN {n} = 0 THEN 'nan'::DOUBLE END "
            f"ELSE {n} / {d} END)")


def rank_sql(value: str, partition: str = "") -> str:
    """Descending rank with gaps; null and NaN unranked."""
    v = f"(CASE WHEN NOT isnan(CAST({value} AS DOUBLE)) THEN {value} END)"
    over = f"PARTITION BY {partition} " if partition else ""
    return (f"CAST(CASE WHEN {v} IS NOT NULL THEN rank() OVER ({over}ORDER BY {v} DESC NULLS LAST) "
            "END AS BIGINT)")


PREPARE_CASES_SQL = (f"SELECT {key_sql('region_2')} AS name, latest AS term_case_counts "
                     "FROM case_counts")

MERGE_DELIVERIES_SQL = f"""
WITH cases AS ({PREPARE_CASES_SQL}),
d AS (SELECT * REPLACE ({key_sql('name')} AS name) FROM deliveries),
j AS (SELECT d.*, c.term_case_counts AS casecount
      FROM d LEFT JOIN cases c ON d.name IS NOT DISTINCT FROM c.name)
SELECT name, state_or_local, casecount, censuspop2010,
       round({ratio_sql('CAST(casecount AS DOUBLE) * 100000.0', 'censuspop2010')}) AS cases_per_100k,
       n95_respirators, ventilator, surgical_masks, face_shield, surgical_gowns, coveralls, gloves
FROM j
"""

UNMATCHED_CASES_AUDIT_SQL = (f"SELECT name, state_or_local FROM ({MERGE_DELIVERIES_SQL}) "
                             "WHERE casecount IS NULL")

SUPPLY_SCORECARD_SQL = f"""
WITH merged AS ({MERGE_DELIVERIES_SQL}),
r AS (SELECT *,
        {ratio_sql('n95_respirators', 'censuspop2010')} AS n95_percapita,
        {ratio_sql('n95_respirators', 'casecount')} AS n95_percase,
        {ratio_sql('n95_respirators', 'cases_per_100k')} AS n95_bycases100k,
        {ratio_sql('ventilator', 'censuspop2010')} AS vent_percapita,
        {ratio_sql('ventilator', 'casecount')} AS vent_percase,
        {ratio_sql('ventilator', 'cases_per_100k')} AS vent_bycases100K
      FROM merged)
SELECT name, casecount, censuspop2010, cases_per_100k, {rank_sql('cases_per_100k')} AS cases_per_100k_rank,
       n95_respirators AS n95_respirators_DELIVERED,
       {rank_sql('n95_percapita')} AS n95_percapita_rank, {rank_sql('n95_percase')} AS n95_percase_rank,
       {rank_sql('n95_bycases100k')} AS n95_bycases100k_rank,
       n95_percapita, n95_bycases100k, n95_percase,
       ventilator AS ventilators_DELIVERED,
       {rank_sql('vent_percapita')} AS vent_percapita_rank, {rank_sql('vent_percase')} AS vent_percase_rank,
       {rank_sql('vent_bycases100K')} AS vent_bycases100K_rank,
       vent_percapita, vent_percase, vent_bycases100K
FROM r
"""

SUPPLY_RANK_MATRIX_SQL = (
    f"WITH merged AS ({MERGE_DELIVERIES_SQL}), r AS (SELECT *, "
    + ", ".join(f"{ratio_sql(col, 'censuspop2010')} AS {item}_pc, {ratio_sql(col, 'casecount')} AS {item}_pk"
                for item, col in SUPPLY_ITEMS.items())
    + " FROM merged) SELECT name, casecount, censuspop2010, "
    + f"{rank_sql('censuspop2010')} AS population_rank, "
    + ", ".join(f"{rank_sql(item + '_pc')} AS {item}_percapita_rank" for item in SUPPLY_ITEMS)
    + f", {rank_sql('casecount')} AS totalcases_rank, "
    + ", ".join(f"{rank_sql(item + '_pk')} AS {item}_percase_rank" for item in SUPPLY_ITEMS)
    + " FROM r"
)

DELIVERIES_NAME_COLLISIONS_SQL = (f"SELECT {key_sql('name')} AS name, count(*) AS rows FROM deliveries "
                                  "GROUP BY 1 HAVING count(*) >= 2")

NAME_KEYS_SQL = (f"SELECT raw, {key_sql('raw')} AS key FROM (SELECT region_2 AS raw FROM case_counts "
                 "UNION SELECT name FROM deliveries) WHERE raw IS NOT NULL")

SUPPLY_TOTALS_BY_KIND_SQL = (
    f"WITH k AS (SELECT {key_sql('state_or_local')} AS state_or_local, count(*) AS lines, "
    "CAST(sum(censuspop2010) AS BIGINT) AS censuspop2010, "
    + ", ".join(f"CAST(sum({col}) AS BIGINT) AS {item}" for item, col in SUPPLY_ITEMS.items())
    + " FROM deliveries GROUP BY 1) SELECT *, "
    + ", ".join(f"100.0 * CAST({item} AS DOUBLE) / CAST((SELECT sum({item}) FROM k) AS DOUBLE) AS {item}_pct"
                for item in SUPPLY_ITEMS)
    + " FROM k"
)

SUPPLY_CASE_GAP_SQL = f"""
WITH m AS ({MERGE_DELIVERIES_SQL}),
l AS (SELECT * REPLACE ({key_sql('state_or_local')} AS state_or_local) FROM m),
p AS (SELECT state_or_local, sum(casecount) AS pc, sum(n95_respirators) AS pn, sum(ventilator) AS pv
      FROM l WHERE casecount IS NOT NULL GROUP BY state_or_local),
s AS (SELECT l.*, CAST(l.casecount AS DOUBLE) / NULLIF(CAST(p.pc AS DOUBLE), 0) AS case_share,
             CAST(p.pn AS DOUBLE) AS pn, CAST(p.pv AS DOUBLE) AS pv
      FROM l LEFT JOIN p ON l.state_or_local IS NOT DISTINCT FROM p.state_or_local)
SELECT name, state_or_local, casecount, case_share,
       n95_respirators, pn * case_share AS n95_expected, CAST(n95_respirators AS DOUBLE) - pn * case_share AS n95_gap,
       ventilator, pv * case_share AS vent_expected, CAST(ventilator AS DOUBLE) - pv * case_share AS vent_gap
FROM s
"""
