"""Denominators: state population and the jurisdiction code crosswalk.

Population comes from a long table of survey estimates; one variable, survey,
year and geography is selected (the filters reach the Parquet scan).  The
code table has one row per county, so the crosswalk collapses it to one row
per jurisdiction code with its lower-cased name, the key used to join
population and case counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.text import normalize_key
from apportion.session import new_run_dir
from apportion.sources.tables import read_stage, read_table, write_stage

# Survey variable of total population.
TOTAL_POPULATION = "B01003_001"
POPULATION_SURVEY = "acs1"
POPULATION_YEAR = 2018
# Jurisdictions left out of the state population (normalised names).
POPULATION_EXCLUDED = ("puerto rico",)


def indicator_scan(indicators: DataFrame, variable: str, geography: str, survey: str,
                   year: int, alias: str) -> DataFrame:
    """One survey variable for one geography, survey and year, under an alias."""
    return (indicators
            .where((F.col("geography") == geography) & (F.col("survey") == survey)
                   & (F.col("variable") == variable) & (F.col("year") == year))
            .select("geoid", "name", F.col("estimate").alias(alias)))


def prepare_population_frame(indicators: DataFrame, year: int = POPULATION_YEAR) -> DataFrame:
    """State population of one year with normalised names, Puerto Rico removed."""
    est = indicator_scan(indicators, TOTAL_POPULATION, "state", POPULATION_SURVEY, year,
                         "censuspop2018")
    named = est.withColumn("name", normalize_key("name"))
    return named.where(~F.col("name").isin(*POPULATION_EXCLUDED))


def code_crosswalk_frame(codes: DataFrame) -> DataFrame:
    """One row per (code, lower-cased name); repeated county rows collapse."""
    return codes.select("state", F.lower("state_name").alias("state_name")).distinct()


def population(spark: SparkSession, base_dir: str) -> DataFrame:
    """The state population table from the stored survey estimates."""
    return prepare_population_frame(read_table(spark, base_dir, "indicators"))


def prepare_population(spark: SparkSession, base_dir: str) -> DataFrame:
    """State population for the scorecards, saved as a table."""
    path = write_stage(population(spark, base_dir), new_run_dir(spark, "prepare_population"))
    return read_stage(spark, path)


def code_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per jurisdiction code with its lower-cased name."""
    return code_crosswalk_frame(read_table(spark, base_dir, "codes"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _population_sql() -> str:
    from apportion.plans.supplies import key_sql

    return (f"SELECT geoid, name, censuspop2018 FROM (SELECT geoid, {key_sql('name')} AS name, "
            "estimate AS censuspop2018 FROM indicators WHERE geography = 'state' AND survey = 'acs1' "
            "AND variable = 'B01003_001' AND year = 2018) WHERE name <> 'puerto rico'")


PREPARE_POPULATION_SQL = _population_sql()
CODE_CROSSWALK_SQL = "SELECT DISTINCT state, lower(state_name) AS state_name FROM codes"
