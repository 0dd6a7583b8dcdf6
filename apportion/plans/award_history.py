"""Award history: amendment chains and actions dated before the export window.

An award export lists award *actions*: the first award and every later
amendment, each with its own row.  An award number ends in an amendment
suffix (``-NN``), so stripping it names the award that the actions belong
to.  Two data-quality jobs build on that and on the action dates:

* :func:`award_amendment_chains` - one row per award with its number of
  actions, the distinct award numbers it went through, its first and last
  action date and its net amount (amendments can be negative);
* :func:`late_award_entries` - actions dated before the window the export is
  meant to cover, by agency and state, so that stale or mistyped dates are
  seen before they land in a monthly report.

Both read every cleaned award, in scope or not.  Both are plain grouped
aggregations: Spark pre-aggregates on the map side, so a key held by a large
share of the rows (actions without an award number, or an agency with most
old rows) reaches the shuffle as one row per map task.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.plans.awards import CLEANED_AWARDS_SQL, AwardSource, award_source

# Amendment suffix at the very end of an award number: a dash and digits.
AMENDMENT_SUFFIX = r"-[0-9]+\z"

# First day of the period the award export covers (pandemic-response awards).
EXPORT_WINDOW_START = datetime.date(2020, 1, 1)


def award_chain(column: str = "award_number") -> Column:
    """The award number without its amendment suffix; null stays null."""
    return F.regexp_replace(F.col(column), AMENDMENT_SUFFIX, "")


def amendment_chain_frame(awards: DataFrame) -> DataFrame:
    """Per award chain: actions, award numbers, date range and net amount.

    Actions without an award number form one group with a null chain, so
    every action is counted somewhere.  ``net_amount`` sums the parsed
    amounts; ``unparsed_amounts`` counts the actions whose amount is missing
    or did not parse, which the net amount leaves out.
    """
    chained = awards.withColumn("award_chain", award_chain())
    return chained.groupBy("award_chain").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("award_number").alias("award_numbers"),
        F.min("action_date").alias("first_action_date"),
        F.max("action_date").alias("last_action_date"),
        F.sum("award_amount").alias("net_amount"),
        F.count_if(F.col("award_amount").isNull()).alias("unparsed_amounts"),
    )


def late_entry_frame(awards: DataFrame, window_start: datetime.date = EXPORT_WINDOW_START) -> DataFrame:
    """Actions dated before ``window_start``, by agency and state.

    Actions without a date are not late; ``award_parse_audit`` lists the
    dates that do not parse.  Most actions first, then agency and state.
    """
    late = awards.where(F.col("action_date") < F.lit(window_start))
    grouped = late.groupBy("opdiv", "state").agg(
        F.count(F.lit(1)).alias("actions"),
        F.sum("award_amount").alias("total_dollars"),
        F.min("action_date").alias("earliest_action_date"),
        F.max("action_date").alias("latest_action_date"),
    )
    return grouped.orderBy(F.col("actions").desc(), F.col("opdiv").asc_nulls_last(),
                           F.col("state").asc_nulls_last())


# --- jobs -----------------------------------------------------------------

def award_amendment_chains(spark: SparkSession, base_dir: str,
                           source: AwardSource | None = None) -> DataFrame:
    """Every award of the export with its amendments folded together."""
    return amendment_chain_frame(award_source(spark, base_dir, source).cleaned())


def late_award_entries(spark: SparkSession, base_dir: str,
                       source: AwardSource | None = None,
                       window_start: datetime.date = EXPORT_WINDOW_START) -> DataFrame:
    """Award actions dated before the export window, by agency and state."""
    return late_entry_frame(award_source(spark, base_dir, source).cleaned(), window_start)


# --- reference SQL (DuckDB, over the input tables as views) -----------------

AWARD_AMENDMENT_CHAINS_SQL = f"""
WITH cleaned AS ({CLEANED_AWARDS_SQL})
SELECT regexp_replace(award_number, '-[0-9]+\\z', '') AS award_chain,
       count(*) AS actions,
       count(DISTINCT award_number) AS award_numbers,
       min(action_date) AS first_action_date,
       max(action_date) AS last_action_date,
       sum(award_amount) AS net_amount,
       count(*) FILTER (WHERE award_amount IS NULL) AS unparsed_amounts
FROM cleaned GROUP BY 1
"""

LATE_AWARD_ENTRIES_SQL = f"""
WITH cleaned AS ({CLEANED_AWARDS_SQL})
SELECT opdiv, state, count(*) AS actions, sum(award_amount) AS total_dollars,
       min(action_date) AS earliest_action_date, max(action_date) AS latest_action_date
FROM cleaned WHERE action_date < DATE '{EXPORT_WINDOW_START.isoformat()}'
GROUP BY opdiv, state
ORDER BY actions DESC, opdiv NULLS LAST, state NULLS LAST
"""
