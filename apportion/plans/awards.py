"""Award export: cleaning, scoping and data-quality jobs.

The grant export arrives with every column as text.  Cleaning normalises the
headers, turns the export's missing-value tokens into null and types the
signed dollar text and the month-day-year text; no row is ever dropped for a
bad value.  Scoping then narrows the awards in three steps that the reports
build on:

* **states** - awards of the 50 states and DC: the first 51 jurisdiction
  codes in code order (territories come after them);
* **no-NIH** - states without the research agency, whose awards are not
  money sent to a jurisdiction;
* **scoped** - no-NIH without two national recipients and one national title
  whose awards are booked in DC but serve the whole country.

Exclusions compare exactly, and a row with a null in an excluded column goes
too, as a ``!=`` filter does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.functions.dates import date_from_text
from apportion.functions.headers import clean_header_col
from apportion.functions.money import MONEY_TYPE, amount_from_text
from apportion.functions.text import MISSING_TOKENS, blank_to_null
from apportion.operators.columns import clean_names
from apportion.operators.duplicates import distinct_rows, duplicate_rows
from apportion.operators.scope import first_keys_in_order, keep_keys
from apportion.session import new_run_dir
from apportion.sources.tables import read_stage, read_table, write_stage

AWARD_COLUMNS = ("award_number", "opdiv", "cfda_program_title", "award_title",
                 "recipient_name", "approp_code", "state", "city",
                 "award_amount", "action_date")

# Number of leading jurisdiction codes that are the 50 states and DC.
STATE_SCOPE_SIZE = 51

# Agency removed from the money-to-states analyses (research grants).
RESEARCH_AGENCY_RULES = (("opdiv", "NIH"),)

# National recipients and a national title booked in DC, removed from scope.
NATIONAL_AWARD_RULES = (
    ("recipient_name", "NATIONAL INDIAN HEALTH BOARD, INC"),
    ("recipient_name", "NATIONAL COUNCIL OF URBAN INDIAN HEALTH"),
    ("award_title", "National Ebola Training and Education Center"),
)


# --- frames ---------------------------------------------------------------
#
# Scope predicates are written against the export's text columns, where they
# mean the same as on the cleaned columns (a value equal to a code or title is
# never a missing-value token), so that Spark can push them into the Parquet
# scan; cleaning and parsing then run only on the rows in scope.

def award_text_frame(raw: DataFrame) -> DataFrame:
    """The export with normalised headers and every column as text."""
    named = clean_names(raw)
    return named.select(*[F.col(c).cast("string").alias(c) for c in named.columns])


def type_award_frame(text: DataFrame) -> DataFrame:
    """Missing-value tokens to null; amounts and dates parsed."""
    nulled = text.withColumns({c: blank_to_null(c) for c in text.columns})
    return nulled.withColumns({
        "award_amount": amount_from_text("award_amount"),
        "action_date": date_from_text("action_date"),
    })


def clean_award_frame(raw: DataFrame) -> DataFrame:
    """Typed awards: one row per export row, repeats kept."""
    return type_award_frame(award_text_frame(raw))


def text_equals(column: str, value: str) -> Column:
    """``column == value`` on export text; the same on cleaned text."""
    if value in MISSING_TOKENS:
        raise ValueError(f"{value!r} is a missing-value token")
    return F.col(column) == F.lit(value)


def text_in(column: str, values) -> Column:
    """``column`` is one of ``values`` (none of them a missing-value token)."""
    values = list(values)
    if any(v in MISSING_TOKENS for v in values):
        raise ValueError("a missing-value token cannot be selected")
    return F.col(column).isin(*values)


def text_differs(column: str, value: str) -> Column:
    """``column != value`` with missing values (null or a token) dropped."""
    return ~F.col(column).isin(*MISSING_TOKENS) & (F.col(column) != F.lit(value))


def jurisdiction_order_frame(codes: DataFrame, n: int = STATE_SCOPE_SIZE) -> DataFrame:
    """First ``n`` distinct codes by their smallest numeric code (as text)."""
    return first_keys_in_order(codes, "state", "state_code", n)


def state_award_frame(awards: DataFrame, codes: DataFrame) -> DataFrame:
    """Awards whose state is exactly one of the 50 states and DC."""
    in_scope = jurisdiction_order_frame(codes).select("state").where(
        ~F.col("state").isin(*MISSING_TOKENS))
    return keep_keys(awards, in_scope, "state")


def no_research_frame(states: DataFrame) -> DataFrame:
    """Remove the research agency; a missing agency goes too."""
    return states.where(_all(text_differs(c, v) for c, v in RESEARCH_AGENCY_RULES))


def scoped_frame(no_research: DataFrame) -> DataFrame:
    """Remove the national recipients and title booked in DC."""
    return no_research.where(_all(text_differs(c, v) for c, v in NATIONAL_AWARD_RULES))


def _all(predicates) -> Column:
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return cond


class AwardSource:
    """Where the award scopes come from.

    By default every scope is built from the raw export, with scope filters
    pushed into the scan and parsing done on the rows in scope.  Given a
    staged cleaned table (``cleaned``), scopes are filters on that table
    instead, so a batch of reports parses the export once.
    """

    def __init__(self, spark: SparkSession, base_dir: str, cleaned: DataFrame | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.staged = cleaned

    def _rows(self, where: Column | None) -> DataFrame:
        if self.staged is not None:
            rows = self.staged
        else:
            rows = award_text_frame(read_table(self.spark, self.base_dir, "awards"))
        return rows.where(where) if where is not None else rows

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows if self.staged is not None else type_award_frame(rows)

    def _states(self, where: Column | None) -> DataFrame:
        return state_award_frame(self._rows(where), read_table(self.spark, self.base_dir, "codes"))

    def cleaned(self, where: Column | None = None) -> DataFrame:
        return self._typed(self._rows(where))

    def states(self, where: Column | None = None) -> DataFrame:
        return self._typed(self._states(where))

    def no_research(self, where: Column | None = None) -> DataFrame:
        return self._typed(no_research_frame(self._states(where)))

    def scoped(self, where: Column | None = None) -> DataFrame:
        return self._typed(scoped_frame(no_research_frame(self._states(where))))


def award_source(spark: SparkSession, base_dir: str, source: AwardSource | None = None) -> AwardSource:
    """The given source, or one over the raw export of ``base_dir``."""
    return source if source is not None else AwardSource(spark, base_dir)


def cleaned_awards(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Cleaned awards, optionally only rows matching a predicate on the text."""
    return AwardSource(spark, base_dir).cleaned(where)


def state_awards(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Cleaned awards of the 50 states and DC."""
    return AwardSource(spark, base_dir).states(where)


def no_research_awards(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """State awards without the research agency."""
    return AwardSource(spark, base_dir).no_research(where)


def scoped_awards(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """Fully scoped awards: states, no research agency, no national bodies."""
    return AwardSource(spark, base_dir).scoped(where)


# --- jobs -----------------------------------------------------------------

def clean_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type the raw export and save the cleaned award table."""
    path = write_stage(cleaned_awards(spark, base_dir), new_run_dir(spark, "clean_awards"))
    return read_stage(spark, path)


def scope_awards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the awards in scope and save them as the scoped award table."""
    path = write_stage(scoped_awards(spark, base_dir), new_run_dir(spark, "scope_awards"))
    return read_stage(spark, path)


def jurisdiction_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 51 codes that define the state scope, with their position."""
    return jurisdiction_order_frame(read_table(spark, base_dir, "codes"))


def awards_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned awards with exact repeated rows removed."""
    return distinct_rows(cleaned_awards(spark, base_dir))


def award_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw export rows present more than once, with their number of copies."""
    return duplicate_rows(read_table(spark, base_dir, "awards").select(*AWARD_COLUMNS))


def award_parse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose amount or date text is present but does not parse."""
    text = award_text_frame(read_table(spark, base_dir, "awards"))
    amount_text = blank_to_null("award_amount")
    date_text = blank_to_null("action_date")
    bad_amount = amount_text.isNotNull() & amount_from_text(amount_text).isNull()
    bad_date = date_text.isNotNull() & date_from_text(date_text).isNull()
    return (text.select("award_number", "state", "award_amount", "action_date",
                        bad_amount.alias("bad_amount"), bad_date.alias("bad_date"))
            .where(F.col("bad_amount") | F.col("bad_date")))


def amount_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct dollar text of the export with its parsed amount."""
    texts = (read_table(spark, base_dir, "awards").select(F.col("award_amount").alias("text"))
             .where(F.col("text").isNotNull()).distinct())
    return texts.withColumn("amount", amount_from_text("text").cast(MONEY_TYPE))


def date_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct action-date text of the export with its parsed date."""
    texts = (read_table(spark, base_dir, "awards").select(F.col("action_date").alias("text"))
             .where(F.col("text").isNotNull()).distinct())
    return texts.withColumn("date", date_from_text("text"))


def title_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header cleaning applied to every distinct award title.

    Titles are free text of any length and case, which makes them a good
    stress test of header normalisation.  Repeated clean names get ``_2``,
    ``_3``, ... in ascending order of the raw text.  The numbering window is
    partitioned by clean name, so each group holds only the raw variants of
    one name.
    """
    from pyspark.sql import Window

    raw = (read_table(spark, base_dir, "awards").select(F.col("award_title").alias("raw_header"))
           .where(F.col("raw_header").isNotNull()).distinct())
    cleaned = raw.withColumn("__clean", clean_header_col("raw_header"))
    w = Window.partitionBy("__clean").orderBy("raw_header")
    n = F.row_number().over(w)
    return cleaned.select(
        "raw_header",
        F.when(n == 1, F.col("__clean"))
         .otherwise(F.concat(F.col("__clean"), F.lit("_"), n.cast("string"))).alias("clean_header"))


# --- reference SQL (DuckDB, over the input tables as views) -----------------

def _blank_sql(column: str) -> str:
    return f"CASE WHEN {column} IN ('', 'NA') THEN NULL ELSE {column} END"


AMOUNT_SQL = ("TRY_CAST(NULLIF(regexp_extract(regexp_replace({t}, '[$,]', '', 'g'), "
              r"'-?(\d+\.?\d*|\.\d+)', 0), '') AS DECIMAL(18,2))")

_MONTHS_SQL = ("CASE lower({m}) "
               "WHEN 'january' THEN 1 WHEN 'february' THEN 2 WHEN 'march' THEN 3 "
               "WHEN 'april' THEN 4 WHEN 'may' THEN 5 WHEN 'june' THEN 6 WHEN 'july' THEN 7 "
               "WHEN 'august' THEN 8 WHEN 'september' THEN 9 WHEN 'october' THEN 10 "
               "WHEN 'november' THEN 11 WHEN 'december' THEN 12 END")
_SHORT_MONTHS_SQL = ("CASE lower({m}) "
                     "WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4 "
                     "WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8 "
                     "WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END")


def _date_form(t: str, pattern: str, year: str, month: str, day: str) -> str:
    """One spelling: ``{1}``.. ``{3}`` in the parts stand for the pattern's groups."""
    groups = ["", *[f"regexp_extract({t}, '{pattern}', {i})" for i in (1, 2, 3)]]
    y, m, d = (part.format(*groups) for part in (year, month, day))
    return (f"CASE WHEN regexp_full_match({t}, '{pattern}') "
            f"THEN try(make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), CAST({d} AS BIGINT))) END")


def date_sql(t: str) -> str:
    """Month-day-year parsing of :func:`date_from_text` as DuckDB SQL."""
    named = r"([A-Za-z]+) (\d{1,2}), (\d{4})"
    forms = [
        _date_form(t, r"(\d{1,2})/(\d{1,2})/(\d{4})", "{3}", "{1}", "{2}"),
        _date_form(t, r"(\d{1,2})-(\d{1,2})-(\d{4})", "{3}", "{1}", "{2}"),
        _date_form(t, named, "{3}", _MONTHS_SQL.replace("{m}", "{1}"), "{2}"),
        _date_form(t, named, "{3}", _SHORT_MONTHS_SQL.replace("{m}", "{1}"), "{2}"),
        _date_form(t, r"(\d{2})(\d{2})(\d{4})", "{3}", "{1}", "{2}"),
        _date_form(t, r"(\d{1,2})/(\d{1,2})/(\d{2})",
                   "(CASE WHEN CAST({3} AS INT) >= 69 THEN 1900 ELSE 2000 END + CAST({3} AS INT))",
                   "{1}", "{2}"),
    ]
    return "COALESCE(" + ", ".join(forms) + ")"


CLEANED_AWARDS_SQL = (
    "SELECT " + ", ".join(f"{_blank_sql(c)} AS {c}" for c in AWARD_COLUMNS[:8])
    + ", " + AMOUNT_SQL.format(t=_blank_sql("award_amount")) + " AS award_amount"
    + ", " + date_sql(_blank_sql("action_date")) + " AS action_date FROM awards"
)

JURISDICTION_ORDER_SQL = """
SELECT state, state_code, CAST(row_number() OVER (ORDER BY state_code, state) AS INT) AS ordinal
FROM (SELECT state, min(state_code) AS state_code FROM codes WHERE state IS NOT NULL
      GROUP BY state ORDER BY state_code, state LIMIT 51)
"""

SCOPE_CTES_SQL = f"""
WITH cleaned AS ({CLEANED_AWARDS_SQL}),
codes51 AS ({JURISDICTION_ORDER_SQL}),
states AS (SELECT * FROM cleaned WHERE state IN (SELECT state FROM codes51)),
no_nih AS (SELECT * FROM states WHERE opdiv <> 'NIH'),
scoped AS (SELECT * FROM no_nih
           WHERE recipient_name <> 'NATIONAL INDIAN HEALTH BOARD, INC'
             AND recipient_name <> 'NATIONAL COUNCIL OF URBAN INDIAN HEALTH'
             AND award_title <> 'National Ebola Training and Education Center')
"""

CLEAN_AWARDS_SQL = CLEANED_AWARDS_SQL
SCOPE_AWARDS_SQL = SCOPE_CTES_SQL + "SELECT * FROM scoped"
AWARDS_DEDUP_SQL = f"SELECT DISTINCT * FROM ({CLEANED_AWARDS_SQL})"
AWARD_DUPLICATES_SQL = (
    "SELECT " + ", ".join(AWARD_COLUMNS) + ", count(*) AS copies FROM awards GROUP BY ALL "
    "HAVING count(*) >= 2")
AMOUNT_TEXTS_SQL = ("SELECT text, " + AMOUNT_SQL.format(t="text") + " AS amount FROM "
                    "(SELECT DISTINCT award_amount AS text FROM awards WHERE award_amount IS NOT NULL)")
DATE_TEXTS_SQL = ("SELECT text, " + date_sql("text") + " AS date FROM "
                  "(SELECT DISTINCT action_date AS text FROM awards WHERE action_date IS NOT NULL)")
AWARD_PARSE_AUDIT_SQL = f"""
WITH t AS (SELECT award_number, state, award_amount, action_date,
                  {_blank_sql('award_amount')} AS amount_text, {_blank_sql('action_date')} AS date_text
           FROM awards),
p AS (SELECT *, (amount_text IS NOT NULL AND {AMOUNT_SQL.format(t='amount_text')} IS NULL) AS bad_amount,
                (date_text IS NOT NULL AND {date_sql('date_text')} IS NULL) AS bad_date
      FROM t)
SELECT award_number, state, award_amount, action_date, bad_amount, bad_date FROM p
WHERE bad_amount OR bad_date
"""

TITLE_HEADERS_SQL = r"""
WITH raw AS (SELECT DISTINCT award_title AS raw_header FROM awards WHERE award_title IS NOT NULL),
s1 AS (SELECT raw_header,
              lower(regexp_replace(replace(replace(strip_accents(raw_header), '%', 'percent'), '#', 'number'),
                                   '([a-z0-9])([A-Z])', '\1_\2', 'g')) AS s FROM raw),
s2 AS (SELECT raw_header, regexp_replace(regexp_replace(s, '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') AS s
       FROM s1),
s3 AS (SELECT raw_header, CASE WHEN s = '' THEN 'x' WHEN regexp_matches(s, '^[0-9]') THEN 'x' || s
                               ELSE s END AS c FROM s2)
SELECT raw_header, CASE WHEN n = 1 THEN c ELSE c || '_' || CAST(n AS VARCHAR) END AS clean_header
FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY raw_header) AS n FROM s3)
"""
