import datetime
import math
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from apportion.functions import (
    amount_from_text,
    blank_to_null,
    clean_header,
    clean_header_col,
    contains_word,
    date_from_text,
    normalize_key,
    rate_per,
    ratio,
    round_half_away,
    unique_headers,
    yes_no_flag,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_amounts(spark):
    texts = ["$1,234.50", "-$1,234", "$-7", "($50)", "n/a", "", None, " $ 0.00 ", "1234.50",
             "-$1,234.50", "$12,346", ".5", "$-1,234.50"]
    got = [r[0] for r in one_col(spark, texts).select(amount_from_text("v")).collect()]
    assert got == [Decimal("1234.50"), Decimal("-1234.00"), Decimal("-7.00"), Decimal("50.00"),
                   None, None, None, Decimal("0.00"), Decimal("1234.50"), Decimal("-1234.50"),
                   Decimal("12346.00"), Decimal("0.50"), Decimal("-1234.50")]


def test_dates(spark):
    texts = ["4/7/2020", "April 7, 2020", "4/7/20", "4/7/69", "2/30/2020", "04/07/2020",
             "Apr 7, 2020", "04072020", "4-7-2020", "TBD", "", None, "13/1/2020", "12/31/99",
             "1/1/68", "2/29/2020"]
    got = [r[0] for r in one_col(spark, texts).select(date_from_text("v")).collect()]
    d = datetime.date
    assert got == [d(2020, 4, 7), d(2020, 4, 7), d(2020, 4, 7), d(1969, 4, 7), None, d(2020, 4, 7),
                   d(2020, 4, 7), d(2020, 4, 7), d(2020, 4, 7), None, None, None, None,
                   d(1999, 12, 31), d(2068, 1, 1), d(2020, 2, 29)]


def test_normalize_key_trims_unicode_space(spark):
    texts = ["\tNew York \n", "NEW YORK", "  new york ", None, "　Ohio "]
    got = [r[0] for r in one_col(spark, texts).select(normalize_key("v")).collect()]
    assert got == ["new york", "new york", "new york", None, "ohio"]


def test_blank_to_null(spark):
    got = [r[0] for r in one_col(spark, ["", "NA", "x", None, " "]).select(blank_to_null("v")).collect()]
    assert got == [None, None, "x", None, " "]


def test_ratio_zero_branches(spark):
    df = spark.createDataFrame([(1, 0), (-1, 0), (0, 0), (None, 0), (1, None), (3, 2)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio("n", "d")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    assert got[3] is None and got[4] is None and got[5] == 1.5
    nulls = [r[0] for r in df.select(ratio("n", "d", on_zero="null")).collect()]
    assert nulls[:3] == [None, None, None]


def test_rounding_and_rate(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.49,)], "x double")
    assert [r[0] for r in df.select(round_half_away("x")).collect()] == [3.0, -3.0, 0.0]
    rate = spark.createDataFrame([(7, 200000), (5, 0), (0, 0), (None, 10)], "c bigint, p bigint")
    got = [r[0] for r in rate.select(rate_per("c", "p")).collect()]
    assert got[0] == 4.0 and got[1] == math.inf and math.isnan(got[2]) and got[3] is None


def test_flag_and_keyword(spark):
    df = one_col(spark, ["INDIAN HEALTH", "Indian Health", None, "International"])
    got = df.select(yes_no_flag(contains_word("v", "INDIAN")).alias("f"),
                    contains_word("v", "NATIONAL", ignore_case=True).alias("k")).collect()
    assert [r.f for r in got] == ["Y", "N", None, "N"]
    assert [r.k for r in got] == [False, False, None, True]


def test_headers_examples():
    assert unique_headers(["Award Amount", "GEOID", "Region", "Region", "% Paid"]) == [
        "award_amount", "geoid", "region", "region_2", "percent_paid"]
    assert clean_header("camelCaseName") == "camel_case_name"
    assert clean_header("2020 Total") == "x2020_total"
    assert clean_header("# of Sites") == "number_of_sites"
    assert clean_header("---") == "x"
    assert clean_header("Café Número") == "cafe_numero"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=0x24F), max_size=20),
                min_size=1, max_size=8))
def test_header_column_matches_python(spark, texts):
    df = one_col(spark, texts)
    got = [r[0] for r in df.select(clean_header_col("v")).collect()]
    assert got == [clean_header(t) for t in texts]


def _amount_reference(text):
    """Plain-Python statement of the amount rule, for comparison."""
    import re

    if text is None:
        return None
    m = re.search(r"-?(?:\d+\.?\d*|\.\d+)", text.replace("$", "").replace(",", ""))
    if not m:
        return None
    value = Decimal(m.group(0)).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return value if abs(value) < Decimal(10) ** 16 else None


def _date_reference(text):
    """Plain-Python statement of the date rule, for comparison."""
    import re

    if text is None:
        return None
    months = ["january", "february", "march", "april", "may", "june", "july", "august",
              "september", "october", "november", "december"]
    forms = [
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda g: (int(g[2]), int(g[0]), int(g[1]))),
        (r"(\d{1,2})-(\d{1,2})-(\d{4})", lambda g: (int(g[2]), int(g[0]), int(g[1]))),
        (r"([A-Za-z]+) (\d{1,2}), (\d{4})",
         lambda g: (int(g[2]), months.index(g[0].lower()) + 1 if g[0].lower() in months else 0, int(g[1]))),
        (r"([A-Za-z]+) (\d{1,2}), (\d{4})",
         lambda g: (int(g[2]), [m[:3] for m in months].index(g[0].lower()) + 1
                    if g[0].lower() in [m[:3] for m in months] else 0, int(g[1]))),
        (r"(\d{2})(\d{2})(\d{4})", lambda g: (int(g[2]), int(g[0]), int(g[1]))),
        (r"(\d{1,2})/(\d{1,2})/(\d{2})",
         lambda g: ((1900 if int(g[2]) >= 69 else 2000) + int(g[2]), int(g[0]), int(g[1]))),
    ]
    for pattern, parts in forms:
        m = re.fullmatch(pattern, text)
        if m:
            y, mo, d = parts(m.groups())
            try:
                return datetime.date(y, mo, d)
            except ValueError:
                continue
    return None


money_text = st.one_of(
    st.none(),
    st.from_regex(r"\(?-?\$?-?[0-9]{0,3}(,[0-9]{3}){0,3}(\.[0-9]{0,3})?\)?", fullmatch=True),
    st.text(alphabet="$-,.()0123456789 na/", max_size=12),
)


@settings(max_examples=80, deadline=None)
@given(st.lists(money_text, min_size=1, max_size=20))
def test_amounts_match_reference(spark, texts):
    got = [r[0] for r in one_col(spark, texts).select(amount_from_text("v")).collect()]
    assert got == [_amount_reference(t) for t in texts]


date_text = st.one_of(
    st.none(),
    st.builds(lambda m, d, y, sep: f"{m}{sep}{d}{sep}{y}", st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["2020", "2019", "20", "69", "99", "00", "202", "02021"]), st.sampled_from(["/", "-"])),
    st.builds(lambda name, d, y: f"{name} {d}, {y}",
              st.sampled_from(["April", "Apr", "may", "September", "Sep", "Sept", "Foo"]),
              st.integers(0, 32), st.sampled_from(["2020", "2021", "20"])),
    st.from_regex(r"[0-9]{8}", fullmatch=True),
    st.text(alphabet="0123456789/-, TBDApril", max_size=12),
)


@settings(max_examples=80, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=20))
def test_dates_match_reference(spark, texts):
    got = [r[0] for r in one_col(spark, texts).select(date_from_text("v")).collect()]
    assert got == [_date_reference(t) for t in texts]


def test_remove_first_match_only(spark):
    from apportion.functions import remove_first

    got = [r[0] for r in one_col(spark, ["-$1,234", "$-7$", "none", None]).select(
        remove_first("v", r"\$")).collect()]
    assert got == ["-1,234", "-7$", "none", None]


def test_headers_never_repeat():
    assert unique_headers(["Region", "Region", "Region 2"]) == ["region", "region_2", "region_2_2"]
    assert unique_headers(["Region 2", "Region", "Region"]) == ["region_2", "region", "region_3"]
