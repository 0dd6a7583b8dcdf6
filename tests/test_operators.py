import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from apportion.operators import (
    apply_exclusions,
    approx_distinct_by,
    approx_quantiles_by,
    breakdown,
    drop_columns,
    drop_matching,
    duplicate_rows,
    first_keys_in_order,
    join_left_natural,
    move_to_front,
    multiset_merge,
    order_by_total,
    rank_descending,
    rank_descending_distributed,
    select_by_suffix,
    share_breakdown,
    top_k_per_group,
    unmatched_rows,
    value_classes,
    value_counts,
)


def test_strict_and_skipping_totals(spark):
    df = spark.createDataFrame([("a", Decimal("1.00")), ("a", None), ("b", Decimal("2.50"))],
                               "k string, award_amount decimal(18,2)")
    strict = {r.k: (r.num_records, r.total_dollars) for r in breakdown(df, ["k"]).collect()}
    assert strict == {"a": (2, None), "b": (1, Decimal("2.50"))}
    skip = {r.k: r.total_dollars for r in breakdown(df, ["k"], skip_nulls=True).collect()}
    assert skip == {"a": Decimal("1.00"), "b": Decimal("2.50")}


def test_order_by_total_ties_and_nulls(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", None), ("d", 9)], "k string, t bigint")
    assert [r.k for r in order_by_total(df, "t", ["k"]).collect()] == ["d", "a", "b", "c"]


def test_share_with_negative_and_null(spark):
    df = spark.createDataFrame([("x", Decimal("150")), ("y", Decimal("-50"))],
                               "k string, award_amount decimal(18,2)")
    got = {r.k: r.pct for r in share_breakdown(df, ["k"]).collect()}
    assert got == {"x": 150.0, "y": -50.0}
    with_null = df.union(spark.createDataFrame([("z", None)], df.schema))
    assert all(r.pct is None for r in share_breakdown(with_null, ["k"]).collect())


def test_value_counts_orders_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "k string")
    assert [(r.k, r.n) for r in value_counts(df, "k").collect()] == [("a", 1), ("b", 2), (None, 1)]


def test_left_natural_join_and_audit(spark):
    left = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "name string")
    right = spark.createDataFrame([("a", 1), ("b", None), (None, 9), ("a", 2)], "name string, v bigint")
    joined = join_left_natural(left, right)
    assert joined.columns == ["name", "v"]
    rows = sorted((r.name or "", r.v if r.v is not None else -1) for r in joined.collect())
    assert rows == [("", 9), ("a", 1), ("a", 2), ("b", -1), ("c", -1)]
    missing = sorted(r.name for r in unmatched_rows(joined, "v", ["name"]).collect())
    assert missing == ["b", "c"]
    with pytest.raises(ValueError):
        join_left_natural(left, right.select("v"))


def test_exclusions_drop_nulls(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,)], "k string")
    assert [r.k for r in apply_exclusions(df, [("k", "x")]).collect()] == ["y"]


def test_first_keys_in_order(spark):
    df = spark.createDataFrame([("B", "02"), ("A", "01"), ("A", "01"), ("C", "03"), ("Z", "01")],
                               "state string, code string")
    got = [(r.state, r.ordinal) for r in first_keys_in_order(df, "state", "code", 3).collect()]
    assert got == [("A", 1), ("Z", 2), ("B", 3)]


def ranks_by_definition(values):
    clean = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return [None if v is None or (isinstance(v, float) and math.isnan(v))
            else 1 + sum(1 for w in clean if w > v) for v in values]


def test_rank_edge_cases(spark):
    values = [math.inf, 5.0, 5.0, 3.0, None, math.nan]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    for ranked in (rank_descending(df, {"r": "x"}), rank_descending_distributed(df, {"r": "x"})):
        got = [r.r for r in ranked.orderBy("i").collect()]
        assert got == [1, 2, 2, 4, None, None]


def test_distributed_rank_matches_definition(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        a = rng.choice([None, math.nan, math.inf, 0.0]) if rng.random() < 0.1 else float(rng.randint(0, 200))
        b = rng.randint(0, 5) if rng.random() < 0.5 else 3
        rows.append((i, a, b))
    df = spark.createDataFrame(rows, "i int, a double, b bigint")
    got = rank_descending_distributed(df, {"ra": "a", "rb": "b"}).orderBy("i").collect()
    assert [r.ra for r in got] == ranks_by_definition([r[1] for r in rows])
    assert [r.rb for r in got] == ranks_by_definition([r[2] for r in rows])
    window = rank_descending(df, {"ra": "a", "rb": "b"}).orderBy("i").collect()
    assert [(r.ra, r.rb) for r in window] == [(r.ra, r.rb) for r in got]


def test_value_classes_edges(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 20.0), (3, 100.0), (4, None), (5, math.inf)], "i int, v double")
    got = {r.i: (r.class_index, r.class_lower, r.class_upper)
           for r in value_classes(df, "v").collect()}
    assert got[1] == (1, 0.0, 20.0)
    assert got[2] == (2, 20.0, 40.0)
    assert got[3] == (5, 80.0, 100.0)
    assert got[4] == (None, None, None) and got[5] == (None, None, None)
    single = spark.createDataFrame([(1, 7.0), (2, 7.0)], "i int, v double")
    assert {r.class_index for r in value_classes(single, "v").collect()} == {1}


def test_duplicates_and_multiset_merge(spark):
    rows = [("a", 1), ("a", 1), ("b", None), ("b", None), ("c", 2)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    dups = sorted((r.k, r.copies) for r in duplicate_rows(df).collect())
    assert dups == [("a", 2), ("b", 2)]
    current = spark.createDataFrame([("a", 1), ("b", None)], df.schema)
    merged = multiset_merge(current, df)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(rows, key=str)
    again = multiset_merge(merged, df)
    assert again.count() == len(rows)


def test_multiset_merge_many_copies_of_one_row(spark):
    current = spark.createDataFrame([("hot",)] * 3, "k string")
    incoming = spark.range(250_000).select(F.lit("hot").alias("k"))
    merged = multiset_merge(current, incoming)
    assert merged.count() == 250_000


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("s", "a", 10), ("s", "b", 10), ("s", "c", 5), ("s", "d", None), ("t", "e", 1)],
                               "g string, r string, v bigint")
    got = sorted((r.g, r.r, r.rank) for r in top_k_per_group(df, ["g"], "v", 1).collect())
    assert got == [("s", "a", 1), ("s", "b", 1), ("t", "e", 1)]


def test_sketches(spark):
    df = spark.range(20000).select((F.col("id") % 2).alias("g"), (F.col("id") % 9000).alias("x"),
                                   F.col("id").cast("double").alias("amount"))
    small = spark.range(60).select(F.lit(0).alias("g"), F.col("id").alias("x"))
    assert approx_distinct_by(small, ["g"], "x").collect()[0].distinct == 60
    est = {r.g: r.distinct for r in approx_distinct_by(df, ["g"], "x").collect()}
    for g in (0, 1):
        assert abs(est[g] - 4500) <= 0.05 * 4500
    q = {r.g: (r.p50, r.p90) for r in approx_quantiles_by(df, ["g"], "amount", {"p50": 0.5, "p90": 0.9}).collect()}
    n = 10000
    for g in (0, 1):
        rank50 = (q[g][0] - g) / 2 + 1
        rank90 = (q[g][1] - g) / 2 + 1
        assert abs(rank50 - math.ceil(0.5 * n)) <= 0.01 * n
        assert abs(rank90 - math.ceil(0.9 * n)) <= 0.01 * n


def test_column_operations(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a_bycases100k int, b_bycases100K int, c int, d_rank int")
    assert drop_matching(df, "bycases100k").columns == ["c", "d_rank"]
    assert select_by_suffix(df, "_rank", keep_first=["c"]).columns == ["c", "d_rank"]
    assert move_to_front(df, ["c"]).columns == ["c", "a_bycases100k", "b_bycases100K", "d_rank"]
    with pytest.raises(ValueError):
        drop_columns(df, ["missing"])


def _hot_awards(spark, n=9000):
    """Made-up award rows where one state and one recipient hold a third of the rows."""
    rng = random.Random(11)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        state = "NY" if hot else rng.choice(["AK", "DC", "OH", "UT", None])
        recipient = "BIG HOSPITAL" if hot else f"R{rng.randint(0, 300)}"
        amount = None if rng.random() < 0.01 else Decimal(rng.randint(-500, 5000)) / 4
        rows.append((state, recipient, amount))
    return rows, spark.createDataFrame(rows, "state string, recipient_name string, award_amount decimal(18,2)")


def test_totals_survive_hot_keys_and_repartitioning(spark):
    rows, df = _hot_awards(spark)
    expected = {}
    for state, _, amount in rows:
        n, total, missing = expected.get(state, (0, Decimal(0), False))
        expected[state] = (n + 1, total + (amount or 0), missing or amount is None)
    want = {k: (n, None if missing else t) for k, (n, t, missing) in expected.items()}
    for frame in (df, df.repartition(13), df.repartition(5, "state")):
        got = {r.state: (r.num_records, r.total_dollars) for r in breakdown(frame, ["state"]).collect()}
        assert got == want


def test_top_k_with_a_hot_group(spark):
    rows, df = _hot_awards(spark)
    totals = breakdown(df, ["state", "recipient_name"], skip_nulls=True, sort=False)
    got = {(r.state, r.recipient_name): r.rank for r in top_k_per_group(totals, ["state"], "total_dollars", 3).collect()}
    sums = {}
    for state, rec, amount in rows:
        if amount is not None:
            sums[(state, rec)] = sums.get((state, rec), Decimal(0)) + amount
    want = {}
    for (state, rec), t in sums.items():
        rank = 1 + sum(1 for (s2, _), t2 in sums.items() if s2 == state and t2 > t)
        if rank <= 3:
            want[(state, rec)] = rank
    assert got == want


def test_left_join_to_unique_keys_keeps_rows(spark):
    from apportion.operators import join_on

    left = spark.range(500).select((F.col("id") % 37).alias("k"), F.col("id"))
    right = spark.range(37).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    assert join_on(left, right, [("k", "k")], "left").count() == 500


def test_first_rows_and_all_keys_in_order(spark):
    from apportion.operators import first_rows

    df = spark.createDataFrame([(i % 4, str(9 - i)) for i in range(10)], "k int, code string")
    assert [r.code for r in first_rows(df, ["code"], 3).collect()] == ["0", "1", "2"]
    keys = first_keys_in_order(df, "k", "code", None)
    assert [r.k for r in keys.collect()] == [1, 0, 3, 2]


def test_distributed_rank_with_a_value_on_half_of_the_rows(spark):
    values = [0.0] * 3000 + [float(v) for v in range(1, 3001)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.x: r.r for r in rank_descending_distributed(df, {"r": "x"}).select("x", "r").distinct().collect()}
    assert got == {v: 1 + sum(w > v for w in set(values)) for v in set(values)}


def test_merge_adds_many_copies_of_one_row(spark):
    more = spark.createDataFrame([("a",)], "v string").crossJoin(spark.range(2500)).select("v")
    merged = multiset_merge(spark.createDataFrame([("a",), ("b",)], "v string"), more)
    assert dict(merged.groupBy("v").count().collect()) == {"a": 2500, "b": 1}
