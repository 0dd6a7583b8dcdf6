"""Delivery merge, supply scorecard and map layer, with results worked out by hand."""

from apportion.plans.map_layers import map_layer_frame
from apportion.plans.supplies import merge_deliveries_frame, prepare_cases_frame, supply_scorecard_frame

INF = float("inf")


def merged(spark):
    deliveries = spark.createDataFrame(
        [(" OHIO\t", "state", 1000, 1, 50, 0), ("Erie", "local", 0, None, 5, 2), ("Nowhere", "local", 100, 9, 7, 1), (None, "local", 100, None, 1, 1)],
        "name string, state_or_local string, censuspop2010 long, cases_cdc_apr9 long, n95_respirators long, ventilator long")
    # Ohio is listed twice, so its delivery line doubles.
    cases = spark.createDataFrame([("Ohio", 10), ("ohio ", 20), ("ERIE", 3), (None, 4), ("Unassigned", 8)], "region_2 string, latest long")
    return merge_deliveries_frame(deliveries, prepare_cases_frame(cases))


def test_deliveries_with_their_cases(spark):
    lines = merged(spark)
    assert lines.columns == ["name", "state_or_local", "casecount", "censuspop2010", "cases_per_100k", "n95_respirators", "ventilator"]
    assert sorted(map(tuple, lines.collect()), key=str) == sorted([
        ("ohio", "state", 10, 1000, 1000.0, 50, 0), ("ohio", "state", 20, 1000, 2000.0, 50, 0), ("erie", "local", 3, 0, INF, 5, 2),
        ("nowhere", "local", None, 100, None, 7, 1), (None, "local", 4, 100, 4000.0, 1, 1)], key=str)


def test_supply_ranks(spark):
    card = supply_scorecard_frame(merged(spark)).collect()
    assert {(r.name, r.casecount, r.cases_per_100k_rank, r.n95_percapita_rank, r.n95_percase_rank, r.vent_percapita_rank) for r in card} == {
        ("ohio", 10, 4, 3, 1, 4), ("ohio", 20, 3, 3, 2, 4), ("erie", 3, 1, 1, 3, 1), ("nowhere", None, None, 2, None, 2), (None, 4, 2, 5, 4, 2)}


def test_map_keeps_every_contiguous_outline(spark):
    states = {"OH": "39", "NY": "36", "TX": "48", "AK": "02"}
    codes = spark.createDataFrame([(s, c, s) for s, c in states.items()] * 2, "state string, state_code string, state_name string")
    shapes = spark.createDataFrame([(c, s, bytearray(b"outline")) for s, c in [*states.items(), ("PR", "72")]],
                                   "STATEFP string, STUSPS string, geometry binary")
    # Alaska is off the map, so its value does not widen the classes.
    card = spark.createDataFrame([("39", 12.0), ("36", 52.0), ("02", 900.0)], "geoid string, dollars_percase double")
    layer = map_layer_frame(shapes, codes, card).collect()
    assert {(r.STUSPS, r.dollars_percase, r.class_index, r.class_lower, r.class_upper) for r in layer} == {
        ("OH", 12.0, 1, 10.0, 20.0), ("NY", 52.0, 5, 50.0, 60.0), ("TX", None, None, None, None)}
    assert len(layer) == 3 and all(bytes(r.geometry) == b"outline" for r in layer)
