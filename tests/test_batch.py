import os

from apportion.plans import grant_reports, map_layers, scorecards
from apportion.plans.batch import AWARD_REPORTS, run_all


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_batch_matches_single_jobs(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "odd")
    saved = run_all(spark, base, os.path.join(scratch_dir, "reports"))
    assert set(AWARD_REPORTS) <= set(saved)
    exact = [n for n in AWARD_REPORTS if n not in ("approx_recipients_by_state",
                                                   "award_amount_quantiles_by_agency")]
    for name in exact:
        batch = spark.read.parquet(saved[name])
        single = getattr(grant_reports, name)(spark, base)
        assert batch.columns == single.columns, name
        assert _rows(batch) == _rows(single), name
    card = spark.read.parquet(saved["grant_scorecard"])
    assert _rows(card) == _rows(scorecards.grant_scorecard_frame(spark, base))
    layer = spark.read.parquet(saved["grant_map_layer"])
    assert _rows(layer) == _rows(map_layers.grant_map_layer(spark, base))
    assert os.path.isdir(os.path.join(scratch_dir, "reports", "grant_scorecard_csv"))
