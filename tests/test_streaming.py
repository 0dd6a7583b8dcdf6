import os

import pytest
from pyspark.sql import functions as F

from apportion.operators.aggregate import breakdown
from apportion.plans.awards import clean_award_frame, no_research_frame, scoped_frame, state_award_frame
from apportion.sources.tables import read_table
from apportion.streaming.state_totals import read_latest_totals, start_state_totals, write_snapshot


def test_stream_resumes_without_double_counting(spark, data_dir, scratch_dir):
    base = os.path.join(data_dir, "sf0.001")
    awards = read_table(spark, base, "awards")
    codes = read_table(spark, base, "codes")
    parts = awards.randomSplit([1.0, 1.0, 1.0], seed=3)
    source = os.path.join(scratch_dir, "incoming")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    output = os.path.join(scratch_dir, "totals")

    parts[0].write.mode("append").parquet(source)
    start_state_totals(spark, source, codes, checkpoint, output, max_files_per_trigger=1).awaitTermination()
    # New export files land in the watched folder while the job is stopped.
    parts[1].write.mode("append").parquet(source)
    parts[2].write.mode("append").parquet(source)
    # A restart with the same checkpoint reads only the new files.
    start_state_totals(spark, source, codes, checkpoint, output).awaitTermination()

    got = sorted(map(tuple, read_latest_totals(spark, output).collect()))
    arrived = spark.read.parquet(source)
    expected = breakdown(scoped_frame(no_research_frame(state_award_frame(clean_award_frame(arrived), codes))),
                         ["state"])
    assert got == sorted(map(tuple, expected.collect()))
    assert sum(r[1] for r in got) == expected.groupBy().sum("num_records").collect()[0][0]


def test_only_the_newest_finished_snapshot_is_read(spark, scratch_dir):
    output = os.path.join(scratch_dir, "totals")
    os.makedirs(output)
    with pytest.raises(ValueError):
        read_latest_totals(spark, output)
    for batch, records in ((9, 5), (10, 7), (11, 8)):
        rows = spark.createDataFrame([("TX", records, 1.0)], "state string, num_records long, total_dollars double")
        # Snapshot 11 lacks the mark of a finished write, and snapshot 9 is damaged.
        finished = str(batch < 11).lower()
        rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", finished).parquet(f"{output}/batch={batch:012d}-ab")
    with open(f"{output}/batch={9:012d}-ab/part-broken.parquet", "w") as broken:
        broken.write("made up for the test")
    assert [tuple(r) for r in read_latest_totals(spark, output).collect()] == [("TX", 7, 1.0)]


def test_a_snapshot_is_one_file_of_totals_computed_in_their_own_tasks(spark, scratch_dir):
    totals = spark.range(0, 8, numPartitions=4).select(F.spark_partition_id().alias("task"))
    write_snapshot(totals, 3, scratch_dir)
    (snapshot,) = os.listdir(scratch_dir)
    assert len([f for f in os.listdir(f"{scratch_dir}/{snapshot}") if f.startswith("part-")]) == 1
    assert {r.task for r in spark.read.parquet(f"{scratch_dir}/{snapshot}").collect()} == {0, 1, 2, 3}
