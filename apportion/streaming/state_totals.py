"""Per-state award totals kept current while award files arrive.

New award export files dropped into a folder are read as a stream, cleaned
and scoped exactly like the batch tables (the code list is a static table
joined to the stream), and aggregated per state in Spark's state store.  The
checkpoint folder records which files were read and the running totals, so a
stopped job resumes where it left off: no file is counted twice or skipped.

Every trigger writes the complete, current totals (at most one row per
jurisdiction in scope) to a new snapshot folder named after the batch id.  A
replayed batch writes identical rows, so readers may take any snapshot of the
latest batch; :func:`read_latest_totals` does that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from apportion.operators.aggregate import strict_sum
from apportion.plans.awards import (
    clean_award_frame,
    no_research_frame,
    scoped_frame,
    state_award_frame,
)
from apportion.session import new_run_dir
from apportion.sources.tables import read_table, table_path

BATCH_COLUMN = "batch"


def scoped_state_totals(stream: DataFrame, codes: DataFrame) -> DataFrame:
    """Streaming aggregation of scoped award rows per state."""
    scoped = scoped_frame(no_research_frame(state_award_frame(clean_award_frame(stream), codes)))
    return scoped.groupBy("state").agg(
        F.count(F.lit(1)).alias("num_records"),
        strict_sum("award_amount").alias("total_dollars"))


def _stream_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """The folder a file stream watches, and a file name when ``source`` is a file."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def write_snapshot(batch: DataFrame, batch_id: int, output: str) -> None:
    """Save the full current totals, at most one row per jurisdiction, as one file.

    The rows are shuffled into that file.  Merging partitions instead would run
    the aggregation of every partition in one task, all holding memory at once.
    """
    folder = f"{output}/{BATCH_COLUMN}={batch_id:012d}-{uuid.uuid4().hex[:8]}"
    batch.repartition(1).write.mode("errorifexists").parquet(folder)


def start_state_totals(spark: SparkSession, source: str, codes: DataFrame, checkpoint: str,
                       output: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream from award files under ``source``.

    ``available_now`` processes every file present and stops; otherwise the
    query keeps running and picks up new files as they land.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, file_name = _stream_folder(spark, source)
    if file_name:
        # A single-file table: watch its folder for that file name only.
        reader = reader.option("pathGlobFilter", file_name)
    totals = scoped_state_totals(reader.parquet(folder), codes)

    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: write_snapshot(batch, batch_id, output)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _newest_snapshot(spark: SparkSession, output: str) -> str:
    """Folder of the newest finished snapshot; replays of one batch wrote identical rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = path(output)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((status.getPath().getName() for status in fs.listStatus(root)), reverse=True)
    for name in names:
        if name.startswith(f"{BATCH_COLUMN}=") and fs.exists(path(f"{output}/{name}/_SUCCESS")):
            return f"{output}/{name}"
    raise ValueError(f"no finished snapshot in {output}")


def read_latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals of the latest finished batch; older snapshots are not read."""
    return spark.read.parquet(_newest_snapshot(spark, output)).select("state", "num_records", "total_dollars")


def scoped_awards_stream_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the stream over the award table as arriving input, then read the totals."""
    run = new_run_dir(spark, "scoped_awards_stream")
    query = start_state_totals(spark, table_path(base_dir, "awards"),
                               read_table(spark, base_dir, "codes"),
                               checkpoint=f"{run}/checkpoint", output=f"{run}/totals")
    query.awaitTermination()
    return read_latest_totals(spark, f"{run}/totals")
