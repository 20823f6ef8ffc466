"""Streaming jobs run to completion over the files present now.

Each job starts its stream with an ``availableNow`` trigger, waits for it
and returns the table it maintains. Run again with the same ``path``, a job
resumes from its checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skora.session import output_dir
from skora.streaming import ingest, monitor
from skora.tables import read_table


def table_pattern(root: str, name: str) -> str:
    """A pattern that a file stream accepts for a single file and for a folder
    of part files alike; without a pattern it takes folders only."""
    return f"{root}/{name}.parque[t]"


def stream_image_ingest(spark: SparkSession, root: str, path: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode the image store as a stream against the labelled manifest."""
    out = path or output_dir(spark, "stream_images")
    files = ingest.file_stream(spark, table_pattern(root, "sketch_files"), None, max_files_per_trigger)
    manifest = read_table(spark, root, "sketch_train").dropDuplicates(["sample_id"])
    query = ingest.ingest_images(files, manifest, out)
    query.awaitTermination()
    return ingest.read_ingested(spark, out)


def stream_run_monitor(spark: SparkSession, root: str, path: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the step logs as a stream and return the per-epoch metrics."""
    out = path or output_dir(spark, "stream_runs")
    steps = monitor.step_stream(spark, table_pattern(root, "run_steps"), None, max_files_per_trigger)
    query = monitor.monitor_runs(steps, out)
    query.awaitTermination()
    return monitor.read_metrics(spark, out)
