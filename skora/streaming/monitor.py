"""Streaming run monitor: keep per-epoch training metrics current while step
logs arrive late, out of order or twice.

Repeated log rows are dropped in streaming state keyed by ``(run_id, fold,
step)``; the epoch roll-up is the batch job's aggregation, kept in complete
mode, and every micro-batch overwrites the metrics table, whose size is the
number of epochs, not of log rows. The checkpoint holds offsets and state,
so a restarted query resumes without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skora.operators.runs import epoch_rollup
from skora.tables import SCHEMAS


def step_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of step-log Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(SCHEMAS["run_steps"]).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def monitor_runs(steps: DataFrame, out: str, trigger_once: bool = True, repeats_within: str | None = None):
    """Start the monitor; returns the running query. Metrics land in
    ``out/metrics``, progress in ``out/_checkpoint``.

    By default a repeated step is recognised however late it arrives, which
    keeps one state entry per step for the life of the query. With
    ``repeats_within`` (say ``"2 hours"``) repeats are only looked for within
    that much ``logged_at`` time, so the state stays bounded on a long-lived
    stream; rows logged further behind the newest row than that are dropped.
    """
    keys = ["run_id", "fold", "step"]
    if repeats_within:
        distinct_steps = steps.withWatermark("logged_at", repeats_within).dropDuplicatesWithinWatermark(keys)
    else:
        distinct_steps = steps.dropDuplicates(keys)
    metrics = epoch_rollup(distinct_steps)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/metrics")

    writer = metrics.writeStream.outputMode("complete").foreachBatch(write_batch) \
        .option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_metrics(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/metrics").select(
        "run_id", "fold", "epoch", "steps", "rows", "learning_rate", "train_loss", "train_acc", "valid_loss",
        "val_acc", "val_f1")
