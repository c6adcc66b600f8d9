"""Streaming count of landed rows per second of ingest time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_landing_rate(landed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep per-second counts of the rows in ``landed`` up to date in ``out_path``.

    Every micro-batch stores its own counts in a partition named after it, which
    a retry replaces.  A row counts however late it arrives, and no state is held
    between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        seconds = batch.groupBy(F.date_trunc("second", "_ingested_at").alias("second_start"))
        counts = seconds.agg(F.count(F.lit(1)).alias("rows"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{out_path}/batch_id={batch_id}")

    writer = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_landing_rate(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count per second over all batches."""
    stored = spark.read.schema("second_start timestamp, rows long, batch_id long").parquet(out_path)
    return stored.groupBy("second_start").agg(F.sum("rows").alias("rows"))
