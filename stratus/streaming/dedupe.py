"""The first arrival of each station and date, kept while the landed table streams by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratus.schemas import STREAMED, STREAMED_COLUMNS
from stratus.sources.stored import PARQUET_OPTIONS, drop_partitions, stored_partitions

KEY = ["station_id", "date"]
ARRIVAL = ["_ingested_at", "_kafka_offset", "_kafka_partition"]
BATCHES = T.StructType([*STREAMED.fields, T.StructField("batch_id", T.LongType())])


def first_arrivals(landed: DataFrame) -> DataFrame:
    """The earliest landed row of each station and date.

    Ties go to the lowest topic position, then to the lowest values.  The first of
    several firsts is the first of all, so parts can be reduced in any order.
    """
    rest = [c for c in STREAMED_COLUMNS if c not in [*KEY, *ARRIVAL]]
    first = landed.groupBy(*KEY).agg(F.min(F.struct(*ARRIVAL, *rest)).alias("first"))
    return first.select(*KEY, "first.*").select(*STREAMED_COLUMNS)


def _write(rows: DataFrame, out_path: str, batch_id: int) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**PARQUET_OPTIONS)
    writer.parquet(f"{out_path}/batch_id={batch_id}")


def start_dedupe(landed: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store every micro-batch's first arrivals in ``out_path``, in a partition that a retry replaces.

    No state is held and nothing is forgotten: a key counts however late its rows
    come, and a row that is read later but arrived earlier wins.  Read the result
    with :func:`read_first_arrivals`.
    """
    writer = landed.writeStream.foreachBatch(lambda batch, batch_id: _write(first_arrivals(batch), out_path, batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_first_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per station and date over all batches stored so far."""
    return first_arrivals(spark.read.schema(BATCHES).parquet(out_path))


def merge_batches(spark: SparkSession, out_path: str) -> None:
    """Replace the stored batches by a single one with the same result, to keep reading fast.

    The merged rows are written before the others are dropped.  Both together give
    the same result too, so a stop in between does no harm.
    """
    batches = [int(p["batch_id"]) for p in stored_partitions(spark, out_path)]
    if len(batches) > 1:
        _write(read_first_arrivals(spark, out_path), out_path, min(0, *batches) - 1)
        drop_partitions(spark, out_path, [{"batch_id": b} for b in batches])
