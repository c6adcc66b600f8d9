"""Moving landed readings into the historical table before they expire."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.operators.history import dedupe_observations
from stratus.operators.staging import HISTORICAL_TABLE_SQL
from stratus.plans.lifecycle import expire_rows, read_landed
from stratus.plans.warehouse import ensure_checkpoint_dir
from stratus.schemas import MEASURES
from stratus.sources.historical import normalize_flagged, sorted_for_storage
from stratus.sources.stored import write_partitioned


def archive_landed_readings(
    spark: SparkSession, landed: str, historical: str, rejects: str, as_of, ttl_days: int = 90
) -> DataFrame:
    """Add readings that are about to expire to the historical table, then expire them.

    Due is the latest landed version of a station's day once it is ``ttl_days`` old; an older
    version waits for it.  A station's day that the table already holds stays as it is.
    Readings that the table can't take are kept in ``rejects``, by the instant they were due.
    Returns the rows added.

    Landed rows expire only after both writes have ended, so a run that fails can be
    repeated: what it had stored is found in the table and not added again.
    """
    ensure_checkpoint_dir(spark)
    now = as_utc_datetime(as_of)
    latest = dedupe_observations(read_landed(spark, landed)).where("station_id <> ''")
    due = latest.where(F.col("_ingested_at") <= F.lit(now - _dt.timedelta(days=ttl_days)))
    shaped = normalize_flagged(due.withColumn("location", F.struct("lon", "lat"))).checkpoint()

    rejected = shaped.where("reject_reason is not null").withColumn("due_at", F.lit(now.strftime("%Y%m%dT%H%M%S")))
    write_partitioned(rejected, rejects, ["due_at"], mode="overwrite", dynamic=True)

    sound = shaped.where("reject_reason is null").drop("reject_reason")
    # One value per year of observations, so that only those partitions are searched.
    years = [r.year for r in sound.select("year").distinct().collect()]
    stored = spark.read.parquet(historical).where(F.col("year").isin(years)).select("station_id", "date")
    added = sound.join(stored, ["station_id", "date"], "left_anti").select(*sound.columns).checkpoint()
    write_partitioned(sorted_for_storage(added), historical, ["year"], mode="append")
    expire_rows(spark, landed, ttl_days, now)
    return added


# DuckDB check SQL template over the raw tables for the rows added.
ARCHIVED_READINGS_SQL_TEMPLATE = f"""
WITH latest AS (
  SELECT * FROM streamed_observations WHERE station_id <> ''
  QUALIFY row_number() OVER (PARTITION BY station_id, date ORDER BY _ingested_at DESC, _kafka_offset DESC, _kafka_partition DESC) = 1
)
SELECT station_id, date, {", ".join(MEASURES)}, struct_pack(lon := lon, lat := lat) AS location, elevation, name, year(date)::INTEGER AS year
FROM latest
WHERE _ingested_at + INTERVAL 90 DAY <= TIMESTAMPTZ '{{as_of}}+00'
  AND least(precipitation, snowfall, snowDepth, averageWindSpeed, maxWindSpeed) >= 0
  AND percentDailySun BETWEEN 0 AND 255 AND weatherType BETWEEN 0 AND 20
  AND (station_id, date) NOT IN (SELECT (station_id, date) FROM ({HISTORICAL_TABLE_SQL}) h)
"""
