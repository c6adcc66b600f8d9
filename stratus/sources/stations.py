"""The station dimension: loading the delivered list once, with a load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.sources.stored import PARQUET_OPTIONS, read_stored

STATION_TABLE_COLUMNS = [
    "id", "name", "country", "state", "latitude", "longitude", "elevation", "wmo_id", "loaded_at",
]


def station_table(stations: DataFrame, as_of) -> DataFrame:
    """The delivered station list in the stored shape, stamped ``loaded_at``.

    Every row is kept as delivered: repeated rows, empty ids and untrimmed
    names included.
    """
    return stations.select(
        F.col("station_id").alias("id"),
        "name", "country", "state", "latitude", "longitude", "elevation", "wmo_id",
        F.lit(as_utc_datetime(as_of)).alias("loaded_at"),
    )


def load_stations(
    spark: SparkSession, stations: DataFrame, target: str, as_of, force: bool = False
) -> DataFrame:
    """Store the station list at ``target`` unless it already holds rows.

    ``force`` replaces the stored list wholly.  Returns the stored rows.
    """
    existing = read_stored(spark, target)
    if force or existing is None or existing.limit(1).count() == 0:
        station_table(stations, as_of).coalesce(1).write.mode("overwrite").options(
            **PARQUET_OPTIONS
        ).parquet(target)
    return spark.read.parquet(target).select(*STATION_TABLE_COLUMNS)


# DuckDB check SQL template for the stored station table; ``{as_of}``
# is the load time.
LOAD_STATIONS_SQL_TEMPLATE = """
SELECT station_id AS id, name, country, state, latitude, longitude, elevation, wmo_id,
       TIMESTAMPTZ '{as_of}+00' AS loaded_at
FROM stations
"""
