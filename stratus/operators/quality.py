"""Data-quality checks.  Each returns its failing rows or counts; an empty
result is a pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.functions.constants import EVENT_TYPES, SOURCE_TYPES
from stratus.session import dealt_out


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Columns holding nulls, with their null counts, from one aggregate pass.

    A null struct counts; a null field inside a present struct does not.
    """
    cols = list(columns) if columns else list(df.columns)
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)])
    )
    return counts.select(stacked.alias("s")).select("s.column_name", "s.null_count").where(
        F.col("null_count") > 0
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-null values of ``column`` outside ``values``, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_no_future_dates(df: DataFrame, as_of, date_col: str = "date") -> DataFrame:
    """One row with ``future_date_count`` when rows are dated after ``as_of``'s day."""
    today = as_utc_datetime(as_of).date()
    return df.agg(F.count_if(F.col(date_col) > F.lit(today)).alias("future_date_count")).where(
        F.col("future_date_count") > 0
    )


def check_temperature_range(
    df: DataFrame, lo: float = -90, hi: float = 60, col: str = "temp_max_c"
) -> DataFrame:
    """One row with ``out_of_range_count`` for non-zero values outside [lo, hi]."""
    t = F.col(col)
    return df.agg(F.count_if((t != 0) & ((t < lo) | (t > hi))).alias("out_of_range_count")).where(
        F.col("out_of_range_count") > 0
    )


def orphan_station_rows(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Observed station ids absent from the station list, with rows and dates.

    Observations are reduced to one row per id before the anti join, so the
    join handles stations, not readings.
    """
    per_id = obs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    ids = stations.select("station_id").distinct()
    return per_id.join(ids, "station_id", "left_anti")


def check_orphan_stations(obs: DataFrame, stations: DataFrame, tolerance: int = 1_000_000) -> DataFrame:
    """One row with ``orphan_count`` when the station list is non-empty and
    more than ``tolerance`` observed ids are missing from it."""
    ids = stations.select("station_id").distinct()
    orphans = obs.select("station_id").distinct().join(ids, "station_id", "left_anti")
    tagged = orphans.select(F.lit(1).alias("_orphan"), F.lit(0).alias("_listed")).unionByName(
        stations.select(F.lit(0).alias("_orphan"), F.lit(1).alias("_listed"))
    )
    return (
        tagged.agg(
            F.sum("_orphan").cast("long").alias("orphan_count"),
            F.sum("_listed").alias("_listed"),
        )
        .where((F.col("_listed") > 0) & (F.col("orphan_count") > tolerance))
        .select("orphan_count")
    )


@dataclass(frozen=True)
class Check:
    """One declared check: its name, the model it reads and how it fails."""

    name: str
    model: str
    kind: str
    column: str | None = None
    values: tuple[str, ...] = ()

    def failures(self, models: dict[str, DataFrame], as_of, tolerance: int) -> DataFrame:
        df = models[self.model]
        if self.kind == "not_null":
            return df.where(F.col(self.column).isNull())
        if self.kind == "unique":
            return check_unique(df, self.column)
        if self.kind == "accepted_values":
            return check_accepted_values(df, self.column, self.values)
        if self.kind == "no_future_dates":
            return check_no_future_dates(df, as_of)
        if self.kind == "temperature_range":
            return check_temperature_range(df)
        if self.kind == "orphan_stations":
            return check_orphan_stations(df, models["stg_stations"], tolerance)
        raise ValueError(self.kind)

    def failure_metric(self):
        """Aggregate giving the failure count over the failing rows."""
        counted = {"no_future_dates": "future_date_count", "temperature_range": "out_of_range_count",
                   "orphan_stations": "orphan_count", "accepted_values": "occurrences"}
        if self.kind in counted:
            return F.coalesce(F.sum(counted[self.kind]), F.lit(0)).cast("long").alias("failures")
        return F.count(F.lit(1)).alias("failures")


def declared_checks() -> list[Check]:
    """The checks declared over the built models."""
    not_null = {
        "stg_observations": ["station_id", "date"],
        "stg_stations": ["station_id"],
        "observations_enriched": ["station_id", "date", "year", "country_code"],
        "station_yearly": ["station_id", "year"],
        "global_temperature_yearly": ["year", "station_count", "global_avg_temp_c"],
        "extreme_weather_events": ["station_id", "date", "event_type"],
        "top_hottest_stations": ["station_id"],
        "precipitation_by_country": ["country_code", "year"],
        "ingestion_metrics": ["source_type"],
    }
    checks = [Check(f"not_null:{m}.{c}", m, "not_null", c) for m, cols in not_null.items() for c in cols]
    for m, c in [("stg_stations", "station_id"), ("global_temperature_yearly", "year"),
                 ("top_hottest_stations", "station_id")]:
        checks.append(Check(f"unique:{m}.{c}", m, "unique", c))
    checks.append(Check("accepted_values:stg_observations.source_type", "stg_observations",
                        "accepted_values", "source_type", tuple(SOURCE_TYPES)))
    checks.append(Check("accepted_values:extreme_weather_events.event_type", "extreme_weather_events",
                        "accepted_values", "event_type", tuple(EVENT_TYPES)))
    checks.append(Check("no_future_dates", "stg_observations", "no_future_dates"))
    checks.append(Check("temperature_range", "observations_enriched", "temperature_range"))
    checks.append(Check("orphan_stations", "stg_observations", "orphan_stations"))
    return checks


# ---------------------------------------------------------------------------
# DuckDB check SQL builders over the SQL of the checked tables.

def check_not_null_sql(table_sql: str, columns: Sequence[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM ({table_sql}) t"
        for c in columns
    )
    return f"SELECT column_name, null_count FROM ({parts}) n WHERE null_count > 0"


def check_unique_sql(table_sql: str, column: str) -> str:
    return (
        f"SELECT CAST(\"{column}\" AS VARCHAR) AS value, count(*) AS occurrences FROM ({table_sql}) t "
        f"WHERE \"{column}\" IS NOT NULL GROUP BY 1 HAVING count(*) > 1"
    )


def check_accepted_values_sql(table_sql: str, column: str, values: Sequence[str]) -> str:
    accepted = ", ".join(f"'{v}'" for v in values)
    return (
        f"SELECT CAST(\"{column}\" AS VARCHAR) AS value, count(*) AS occurrences FROM ({table_sql}) t "
        f"WHERE \"{column}\" IS NOT NULL AND \"{column}\" NOT IN ({accepted}) GROUP BY 1"
    )


def check_no_future_dates_sql(table_sql: str) -> str:
    return (
        f"SELECT count(*) AS future_date_count FROM ({table_sql}) t "
        "WHERE date > DATE '{as_of_date}' HAVING count(*) > 0"
    )


def check_temperature_range_sql(table_sql: str) -> str:
    return (
        f"SELECT count(*) AS out_of_range_count FROM ({table_sql}) t "
        "WHERE temp_max_c <> 0 AND (temp_max_c < -90 OR temp_max_c > 60) HAVING count(*) > 0"
    )


def check_orphan_stations_sql(obs_sql: str, stations_sql: str, tolerance: int = 1_000_000) -> str:
    return f"""
SELECT orphan_count FROM (
  SELECT count(*) AS orphan_count FROM (SELECT DISTINCT station_id FROM ({obs_sql}) o) d
  WHERE station_id NOT IN (SELECT station_id FROM ({stations_sql}) s)
) c
WHERE (SELECT count(*) FROM ({stations_sql}) s2) > 0 AND orphan_count > {tolerance}
"""


def orphan_station_rows_sql(obs_sql: str, stations_sql: str) -> str:
    return f"""
SELECT station_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM ({obs_sql}) o
WHERE station_id NOT IN (SELECT station_id FROM ({stations_sql}) s)
GROUP BY station_id
"""


def verify_backfill(hist: DataFrame, stations: DataFrame) -> DataFrame:
    """What the backfill loaded and whether it is usable.

    An empty history fails; an empty station table only warns.  Both
    tables are summarized in one aggregate over their tagged union.
    """
    tagged = hist.select(F.lit(True).alias("_h"), "date", F.col("year")).unionByName(
        stations.select(F.lit(False).alias("_h"), F.lit(None).cast("date").alias("date"),
                        F.lit(None).cast("int").alias("year"))
    )
    return tagged.agg(
        F.count_if(F.col("_h")).alias("total_rows"),
        F.min("date").alias("earliest_date"),
        F.max("date").alias("latest_date"),
        F.countDistinct("year").alias("year_count"),
        F.count_if(~F.col("_h")).alias("station_rows"),
    ).select(
        "*",
        (F.col("total_rows") > 0).alias("passed"),
        (F.col("station_rows") == 0).alias("warning"),
    )


def verify_backfill_sql(historical_sql: str) -> str:
    """DuckDB check SQL for verify_backfill after a default-range backfill."""
    return f"""
SELECT total_rows, earliest_date, latest_date, year_count, station_rows,
       total_rows > 0 AS passed, station_rows = 0 AS warning
FROM (SELECT count(*) AS total_rows, min(date) AS earliest_date, max(date) AS latest_date,
             count(DISTINCT year) AS year_count,
             (SELECT count(*) FROM stations) AS station_rows
      FROM ({historical_sql}) h WHERE year BETWEEN 1763 AND 2010) v
"""


def duplicate_landings(stream: DataFrame) -> DataFrame:
    """Per topic partition: offsets landed more than once and the extra rows.

    Two map-side-combined aggregates: one row per (partition, offset), then
    one per partition.
    """
    per_offset = stream.groupBy("_kafka_partition", "_kafka_offset").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_offset.where(F.col("n") > 1)
        .groupBy("_kafka_partition")
        .agg(
            F.count(F.lit(1)).alias("duplicated_offsets"),
            F.sum(F.col("n") - 1).alias("extra_rows"),
        )
    )


def conflicting_readings(hist: DataFrame) -> DataFrame:
    """Station-days reported more than once with different maximum temperatures.

    Grouping is by station and day, so a station with a long history spreads
    over many groups.  Nearly every station-day is reported once, so rows are
    sorted, which can spill, and only those of a conflict are summed up.
    """
    same = Window.partitionBy("station_id", "date")
    spread = {"min_temp_max": F.min("tempMax").over(same), "max_temp_max": F.max("tempMax").over(same)}
    days = dealt_out(hist.select("station_id", "date", "tempMax"), "station_id", "date")
    conflicts = days.withColumns(spread).where("min_temp_max < max_temp_max")
    return conflicts.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("tempMax").alias("distinct_temp_max"),
        F.min("tempMax").alias("min_temp_max"),
        F.max("tempMax").alias("max_temp_max"),
    )


# DuckDB check SQL for the two reports above.
DUPLICATE_LANDINGS_SQL = """
SELECT _kafka_partition, count(*) AS duplicated_offsets, sum(n - 1)::BIGINT AS extra_rows
FROM (SELECT _kafka_partition, _kafka_offset, count(*) AS n
      FROM streamed_observations GROUP BY 1, 2) o
WHERE n > 1
GROUP BY _kafka_partition
"""


def conflicting_readings_sql(historical_sql: str) -> str:
    return f"""
SELECT station_id, date, count(*) AS rows, count(DISTINCT tempMax) AS distinct_temp_max,
       min(tempMax) AS min_temp_max, max(tempMax) AS max_temp_max
FROM ({historical_sql}) h
GROUP BY station_id, date
HAVING count(DISTINCT tempMax) > 1
"""
