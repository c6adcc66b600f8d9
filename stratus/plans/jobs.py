"""Ready-to-run jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a delivery folder holding the raw tables as
``<name>.parquet``.  Jobs that store tables write them into a fresh
warehouse folder under the session's shared root (see
``stratus.plans.warehouse``).  The reporting instant is the session setting
``stratus.as_of`` when present, otherwise ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.functions.constants import EUROPEAN_FIPS_NAMES, EVENT_TYPES
from stratus.operators import analytics as A
from stratus.operators import climate as Climate
from stratus.operators import history as Hist
from stratus.operators import intermediate as I
from stratus.operators import marts as M
from stratus.operators import monitoring as Mon
from stratus.operators import quality as Q
from stratus.operators import readings as Readings
from stratus.operators import staging as S
from stratus.operators import storage as Store
from stratus.operators import temperatures as Temperatures
from stratus.operators.dashboards import dashboard_points
from stratus.plans import adhoc as Adhoc
from stratus.plans import archive as Archive
from stratus.plans import build as Build
from stratus.plans import catchup as CatchUp
from stratus.plans import lifecycle as Life
from stratus.plans.recovery import recover_dead_letters as recover_into
from stratus.plans.warehouse import Warehouse
from stratus.schemas import RAW_SCHEMAS, STREAMED
from stratus.sources.footers import parquet_footers, table_footers
from stratus.sources.historical import backfill_historical
from stratus.sources.stations import load_stations
from stratus.sources.stored import table_exists, write_partitioned, written_tables
from stratus.streaming import dedupe as Dedupe
from stratus.streaming import landing as Landing
from stratus.streaming import rates as Rates
from stratus.sources import messages as Msg
from stratus.sources.historical import (
    date_window, dated_in_years, normalize_historical, rejected_historical, scan_years, write_year_partitioned,
)
from stratus.sources.raw import raw_path, read_raw
from stratus.sources.stations import station_table

# The instant the bundled deliveries were cut at: sending, landing and
# logging all end at 2027-01-05 12:00:00 UTC.
DEFAULT_AS_OF = "2027-01-05 12:00:00"


def use_utc(spark: SparkSession) -> None:
    """Run in UTC so calendar days, minutes and seconds are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def as_of(spark: SparkSession):
    """The reporting instant for this session, as an aware UTC datetime."""
    return as_utc_datetime(spark.conf.get("stratus.as_of", DEFAULT_AS_OF))


# ---------------------------------------------------------------------------
# Shared inputs.

def historical_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The normalized historical table over the whole delivered file."""
    use_utc(spark)
    return normalize_historical(read_raw(spark, source_dir, "daily_observations"))


def streamed_table(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, source_dir, "streamed_observations")


def staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging union; the historical file is cut to the staging window
    on its raw date first, so the bounds reach the Parquet scan."""
    use_utc(spark)
    raw = date_window(
        read_raw(spark, source_dir, "daily_observations"), S.STAGING_FIRST_DATE, as_of(spark).date()
    )
    return S.stg_observations(normalize_historical(raw), streamed_table(spark, source_dir), as_of(spark))


def stored_when_built(name: str):
    """Make a function that computes the model ``name`` read it instead where it is stored.

    That is so when the session names a built warehouse in ``stratus.models.dir``;
    every report on the model then reads the stored table and no raw file.
    """

    def wrap(compute: Callable[[SparkSession, str], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
        @wraps(compute)
        def model(spark: SparkSession, source_dir: str) -> DataFrame:
            root = spark.conf.get("stratus.models.dir", None)
            return Build.read_model(spark, Warehouse(root), name) if root else compute(spark, source_dir)

        return model

    return wrap


@stored_when_built("observations_enriched")
def enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.observations_enriched(staged(spark, source_dir))


@stored_when_built("station_yearly")
def yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.station_yearly(enriched(spark, source_dir))


def stations_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return station_table(read_raw(spark, source_dir, "stations"), as_of(spark))


# ---------------------------------------------------------------------------
# Source and staging jobs.

def normalize_historical_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize every delivered historical row; rejected rows are counted and stored apart with their reason."""
    use_utc(spark)
    raw = read_raw(spark, source_dir, "daily_observations")
    wh = Warehouse.fresh(spark, "normalize")
    counted = Observation("rejected")
    rejected_historical(raw).observe(counted, F.count(F.lit(1)).alias("rejected")).write.parquet(wh.historical_rejects)
    counts = spark.createDataFrame([(counted.get["rejected"],)], "rejected bigint")
    counts.write.parquet(wh.table("ops", "historical_reject_count"))
    return normalize_historical(raw)


def scan_years_job(spark: SparkSession, source_dir: str, start_year: int = 1763, end_year: int = 2010) -> DataFrame:
    """Source rows dated in the backfill's default year range, unchanged."""
    use_utc(spark)
    return scan_years(read_raw(spark, source_dir, "daily_observations"), start_year, end_year)


def observations_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.observations_all(historical_table(spark, source_dir), streamed_table(spark, source_dir))


def stg_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return staged(spark, source_dir)


def stg_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.stg_stations(stations_loaded(spark, source_dir))


def observations_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    return enriched(spark, source_dir)


def station_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the station-year table, store it for its consumers and return the stored rows."""
    path = Build.model_path(Warehouse.fresh(spark, "station-yearly"), "station_yearly")
    built = yearly(spark, source_dir)
    built.write.parquet(path)
    return spark.read.schema(built.schema).parquet(path)


def enrich_with_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return I.enrich_with_stations(enriched(spark, source_dir), stg_stations(spark, source_dir))


# ---------------------------------------------------------------------------
# Marts.

@stored_when_built("global_temperature_yearly")
def global_temperature_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.global_temperature_yearly(yearly(spark, source_dir), as_of(spark))


@stored_when_built("extreme_weather_events")
def extreme_weather_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.extreme_weather_events(enriched(spark, source_dir))


@stored_when_built("top_hottest_stations")
def top_hottest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.top_hottest_stations(yearly(spark, source_dir))


@stored_when_built("precipitation_by_country")
def precipitation_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.precipitation_by_country(yearly(spark, source_dir))


@stored_when_built("ingestion_metrics")
def ingestion_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.ingestion_metrics(
        historical_table(spark, source_dir), streamed_table(spark, source_dir), as_of(spark)
    )


# ---------------------------------------------------------------------------
# Analytics reports.

def global_temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.global_temperature_trend(global_temperature_yearly(spark, source_dir))


def warmest_years(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.warmest_years(global_temperature_yearly(spark, source_dir))


def decade_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.decade_comparison(yearly(spark, source_dir))


def hottest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.hottest_stations(top_hottest_stations(spark, source_dir))


def coldest_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.coldest_stations(top_hottest_stations(spark, source_dir))


def extreme_event_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.extreme_event_counts(extreme_weather_events(spark, source_dir))


def _warm_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalized readings above 0 °C; the raw column is compared so that the scan can skip the others."""
    use_utc(spark)
    return normalize_historical(read_raw(spark, source_dir, "daily_observations").where("tempMax > 0"))


def highest_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.highest_temperatures(_warm_readings(spark, source_dir))


def hottest_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.hottest_areas(_warm_readings(spark, source_dir))


def country_precipitation_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.country_precipitation_series(precipitation_by_country(spark, source_dir))


def snow_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.snow_coverage_by_year(historical_table(spark, source_dir))


def weather_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.weather_type_distribution(historical_table(spark, source_dir))


def count_all_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.count_all_rows(historical_table(spark, source_dir), streamed_table(spark, source_dir))


def min_max_boundaries(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.min_max_boundaries(historical_table(spark, source_dir))


def stations_no_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stations_no_precipitation(historical_table(spark, source_dir))


def best_holiday_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.best_holiday_conditions(yearly(spark, source_dir))


def most_rainy_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.most_rainy_stations(yearly(spark, source_dir))


def stations_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.stations_by_country(yearly(spark, source_dir))


def precipitation_by_country_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily rain per year and European country, named by FIPS 10-4 code."""
    names = A.country_names_frame(spark, EUROPEAN_FIPS_NAMES)
    return A.precipitation_by_country_name(enriched(spark, source_dir), names)


def snow_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.snow_anomaly(snow_coverage_by_year(spark, source_dir))


def wettest_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.wettest_countries(precipitation_by_country(spark, source_dir))


def heat_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    return Climate.heat_waves(enriched(spark, source_dir))


def global_temperature_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Climate.global_temperature_anomaly(read_raw(spark, source_dir, "daily_observations"), as_of(spark))


def publish_dashboards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models, export each dashboard's points from the stored tables and return them."""
    wh = Warehouse.fresh(spark, "dashboards")
    build_models_into(spark, source_dir, wh, run_checks_after=False)
    path = wh.table("marts", "dashboards")
    points = dashboard_points({m.name: Build.read_model(spark, wh, m.name) for m in Build.MODELS if not m.view})
    write_partitioned(points, path, ["dashboard"])
    return spark.read.parquet(path).select(*points.columns)


# ---------------------------------------------------------------------------
# Message replay and decoding.

def replay_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated historical source row, in date then station order."""
    use_utc(spark)
    return Msg.replay_extract(read_raw(spark, source_dir, "daily_observations"))


def to_wire_records(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Msg.to_wire_records(
        Msg.replay_extract(read_raw(spark, source_dir, "daily_observations"), ordered=False)
    )


def validate_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag every wire record as valid or not; the number of each is stored in ``ops/validation_counts``."""
    checked = Msg.validate_records(to_wire_records(spark, source_dir))
    counts = checked.groupBy("valid").agg(F.count(F.lit(1)).alias("records"))
    counts.write.parquet(Warehouse.fresh(spark, "validate").table("ops", "validation_counts"))
    return checked


def encode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return Msg.encode_messages(Msg.validate_records(to_wire_records(spark, source_dir)).where("valid"))


def publish_replay_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay every year to a topic folder in a fresh warehouse; report counts."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "publish")
    return Msg.publish_replay_messages(
        spark, read_raw(spark, source_dir, "daily_observations"), wh.topic
    )


def decode_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Msg.decode_messages(read_raw(spark, source_dir, "observation_messages"))


def route_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the topic's malformed messages as a dead-letter table and read it back."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "dead-letters")
    letters = Msg.route_dead_letters(read_raw(spark, source_dir, "observation_messages"))
    letters.withColumn("_ingested_at", F.date_trunc("second", F.current_timestamp())).write.mode(
        "overwrite"
    ).parquet(wh.dead_letters)
    return spark.read.parquet(wh.dead_letters).select(
        "raw_message", "error", "_kafka_offset", "_kafka_partition"
    )


# ---------------------------------------------------------------------------
# Monitoring.

def ingestion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.ingestion_rate(streamed_table(spark, source_dir), as_of(spark))


def partition_offsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.partition_offsets(streamed_table(spark, source_dir))


def consumer_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.consumer_lag(read_raw(spark, source_dir, "observation_messages"), streamed_table(spark, source_dir))


def consumer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.consumer_status(streamed_table(spark, source_dir))


def message_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.message_completeness(
        read_raw(spark, source_dir, "observation_messages"), streamed_table(spark, source_dir), as_of(spark)
    )


def ingestion_speed_recent(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.ingestion_speed_recent(streamed_table(spark, source_dir), as_of(spark))


def ingestion_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.ingestion_timeline(streamed_table(spark, source_dir), as_of(spark))


def data_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.data_freshness(ingestion_metrics(spark, source_dir), as_of(spark))


def freshness_alert(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.freshness_alert(data_freshness(spark, source_dir))


def ingestion_health(spark: SparkSession, source_dir: str) -> DataFrame:
    return Mon.ingestion_health(historical_table(spark, source_dir), streamed_table(spark, source_dir))


def query_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Mon.query_latency_report(read_raw(spark, source_dir, "query_log"), as_of(spark))


def query_latency_p95_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Mon.query_latency_p95_approx(read_raw(spark, source_dir, "query_log"))


def run_success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Mon.run_success_rate(read_raw(spark, source_dir, "job_runs"), as_of(spark))


def slo_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four service objectives, measured and judged at the reporting instant."""
    reports = [r(spark, source_dir) for r in (freshness_alert, run_success_rate, message_completeness, query_latency_report, consumer_lag)]
    return Mon.slo_report(*reports, streamed_table(spark, source_dir), as_of(spark))


# ---------------------------------------------------------------------------
# Data quality.

def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the delivered historical file's 15 columns."""
    use_utc(spark)
    return Q.check_not_null(read_raw(spark, source_dir, "daily_observations"))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_unique(stg_stations(spark, source_dir), "station_id")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_accepted_values(extreme_weather_events(spark, source_dir), "event_type", EVENT_TYPES)


def check_no_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_no_future_dates(historical_table(spark, source_dir), as_of(spark))


def check_temperature_range(spark: SparkSession, source_dir: str) -> DataFrame:
    hist = historical_table(spark, source_dir)
    return Q.check_temperature_range(hist.select((F.col("tempMax") / 10).alias("temp_max_c")))


def check_orphan_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.check_orphan_stations(staged(spark, source_dir), stg_stations(spark, source_dir))


def orphan_station_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return Q.orphan_station_rows(staged(spark, source_dir), stg_stations(spark, source_dir))


def duplicate_landings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages landed more than once, per topic partition."""
    return Q.duplicate_landings(streamed_table(spark, source_dir))


def conflicting_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Historical station-days reported with different maximum temperatures."""
    return Q.conflicting_readings(historical_table(spark, source_dir))


def canonical_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store one agreed reading per station and day, and the source rows of those with conflicts apart."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "canonical")
    sources = [read_raw(spark, source_dir, name) for name in ("daily_observations", "streamed_observations")]
    path = wh.table("staging", "canonical_observations")
    Readings.canonical_observations(*sources).write.parquet(path)
    canonical = spark.read.parquet(path)
    Readings.conflicting_sources(canonical, *sources).write.parquet(wh.table("ops", "conflicting_sources"))
    return canonical


def quality_control_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the historical file's suspect temperatures in a table of their own and return them."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "quality-control")
    raw = read_raw(spark, source_dir, "daily_observations")
    spread, suspects = wh.table("ops", "monthly_spread"), wh.table("ops", "suspect_readings")
    Readings.monthly_spread(raw).write.parquet(spread)
    Readings.suspect_readings(raw, spark.read.parquet(spread)).write.parquet(suspects)
    return spark.read.parquet(suspects)


def neighbour_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return Temperatures.neighbour_disagreements(read_raw(spark, source_dir, "daily_observations"))


def fill_missing_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the historical file's missing temperatures from stored normals."""
    use_utc(spark)
    raw = read_raw(spark, source_dir, "daily_observations")
    normals = Warehouse.fresh(spark, "normals").table("ops", "temperature_normals")
    Temperatures.temperature_normals(raw).write.parquet(normals)
    return Temperatures.missing_temperatures(raw, spark.read.parquet(normals))


# ---------------------------------------------------------------------------
# Versions and history.

def dedupe_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return Hist.dedupe_observations(streamed_table(spark, source_dir))


# The instant the initial station list is taken to describe.
STATION_BASELINE_AT = "2026-01-01 00:00:00"


def station_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the station history from the list, then merge each delivery in
    time order into the stored table, closing replaced versions."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "station-history")
    stations = read_raw(spark, source_dir, "stations")
    updates = read_raw(spark, source_dir, "station_updates")
    path = wh.table("staging", "station_history") + "/version=0"
    Hist.station_history(stations, updates.limit(0), STATION_BASELINE_AT).write.parquet(path)
    # Stations of one delivery are stamped seconds or hours apart, so a merge takes a whole
    # day.  Each merged history is a new stored version, so no step reads the folder it writes.
    day = F.to_date("delivered_at")
    days = [r[0] for r in updates.select(day).distinct().orderBy(day).collect()]
    for n, at in enumerate(days, start=1):
        merged = Hist.merge_station_delivery(spark.read.parquet(path), updates.where(day == F.lit(at)))
        path = wh.table("staging", "station_history") + f"/version={n}"
        merged.write.parquet(path)
    return spark.read.parquet(path).select(*Hist.HISTORY_COLUMNS)


# ---------------------------------------------------------------------------
# Stored tables: backfill, station load, storage reports and lifecycle.

def _backfilled(spark: SparkSession, source_dir: str, wh: Warehouse) -> str:
    use_utc(spark)
    backfill_historical(
        spark, read_raw(spark, source_dir, "daily_observations"), wh.historical,
        rejects_path=wh.historical_rejects,
    )
    return wh.historical


def _landed(spark: SparkSession, source_dir: str, wh: Warehouse) -> str:
    """Store the delivered landed table in the warehouse's landed layout."""
    use_utc(spark)
    Life.store_landed(read_raw(spark, source_dir, "streamed_observations"), wh.streamed, mode="overwrite")
    return wh.streamed


def _dead_lettered(spark: SparkSession, source_dir: str, wh: Warehouse) -> str:
    """Store the topic's malformed messages, stamped with their send time."""
    use_utc(spark)
    msgs = read_raw(spark, source_dir, "observation_messages")
    out = Msg.decode_with_errors(msgs, "timestamp").where("malformed").select(
        "raw_message", "error", F.col("offset").alias("_kafka_offset"),
        F.col("partition").alias("_kafka_partition"), F.date_trunc("second", "timestamp").alias("_ingested_at"),
    ).withColumn("ingest_date", F.to_date("_ingested_at"))
    write_partitioned(out, wh.dead_letters, Life.DEAD_LETTER_PARTITIONS, mode="overwrite", dynamic=False)
    return wh.dead_letters


def backfill_historical_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill the default year range into a fresh year-partitioned table."""
    use_utc(spark)
    wh = Warehouse.fresh(spark, "backfill")
    return backfill_historical(
        spark, read_raw(spark, source_dir, "daily_observations"), wh.historical,
        rejects_path=wh.historical_rejects,
    ).rows


def load_stations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    wh = Warehouse.fresh(spark, "stations")
    return load_stations(spark, read_raw(spark, source_dir, "stations"), wh.stations, as_of(spark))


def verify_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill and load the stations, then report whether the load is usable.

    The rows, files and bytes of each year partition are stored beside the
    verdict in ``ops/backfill_partitions``.
    """
    wh = Warehouse.fresh(spark, "verify")
    hist = _backfilled(spark, source_dir, wh)
    stations = load_stations(spark, read_raw(spark, source_dir, "stations"), wh.stations, as_of(spark))
    Store.partition_stats(parquet_footers(spark, hist)).coalesce(1).write.mode("overwrite").parquet(
        wh.table("ops", "backfill_partitions")
    )
    return Q.verify_backfill(spark.read.parquet(hist), stations)


def partition_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "partition-stats")
    return Store.partition_stats(parquet_footers(spark, _backfilled(spark, source_dir, wh)))


def column_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "column-compression")
    return Store.column_compression(parquet_footers(spark, _backfilled(spark, source_dir, wh)))


def table_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = Warehouse.fresh(spark, "table-compression")
    tables = {
        "historical": _backfilled(spark, source_dir, wh),
        "streaming": raw_path(source_dir, "streamed_observations"),
    }
    return Store.table_compression(_footers_of(spark, tables))


def _footers_of(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    return table_footers(spark, tables)


def compact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compact the backfilled year table; report rows, files and bytes per year."""
    wh = Warehouse.fresh(spark, "compact")
    report = Life.compact_table(spark, _backfilled(spark, source_dir, wh))
    return report.select("year", "rows", "files", "bytes")


def expire_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expire landed rows older than 90 days and dead letters older than 30
    days by ingest time; return the kept landed rows."""
    wh = Warehouse.fresh(spark, "expire")
    path = _landed(spark, source_dir, wh)
    Life.expire_rows(spark, path, 90, as_of(spark))
    Life.expire_rows(spark, _dead_lettered(spark, source_dir, wh), 30, as_of(spark))
    return Life.read_landed(spark, path)


def archive_landed_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the historical file and the landed table, then archive the readings about to expire; return those added."""
    wh = Warehouse.fresh(spark, "archive")
    landed = _landed(spark, source_dir, wh)
    write_year_partitioned(normalize_historical(read_raw(spark, source_dir, "daily_observations")), wh.historical)
    return Archive.archive_landed_readings(spark, landed, wh.historical, wh.table("ops", "archive_rejects"), as_of(spark))


def recover_dead_letters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the landed table and the dead letters, then land those that can be repaired; return them."""
    wh = Warehouse.fresh(spark, "recover")
    landed, dead = _landed(spark, source_dir, wh), _dead_lettered(spark, source_dir, wh)
    return recover_into(spark, read_raw(spark, source_dir, "observation_messages"), landed, dead, as_of(spark))


# Years removed by the registered example of a year drop.
DROP_YEARS_EXAMPLE = (2011,)


def drop_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove the example years from the landed table; return the kept rows."""
    wh = Warehouse.fresh(spark, "drop-years")
    path = _landed(spark, source_dir, wh)
    Life.drop_years(spark, path, DROP_YEARS_EXAMPLE)
    return Life.read_landed(spark, path)


def apply_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expire landed rows (90 days) and dead letters (30 days), then compact.

    The rows, files and bytes left per partition are stored in ``ops/retention_report``.
    """
    wh = Warehouse.fresh(spark, "retention")
    path = _landed(spark, source_dir, wh)
    dead = _dead_lettered(spark, source_dir, wh)
    report = Life.apply_retention(spark, path, dead, as_of(spark))
    report.write.parquet(wh.table("ops", "retention_report"))
    return Life.read_landed(spark, path)


def stored_warehouse(spark: SparkSession, source_dir: str, label: str = "warehouse") -> Warehouse:
    """A fresh warehouse with the raw tables stored and every model built."""
    wh = Warehouse.fresh(spark, label)
    _backfilled(spark, source_dir, wh)
    _landed(spark, source_dir, wh)
    _dead_lettered(spark, source_dir, wh)
    stations = load_stations(spark, read_raw(spark, source_dir, "stations"), wh.stations, as_of(spark))
    build_models_into(spark, source_dir, wh, stations, run_checks_after=False)
    return wh


# Layers that hold the data itself, not the jobs' own records.
DATA_LAYERS = ("raw", "staging", "marts")


def stored_tables(spark: SparkSession, wh: Warehouse, layers: Sequence[str] = DATA_LAYERS) -> dict[str, str]:
    """Name -> path of every table stored in the given layers of ``wh`` (views are not stored)."""
    found = {
        f"{layer}.{name}": path
        for layer in layers
        for name, path in written_tables(spark, f"{wh.root}/{layer}").items()
    }
    return {name: path for name, path in found.items() if table_exists(spark, path)}


def register_layers(spark: SparkSession, source_dir: str, wh: Warehouse) -> None:
    """Make the delivered tables and the raw and operational tables of ``wh`` queryable by name.

    The models are registered when they are built.
    """
    for name in RAW_SCHEMAS:
        if table_exists(spark, raw_path(source_dir, name)):
            read_raw(spark, source_dir, name).createOrReplaceTempView(name)
    for name, path in stored_tables(spark, wh, ("raw", "ops")).items():
        spark.read.parquet(path).createOrReplaceTempView(name.partition(".")[2].replace("/", "_"))


def snapshot_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot every stored table of a freshly built warehouse."""
    wh = stored_warehouse(spark, source_dir, "snapshot")
    return Life.snapshot_tables(spark, stored_tables(spark, wh), wh.snapshots, "daily-1")


def restore_and_verify(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot a built warehouse, restore every table and verify it."""
    wh = stored_warehouse(spark, source_dir, "restore")
    Life.snapshot_tables(spark, stored_tables(spark, wh), wh.snapshots, "daily-1")
    return Life.restore_and_verify(spark, wh.snapshots, "daily-1")


def table_inventory(spark: SparkSession, source_dir: str, layers: Sequence[str] = DATA_LAYERS) -> DataFrame:
    """Size and rows of every stored table of a freshly built warehouse, and
    its views, which store nothing and so have neither."""
    wh = stored_warehouse(spark, source_dir, "inventory")
    out = (
        table_footers(spark, stored_tables(spark, wh, layers))
        .withColumn("namespace", F.split("table_name", r"\.").getItem(0))
        .withColumn("table_name", F.split("table_name", r"\.").getItem(1))
        .withColumn("kind", F.lit("table"))
    )
    views = [("raw", "observations_all"), *((m.layer, m.name) for m in Build.MODELS if m.view)]
    none = spark.createDataFrame(
        [(layer, name, "view", None, None, None, None) for layer, name in views if layer in layers],
        "namespace string, name string, kind string, files bigint, bytes bigint, size string, rows bigint",
    )
    return Store.table_inventory(out).unionByName(none)


def table_inventory_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The inventory of the data layers, by table name, with bytes and rows only."""
    found = table_inventory(spark, source_dir)
    return found.select("namespace", F.col("name").alias("table_name"), "kind", "bytes", "rows")


# ---------------------------------------------------------------------------
# Model builds and checks.

def build_models_into(
    spark: SparkSession,
    source_dir: str,
    wh: Warehouse,
    stations: DataFrame | None = None,
    run_checks_after: bool = True,
):
    use_utc(spark)
    if stations is None:
        stations = stations_loaded(spark, source_dir)
    return Build.build_models(
        spark, wh, historical_table(spark, source_dir), streamed_table(spark, source_dir), stations, as_of(spark),
        run_checks_after=run_checks_after,
    )


def build_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every model into a fresh warehouse; rows per model."""
    return build_models_into(spark, source_dir, Warehouse.fresh(spark, "build")).models


def run_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models, run the declared checks and return their verdicts."""
    return build_models_into(spark, source_dir, Warehouse.fresh(spark, "checks")).checks


# An example statement for the ad hoc runner: the warmest years.
RUN_SQL_EXAMPLE = (
    "SELECT year, global_avg_temp_c, station_count FROM global_temperature_yearly "
    "ORDER BY global_avg_temp_c DESC, year"
)


def run_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the layers, run the example statement and report on it."""
    wh = Warehouse.fresh(spark, "sql")
    build_models_into(spark, source_dir, wh)
    register_layers(spark, source_dir, wh)
    result = Adhoc.run_sql(spark, RUN_SQL_EXAMPLE)
    return result.report(spark, RUN_SQL_EXAMPLE)


# Each year's global temperature beside the rows that the historical table has for it.
YEARS_WITH_ROWS = """
SELECT g.year, g.global_avg_temp_c, g.station_count, coalesce(h.n, 0) AS historical_rows
FROM global_temperature_yearly g LEFT JOIN (SELECT year, count(*) AS n FROM historical GROUP BY year) h ON g.year = h.year
"""


def run_sql_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an ad hoc statement over a mart and a raw table; the report on the run is stored in ``ops/sql_runs``."""
    wh = Warehouse.fresh(spark, "sql")
    write_year_partitioned(historical_table(spark, source_dir), wh.historical)
    build_models_into(spark, source_dir, wh, run_checks_after=False)
    register_layers(spark, source_dir, wh)
    result = Adhoc.run_sql(spark, YEARS_WITH_ROWS)
    result.report(spark, YEARS_WITH_ROWS).write.mode("append").parquet(wh.table("ops", "sql_runs"))
    return result.rows


def refresh_station_years(spark: SparkSession, source_dir: str, stored_path: str, built_at) -> DataFrame:
    """Rebuild the years of a stored station-year table that have readings landed after ``built_at``.

    Both inputs are read for those years only; other years' files stay as they are.
    """
    stream = streamed_table(spark, source_dir)
    changed = [r["year"] for r in Life.changed_years_since(stream, built_at).collect()]
    raw = dated_in_years(read_raw(spark, source_dir, "daily_observations"), changed)
    rows = S.stg_observations(normalize_historical(raw), dated_in_years(stream, changed), as_of(spark))
    return Life.refresh_years(spark, stored_path, I.station_yearly(I.observations_enriched(rows)), changed)


def catch_up_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the models, land the topic's new messages and carry them through; yearly figures with what is new."""
    wh = Warehouse.fresh(spark, "catch-up")
    _landed(spark, source_dir, wh)
    build_models_into(spark, source_dir, wh, run_checks_after=False)
    changes = catch_up(spark, source_dir, wh)
    new = changes.groupBy("year").agg(F.count(F.lit(1)).alias("new_messages"))
    yearly_figures = Build.read_model(spark, wh, "global_temperature_yearly")
    return yearly_figures.join(new, "year", "left").select(
        "year", "station_count", "global_avg_temp_c", "total_observations", F.coalesce("new_messages", F.lit(0)).alias("new_messages")
    )


def catch_up(spark: SparkSession, source_dir: str, wh: Warehouse) -> DataFrame:
    """Land the delivery's messages in a built warehouse and update its models; what they took in."""
    messages = Landing.read_message_stream(spark, _stream_path(source_dir, "observation_messages"))
    historical = read_raw(spark, source_dir, "daily_observations")
    return CatchUp.catch_up_models(spark, wh, messages, historical, stations_loaded(spark, source_dir), as_of(spark))


# ---------------------------------------------------------------------------
# Streaming jobs.

def land_message_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the topic into a copy of the landed table until drained."""
    wh = Warehouse.fresh(spark, "landing")
    target = _landed(spark, source_dir, wh)
    stream = Landing.read_message_stream(spark, _stream_path(source_dir, "observation_messages"))
    Landing.land_message_stream(spark, stream, target, wh.dead_letters, wh.checkpoint("landing")).awaitTermination()
    return Life.read_landed(spark, target)


def _stream_path(source_dir: str, name: str) -> str:
    """A pattern that a stream can read whether the table is one file or a folder of them."""
    return f"{source_dir.rstrip('/')}/{name}[.]parquet"


def _landed_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return spark.readStream.schema(STREAMED).option("maxBytesPerTrigger", str(Landing.BATCH_BYTES)).parquet(
        _stream_path(source_dir, "streamed_observations")
    )


def landing_rate_by_second_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed table into per-second counts; return the final counts."""
    wh = Warehouse.fresh(spark, "landing-rate")
    out = wh.table("ops", "landing_rate_by_second")
    Rates.start_landing_rate(_landed_stream(spark, source_dir), out, wh.checkpoint("landing-rate")).awaitTermination()
    return Rates.read_landing_rate(spark, out)


def dedupe_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed table keeping first arrivals; return what was kept."""
    wh = Warehouse.fresh(spark, "dedupe")
    out = wh.table("raw", "streamed_first")
    Dedupe.start_dedupe(_landed_stream(spark, source_dir), out, wh.checkpoint("dedupe")).awaitTermination()
    return Dedupe.read_first_arrivals(spark, out)
