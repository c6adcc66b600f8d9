"""Each report equals its DuckDB check SQL over the sf0.01 tables."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from stratus.functions.constants import EUROPEAN_FIPS_NAMES, EVENT_TYPES
from stratus.operators import analytics as A
from stratus.operators import climate as C
from stratus.operators import history as H
from stratus.operators import intermediate as I
from stratus.operators import marts as M
from stratus.operators import monitoring as Mon
from stratus.operators import quality as Q
from stratus.operators import readings as R
from stratus.operators import staging as S
from stratus.operators import temperatures as T
from stratus.plans import archive as Archive
from stratus.plans import build as B
from stratus.plans import jobs
from stratus.plans import lifecycle as L
from stratus.sources import historical as Hx
from stratus.sources import stations as St
from stratus.schemas import HISTORICAL_COLUMNS
from stratus.sources import messages as Msg

TABLES = ["daily_observations", "stations", "station_updates", "observation_messages",
          "streamed_observations", "query_log", "job_runs"]

CASES = {
    "normalize_historical": (jobs.normalize_historical_job, S.HISTORICAL_TABLE_SQL),
    "observations_all": (jobs.observations_all, S.OBSERVATIONS_ALL_SQL),
    "stg_observations": (jobs.stg_observations, S.STG_OBSERVATIONS_SQL_TEMPLATE),
    "stg_stations": (jobs.stg_stations, S.STG_STATIONS_SQL_TEMPLATE),
    "observations_enriched": (jobs.observations_enriched, I.OBSERVATIONS_ENRICHED_SQL_TEMPLATE),
    "station_yearly": (jobs.station_yearly, I.STATION_YEARLY_SQL_TEMPLATE),
    "enrich_with_stations": (jobs.enrich_with_stations, I.ENRICH_WITH_STATIONS_SQL_TEMPLATE),
    "global_temperature_yearly": (jobs.global_temperature_yearly, M.GLOBAL_TEMPERATURE_YEARLY_SQL_TEMPLATE),
    "extreme_weather_events": (jobs.extreme_weather_events, M.EXTREME_WEATHER_EVENTS_SQL_TEMPLATE),
    "top_hottest_stations": (jobs.top_hottest_stations, M.TOP_HOTTEST_STATIONS_SQL_TEMPLATE),
    "precipitation_by_country": (jobs.precipitation_by_country, M.PRECIPITATION_BY_COUNTRY_SQL_TEMPLATE),
    "ingestion_metrics": (jobs.ingestion_metrics, M.INGESTION_METRICS_SQL_TEMPLATE),
    "global_temperature_trend": (jobs.global_temperature_trend, A.GLOBAL_TEMPERATURE_TREND_SQL_TEMPLATE),
    "warmest_years": (jobs.warmest_years, A.WARMEST_YEARS_SQL_TEMPLATE),
    "decade_comparison": (jobs.decade_comparison, A.DECADE_COMPARISON_SQL_TEMPLATE),
    "hottest_stations": (jobs.hottest_stations, A.HOTTEST_STATIONS_SQL_TEMPLATE),
    "coldest_stations": (jobs.coldest_stations, A.COLDEST_STATIONS_SQL_TEMPLATE),
    "extreme_event_counts": (jobs.extreme_event_counts, A.EXTREME_EVENT_COUNTS_SQL_TEMPLATE),
    "highest_temperatures": (jobs.highest_temperatures, A.HIGHEST_TEMPERATURES_SQL),
    "hottest_areas": (jobs.hottest_areas, A.HOTTEST_AREAS_SQL),
    "country_precipitation_series": (jobs.country_precipitation_series, A.COUNTRY_PRECIPITATION_SERIES_SQL_TEMPLATE),
    "snow_coverage_by_year": (jobs.snow_coverage_by_year, A.SNOW_COVERAGE_BY_YEAR_SQL),
    "weather_type_distribution": (jobs.weather_type_distribution, A.WEATHER_TYPE_DISTRIBUTION_SQL),
    "count_all_rows": (jobs.count_all_rows, A.COUNT_ALL_ROWS_SQL),
    "min_max_boundaries": (jobs.min_max_boundaries, A.MIN_MAX_BOUNDARIES_SQL),
    "stations_no_precipitation": (jobs.stations_no_precipitation, A.STATIONS_NO_PRECIPITATION_SQL),
    "best_holiday_conditions": (jobs.best_holiday_conditions, A.BEST_HOLIDAY_CONDITIONS_SQL_TEMPLATE),
    "most_rainy_stations": (jobs.most_rainy_stations, A.MOST_RAINY_STATIONS_SQL_TEMPLATE),
    "stations_by_country": (jobs.stations_by_country, A.STATIONS_BY_COUNTRY_SQL_TEMPLATE),
    "precipitation_by_country_name": (jobs.precipitation_by_country_name, A.PRECIPITATION_BY_COUNTRY_NAME_SQL_TEMPLATE),
    "heat_waves": (jobs.heat_waves, C.HEAT_WAVES_SQL_TEMPLATE),
    "neighbour_disagreements": (jobs.neighbour_disagreements, T.NEIGHBOUR_DISAGREEMENTS_SQL),
    "global_temperature_anomaly": (jobs.global_temperature_anomaly, C.GLOBAL_TEMPERATURE_ANOMALY_SQL_TEMPLATE),
    "canonical_observations": (jobs.canonical_observations, R.CANONICAL_OBSERVATIONS_SQL),
    "quality_control_readings": (jobs.quality_control_readings, R.SUSPECT_READINGS_SQL),
    "snow_anomaly": (jobs.snow_anomaly, A.SNOW_ANOMALY_SQL),
    "wettest_countries": (jobs.wettest_countries, A.WETTEST_COUNTRIES_SQL_TEMPLATE),
    "replay_extract": (jobs.replay_extract, Msg.REPLAY_EXTRACT_SQL),
    "to_wire_records": (jobs.to_wire_records, Msg.TO_WIRE_RECORDS_SQL),
    "validate_records": (jobs.validate_records, Msg.VALIDATE_RECORDS_SQL),
    "ingestion_rate": (jobs.ingestion_rate, Mon.INGESTION_RATE_SQL_TEMPLATE),
    "partition_offsets": (jobs.partition_offsets, Mon.PARTITION_OFFSETS_SQL),
    "consumer_lag": (jobs.consumer_lag, Mon.CONSUMER_LAG_SQL),
    "consumer_status": (jobs.consumer_status, Mon.CONSUMER_STATUS_SQL),
    "message_completeness": (jobs.message_completeness, Mon.MESSAGE_COMPLETENESS_SQL_TEMPLATE),
    "ingestion_speed_recent": (jobs.ingestion_speed_recent, Mon.INGESTION_SPEED_RECENT_SQL_TEMPLATE),
    "ingestion_timeline": (jobs.ingestion_timeline, Mon.INGESTION_TIMELINE_SQL_TEMPLATE),
    "data_freshness": (jobs.data_freshness, Mon.data_freshness_sql(M.INGESTION_METRICS_SQL_TEMPLATE)),
    "freshness_alert": (jobs.freshness_alert,
                        Mon.freshness_alert_sql(Mon.data_freshness_sql(M.INGESTION_METRICS_SQL_TEMPLATE))),
    "ingestion_health": (jobs.ingestion_health, Mon.ingestion_health_sql(S.HISTORICAL_TABLE_SQL)),
    "query_latency_report": (jobs.query_latency_report, Mon.QUERY_LATENCY_REPORT_SQL_TEMPLATE),
    "run_success_rate": (jobs.run_success_rate, Mon.RUN_SUCCESS_RATE_SQL_TEMPLATE),
    "check_not_null": (jobs.check_not_null, Q.check_not_null_sql("SELECT * FROM daily_observations", HISTORICAL_COLUMNS)),
    "check_unique": (jobs.check_unique, Q.check_unique_sql(S.STG_STATIONS_SQL_TEMPLATE, "station_id")),
    "check_accepted_values": (jobs.check_accepted_values,
                              Q.check_accepted_values_sql(M.EXTREME_WEATHER_EVENTS_SQL_TEMPLATE, "event_type", EVENT_TYPES)),
    "check_no_future_dates": (jobs.check_no_future_dates, Q.check_no_future_dates_sql(S.HISTORICAL_TABLE_SQL)),
    "check_temperature_range": (jobs.check_temperature_range, Q.check_temperature_range_sql(
        f"SELECT tempMax / 10 AS temp_max_c FROM ({S.HISTORICAL_TABLE_SQL}) h")),
    "check_orphan_stations": (jobs.check_orphan_stations,
                              Q.check_orphan_stations_sql(S.STG_OBSERVATIONS_SQL_TEMPLATE, S.STG_STATIONS_SQL_TEMPLATE)),
    "orphan_station_rows": (jobs.orphan_station_rows,
                            Q.orphan_station_rows_sql(S.STG_OBSERVATIONS_SQL_TEMPLATE, S.STG_STATIONS_SQL_TEMPLATE)),
    "dedupe_observations": (jobs.dedupe_observations, H.DEDUPE_OBSERVATIONS_SQL),
    "scan_years": (jobs.scan_years_job, Hx.SCAN_YEARS_SQL),
    "duplicate_landings": (jobs.duplicate_landings, Q.DUPLICATE_LANDINGS_SQL),
    "conflicting_readings": (jobs.conflicting_readings, Q.conflicting_readings_sql(S.HISTORICAL_TABLE_SQL)),
    "backfill_historical": (jobs.backfill_historical_job, Hx.backfill_rows_sql(S.HISTORICAL_TABLE_SQL)),
    "load_stations": (jobs.load_stations_job, St.LOAD_STATIONS_SQL_TEMPLATE),
    "verify_backfill": (jobs.verify_backfill_job, Q.verify_backfill_sql(S.HISTORICAL_TABLE_SQL)),
    "archive_landed_readings": (jobs.archive_landed_readings, Archive.ARCHIVED_READINGS_SQL_TEMPLATE),
    "expire_rows": (jobs.expire_rows, L.EXPIRE_ROWS_SQL_TEMPLATE),
    "drop_years": (jobs.drop_years, L.drop_years_sql(jobs.DROP_YEARS_EXAMPLE)),
    "apply_retention": (jobs.apply_retention, L.APPLY_RETENTION_SQL_TEMPLATE),
    "station_history": (jobs.station_history, H.STATION_HISTORY_SQL_TEMPLATE),
}
CASES["build_models"] = (
    jobs.build_models,
    B.build_models_sql({m.name: CASES[m.name][1] for m in B.MODELS}),
)


def fill(sql):
    names = ", ".join("('{}', '{}')".format(c, n.replace("'", "''")) for c, n in sorted(EUROPEAN_FIPS_NAMES.items()))
    params = {"as_of": jobs.DEFAULT_AS_OF, "as_of_date": jobs.DEFAULT_AS_OF[:10], "country_names": names,
              "baseline_at": jobs.STATION_BASELINE_AT}
    for k, v in params.items():
        sql = sql.replace("{" + k + "}", v)
    return sql


def norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_check_sql(spark, duck, data_root, name):
    job, sql = CASES[name]
    got = job(spark, f"{data_root}/sf0.01").collect()
    want = duck.execute(fill(sql)).fetchall()
    assert canon(got) == canon(want)
