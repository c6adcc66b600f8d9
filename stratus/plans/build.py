"""Rebuild the staging, intermediate and mart models, then run the checks.

Staging models are exposed as temporary views; intermediate and mart
models are written as replaced tables.  The two intermediate models are
written once and read back by all their consumers, so the marts read a
compact station-year table instead of recomputing it from raw rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.operators import intermediate as I
from stratus.operators import marts as M
from stratus.operators import staging as S
from stratus.operators.quality import Check, declared_checks
from stratus.plans.warehouse import Warehouse
from stratus.schemas import RAW_SCHEMAS
from stratus.sources.historical import gathered_for_storage, normalize_historical
from stratus.sources.stations import station_table
from stratus.sources.stored import PARQUET_OPTIONS, write_partitioned


@dataclass(frozen=True)
class Model:
    """Where a model is published: a view, or a table that may be partitioned."""

    name: str
    layer: str
    partition_by: str | None = None
    view: bool = False


# In dependency order.
MODELS = [
    Model("stg_observations", "staging", view=True),
    Model("stg_stations", "staging", view=True),
    Model("observations_enriched", "staging", "year"),
    Model("station_yearly", "staging", "year"),
    Model("global_temperature_yearly", "marts"),
    Model("extreme_weather_events", "marts", "year"),
    Model("top_hottest_stations", "marts"),
    Model("precipitation_by_country", "marts"),
    Model("ingestion_metrics", "marts"),
]


# Small marts that are made anew from the station-year table.
SUMMARIES = {
    "global_temperature_yearly": lambda built, as_of: M.global_temperature_yearly(built["station_yearly"], as_of),
    "top_hottest_stations": lambda built, as_of: M.top_hottest_stations(built["station_yearly"]),
    "precipitation_by_country": lambda built, as_of: M.precipitation_by_country(built["station_yearly"]),
}


@dataclass
class BuildResult:
    models: DataFrame
    checks: DataFrame
    failed: bool


def model_path(wh: Warehouse, name: str) -> str:
    """Where the model ``name`` is stored in a built warehouse."""
    return next(wh.table(m.layer, name) for m in MODELS if m.name == name and not m.view)


def read_model(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A stored model, which may be empty; no other table is read."""
    schema = model_schemas(spark)[name]
    return spark.read.schema(schema).parquet(model_path(wh, name)).select(*schema.names)


@cache
def model_schemas(spark: SparkSession) -> dict[str, StructType]:
    """The schema of every model, found by defining it over empty tables."""
    empty = {table: spark.createDataFrame([], RAW_SCHEMAS[table]) for table in ("daily_observations", "streamed_observations", "stations")}
    models: dict[str, DataFrame] = {}
    as_of = _dt.datetime(2000, 1, 1)
    hist, stations = normalize_historical(empty["daily_observations"]), station_table(empty["stations"], as_of)
    for model, make in definitions(models, hist, empty["streamed_observations"], stations, as_of).items():
        models[model] = make()
    return {model: df.schema for model, df in models.items()}


def definitions(
    built: dict[str, DataFrame], hist: DataFrame, stream: DataFrame, stations: DataFrame, as_of
) -> dict[str, Callable[[], DataFrame]]:
    """How to make each model, in dependency order, from the raw tables and the models ``built`` before it."""
    make = {
        "stg_observations": lambda: S.stg_observations(hist, stream, as_of),
        "stg_stations": lambda: S.stg_stations(stations),
        "observations_enriched": lambda: I.observations_enriched(built["stg_observations"]),
        "station_yearly": lambda: I.station_yearly(built["observations_enriched"]),
        "extreme_weather_events": lambda: M.extreme_weather_events(built["observations_enriched"]),
        "ingestion_metrics": lambda: M.ingestion_metrics(hist, stream, as_of),
    } | {name: partial(summary, built, as_of) for name, summary in SUMMARIES.items()}
    return {m.name: make[m.name] for m in MODELS}


def materialize(spark: SparkSession, wh: Warehouse, model: Model, df: DataFrame) -> tuple[DataFrame, int]:
    """Publish a model: as a temporary view, or as a fully replaced Parquet
    table in its layer's folder, registered as a view over the stored files.
    Returns the published frame and its rows.
    """
    name, partition_by = model.name, model.partition_by
    if model.view:
        df.createOrReplaceTempView(name)
        return spark.table(name), spark.table(name).count()
    path = model_path(wh, name)
    obs = Observation(f"build-{name}")
    # Rows are counted above any exchange so only the write job feeds the count.
    if partition_by == "year" and "station_id" in df.columns and "date" in df.columns:
        counted = gathered_for_storage(df).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_partitioned(counted, path, ["year"], mode="overwrite", dynamic=False)
    elif partition_by:
        # Large years are spread over several tasks, small ones share one.
        counted = df.hint("rebalance", partition_by).observe(obs, F.count(F.lit(1)).alias("rows"))
        write_partitioned(counted, path, [partition_by], mode="overwrite", dynamic=False)
    else:
        counted = df.hint("rebalance").observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(path)
    # Read back with the written schema: an empty partitioned table has no
    # data files to infer it from.
    stored = spark.read.schema(df.schema).parquet(path).select(*df.columns)
    stored.createOrReplaceTempView(name)
    return stored, int(obs.get["rows"])


def build_models(
    spark: SparkSession,
    wh: Warehouse,
    hist: DataFrame,
    stream: DataFrame,
    stations: DataFrame,
    as_of,
    run_checks_after: bool = True,
    tolerance: int = 1_000_000,
) -> BuildResult:
    """Build every model in dependency order, then run the declared checks.

    ``hist`` is the normalized historical table, ``stream`` the landed
    table and ``stations`` the loaded station table.  The run is recorded
    in ``ops/build_runs`` and marked failed when any check fails.
    """
    started = _dt.datetime.now(_dt.timezone.utc)
    built: dict[str, DataFrame] = {}
    counts: list[tuple[str, int]] = []
    make = definitions(built, hist, stream, stations, as_of)
    for model in MODELS:
        built[model.name], n = materialize(spark, wh, model, make[model.name]())
        counts.append((model.name, n))
    models = spark.createDataFrame(counts, "model string, rows bigint")
    checks = spark.createDataFrame([], "check_name string, failures bigint, passed boolean")
    failed = False
    if run_checks_after:
        checks = run_checks(spark, wh, built, as_of, tolerance)
        failed = checks.where(~F.col("passed")).limit(1).count() > 0
    spark.createDataFrame(
        [(started, _dt.datetime.now(_dt.timezone.utc), "FAILED" if failed else "SUCCESS")],
        "started_at timestamp, ended_at timestamp, status string",
    ).write.mode("append").parquet(wh.table("ops", "build_runs"))
    return BuildResult(models=models, checks=checks, failed=failed)


def run_checks(
    spark: SparkSession,
    wh: Warehouse,
    models: dict[str, DataFrame],
    as_of,
    tolerance: int = 1_000_000,
    checks: list[Check] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Run the checks, store each check's failing rows under ``ops``, and
    return one row per check with its failure count and verdict.  Another
    ``prefix`` of the stored tables' names leaves the failures of earlier runs as they are.

    Not-null checks of one model share a pass: the rows with any checked
    column null are stored once, and each column's count is gathered while
    they are written.
    """
    checks = checks if checks is not None else declared_checks()
    results: list[tuple[str, int]] = []
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind == "not_null":
            by_model.setdefault(c.model, []).append(c)
    for model, group in by_model.items():
        df = models[model]
        any_null = F.lit(False)
        for c in group:
            any_null = any_null | F.col(c.column).isNull()
        obs = Observation(f"not-null-{model}")
        failing = df.where(any_null).observe(
            obs, *[F.count_if(F.col(c.column).isNull()).alias(c.column) for c in group]
        )
        failing.write.mode("overwrite").parquet(wh.table("ops", f"{prefix}check_failures/not_null_{model}"))
        got = obs.get
        results.extend((c.name, int(got.get(c.column, 0) or 0)) for c in group)
    for c in checks:
        if c.kind == "not_null":
            continue
        obs = Observation(f"check-{c.name}")
        failing = c.failures(models, as_of, tolerance)
        failing = failing.observe(obs, c.failure_metric())
        path = wh.table("ops", f"{prefix}check_failures/" + c.name.replace(":", "_").replace(".", "_"))
        failing.write.mode("overwrite").parquet(path)
        results.append((c.name, int(obs.get.get("failures") or 0)))
    out = spark.createDataFrame(results, "check_name string, failures bigint").withColumn(
        "passed", F.col("failures") == 0
    )
    out.coalesce(1).write.mode("overwrite").parquet(wh.table("ops", f"{prefix}check_results"))
    return spark.read.parquet(wh.table("ops", f"{prefix}check_results"))


def build_models_sql(model_sql: dict[str, str]) -> str:
    """DuckDB check SQL for the build report: rows per model, from each
    model's own DuckDB check SQL."""
    return " UNION ALL ".join(
        f"SELECT '{m.name}' AS model, count(*) AS rows FROM ({model_sql[m.name]}) m" for m in MODELS
    )
