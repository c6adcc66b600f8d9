"""Carry newly landed messages through every stored model, rebuilding only the years they touch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import intermediate as I
from stratus.operators import marts as M
from stratus.operators import staging as S
from stratus.plans import build as Build
from stratus.plans.lifecycle import read_landed, refresh_years
from stratus.plans.warehouse import Warehouse
from stratus.sources.historical import dated_in_years, gathered_for_storage, normalize_historical
from stratus.sources.stored import drop_partitions, read_stored, stored_partitions
from stratus.streaming.landing import land_message_stream


def catch_up_models(
    spark: SparkSession, wh: Warehouse, messages: DataFrame, historical: DataFrame, stations: DataFrame, as_of
) -> DataFrame:
    """Land what is new in the ``messages`` stream and bring the models of ``wh`` up to date.

    ``wh`` holds the landed table and the models of an earlier build; ``historical`` are
    the historical source rows.  Returns the positions and years of the readings that
    the models took in.  They are noted before they land and struck off once
    every model has them, so a run that was stopped is made up for by the next one.
    """
    noted = wh.table("ops", "landed_changes")
    landing = land_message_stream(
        spark, messages, wh.streamed, wh.dead_letters, wh.checkpoint("landing"), changes=f"{noted}/run={uuid.uuid4().hex}"
    )
    landing.awaitTermination()
    runs = stored_partitions(spark, noted)
    if not runs:
        return spark.createDataFrame([], "_kafka_partition int, _kafka_offset long, year int")
    changes = read_stored(spark, noted).drop("run").distinct().checkpoint()
    years = [r["year"] for r in changes.select("year").distinct().collect()]
    if years:
        refresh_models(spark, wh, historical, stations, years, as_of)
    drop_partitions(spark, noted, runs)
    return changes


def refresh_models(spark: SparkSession, wh: Warehouse, historical: DataFrame, stations: DataFrame, years: list[int], as_of) -> None:
    """Rebuild the given observation years of every model, then the summaries, and check what was rebuilt.

    Both raw tables are read for those years only, apart from the landed table's row
    count and dates.  Failures are stored beside those of the last full build.
    """
    landed = read_landed(spark, wh.streamed)
    rows = S.stg_observations(normalize_historical(dated_in_years(historical, years)), dated_in_years(landed, years), as_of)
    enriched = refresh_years(spark, Build.model_path(wh, "observations_enriched"), gathered_for_storage(I.observations_enriched(rows)), years)
    fresh = enriched.where(F.col("year").isin(years))
    models = {
        "observations_enriched": enriched,
        "station_yearly": refresh_years(spark, Build.model_path(wh, "station_yearly"), I.station_yearly(fresh), years),
        "extreme_weather_events": refresh_years(spark, Build.model_path(wh, "extreme_weather_events"), M.extreme_weather_events(fresh), years),
    }
    # The historical file has not changed, so only the landed table is measured again.
    metrics = Build.read_model(spark, wh, "ingestion_metrics").where("source_type = 'historical'").checkpoint()
    models["ingestion_metrics"] = metrics.unionByName(M.source_metrics(landed, "streaming", F.max("_ingested_at"), as_of))
    models |= {name: summary(models, as_of) for name, summary in Build.SUMMARIES.items()}
    for model in Build.MODELS:
        if model.name in models and not model.partition_by:
            models[model.name], _ = Build.materialize(spark, wh, model, models[model.name])
    rebuilt = {"stg_observations": rows, "stg_stations": S.stg_stations(stations), "observations_enriched": fresh}
    Build.run_checks(spark, wh, models | rebuilt, as_of, prefix="catch_up_")
    S.stg_observations(normalize_historical(historical), landed, as_of).createOrReplaceTempView("stg_observations")
