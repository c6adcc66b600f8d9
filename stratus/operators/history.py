"""Latest-version selection and the slowly changing station history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime
from stratus.schemas import STATION_ATTRIBUTES, STREAMED_COLUMNS


def dedupe_observations(stream: DataFrame) -> DataFrame:
    """One landed row per (station_id, date): the latest landed version.

    Latest means greatest ``_ingested_at``, then ``_kafka_offset``, then
    ``_kafka_partition``.  The choice is a ``max`` over a struct led by those
    three fields, an aggregate Spark combines on the map side, so a station
    with very many repeats is reduced before the shuffle instead of being
    sorted in one task.
    """
    order = ["_ingested_at", "_kafka_offset", "_kafka_partition"]
    payload = [c for c in STREAMED_COLUMNS if c not in ("station_id", "date") and c not in order]
    best = F.max(F.struct(*order, *payload)).alias("best")
    return stream.groupBy("station_id", "date").agg(best).select(
        "station_id", "date", *[F.col(f"best.{c}").alias(c) for c in STREAMED_COLUMNS[2:]]
    )


HISTORY_COLUMNS = ["station_id", *STATION_ATTRIBUTES, "valid_from", "valid_to", "is_current"]


def station_events(stations: DataFrame, at) -> DataFrame:
    """Station rows as metadata events stamped ``at`` (a column or an instant)."""
    ts = at if isinstance(at, Column) else F.lit(as_utc_datetime(at))
    return stations.where(F.col("station_id").isNotNull() & (F.col("station_id") != "")).select(
        "station_id", *STATION_ATTRIBUTES, ts.alias("event_at")
    )


def versions_from_events(events: DataFrame) -> DataFrame:
    """Collapse metadata events into validity intervals per station.

    Per station in time order, an event whose attributes equal the current
    version (null equals null) changes nothing; any other event opens a new
    version and closes the previous one.  Identical events sort next to each
    other, so the same comparison also merges repeats.  The window is per
    station, a handful of rows each, and needs one shuffle.
    """
    distinct = events
    w = Window.partitionBy("station_id").orderBy("event_at", *STATION_ATTRIBUTES)
    same = F.lit(True)
    for a in STATION_ATTRIBUTES:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = (
        distinct.withColumn("_first", F.row_number().over(w) == 1)
        .withColumn("_same", F.coalesce(same, F.lit(False)))
        .where(F.col("_first") | ~F.col("_same"))
    )
    w2 = Window.partitionBy("station_id").orderBy("event_at", *STATION_ATTRIBUTES)
    return starts.select(
        "station_id",
        *STATION_ATTRIBUTES,
        F.col("event_at").alias("valid_from"),
        F.lead("event_at").over(w2).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def station_history(stations: DataFrame, updates: DataFrame, baseline_at) -> DataFrame:
    """Type-2 history of station metadata from the list and its deliveries.

    ``stations`` rows are events at ``baseline_at``; ``updates`` rows are
    events at their ``delivered_at``.
    """
    events = station_events(stations, baseline_at).unionByName(
        station_events(updates, F.col("delivered_at"))
    )
    return versions_from_events(events).select(*HISTORY_COLUMNS)


def merge_station_delivery(history: DataFrame, delivery: DataFrame, delivered_at=None) -> DataFrame:
    """Merge one delivery into a stored history, closing replaced versions.

    Stations not in the delivery keep their rows untouched.  For delivered
    stations the stored versions (as events at their ``valid_from``) and
    the delivered rows are collapsed again, so re-merging a delivery is a
    no-op and deliveries may arrive out of order.
    """
    if delivered_at is not None:
        delivery = delivery.withColumn("delivered_at", F.lit(as_utc_datetime(delivered_at)))
    new_events = delivery.where(F.col("station_id").isNotNull() & (F.col("station_id") != "")).select(
        "station_id", *STATION_ATTRIBUTES, F.col("delivered_at").alias("event_at")
    )
    touched = new_events.select("station_id").distinct()
    kept = history.join(touched, "station_id", "left_anti")
    old_events = history.join(touched, "station_id", "left_semi").select(
        "station_id", *STATION_ATTRIBUTES, F.col("valid_from").alias("event_at")
    )
    merged = versions_from_events(old_events.unionByName(new_events))
    return kept.select(*HISTORY_COLUMNS).unionByName(merged.select(*HISTORY_COLUMNS))


# DuckDB check SQL for dedupe_observations over the landed table.
DEDUPE_OBSERVATIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, date
                               ORDER BY _ingested_at DESC, _kafka_offset DESC, _kafka_partition DESC) AS rn
  FROM streamed_observations) d
WHERE rn = 1
"""


# DuckDB check SQL template for station_history; ``{baseline_at}`` is
# the instant the initial list describes.  Ties at one instant are ordered
# by the attributes, nulls first, as the Spark job orders them.
_ATTRS_SQL = ", ".join(STATION_ATTRIBUTES)
_ORDER_SQL = ", ".join(f"{a} ASC NULLS FIRST" for a in STATION_ATTRIBUTES)
_SAME_SQL = " AND ".join(
    f"{a} IS NOT DISTINCT FROM lag({a}) OVER (PARTITION BY station_id ORDER BY event_at, {_ORDER_SQL})"
    for a in STATION_ATTRIBUTES
)
STATION_HISTORY_SQL_TEMPLATE = f"""
WITH events AS (
  SELECT DISTINCT station_id, {_ATTRS_SQL}, event_at FROM (
    SELECT station_id, {_ATTRS_SQL}, TIMESTAMPTZ '{{baseline_at}}+00' AS event_at FROM stations
    UNION ALL
    SELECT station_id, {_ATTRS_SQL}, delivered_at AS event_at FROM station_updates) e
  WHERE station_id IS NOT NULL AND station_id <> ''),
marked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_at, {_ORDER_SQL}) AS rn,
         coalesce({_SAME_SQL}, false) AS same
  FROM events),
starts AS (SELECT * FROM marked WHERE rn = 1 OR NOT same)
SELECT station_id, {_ATTRS_SQL}, event_at AS valid_from,
       lead(event_at) OVER (PARTITION BY station_id ORDER BY event_at, {_ORDER_SQL}) AS valid_to,
       lead(event_at) OVER (PARTITION BY station_id ORDER BY event_at, {_ORDER_SQL}) IS NULL AS is_current
FROM starts
"""
