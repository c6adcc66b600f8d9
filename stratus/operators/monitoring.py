"""Ingestion monitoring, freshness objectives and operational logs.

Trailing windows are ``as_of - width < t <= as_of`` so a row exactly one
width old is outside.  Each report filters on the raw timestamp first, so
the window reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.columns import as_utc_datetime


def _window(col: str, as_of, seconds: float) -> Column:
    end = as_utc_datetime(as_of)
    start = end - _dt.timedelta(seconds=seconds)
    return (F.col(col) > F.lit(start)) & (F.col(col) <= F.lit(end))


def ingestion_rate(stream: DataFrame, as_of, seconds: int = 60) -> DataFrame:
    """Rows landed in the trailing window, their rate per second, last landing."""
    n = F.count(F.lit(1))
    return stream.where(_window("_ingested_at", as_of, seconds)).agg(
        (n / F.lit(float(seconds))).alias("rows_per_sec"),
        n.alias("rows_last_60s"),
        F.max("_ingested_at").alias("last_insert_at"),
    )


def partition_offsets(stream: DataFrame) -> DataFrame:
    """Highest landed offset and landed rows per topic partition."""
    return stream.groupBy("_kafka_partition").agg(
        F.max("_kafka_offset").alias("latest_offset"),
        F.count(F.lit(1)).alias("rows_in_partition"),
    )


def lag_from_offsets(offsets: DataFrame, threshold: int = 1_000_000) -> DataFrame:
    """Total lag from per-partition ``(partition, high, committed)`` offsets.

    ``high`` is the next offset the topic will write and ``committed`` the
    next the consumer will read; a negative ``committed`` means the
    partition has no commit and adds nothing.
    """
    lag = F.when(F.col("committed") >= 0, F.greatest(F.lit(0), F.col("high") - F.col("committed")))
    return offsets.agg(F.coalesce(F.sum(lag), F.lit(0)).cast("long").alias("total_lag")).withColumn(
        "alert", F.col("total_lag") > threshold
    )


def consumer_lag(topic: DataFrame, stream: DataFrame, threshold: int = 1_000_000) -> DataFrame:
    """Offsets the landing consumer is behind the topic's end, with an alert.

    Both sides are reduced to one row per partition before they are joined,
    so the join handles at most a few hundred rows.  Partitions with nothing
    landed add no lag.
    """
    high = topic.groupBy(F.col("partition").alias("p")).agg((F.max("offset") + 1).alias("high"))
    committed = stream.groupBy(F.col("_kafka_partition").alias("p")).agg(
        (F.max("_kafka_offset") + 1).alias("committed")
    )
    offsets = high.join(committed, "p", "left").select(
        F.col("p").alias("partition"), "high", F.coalesce(F.col("committed"), F.lit(-1)).alias("committed")
    )
    return lag_from_offsets(offsets, threshold)


def consumer_status(stream: DataFrame) -> DataFrame:
    """Messages landed, distinct offsets and last landing per partition."""
    return stream.groupBy("_kafka_partition").agg(
        F.count(F.lit(1)).alias("messages_read"),
        F.countDistinct("_kafka_offset").alias("distinct_offsets"),
        F.max("_ingested_at").alias("last_commit_time"),
    ).orderBy(F.desc("messages_read"), "_kafka_partition")


def message_completeness(
    topic: DataFrame, stream: DataFrame, as_of, limit_s: int = 300, target: float = 0.99
) -> DataFrame:
    """Share of sent messages landed within ``limit_s`` seconds of sending.

    Messages sent at least ``limit_s`` before ``as_of`` count.  Landed rows
    are first reduced to their earliest landing per (partition, offset), so
    a message landed twice joins once.
    """
    cutoff = as_utc_datetime(as_of) - _dt.timedelta(seconds=limit_s)
    sent = topic.where(F.col("timestamp") <= F.lit(cutoff)).select(
        F.col("partition").alias("p"), F.col("offset").alias("o"), "timestamp"
    )
    landed = stream.groupBy(F.col("_kafka_partition").alias("p"), F.col("_kafka_offset").alias("o")).agg(
        F.min("_ingested_at").alias("first_landed")
    )
    in_time = F.col("first_landed") <= F.col("timestamp") + F.expr(f"INTERVAL {int(limit_s)} SECONDS")
    n = F.count(F.lit(1))
    return (
        sent.join(landed, ["p", "o"], "left")
        .agg(n.alias("messages"), F.count_if(F.coalesce(in_time, F.lit(False))).alias("in_time"))
        .withColumn("share", F.when(F.col("messages") > 0, F.col("in_time") / F.col("messages")))
        .withColumn("meets_target", F.coalesce(F.col("share") >= target, F.lit(False)))
    )


def landed_per_unit(stream: DataFrame, as_of, seconds: int, unit: str, label: str) -> DataFrame:
    """Rows landed per whole ``unit`` (second, minute) in the trailing window."""
    return (
        stream.where(_window("_ingested_at", as_of, seconds))
        .groupBy(F.date_trunc(unit, "_ingested_at").alias(label))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def landing_stalled(stream: DataFrame, as_of, seconds: int = 300) -> DataFrame:
    """One row: ``stalled`` is true when nothing landed in the last ``seconds``."""
    rate = ingestion_rate(stream, as_of, seconds)
    return rate.select(
        F.col("rows_last_60s").alias("rows_in_window"),
        "last_insert_at",
        (F.col("rows_last_60s") == 0).alias("stalled"),
    )


def ingestion_speed_recent(stream: DataFrame, as_of, minutes: int = 10) -> DataFrame:
    """Rows landed per clock minute over the last ``minutes`` minutes."""
    return landed_per_unit(stream, as_of, minutes * 60, "minute", "minute_start")


def ingestion_timeline(stream: DataFrame, as_of, seconds: int = 300) -> DataFrame:
    """Rows landed per second over the last ``seconds``; empty means stalled."""
    return landed_per_unit(stream, as_of, seconds, "second", "second_start")


def data_freshness(metrics: DataFrame, as_of, slo_s: int = 3600) -> DataFrame:
    """Per source: staleness at ``as_of`` in whole seconds and the SLO verdict.

    A source with no update time counts as stale.
    """
    staleness = F.lit(as_utc_datetime(as_of)).cast("long") - F.col("updated_at").cast("long")
    return metrics.select(
        "source_type", "total_rows", "updated_at", staleness.alias("staleness_sec")
    ).withColumn(
        "violates_slo", F.coalesce(F.col("staleness_sec") > slo_s, F.lit(True))
    ).orderBy(F.desc_nulls_first("staleness_sec"), "source_type")


def freshness_alert(freshness: DataFrame, alert_s: int = 7200, slo_s: int = 3600) -> DataFrame:
    """Alert on the stalest source; report whether even the freshest breaks the SLO."""
    st = F.col("staleness_sec")
    return freshness.agg(
        F.max(st).alias("max_staleness_sec"),
        F.min(st).alias("min_staleness_sec"),
        F.count_if(st.isNull()).alias("_nulls"),
        F.count(F.lit(1)).alias("_rows"),
    ).select(
        "max_staleness_sec",
        "min_staleness_sec",
        (F.coalesce(F.col("max_staleness_sec") > alert_s, F.lit(False)) | (F.col("_nulls") > 0)).alias("alert"),
        (F.coalesce(F.col("min_staleness_sec") > slo_s, F.lit(False)) | (F.col("_nulls") == F.col("_rows"))).alias(
            "slo_breached"
        ),
    )


def ingestion_health(hist: DataFrame, stream: DataFrame) -> DataFrame:
    """Historical rows, streamed rows, last landing and active partitions.

    The two sources are tagged and unioned so one aggregate answers all four
    figures.
    """
    tagged = hist.select(
        F.lit(True).alias("_hist"),
        F.lit(None).cast("timestamp").alias("_ingested_at"),
        F.lit(None).cast("int").alias("_kafka_partition"),
    ).unionByName(
        stream.select(F.lit(False).alias("_hist"), "_ingested_at", "_kafka_partition")
    )
    return tagged.agg(
        F.count_if(F.col("_hist")).alias("historical_rows"),
        F.count_if(~F.col("_hist")).alias("streaming_rows"),
        F.max("_ingested_at").alias("last_ingested_at"),
        F.countDistinct("_kafka_partition").alias("consumers"),
    )


def _mart_finishes(log: DataFrame) -> Column:
    return (F.col("type") == "QueryFinish") & (F.col("databases") == F.array(F.lit("marts")))


def query_latency_report(log: DataFrame, as_of) -> DataFrame:
    """p95 seconds of finished mart queries over the last day, and inserts
    in the last five minutes with their mean duration.

    The day's mart finishes and the five minutes' inserts are read in one
    pass; the exact percentile interpolates linearly between ranks.
    """
    last_day = _window("event_time", as_of, 86400)
    last_5m = _window("event_time", as_of, 300)
    mart = _mart_finishes(log) & last_day
    insert = (F.col("query_kind") == "Insert") & last_5m
    return log.where(mart | insert).agg(
        (F.percentile(F.when(mart, F.col("query_duration_ms")), F.lit(0.95)) / 1000).alias("p95_sec"),
        F.count_if(insert).alias("inserts_last_5m"),
        F.avg(F.when(insert & (F.col("type") == "QueryFinish"), F.col("query_duration_ms"))).alias(
            "avg_insert_ms"
        ),
    )


def query_latency_p95_approx(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p95 of finished mart query durations per UTC day.

    Uses a mergeable quantile sketch, so a day with many queries never has
    its durations gathered in one place; the rank error is at most
    ``1 / accuracy`` of the day's count.
    """
    return (
        log.where(_mart_finishes(log))
        .groupBy(F.to_date("event_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("queries"),
            F.percentile_approx("query_duration_ms", 0.95, accuracy).alias("p95_ms"),
        )
    )


def run_success_rate(runs: DataFrame, as_of, days: int = 7, target: float = 0.99) -> DataFrame:
    """Share of finished runs in the last ``days`` days that succeeded."""
    finished = runs.where(_window("started_at", as_of, days * 86400) & (F.col("status") != "STARTED"))
    return finished.agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
    ).select(
        "runs",
        "succeeded",
        F.when(F.col("runs") > 0, F.col("succeeded") / F.col("runs")).alias("success_rate"),
    ).withColumn("meets_target", F.coalesce(F.col("success_rate") >= target, F.lit(False)))


# What the services promise: seconds of staleness, share of successful runs, share of
# messages landed in time, seconds of 95th-percentile latency.
SLO_TARGETS = {"freshness": 3600.0, "availability": 0.99, "completeness": 0.99, "query_latency": 5.0}


def slo_report(
    freshness: DataFrame, runs: DataFrame, completeness: DataFrame, latency: DataFrame, lag: DataFrame, stream: DataFrame, as_of
) -> DataFrame:
    """The service objectives: what was measured, its target, whether it is met and whether to raise an alert.

    Takes the one-row reports on freshness, runs, completeness, latency and lag, and
    the landed table, whose last five minutes show whether anything still arrives.
    What could not be measured is not met; latency raises no alert.
    """

    def part(objective: str, rows: DataFrame, measured: str = "null", met: str = "null", alert: str = "null") -> DataFrame:
        return rows.selectExpr(
            f"'{objective}' as objective", f"double({measured}) as measured", f"boolean({met}) as met", f"boolean({alert}) as alert"
        )

    parts = [
        part("freshness", freshness, "min_staleness_sec", "not slo_breached", "alert"),
        part("availability", runs, "success_rate", f"success_rate >= {SLO_TARGETS['availability']}"),
        part("availability", landing_stalled(stream, as_of, 300), alert="stalled"),
        part("completeness", completeness, "share", f"share >= {SLO_TARGETS['completeness']}"),
        part("completeness", lag, alert="alert"),
        part("query_latency", latency, "p95_sec", f"p95_sec <= {SLO_TARGETS['query_latency']}"),
    ]
    report = reduce(DataFrame.unionByName, parts).groupBy("objective").agg(*[F.max(c).alias(c) for c in ("measured", "met", "alert")])
    targets = F.create_map(*[F.lit(x) for target in SLO_TARGETS.items() for x in target])
    met = F.col("measured").isNotNull() & F.coalesce("met", F.lit(False))
    return report.select("objective", "measured", targets[F.col("objective")].alias("target"), met.alias("met"), "alert")


# ---------------------------------------------------------------------------
# DuckDB check SQL templates; ``{as_of}`` is the reporting instant in UTC.

_AS_OF = "TIMESTAMPTZ '{as_of}+00'"


def _window_sql(col: str, width: str) -> str:
    return f"{col} > {_AS_OF} - INTERVAL {width} AND {col} <= {_AS_OF}"


INGESTION_RATE_SQL_TEMPLATE = f"""
SELECT count(*) / 60.0 AS rows_per_sec, count(*) AS rows_last_60s, max(_ingested_at) AS last_insert_at
FROM streamed_observations WHERE {_window_sql("_ingested_at", "60 SECOND")}
"""

PARTITION_OFFSETS_SQL = """
SELECT _kafka_partition, max(_kafka_offset) AS latest_offset, count(*) AS rows_in_partition
FROM streamed_observations GROUP BY _kafka_partition
"""

CONSUMER_LAG_SQL = """
SELECT coalesce(sum(greatest(0, h.high - c.committed)), 0)::BIGINT AS total_lag,
       coalesce(sum(greatest(0, h.high - c.committed)), 0) > 1000000 AS alert
FROM (SELECT "partition" AS p, max("offset") + 1 AS high FROM observation_messages GROUP BY 1) h
JOIN (SELECT _kafka_partition AS p, max(_kafka_offset) + 1 AS committed
      FROM streamed_observations GROUP BY 1) c USING (p)
"""

CONSUMER_STATUS_SQL = """
SELECT _kafka_partition, count(*) AS messages_read, count(DISTINCT _kafka_offset) AS distinct_offsets,
       max(_ingested_at) AS last_commit_time
FROM streamed_observations GROUP BY _kafka_partition
"""

MESSAGE_COMPLETENESS_SQL_TEMPLATE = f"""
SELECT messages, in_time, CASE WHEN messages > 0 THEN in_time / messages END AS share,
       coalesce(CASE WHEN messages > 0 THEN in_time / messages END >= 0.99, false) AS meets_target
FROM (
  SELECT count(*) AS messages,
         count(*) FILTER (WHERE first_landed <= ts + INTERVAL 300 SECOND) AS in_time
  FROM (SELECT "partition" AS p, "offset" AS o, "timestamp" AS ts FROM observation_messages
        WHERE "timestamp" <= {_AS_OF} - INTERVAL 300 SECOND) s
  LEFT JOIN (SELECT _kafka_partition AS p, _kafka_offset AS o, min(_ingested_at) AS first_landed
             FROM streamed_observations GROUP BY 1, 2) l USING (p, o)
) t
"""

INGESTION_SPEED_RECENT_SQL_TEMPLATE = f"""
SELECT date_trunc('minute', _ingested_at) AS minute_start, count(*) AS rows
FROM streamed_observations WHERE {_window_sql("_ingested_at", "10 MINUTE")}
GROUP BY 1
"""

INGESTION_TIMELINE_SQL_TEMPLATE = f"""
SELECT date_trunc('second', _ingested_at) AS second_start, count(*) AS rows
FROM streamed_observations WHERE {_window_sql("_ingested_at", "300 SECOND")}
GROUP BY 1
"""

QUERY_LATENCY_REPORT_SQL_TEMPLATE = f"""
SELECT quantile_cont(query_duration_ms, 0.95) FILTER (
           WHERE type = 'QueryFinish' AND databases = ['marts']
             AND {_window_sql("event_time", "1 DAY")}) / 1000 AS p95_sec,
       count(*) FILTER (WHERE query_kind = 'Insert' AND {_window_sql("event_time", "5 MINUTE")})
           AS inserts_last_5m,
       avg(query_duration_ms) FILTER (
           WHERE query_kind = 'Insert' AND type = 'QueryFinish'
             AND {_window_sql("event_time", "5 MINUTE")}) AS avg_insert_ms
FROM query_log
"""

RUN_SUCCESS_RATE_SQL_TEMPLATE = f"""
SELECT runs, succeeded, CASE WHEN runs > 0 THEN succeeded / runs END AS success_rate,
       coalesce(CASE WHEN runs > 0 THEN succeeded / runs END >= 0.99, false) AS meets_target
FROM (SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded
      FROM job_runs WHERE status <> 'STARTED' AND {_window_sql("started_at", "7 DAY")}) r
"""


def data_freshness_sql(metrics_sql: str) -> str:
    """DuckDB check SQL for data_freshness over the SQL of the ingestion metrics."""
    return f"""
SELECT source_type, total_rows, updated_at, staleness_sec,
       coalesce(staleness_sec > 3600, true) AS violates_slo
FROM (SELECT source_type, total_rows, updated_at,
             (epoch({_AS_OF}) - epoch(updated_at))::BIGINT AS staleness_sec
      FROM ({metrics_sql}) m) f
"""


def freshness_alert_sql(freshness_sql: str) -> str:
    """DuckDB check SQL for freshness_alert over the SQL of data_freshness."""
    return f"""
SELECT max(staleness_sec) AS max_staleness_sec, min(staleness_sec) AS min_staleness_sec,
       coalesce(max(staleness_sec) > 7200, false) OR count(*) FILTER (WHERE staleness_sec IS NULL) > 0
           AS alert,
       coalesce(min(staleness_sec) > 3600, false)
           OR count(*) FILTER (WHERE staleness_sec IS NULL) = count(*) AS slo_breached
FROM ({freshness_sql}) f
"""


def ingestion_health_sql(historical_sql: str) -> str:
    """DuckDB check SQL for ingestion_health over the SQL of the historical table."""
    return f"""
SELECT (SELECT count(*) FROM ({historical_sql}) h) AS historical_rows,
       (SELECT count(*) FROM streamed_observations) AS streaming_rows,
       (SELECT max(_ingested_at) FROM streamed_observations) AS last_ingested_at,
       (SELECT count(DISTINCT _kafka_partition) FROM streamed_observations) AS consumers
"""
