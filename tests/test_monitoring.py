"""Trailing windows, lag, completeness, freshness and log reports."""

import datetime as dt

import numpy as np

from helpers import AS_OF, stream_df, stream_row
from stratus.operators import monitoring as Mon
from stratus.schemas import JOB_RUNS, MESSAGES_SOURCE, QUERY_LOG

NOW = AS_OF.replace(tzinfo=None)


def landed_at(spark, seconds_before, partition=0, offsets=None):
    rows = [stream_row(offset=(offsets[i] if offsets else i), partition=partition,
                       ingested=NOW - dt.timedelta(seconds=s)) for i, s in enumerate(seconds_before)]
    return stream_df(spark, rows)


def test_ingestion_rate_excludes_the_lower_bound(spark):
    r = Mon.ingestion_rate(landed_at(spark, [0, 30, 59, 60, 61]), AS_OF).first()
    assert r.rows_last_60s == 3 and r.rows_per_sec == 3 / 60 and r.last_insert_at == NOW
    empty = Mon.ingestion_rate(landed_at(spark, [600]), AS_OF).first()
    assert (empty.rows_last_60s, empty.last_insert_at) == (0, None)


def test_consumer_lag(spark):
    topic = spark.createDataFrame(
        [(None, None, "t", p, o, NOW, 0) for p, high in [(0, 10), (1, 10), (2, 3)] for o in range(high)],
        MESSAGES_SOURCE,
    )
    landed = stream_df(spark, [stream_row(partition=0, offset=3), stream_row(partition=2, offset=4)])
    r = Mon.consumer_lag(topic, landed).first()
    # Partition 0: 10 - 4 = 6; partition 1 has no commit; partition 2: max(0, 3 - 5).
    assert (r.total_lag, r.alert) == (6, False)
    assert Mon.consumer_lag(topic, landed, threshold=5).first().alert is True


def test_message_completeness(spark):
    sent = NOW - dt.timedelta(hours=1)
    topic = spark.createDataFrame(
        [(None, None, "t", 0, o, sent, 0) for o in range(4)] + [(None, None, "t", 0, 9, NOW, 0)], MESSAGES_SOURCE
    )
    landed = stream_df(spark, [
        stream_row(offset=0, ingested=sent + dt.timedelta(seconds=300)),
        stream_row(offset=1, ingested=sent + dt.timedelta(seconds=301)),
        stream_row(offset=1, ingested=sent + dt.timedelta(seconds=30)),
        stream_row(offset=2, ingested=sent - dt.timedelta(seconds=5)),
    ])
    r = Mon.message_completeness(topic, landed, AS_OF).first()
    assert (r.messages, r.in_time, r.share, r.meets_target) == (4, 3, 0.75, False)


def test_per_minute_and_per_second_windows(spark):
    df = landed_at(spark, [0, 1, 1, 59, 61, 599, 600])
    minutes = {r.minute_start: r.rows for r in Mon.ingestion_speed_recent(df, AS_OF).collect()}
    assert sum(minutes.values()) == 6
    seconds = {r.second_start: r.rows for r in Mon.ingestion_timeline(df, AS_OF).collect()}
    assert seconds[NOW - dt.timedelta(seconds=1)] == 2 and sum(seconds.values()) == 5


def metrics(spark, stale):
    rows = [("historical", 1, None if s is None else NOW - dt.timedelta(seconds=s)) for s in stale[:1]] + [
        ("streaming", 1, None if s is None else NOW - dt.timedelta(seconds=s)) for s in stale[1:]]
    return spark.createDataFrame(rows, "source_type string, total_rows bigint, updated_at timestamp")


def test_freshness_boundaries(spark):
    f = {r.source_type: r for r in Mon.data_freshness(metrics(spark, [3600, 3601]), AS_OF).collect()}
    assert (f["historical"].violates_slo, f["streaming"].violates_slo) == (False, True)
    a = Mon.freshness_alert(Mon.data_freshness(metrics(spark, [7200, 100]), AS_OF)).first()
    assert (a.max_staleness_sec, a.min_staleness_sec, a.alert, a.slo_breached) == (7200, 100, False, False)
    b = Mon.freshness_alert(Mon.data_freshness(metrics(spark, [7201, 3601]), AS_OF)).first()
    assert (b.alert, b.slo_breached) == (True, True)
    c = Mon.freshness_alert(Mon.data_freshness(metrics(spark, [10, None]), AS_OF)).first()
    assert (c.alert, c.slo_breached) == (True, False)


def log_rows(spark, durations, kind="Select", typ="QueryFinish", dbs=("marts",), age_s=10):
    return spark.createDataFrame(
        [(f"q{i}", NOW - dt.timedelta(seconds=age_s), typ, kind, list(dbs), d, 0, 0, 0, "u", "select 1")
         for i, d in enumerate(durations)],
        QUERY_LOG,
    )


def test_query_latency_report_matches_numpy(spark):
    durations = [5, 100, 250, 1000, 40, 7000, 3, 90, 90]
    log = (log_rows(spark, durations)
           .unionByName(log_rows(spark, [99999], dbs=("marts", "raw")))
           .unionByName(log_rows(spark, [99999], age_s=86400))
           .unionByName(log_rows(spark, [20, 40], kind="Insert", dbs=("raw",), age_s=100))
           .unionByName(log_rows(spark, [0], kind="Insert", typ="QueryStart", dbs=("raw",), age_s=100)))
    r = Mon.query_latency_report(log, AS_OF).first()
    assert abs(r.p95_sec - np.percentile(durations, 95) / 1000) < 1e-12
    assert (r.inserts_last_5m, r.avg_insert_ms) == (3, 30.0)


def test_p95_approx_rank_bound(spark):
    rng = np.random.default_rng(7)
    durations = [int(x) for x in rng.integers(0, 100_000, 5000)]
    r = Mon.query_latency_p95_approx(log_rows(spark, durations)).first()
    ranks = sorted(durations)
    target = int(np.ceil(0.95 * len(durations)))
    lo, hi = target - 0.01 * len(durations), target + 0.01 * len(durations)
    positions = [i + 1 for i, v in enumerate(ranks) if v == r.p95_ms]
    assert r.queries == 5000 and any(lo <= p <= hi for p in positions)


def test_run_success_rate(spark):
    def run(i, status, days_ago):
        return (i, "job", status, NOW - dt.timedelta(days=days_ago), None, None, None)
    runs = spark.createDataFrame(
        [run(1, "SUCCESS", 1), run(2, "FAILURE", 2), run(3, "STARTED", 0), run(4, "SUCCESS", 7),
         run(5, "SUCCESS", 3), run(6, "CANCELED", 6.9)], JOB_RUNS)
    r = Mon.run_success_rate(runs, AS_OF).first()
    assert (r.runs, r.succeeded, r.success_rate, r.meets_target) == (4, 2, 0.5, False)
    none = Mon.run_success_rate(runs.where("status = 'STARTED'"), AS_OF).first()
    assert (none.runs, none.success_rate, none.meets_target) == (0, None, False)


def test_lag_from_offsets_and_stall(spark):
    offsets = spark.createDataFrame([(0, 10, 4), (1, 10, -1), (2, 3, 5)], "partition int, high long, committed long")
    assert tuple(Mon.lag_from_offsets(offsets).first()) == (6, False)
    assert Mon.landing_stalled(landed_at(spark, [10]), AS_OF).first().stalled is False
    assert Mon.landing_stalled(landed_at(spark, [301]), AS_OF).first().stalled is True
