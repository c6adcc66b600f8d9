"""The message codec: coercion, validation, encoding and decoding."""

import json

from pyspark.sql import functions as F

from helpers import D, hist_df, hist_row
from stratus.schemas import MESSAGES_SOURCE, WIRE_FIELDS
from stratus.sources import messages as Msg


def wire(spark, rows):
    return Msg.to_wire_records(Msg.replay_extract(hist_df(spark, rows)))


def test_replay_extract_orders_and_caps(spark):
    rows = [hist_row("B", D(2011, 1, 2)), hist_row("A", D(2011, 1, 2)), hist_row("C", D(2011, 1, 1)),
            hist_row("D", None), hist_row("E", D(2016, 1, 1))]
    got = [(r.date, r.station_id) for r in Msg.replay_extract(hist_df(spark, rows), [2011, 2015]).collect()]
    assert got == [("2011-01-01", "C"), ("2011-01-02", "A"), ("2011-01-02", "B")]
    assert Msg.replay_extract(hist_df(spark, rows), [2011, 2015], max_rows=2).count() == 2


def test_to_wire_defaults_and_strips(spark):
    rec = wire(spark, [hist_row(station_id=None, tempAvg=None, location=None, elevation=None,
                                name="\t STATION X \n")]).first()
    assert (rec.station_id, rec.tempAvg, rec.lat, rec.lon, rec.elevation, rec.name) == ("", 0, 0.0, 0.0, 0.0, "STATION X")


def test_validate_rules(spark):
    rows = [hist_row(station_id=s, weatherType=w) for s, w in
            [("", 0), (None, 0), ("X", -1), ("X", 0), ("X", 20), ("X", 21)]]
    got = sorted((r.station_id, r.weatherType, r.valid) for r in Msg.validate_records(wire(spark, rows)).collect())
    assert [v for *_, v in got].count(True) == 2
    assert {(s, w) for s, w, v in got if v} == {("X", 0), ("X", 20)}


def test_encode_decode_round_trip(spark):
    rows = [hist_row(name="Zürich ÉST"), hist_row("US000000002", D(2012, 3, 4), 1, -2, 3, 4, 5, 6, 7, 8, 9, 10,
                                                   (1.25, -2.5), 12.5, "B")]
    records = Msg.validate_records(wire(spark, rows)).where("valid").drop("valid")
    msgs = Msg.encode_messages(records)
    key, value = msgs.first()
    assert key.decode() == "AS000000001|1950-01-01"
    assert json.loads(value.decode())["name"] == "Zürich ÉST"
    assert list(json.loads(value.decode()).keys()) == WIRE_FIELDS
    decoded = Msg.decode_messages(
        msgs.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id())
    )
    assert decoded.where("malformed").count() == 0
    back = sorted(tuple(r) for r in decoded.select(
        "station_id", F.date_format("date", "yyyy-MM-dd"), *WIRE_FIELDS[2:12], "lat", "lon",
        F.col("elevation").cast("double"), "name").collect())
    assert back == sorted(tuple(r) for r in records.collect())


def test_decode_flags_malformed(spark):
    # Made-up topic messages covering each way a value can be malformed.
    good = {"station_id": "X", "date": "2011-01-02", "tempMax": 5, "lat": 1.5, "extra": [1]}
    values = [
        json.dumps(good), "", None, '{"station_id":"X"', "[1,2]", '{"a":1} trailing',
        json.dumps({**good, "tempMax": "x"}), json.dumps({**good, "tempMax": 1.5}),
        json.dumps({**good, "tempMax": 3000000000}), json.dumps({**good, "date": "2011-02-30"}),
        json.dumps({**good, "date": "20110102"}), json.dumps({**good, "station_id": 7}),
        json.dumps({**good, "lat": "1.5"}), json.dumps({**good, "tempMax": None, "name": None}),
    ]
    df = spark.createDataFrame(
        [(None, v.encode() if v is not None else None, "t", 0, i, None, 0) for i, v in enumerate(values)],
        MESSAGES_SOURCE,
    )
    out = {r.offset: r for r in Msg.decode_messages(df).collect()}
    assert [o for o, r in sorted(out.items()) if not r.malformed] == [0, 13]
    assert out[0].tempMax == 5 and out[0].tempMin == 0 and out[0].name == "" and out[0].lat == 1.5
    assert out[13].tempMax == 0 and out[13].name == ""
    assert out[2].raw_message == "" and out[2].station_id is None
    dead = Msg.route_dead_letters(df)
    assert dead.count() == len(values) - 2
    assert dead.where(F.col("error").isNull()).count() == 0


def test_publish_counts_and_dry_run(spark, scratch):
    rows = [hist_row(date=D(2011, 1, d)) for d in range(1, 6)] + [hist_row(station_id="", date=D(2011, 1, 9))]
    src = hist_df(spark, rows)
    dry = Msg.publish_replay_messages(spark, src, None, [2011], dry_run=True).first()
    assert (dry.sent, dry.errors) == (5, 1)
    sink = f"{scratch}/topic"
    real = Msg.publish_replay_messages(spark, src, sink, [2011]).first()
    assert (real.sent, real.errors) == (5, 1)
    assert spark.read.parquet(sink).count() == 5


def test_location_shapes(spark):
    from pyspark.sql import types as T

    def coerce(dtype, value):
        schema = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType())]
                              + [T.StructField(m, T.IntegerType()) for m in
                                 ["tempAvg", "tempMax", "tempMin", "precipitation", "snowfall", "snowDepth",
                                  "percentDailySun", "averageWindSpeed", "maxWindSpeed", "weatherType"]]
                              + [T.StructField("location", dtype), T.StructField("elevation", T.FloatType()),
                                 T.StructField("name", T.StringType())])
        df = spark.createDataFrame([("X", D(2011, 1, 1), *[0] * 10, value, 1.0, "N")], schema)
        r = Msg.to_wire_records(Msg.replay_extract(df)).first()
        return (r.lon, r.lat)

    keyed = T.StructType([T.StructField("1", T.DoubleType()), T.StructField("2", T.DoubleType())])
    assert coerce(keyed, {"1": 3.0, "2": 4.0}) == (3.0, 4.0)
    assert coerce(T.MapType(T.StringType(), T.DoubleType()), {"lon": 5.0, "lat": 6.0}) == (5.0, 6.0)
    assert coerce(T.ArrayType(T.DoubleType()), [7.0, 8.0, 9.0]) == (7.0, 8.0)
    assert coerce(T.ArrayType(T.DoubleType()), [7.0]) == (0.0, 0.0)
    assert coerce(T.ArrayType(T.DoubleType()), None) == (0.0, 0.0)


def test_missing_readings_may_stay_null(spark):
    from stratus.sources.historical import normalize_historical

    df = hist_df(spark, [hist_row(tempAvg=None)])
    assert normalize_historical(df).first().tempAvg == 0
    assert normalize_historical(df, missing="null").first().tempAvg is None
    assert Msg.to_wire_records(Msg.replay_extract(df), missing="null").first().tempAvg is None


def test_dead_letters_parse_each_message_once(spark):
    messages = spark.createDataFrame([], MESSAGES_SOURCE)
    plan = Msg.route_dead_letters(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
