"""Session sizing and small column helpers."""

from pyspark.sql import functions as F

from stratus.functions.columns import readable_size, round_half_even, strip_whitespace, trim_spaces, weather_label
from stratus.session import TARGET_PARTITION_BYTES, dealt_out, recommended_conf


def test_recommended_partitions_scale_with_input():
    small = recommended_conf(10 * 2**20, 8)
    big = recommended_conf(100 * 2**40, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // TARGET_PARTITION_BYTES
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_column_helpers(spark):
    row = spark.createDataFrame(
        [(" \ta b\t ", 1.015, 0.125, 2.5, 1536, 10)], "s string, x double, y double, z double, b long, w int"
    ).select(
        trim_spaces("s").alias("t"), strip_whitespace("s").alias("st"),
        round_half_even("x", 2).alias("x"), round_half_even("y", 2).alias("y"), round_half_even("z", 0).alias("z"),
        readable_size("b").alias("size"), weather_label("w").alias("label"),
        weather_label(F.lit(21)).alias("none"),
    ).first()
    assert (row.t, row.st) == ("\ta b\t", "a b")
    assert (row.x, row.y, row.z) == (1.02, 0.12, 2.0)
    assert (row.size, row.label, row.none) == ("1.50 KiB", "Tornado", None)


def test_small_rows_stay_dealt_out(spark):
    """Adaptive execution would put these few bytes into one task."""
    tasks = dealt_out(spark.range(1000), "id").select(F.spark_partition_id()).distinct().count()
    assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
