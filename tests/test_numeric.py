"""Exact rounding helpers."""

from decimal import Decimal

from pyspark.sql import functions as F

from stockyard.functions.numeric import exact_sd_final, exact_sd_parts, exact_sum, rounded_quotient


def test_rounded_mean_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.0001"),), (Decimal("0.0002"),)], "x decimal(12,4)")
    out = df.agg(exact_sum("x", 4).alias("s"), F.count("x").alias("n")).select(
        rounded_quotient("s", "n", 4, 4).alias("m4"), rounded_quotient("s", "n", 4, 3).alias("m3")
    ).collect()[0]
    # The mean is 0.00015: half away from zero gives 0.0002 at 4 places and 0.000 at 3.
    assert out["m4"] == 0.0002 and out["m3"] == 0.0
    neg = spark.createDataFrame([(Decimal("-0.0001"),), (Decimal("-0.0002"),)], "x decimal(12,4)")
    out = neg.agg(exact_sum("x", 4).alias("s"), F.count("x").alias("n")).select(
        rounded_quotient("s", "n", 4, 4).alias("m")).collect()[0]
    assert out["m"] == -0.0002


def test_sample_deviation_exact_tie(spark):
    # Deviation of these four values is exactly 1.04145.
    vals = ["-0.2237", "1.8592", "1.8592", "1.8592"]
    df = spark.createDataFrame([(Decimal(v),) for v in vals], "x decimal(8,4)")
    out = df.agg(*exact_sd_parts("x", 4, "_p")).select(exact_sd_final("_p", 4, 4).alias("sd")).collect()[0]
    assert out["sd"] == 1.0415


def test_sample_deviation_single_value_is_null(spark):
    df = spark.createDataFrame([(Decimal("1.0"),)], "x decimal(8,4)")
    out = df.agg(*exact_sd_parts("x", 4, "_p")).select(exact_sd_final("_p", 4, 4).alias("sd")).collect()[0]
    assert out["sd"] is None


def test_sample_deviation_of_large_and_equal_values(spark):
    cases = {("99999999.9999", "-99999999.9999"): 141421356.2372, ("5.0000", "5.0000"): 0.0, ("0.0001", "0.0003"): 0.0001}
    for values, want in cases.items():
        df = spark.createDataFrame([(Decimal(v),) for v in values], "x decimal(12,4)")
        assert df.agg(*exact_sd_parts("x", 4, "_p")).select(exact_sd_final("_p", 4, 4)).first()[0] == want
