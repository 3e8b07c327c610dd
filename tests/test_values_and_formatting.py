from pyspark.sql import functions as F

from linnet.functions.formatting import hundredths_text, station_means_line, station_series_line
from linnet.functions.values import strict_date, strict_double, strict_int


def test_strict_int_accepts_only_32_bit_decimal_integers(spark):
    cases = {
        "12": 12, "+15": 15, " 42": 42, "42 ": 42, "-0": 0, "007": 7,
        "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "": None, "  ": None, "NA": None, "12.5": None, "1e3": None,
        "NaN": None, "- 5": None, "٣": None, "1_000": None, "\t5": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = dict(df.select("v", strict_int(F.col("v")).alias("i")).collect())
    assert got == cases


def test_strict_date_requires_real_calendar_dates(spark):
    cases = {"19910228": "1991-02-28", "19910229": None, "19920229": "1992-02-29", "1991-03-04": None, "": None, "1991031": None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: (str(r.x) if r.x else None) for r in df.select("d", strict_date(F.col("d")).alias("x")).collect()}
    assert got == cases


def test_strict_double_reads_java_double_text(spark):
    df = spark.createDataFrame([("0.0123",), ("7.72E-7",), ("3",), ("abc",), ("",), ("1.5e",)], "v string")
    got = dict(df.select("v", strict_double(F.col("v")).alias("x")).collect())
    assert got == {"0.0123": 0.0123, "7.72E-7": 7.72e-7, "3": 3.0, "abc": None, "": None, "1.5e": None}


def test_hundredths_round_half_away_from_zero_from_exact_integers(spark):
    rows = [(1, 8, "0.13"), (-1, 8, "-0.13"), (1005, 1000, "1.01"), (-1, 1000, "-0.00"), (0, 3, "0.00"),
            (-75, 10, "-7.50"), (150, 10, "15.00"), (2, 3, "0.67"), (12999999, 2000000, "6.50"), (5, 0, "NULL")]
    df = spark.createDataFrame(rows, "t long, n long, want string")
    for r in df.select("want", hundredths_text(F.col("t"), F.col("n"), "NULL").alias("got")).collect():
        assert r.got == r.want


def test_station_means_line_layout(spark):
    df = spark.createDataFrame([("S1", -75, 10, 150, 10), ("S2", 4, 1, 0, 0)], "station_id string, tmin_sum long, tmin_count long, tmax_sum long, tmax_count long")
    lines = [r.l for r in df.select(station_means_line("NULL").alias("l")).orderBy("l").collect()]
    assert lines == ["S1\t-7.50, 15.00", "S2\t4.00, NULL"]
    nan = [r.l for r in df.select(station_means_line("NaN").alias("l")).orderBy("l").collect()]
    assert nan[1] == "S2\t4.00, NaN"


def test_station_series_line_last_tuple_has_no_space(spark):
    schema = "station_id string, series array<struct<year:int,tmin_sum:long,tmin_count:long,tmax_sum:long,tmax_count:long>>"
    df = spark.createDataFrame(
        [("S1", [(1990, -5, 1, 10, 1), (1991, -10, 1, 20, 1)]), ("S2", [(1990, 4, 1, 0, 0)])], schema
    )
    lines = sorted(r.l for r in df.select(station_series_line().alias("l")).collect())
    assert lines == ["S1 {(1990, -5.00, 10.00), (1991, -10.00,20.00)}", "S2 {(1990, 4.00,No Record)}"]
