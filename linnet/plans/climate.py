"""Station temperature jobs over the ``readings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.functions.formatting import station_means_line, station_series_line
from linnet.operators import climate as C
from linnet.session import run_dir
from linnet.sources.tables import read_readings_text, read_table, short_reading_lines
from linnet.sources.text_files import save_table, write_lines


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.read_observations(_raw(spark, data_dir))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings as typed rows (every element kept, repeats kept)."""
    return _obs(spark, data_dir)


def quarantined_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings rows that fail validation, unchanged, with the reason."""
    return C.quarantined_readings(_raw(spark, data_dir))


def temperature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid TMAX and TMIN readings with their year."""
    return C.temperature_rows(_obs(spark, data_dir))


def station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station."""
    return C.station_means(_obs(spark, data_dir))


def station_tmax_report(spark: SparkSession, data_dir: str, element: str = "TMAX") -> DataFrame:
    """Sum, count and mean of one element (TMAX by default) per station."""
    return C.station_mean(_obs(spark, data_dir), element)


def station_partials_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMIN/TMAX sums and counts per (yearly file, station)."""
    return C.partial_sums(C.select_elements(_obs(spark, data_dir)), ["source_file", "station_id"])


def merged_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file partial sums merged into exact station means."""
    partials = station_partials_by_file(spark, data_dir)
    return C.merge_partials(partials.drop("source_file"), ["station_id"]).select(
        "station_id", *C.PARTIAL_COLUMNS, "mean_tmin", "mean_tmax"
    )


def station_year_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean TMIN and TMAX per station and calendar year."""
    return C.station_year_means(_obs(spark, data_dir))


def station_year_rows_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly means delivered station by station in year order, with the year's position."""
    return C.station_year_rows_sorted(_obs(spark, data_dir))


def station_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One year-ordered series of yearly means per station."""
    return C.station_series(_obs(spark, data_dir))


def station_year_partials_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sums and counts per station and year, stored so that parts can be added up later."""
    out = out_dir or run_dir(spark, "station_year_partials")
    raw = _raw(spark, data_dir)
    C.quarantined_readings(raw).write.parquet(f"{out}/quarantine")
    return save_table(C.station_year_partials(C.read_observations(raw)), f"{out}/result")


def _means_report(spark: SparkSession, data_dir: str, out_dir: str | None, missing: str, name: str) -> DataFrame:
    out = out_dir or run_dir(spark, name)
    raw = _raw(spark, data_dir)
    # invalid rows are set aside for inspection, never silently dropped
    C.quarantined_readings(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    partials = C.partial_sums(C.select_elements(C.read_observations(raw)), ["station_id"])
    result = C.with_means(partials).withColumn("line", station_means_line(missing))
    saved = save_table(result.select("station_id", "mean_tmin", "mean_tmax", "line"), f"{out}/result")
    write_lines(saved, "line", f"{out}/lines")
    return saved


def station_means_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The station-mean job: ``station<TAB>TMIN, TMAX`` lines, ``NULL`` for a missing mean."""
    return _means_report(spark, data_dir, out_dir, "NULL", "station_means_report")


def station_means_nan_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As ``station_means_report`` but writing ``NaN`` for a missing mean."""
    return _means_report(spark, data_dir, out_dir, "NaN", "station_means_nan_report")


def station_series_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The yearly-series job: ``station {(YEAR, TMIN, TMAX), ...}`` lines, ``No Record`` for gaps."""
    out = out_dir or run_dir(spark, "station_series_report")
    raw = _raw(spark, data_dir)
    C.quarantined_readings(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    yearly = C.station_year_partials(C.read_observations(raw))
    series = C.fold_series(yearly, *C.PARTIAL_COLUMNS)
    result = series.select("station_id", station_series_line().alias("line"))
    saved = save_table(result, f"{out}/result")
    write_lines(saved, "line", f"{out}/lines")
    return saved


# --- jobs over the original yearly CSV files ------------------------------------------


def store_csv_readings(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly CSV files stored as a raw readings table; lines with too few fields are set
    aside with their file."""
    out = out_dir or run_dir(spark, "csv_readings")
    short_reading_lines(spark, csv_dir).write.parquet(f"{out}/short_lines")
    return save_table(read_readings_text(spark, csv_dir), f"{out}/readings")


def station_climate(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Overall means and the yearly series of each station, from yearly CSV files.

    Both are also written as text lines.  The readings are summed once, per station and
    year; everything else is made from those sums.
    """
    out = out_dir or run_dir(spark, "station_climate")
    raw = store_csv_readings(spark, csv_dir, out)
    C.quarantined_readings(raw).write.parquet(f"{out}/quarantine")
    yearly = save_table(C.station_year_partials(C.read_observations(raw)), f"{out}/yearly")
    means = C.merge_partials(yearly, ["station_id"]).withColumn("means_line", station_means_line("NULL"))
    series = C.fold_series(C.with_means(yearly), *C.PARTIAL_COLUMNS, "mean_tmin", "mean_tmax")
    series = series.withColumn("series_line", station_series_line())
    saved = save_table(means.join(series, "station_id"), f"{out}/result")
    write_lines(saved, "means_line", f"{out}/means")
    write_lines(saved, "series_line", f"{out}/series")
    years = F.transform("series", lambda y: F.struct(y["year"].alias("year"), y["mean_tmin"].alias("mean_tmin"), y["mean_tmax"].alias("mean_tmax")))
    return saved.select("station_id", "mean_tmin", "mean_tmax", years.alias("series"))
