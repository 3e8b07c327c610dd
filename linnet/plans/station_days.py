"""Jobs over the ``readings`` table that look at the days of each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linnet.operators import climate as C
from linnet.operators import station_days as D
from linnet.session import run_dir
from linnet.sources.tables import read_table
from linnet.sources.text_files import save_table


def _obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.read_observations(read_table(spark, data_dir, "readings"))


def tmax_with_last_tmin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each maximum temperature with the station's latest minimum from an earlier day."""
    return D.tmax_with_last_tmin(_obs(spark, data_dir))


def widespread_cold_spells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cold spells of every station, with the number of other stations cold at the same time."""
    out = out_dir or run_dir(spark, "cold_spells")
    return D.with_other_stations(save_table(D.cold_spells(_obs(spark, data_dir)), f"{out}/spells"))


def moving_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperatures of the last 30 days, for each station and day with a reading."""
    return D.moving_means(_obs(spark, data_dir))


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much warmer or colder each month was than that calendar month usually is at a station.

    Invalid readings are set aside under ``out_dir``.
    """
    out = out_dir or run_dir(spark, "monthly_anomalies")
    C.quarantined_readings(read_table(spark, data_dir, "readings")).write.parquet(f"{out}/quarantine")
    return D.monthly_anomalies(_obs(spark, data_dir))


def temperature_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature sums and counts per station and month, year, station, and overall."""
    return D.totals_by_level(_obs(spark, data_dir))


def station_temperature_quantiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Low, middle and high temperatures per station, element and year.

    One summary per yearly file is stored under ``out_dir``; the result comes from these alone, so
    another file adds its own summaries and no reading is read again.
    """
    out = out_dir or run_dir(spark, "temperature_quantiles")
    keys = ["station_id", "element", "year"]
    sketches = save_table(D.quantile_sketches(_obs(spark, data_dir), ["source_file", *keys]), f"{out}/summaries")
    return D.merged_quantiles(sketches, keys, {"p10": 0.1, "p50": 0.5, "p90": 0.9})
