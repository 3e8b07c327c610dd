"""Station temperature statistics.

Raw readings arrive as text.  ``validate_readings`` types them and marks the invalid
rows; every aggregate below starts from the valid TMAX and TMIN rows and keeps
integer sums and counts, so means are exact and partial results can be merged in
any grouping (a mean is never averaged again).

Aggregations run as a partial (map-side) and a final hash aggregate, so a station
holding a large share of all rows only costs one partial row per task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linnet.functions.values import strict_date, strict_int

TEMPERATURE_ELEMENTS = ("TMIN", "TMAX")

OBSERVATION_COLUMNS = ["station_id", "obs_date", "element", "value", "year", "source_file"]
RAW_COLUMNS = ["station_id", "obs_date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time", "source_file"]
PARTIAL_COLUMNS = ["tmin_sum", "tmin_count", "tmax_sum", "tmax_count"]


def validate_readings(raw: DataFrame) -> DataFrame:
    """Add ``_value`` (INT), ``_date`` (DATE) and ``_reason`` (null when valid,
    else ``'value'`` or ``'date'``) to raw readings rows."""
    value = strict_int(F.col("value"))
    date = strict_date(F.col("obs_date"))
    return (
        raw.withColumn("_value", value)
        .withColumn("_date", date)
        .withColumn(
            "_reason",
            F.when(F.col("_value").isNull(), F.lit("value")).when(F.col("_date").isNull(), F.lit("date")),
        )
    )


def read_observations(raw: DataFrame) -> DataFrame:
    """Valid readings as typed rows: station_id, obs_date DATE, element, value INT,
    year INT (the first four digits of the date) and source_file.  Repeats are kept."""
    checked = validate_readings(raw)
    return checked.where(F.col("_reason").isNull()).select(
        "station_id",
        F.col("_date").alias("obs_date"),
        "element",
        F.col("_value").alias("value"),
        F.substring("obs_date", 1, 4).cast("int").alias("year"),
        "source_file",
    )


def quarantined_readings(raw: DataFrame) -> DataFrame:
    """Invalid readings rows, all raw columns unchanged, with ``reason``."""
    checked = validate_readings(raw)
    return checked.where(F.col("_reason").isNotNull()).select(*RAW_COLUMNS, F.col("_reason").alias("reason"))


def select_elements(obs: DataFrame, elements: Iterable[str] = TEMPERATURE_ELEMENTS) -> DataFrame:
    """Keep rows whose element equals one of ``elements`` exactly (no trimming, no case folding)."""
    return obs.where(F.col("element").isin(list(elements)))


def temperature_rows(obs: DataFrame) -> DataFrame:
    """TMAX and TMIN rows with station_id, element, value and year."""
    return select_elements(obs).select("station_id", "element", "value", "year")


def _element_sum(element: str) -> Column:
    return F.sum(F.when(F.col("element") == element, F.col("value").cast("long")).otherwise(F.lit(0).cast("long")))


def _element_count(element: str) -> Column:
    return F.count(F.when(F.col("element") == element, F.lit(1)))


def partial_sums(temps: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and counts of TMIN and TMAX values per ``keys``: the mergeable summary."""
    return temps.groupBy(*keys).agg(
        _element_sum("TMIN").alias("tmin_sum"),
        _element_count("TMIN").alias("tmin_count"),
        _element_sum("TMAX").alias("tmax_sum"),
        _element_count("TMAX").alias("tmax_count"),
    )


def with_means(partials: DataFrame) -> DataFrame:
    """Add mean_tmin and mean_tmax (null when the count is 0) from sums and counts."""
    return partials.withColumn("mean_tmin", F.try_divide(F.col("tmin_sum").cast("double"), F.col("tmin_count"))).withColumn(
        "mean_tmax", F.try_divide(F.col("tmax_sum").cast("double"), F.col("tmax_count"))
    )


def merge_partials(partials: DataFrame | list[DataFrame], keys: list[str]) -> DataFrame:
    """Add up summary tables (one or many) per ``keys`` and derive exact means."""
    if isinstance(partials, list):
        merged = partials[0]
        for other in partials[1:]:
            merged = merged.unionByName(other)
    else:
        merged = partials
    summed = merged.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in PARTIAL_COLUMNS])
    return with_means(summed)


def station_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station in one pass (a station with only one of them is kept)."""
    return with_means(partial_sums(select_elements(obs), ["station_id"])).select("station_id", "mean_tmin", "mean_tmax")


def station_mean(obs: DataFrame, element: str = "TMAX") -> DataFrame:
    """Sum, count and mean of one element per station."""
    rows = obs.where(F.col("element") == element)
    return rows.groupBy("station_id").agg(
        F.sum(F.col("value").cast("long")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("mean", F.col("total").cast("double") / F.col("n"))


def station_year_partials(obs: DataFrame) -> DataFrame:
    """Sums and counts per (station, calendar year of the reading)."""
    return partial_sums(select_elements(obs), ["station_id", "year"])


def station_year_means(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and year; years without readings have no row."""
    return with_means(station_year_partials(obs)).select("station_id", "year", "mean_tmin", "mean_tmax")


def secondary_sort(df: DataFrame, group_by: str, order_by: str, position: str | None = None) -> DataFrame:
    """Deliver each group's rows together, in ascending ``order_by``.

    The rows are hash-partitioned on the group and sorted within partitions, so one
    shuffle brings a group together and no global sort is needed.  With ``position``,
    the 1-based rank of each row inside its group is added (a window over the same
    partitioning, so it adds no exchange).
    """
    if position is not None:
        w = Window.partitionBy(group_by).orderBy(order_by)
        return df.withColumn(position, F.row_number().over(w))
    return df.repartition(group_by).sortWithinPartitions(group_by, order_by)


def station_year_rows_sorted(obs: DataFrame) -> DataFrame:
    """Yearly means per station with ``year_pos``, each station's rows contiguous and in year order."""
    return secondary_sort(station_year_means(obs), "station_id", "year", position="year_pos")


def fold_series(yearly: DataFrame, *value_columns: str) -> DataFrame:
    """One year-ordered array of ``(year, values...)`` structs per station.

    A station has at most one row per calendar year, so each collected group is small.
    """
    cols = value_columns or ("mean_tmin", "mean_tmax")
    return yearly.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("year", *cols))).alias("series"))


def station_series(obs: DataFrame) -> DataFrame:
    """Per station, the series of (year, mean_tmin, mean_tmax) in ascending year order."""
    return fold_series(station_year_means(obs))
