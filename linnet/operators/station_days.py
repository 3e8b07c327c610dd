"""Statistics over the days of each station: earlier readings, moving means, cold spells.

Readings are first summed up to one row per station and calendar day.  A station so has at most
366 rows a year however often it reports, which bounds every window below, and the busiest
station is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linnet.operators import climate as C

#: Successive cold days of one spell lie at most this many days apart.
SPELL_GAP = 7


def _lowest_minimum() -> Column:
    return F.min(F.when(F.col("element") == "TMIN", F.col("value")))


def tmax_with_last_tmin(obs: DataFrame) -> DataFrame:
    """Each TMAX row with the lowest TMIN of the station's last earlier day that has one.

    ``tmin_date`` and ``tmin`` are null when no earlier day has one.  Repeated TMAX rows are kept.
    """
    temps = C.select_elements(obs)
    days = temps.groupBy("station_id", "obs_date").agg(_lowest_minimum().alias("tmin"))
    before = Window.partitionBy("station_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    minimum = F.when(F.col("tmin").isNotNull(), F.struct(F.col("obs_date").alias("date"), "tmin"))
    days = days.select("station_id", "obs_date", F.last(minimum, ignorenulls=True).over(before).alias("last"))
    maxima = temps.where("element = 'TMAX'").select("station_id", "obs_date", F.col("value").alias("tmax"))
    return maxima.join(days, ["station_id", "obs_date"]).select(
        "station_id", "obs_date", "tmax", F.col("last.date").alias("tmin_date"), F.col("last.tmin").alias("tmin")
    )


def moving_means(obs: DataFrame, days: int = 30) -> DataFrame:
    """Mean TMIN and TMAX of the ``days`` calendar days that end with each day with a reading.

    Sums and counts of the days are added up, so every reading counts once.
    """
    daily = C.partial_sums(C.select_elements(obs), ["station_id", "obs_date"])
    recent = Window.partitionBy("station_id").orderBy(F.unix_date("obs_date")).rangeBetween(1 - days, 0)
    moving = daily.select("station_id", "obs_date", *[F.sum(c).over(recent).alias(c) for c in C.PARTIAL_COLUMNS])
    return C.with_means(moving).select("station_id", "obs_date", "mean_tmin", "mean_tmax")


def monthly_anomalies(obs: DataFrame) -> DataFrame:
    """Mean TMIN and TMAX per station and month, and how far they are from the mean of all the
    station's readings in that calendar month, over all years."""
    dated = C.select_elements(obs).withColumn("month", F.month("obs_date"))
    months = C.partial_sums(dated, ["station_id", "year", "month"])
    every_year = Window.partitionBy("station_id", "month")
    for name in ("tmin", "tmax"):
        normal = F.try_divide(F.sum(f"{name}_sum").over(every_year).cast("double"), F.sum(f"{name}_count").over(every_year))
        months = months.withColumn(f"{name}_normal", normal)
    months = C.with_means(months)
    return months.select(
        "station_id", "year", "month", "mean_tmin", "mean_tmax",
        (F.col("mean_tmin") - F.col("tmin_normal")).alias("tmin_anomaly"), (F.col("mean_tmax") - F.col("tmax_normal")).alias("tmax_anomaly"),
    )


def totals_by_level(obs: DataFrame) -> DataFrame:
    """Sums and counts per station and month, with totals per year, station and overall.

    The readings are summed up by month once; the other levels add up those rows.
    """
    dated = C.select_elements(obs).withColumn("month", F.month("obs_date"))
    months = C.partial_sums(dated, ["station_id", "year", "month"])
    totals = months.rollup("station_id", "year", "month").agg(
        F.grouping_id().alias("left_out"), *[F.sum(c).alias(c) for c in C.PARTIAL_COLUMNS]
    )
    level = F.element_at(F.create_map(*[F.lit(x) for x in (0, "month", 1, "year", 3, "station", 7, "all")]), F.col("left_out").cast("int"))
    # Without any reading the overall total would still have a row.
    return totals.where("tmin_count + tmax_count > 0").select(level.alias("level"), "station_id", "year", "month", *C.PARTIAL_COLUMNS)


def cold_spells(obs: DataFrame) -> DataFrame:
    """Runs of days with a TMIN below 0, per station: ``first_day``, ``last_day``, ``cold_days``.

    A day whose lowest TMIN is 0 or more ends a spell, days without a reading do not, unless the
    next cold day is more than ``SPELL_GAP`` days later.
    """
    days = obs.where("element = 'TMIN'").groupBy("station_id", "obs_date").agg((F.min("value") < 0).alias("cold"))
    order = Window.partitionBy("station_id").orderBy("obs_date")
    goes_on = F.lag("cold").over(order) & (F.datediff("obs_date", F.lag("obs_date").over(order)) <= SPELL_GAP)
    days = days.withColumn("starts", F.when(F.col("cold") & ~F.coalesce(goes_on, F.lit(False)), 1).otherwise(0))
    days = days.withColumn("spell", F.sum("starts").over(order)).where("cold")
    return days.groupBy("station_id", "spell").agg(
        F.min("obs_date").alias("first_day"), F.max("obs_date").alias("last_day"), F.count("*").alias("cold_days")
    ).drop("spell")


def with_other_stations(spells: DataFrame) -> DataFrame:
    """Add ``other_stations``: how many other stations have a spell that shares a day with this one.

    Pairs of spells are never formed.  A station meets the days ``a`` to ``b`` if it has a spell on
    day ``a``, or else if its first spell after ``a`` begins by ``b``.  Both are counted from tables by
    calendar day, whose size depends on the years covered and not on the number of stations:
    spells that cover ``a``, and spells that begin on a later day while their station's previous
    spell ended before ``a``.
    """
    day = lambda c: F.unix_date(c)
    previous = F.lag("last_day").over(Window.partitionBy("station_id").orderBy("first_day"))
    begun = spells.select(day("first_day").alias("begins"), F.coalesce(day(previous), F.lit(-(1 << 30))).alias("ended"))
    begun = begun.groupBy("begins", "ended").agg(F.count("*").alias("n"))
    asked = spells.groupBy(day("first_day").alias("a")).agg(F.max(day("last_day")).alias("latest"))

    # One row for each calendar day, so one task can add them up.
    changes = spells.select(day("first_day").alias("a"), F.lit(1).alias("n")).union(spells.select(day("last_day") + 1, F.lit(-1)))
    covering = changes.groupBy("a").agg(F.sum("n").alias("n")).select("a", F.sum("n").over(Window.orderBy("a")).alias("covering"))

    later = asked.where("latest > a").select("a", F.explode(F.sequence(F.col("a") + 1, "latest")).alias("begins"))
    later = later.join(begun, "begins").where("ended < a").groupBy("a", "begins").agg(F.sum("n").alias("n"))
    met = later.select("a", F.col("begins").alias("b"), "n").union(
        spells.select(day("first_day"), day("last_day"), F.lit(0).cast("long")).distinct()
    )
    met = met.groupBy("a", "b").agg(F.sum("n").alias("n"))
    until = Window.partitionBy("a").orderBy("b")
    met = met.select("a", "b", F.sum("n").over(until).alias("joining")).join(covering, "a")
    counted = met.select(F.date_from_unix_date("a").alias("first_day"), F.date_from_unix_date("b").alias("last_day"), (F.col("covering") + F.col("joining") - 1).alias("other_stations"))
    return spells.join(counted, ["first_day", "last_day"]).select("station_id", "first_day", "last_day", "cold_days", "other_stations")


#: Size of a quantile sketch; its rank error is about 0.3%.
SKETCH_SIZE = 1000


def quantile_sketches(obs: DataFrame, keys: list[str]) -> DataFrame:
    """One mergeable summary of the values per ``keys``: exact for few values, small for many."""
    return C.select_elements(obs).groupBy(*keys).agg(F.kll_sketch_agg_bigint(F.col("value").cast("long"), SKETCH_SIZE).alias("sketch"))


def merged_quantiles(sketches: DataFrame, keys: list[str], quantiles: dict[str, float]) -> DataFrame:
    """Number of values ``n`` and approximate quantiles per ``keys``, from summaries only."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("double").alias(name) for name, q in quantiles.items()]
    return merged.select(*keys, F.kll_sketch_get_n_bigint("sketch").alias("n"), *found)
