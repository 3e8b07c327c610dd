"""Daily means of a stream whose days are closed once their readings are overdue.

Readings arrive file by file, in ascending order of file names.  A row is too late when its date
lies more than ``wait`` days before the latest date in all earlier files.  Each micro-batch stores
what it adds under its own number, so a replayed batch replaces its own rows and nothing else:

* ``files`` -- latest date of each file;
* ``late`` -- rows that came too late, with their file;
* ``sums`` -- sums and counts by day of the rows that count;
* ``closed`` -- finished days, each published once, when no later row can count for it.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linnet.operators import climate as C
from linnet.sources.text_files import table_if_present

FILES = "source_file STRING, latest DATE, batch INT"
SUMS = "obs_date DATE, tmin_sum BIGINT, tmin_count BIGINT, tmax_sum BIGINT, tmax_count BIGINT, batch INT"


def _stored(spark: SparkSession, path: str, schema: str, through: int) -> DataFrame:
    """What batches up to ``through`` stored."""
    table = table_if_present(spark, path, schema)
    return (spark.createDataFrame([], schema) if table is None else table).where(F.col("batch") <= through)


def _limits(files: DataFrame, wait: int) -> DataFrame:
    """For each file the first date that still counts; null for the first file.  One row a file."""
    files = files.groupBy("source_file").agg(F.max("latest").alias("latest"))
    earlier = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("source_file", F.date_sub(F.max("latest").over(earlier), wait).alias("since"))


def _open_since(spark: SparkSession, out_dir: str, wait: int, through: int) -> datetime.date | None:
    """The first day that is open after a batch.  More rows of its last file may still come."""
    return _limits(_stored(spark, f"{out_dir}/files", FILES, through), wait).agg(F.max("since")).first()[0]


def _daily_means(sums: DataFrame) -> DataFrame:
    days = C.merge_partials(sums.drop("batch"), ["obs_date"])
    return days.select("obs_date", (F.col("tmin_count") + F.col("tmax_count")).alias("readings"), "mean_tmin", "mean_tmax")


def close_days(raw: DataFrame, out_dir: str, wait: int = 365) -> DataFrame:
    """Process all available rows of the stream ``raw`` (readings as text) and return the daily means.

    ``readings``, ``mean_tmin`` and ``mean_tmax`` of closed days are final; those of open days are
    as they stand.  Restartable from ``out_dir``.
    """
    spark = raw.sparkSession

    def add(batch: DataFrame, number: int) -> None:
        def store(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={number}")

        temps = C.select_elements(C.read_observations(batch))
        store(temps.groupBy("source_file").agg(F.max("obs_date").alias("latest")), "files")
        limits = _limits(_stored(spark, f"{out_dir}/files", FILES, number), wait)
        temps = temps.join(limits, "source_file")
        late = F.coalesce(F.col("obs_date") < F.col("since"), F.lit(False))
        store(temps.where(late).drop("since"), "late")
        store(C.partial_sums(temps.where(~late), ["obs_date"]), "sums")
        before, now = (_open_since(spark, out_dir, wait, n) for n in (number - 1, number))
        done = _stored(spark, f"{out_dir}/sums", SUMS, number).where(F.col("obs_date") < F.lit(now).cast("date"))
        store(_daily_means(done if before is None else done.where(F.col("obs_date") >= F.lit(before))), "closed")

    query = raw.writeStream.foreachBatch(add).option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    everything = (1 << 31) - 1
    since = _open_since(spark, out_dir, wait, everything)
    still_open = _stored(spark, f"{out_dir}/sums", SUMS, everything)
    still_open = _daily_means(still_open if since is None else still_open.where(F.col("obs_date") >= F.lit(since)))
    means = "obs_date DATE, readings BIGINT, mean_tmin DOUBLE, mean_tmax DOUBLE"
    return _stored(spark, f"{out_dir}/closed", f"{means}, batch INT", everything).drop("batch").union(still_open)
