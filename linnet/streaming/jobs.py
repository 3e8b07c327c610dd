"""Streaming jobs: word counts, station means and link counts kept current as input arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.operators import climate as C
from linnet.operators import links as L
from linnet.operators import text as T
from linnet.session import run_dir
from linnet.sources.tables import read_stream_table
from linnet.sources.text_files import save_table
from linnet.streaming.closing_days import close_days
from linnet.streaming.keyed_totals import latest, run_to_completion, summed
from linnet.streaming.page_versions import link_count_changes


def word_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Token counts over ``corpus_lines`` files read as a stream; restartable from ``out_dir``."""
    out = out_dir or run_dir(spark, "word_counts_stream")
    lines = read_stream_table(spark, data_dir, "corpus_lines").select("text")
    return run_to_completion(T.word_count(lines), latest("word"), out).select("word", "count")


def station_means_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Station means over ``readings`` files read as a stream; late rows count, nothing
    is counted twice after a restart from ``out_dir``."""
    out = out_dir or run_dir(spark, "station_means_stream")
    raw = read_stream_table(spark, data_dir, "readings")
    partials = C.partial_sums(C.select_elements(C.read_observations(raw)), ["station_id"])
    totals = run_to_completion(partials, latest("station_id"), out)
    return C.with_means(totals).select("station_id", "mean_tmin", "mean_tmax")


def closed_daily_means_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily means of all stations over ``readings`` files read as a stream.

    Late rows count for a year, then the day is closed; later ones are set aside under
    ``out_dir``, from which the job can be restarted.
    """
    return close_days(read_stream_table(spark, data_dir, "readings"), out_dir or run_dir(spark, "closed_daily_means_stream"))


def daily_range_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lowest and highest temperature of each station and day, from a stream of minima and one
    of maxima.

    Each stream keeps its own state, so neither waits for the other and their rows may arrive any
    time apart.  Days that both have are written as the result; restartable from ``out_dir``.
    """
    out, day = out_dir or run_dir(spark, "daily_range_stream"), ["station_id", "obs_date"]

    def extremes(element: str, name: str, pick) -> DataFrame:
        obs = C.read_observations(read_stream_table(spark, data_dir, "readings")).where(F.col("element") == element)
        return run_to_completion(obs.groupBy(*day).agg(pick("value").alias(name)), latest(*day), f"{out}/{name}").select(*day, name)

    both = extremes("TMIN", "tmin", F.min).join(extremes("TMAX", "tmax", F.max), day)
    return save_table(both.withColumn("temp_range", F.col("tmax").cast("long") - F.col("tmin")), f"{out}/result", mode="overwrite")


def inbound_links_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often each page is linked to, over ``dump_lines`` read as a stream.

    Only a page's last version in dump order counts: when a revision arrives, the links of the
    version it replaces are taken back.  Restartable from ``out_dir``.
    """
    out = out_dir or run_dir(spark, "inbound_links_stream")
    pages = L.body_hrefs(read_stream_table(spark, data_dir, "dump_lines")).where("ok")
    adj = pages.select("line_id", "page", L.hrefs_to_links(F.col("hrefs")).alias("links"))
    return run_to_completion(link_count_changes(adj), summed("page"), out).where("in_links > 0")
