"""A stored table of station sums and counts, merged one yearly file at a time.

Layout under the store folder:

* ``versions/version=N`` -- the full table after the N-th merge (Parquet);
* ``log`` -- one row per merged file with the version that contains it.

A merge writes the next version and only then records its files in the log, so a
stop between the two leaves the log at the previous version and the merge is redone
(the version folder is overwritten).  Files already in the log are never merged
again, which makes reruns safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.operators import climate as C
from linnet.session import run_dir
from linnet.sources.tables import read_table
from linnet.sources.text_files import save_table, table_if_present

STORE_COLUMNS = ["station_id", *C.PARTIAL_COLUMNS, "merged_files"]
LOG_SCHEMA = "source_file STRING, version INT"


def _log(spark: SparkSession, store: str) -> DataFrame | None:
    return table_if_present(spark, f"{store}/log", LOG_SCHEMA)


def current_version(spark: SparkSession, store: str) -> int:
    log = _log(spark, store)
    if log is None:
        return 0
    return int(log.agg(F.max("version")).first()[0] or 0)


def merged_files(spark: SparkSession, store: str) -> set[str]:
    log = _log(spark, store)
    return set() if log is None else {r.source_file for r in log.select("source_file").distinct().collect()}


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    version = current_version(spark, store)
    if version == 0:
        return None
    return spark.read.parquet(f"{store}/versions/version={version}")


def merge_files(spark: SparkSession, store: str, partials_by_file: DataFrame, files: list[str]) -> int:
    """Merge the partial sums of ``files`` into the store as one new version."""
    done = merged_files(spark, store)
    todo = [f for f in files if f not in done]
    if not todo:
        return current_version(spark, store)
    addition = (
        partials_by_file.where(F.col("source_file").isin(todo))
        .groupBy("station_id")
        .agg(*[F.sum(c).alias(c) for c in C.PARTIAL_COLUMNS], F.count_distinct("source_file").alias("merged_files"))
    )
    current = read_store(spark, store)
    combined = addition if current is None else current.select(*STORE_COLUMNS).unionByName(addition.select(*STORE_COLUMNS))
    merged = combined.groupBy("station_id").agg(*[F.sum(c).cast("long").alias(c) for c in [*C.PARTIAL_COLUMNS, "merged_files"]])
    version = current_version(spark, store) + 1
    merged.write.mode("overwrite").parquet(f"{store}/versions/version={version}")
    entries = spark.createDataFrame([(f, version) for f in todo], LOG_SCHEMA)
    entries.write.mode("append").parquet(f"{store}/log")
    return version


def upsert_station_partials(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, initial_through: str = "2000.csv"
) -> DataFrame:
    """Build the store from the files up to ``initial_through`` in one version, then
    merge every later file in name order, one version each.  Returns the final table."""
    store = store_dir or run_dir(spark, "station_store")
    obs = C.read_observations(read_table(spark, data_dir, "readings"))
    # one pass over the readings; every merge then reads this small summary
    staged = save_table(C.partial_sums(C.select_elements(obs), ["source_file", "station_id"]), run_dir(spark, "station_partials"))
    files = sorted(r.source_file for r in staged.select("source_file").distinct().collect())
    initial = [f for f in files if f <= initial_through]
    if initial:
        merge_files(spark, store, staged, initial)
    for name in files:
        if name > initial_through:
            merge_files(spark, store, staged, [name])
    table = read_store(spark, store)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{c} {'STRING' if c == 'station_id' else 'BIGINT'}" for c in STORE_COLUMNS))
    return table.select(*STORE_COLUMNS)
