"""Running per-key results of a stream, published as a table.

The stream's state lives in the query's checkpoint, so a restarted query continues where it
stopped and never counts a file twice.  Each micro-batch writes only what it changed into a
folder named after the batch id; a replayed batch overwrites its own folder.  When the
available input is done, the changes are merged into a new copy of the totals, and later runs
read that copy and the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linnet.sources.text_files import save_table, table_if_present


def publish_changes(changes: DataFrame, out_dir: str, available_now: bool = True):
    """Start a query that writes the streaming rows ``changes`` under ``out_dir``.

    Returns the started query; with ``available_now`` it processes everything present
    and stops.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id}")

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rows that replace earlier ones: per key, the row of the latest batch."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in key_columns and c != "batch"]
        last = rows.groupBy(*key_columns).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_row"))
        return last.select(*key_columns, *[F.col(f"_row.{c}").alias(c) for c in values])

    return merge


def summed(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rows that are differences: per key, the sum of every other column."""

    def merge(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in key_columns and c != "batch"]
        return rows.groupBy(*key_columns).agg(*[F.sum(c).alias(c) for c in values])

    return merge


def run_to_completion(changes: DataFrame, merge: Callable[[DataFrame], DataFrame], out_dir: str) -> DataFrame:
    """Process all available input, then return the current totals."""
    spark = changes.sparkSession
    publish_changes(changes, out_dir).awaitTermination()
    schema = T.StructType([*changes.schema.fields, T.StructField("batch", T.IntegerType())])
    log = table_if_present(spark, f"{out_dir}/merged", "through INT")
    through = None if log is None else log.agg(F.max("through")).first()[0]
    recent = table_if_present(spark, f"{out_dir}/updates", schema)
    if recent is None:  # no input yet
        return merge(spark.createDataFrame([], schema))
    totals = None
    if through is not None:
        totals = spark.read.parquet(f"{out_dir}/totals/through={through}")
        recent = recent.where(F.col("batch") > through)
    last = recent.agg(F.max("batch")).first()[0]
    if last is None:
        return merge(recent) if totals is None else totals
    if totals is not None:
        recent = recent.unionByName(totals.withColumn("batch", F.lit(through)))
    totals = save_table(merge(recent), f"{out_dir}/totals/through={last}", mode="overwrite")
    spark.createDataFrame([(last,)], "through INT").write.mode("append").parquet(f"{out_dir}/merged")
    return totals
