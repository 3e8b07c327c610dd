"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.session import run_dir


def top_k(df: DataFrame, k: int | None, order_column: str, tie_columns: str | list[str], position: str = "position", nulls_last_ties: bool = False) -> DataFrame:
    """The ``k`` rows with the highest ``order_column``, ties broken by ascending
    ``tie_columns``, numbered from 1 in ``position``.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per task
    (``TakeOrderedAndProject``), never a full sort; the numbering window runs over
    the ``k`` survivors only.  ``k=None`` returns the complete ordering: rows are range
    partitioned and sorted, and a position is the rows of earlier partitions plus the place
    in its own.
    """
    ties = [tie_columns] if isinstance(tie_columns, str) else list(tie_columns)
    tie_order = [F.col(c).asc_nulls_last() if nulls_last_ties else F.col(c).asc() for c in ties]
    ordering = [F.col(order_column).desc(), *tie_order]
    if k is None:
        ordered = df.orderBy(*ordering).withColumn("_at", F.monotonically_increasing_id())
        path = run_dir(df.sparkSession, "ordering")
        ordered.withColumn("_part", F.shiftright("_at", 33)).write.parquet(path)
        ordered = df.sparkSession.read.parquet(path)
        sizes = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
        earlier = F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        numbered = ordered.join(sizes.select("_part", earlier.alias("_before")), "_part")
        place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
        return numbered.select(*df.columns, place.alias(position)).orderBy(position)
    best = df.orderBy(*ordering).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*ordering)))
