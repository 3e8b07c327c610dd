"""Writers of text layouts and of result tables.

Jobs write their results once as Parquet and return a DataFrame that reads them
back, so handing the result to a caller never recomputes the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, column: str, path: str, num_files: int | None = None, sort_column: str | None = None) -> None:
    """Write one text line per row from ``column`` into the folder ``path``.

    With ``num_files``, rows are hash-partitioned on ``sort_column`` (or the line) into
    exactly that many files; with ``sort_column``, lines are sorted within each file.
    """
    out = df
    if num_files is not None:
        out = out.repartition(num_files, F.col(sort_column or column))
    if sort_column is not None:
        out = out.sortWithinPartitions(sort_column)
    out.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def save_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Restartable jobs pass ``mode="overwrite"`` for outputs a rerun rewrites whole.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def table_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The table at ``path``, or None if the path does not exist; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
