"""Raw input tables with declared schemas.

Each table is stored as Parquet under a data folder as ``<folder>/<name>.parquet``.
Readers always pass the schema, so nothing is inferred and a missing column is an
error rather than a silent null.  The text readers at the end produce the same raw
tables from the original files (yearly CSV files, page dumps, plain text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", _S),
        T.StructField("obs_date", _S),
        T.StructField("element", _S),
        T.StructField("value", _S),
        T.StructField("m_flag", _S),
        T.StructField("q_flag", _S),
        T.StructField("s_flag", _S),
        T.StructField("obs_time", _S),
        T.StructField("source_file", _S),
    ]
)

DUMP_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("chunk", _S),
        T.StructField("line", _S),
    ]
)

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", _S),
        T.StructField("text", _S),
    ]
)

LINE_SCHEMA = T.StructType([T.StructField("line", _S)])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "dump_lines": DUMP_LINES_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "ranked_adjacency": LINE_SCHEMA,
    "link_lists": LINE_SCHEMA,
    "encoded_lines": LINE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table as a stream, whether it is a folder of part files or single files.

    Everything at ``<data_dir>/<name>*.parquet`` is input, including files that arrive
    later, in the folder or beside it.
    """
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


# --- the same raw tables read from their original text files --------------------------


def read_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of plain or compressed text files as ``(file, value)``.

    ``file`` is the file's name or, for files in folders like ``file=1991.csv``, that value, as
    written (``01`` stays ``01``).
    """
    lines = spark.read.text(paths)
    folders = [c for c in lines.columns if c != "value"]
    if folders:  # a declared type keeps Spark from reading the values as numbers
        lines = spark.read.schema(", ".join(f"`{c}` STRING" for c in ["value", *folders])).text(paths)
    name = F.col(folders[0]) if folders else F.col("_metadata.file_name")
    return lines.select(name.alias("file"), "value")


def _numbered_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``read_text_files`` with a unique ``line_id`` that rises in file and line order.

    Spark reads files in blocks and in no order, so blocks are numbered by path and place
    (one row per block) and lines within them as they are read.
    """
    place = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_from")]
    lines = read_text_files(spark, paths).select("*", *place, F.monotonically_increasing_id().alias("_at"))
    blocks = spark.read.text(paths).select(*place).distinct()
    blocks = blocks.withColumn("_block", F.row_number().over(Window.orderBy("_path", "_from")).cast("long"))
    in_block = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = lines.join(blocks, ["_path", "_from"])
    return numbered.select((F.shiftleft("_block", 33) + in_block).alias("line_id"), "file", "value")


#: Fields that a line of a yearly file must have: station, date, element and value.
LEAST_FIELDS = 4


def _reading_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    return read_text_files(spark, paths).withColumn("fields", F.split(F.col("value"), ","))


def read_readings_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless yearly CSV files (``station,yyyyMMdd,ELEMENT,value,m,q,s,time``) as raw
    ``readings`` rows, one for each line with four fields or more: every field stays text
    as written, empty flags and times become null and ``source_file`` is the file name."""
    lines = _reading_lines(spark, paths).where(F.size("fields") >= LEAST_FIELDS)
    names = READINGS_SCHEMA.fieldNames()[:-1]
    given = [F.get("fields", F.lit(i)) for i in range(len(names))]
    given[LEAST_FIELDS:] = [F.when(f != "", f) for f in given[LEAST_FIELDS:]]
    return lines.select(*[f.alias(name) for f, name in zip(given, names)], F.col("file").alias("source_file"))


def short_reading_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of yearly CSV files with too few fields, as ``(source_file, line)``."""
    lines = _reading_lines(spark, paths).where(F.size("fields") < LEAST_FIELDS)
    return lines.select(F.col("file").alias("source_file"), F.col("value").alias("line"))


def read_dump_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Page dump files (plain or bzip2, one ``Name:<html>`` page per line) as raw
    ``dump_lines`` rows with the file name in ``chunk``."""
    return _numbered_lines(spark, paths).select("line_id", F.col("file").alias("chunk"), F.col("value").alias("line"))


def read_corpus_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Plain text files as raw ``corpus_lines`` rows (line without its newline, file name)."""
    return _numbered_lines(spark, paths).select("line_id", "file", F.col("value").alias("text"))


def read_dump_pages(spark: SparkSession, paths: str | list[str], chunks: list[str] | None = None) -> DataFrame:
    """Page dump files as a table that is read in place: ``chunk``, ``line_no``, ``page``, ``html``.

    There is a row for each line with a colon.  ``line_no`` counts all lines of a file from 1.  With
    ``chunks``, only their files are opened.  Files are read in blocks side by side; a first pass
    counts the lines of each block, so no task has to hold a whole file.
    """
    lines = read_text_files(spark, paths)
    if chunks is not None:
        lines = lines.where(F.col("file").isin(chunks))
    place = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")]
    lines = lines.select("file", "value", *place).withColumn("at", F.monotonically_increasing_id())
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "start").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    blocks = blocks.select("path", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    colon = F.instr("value", ":")
    return lines.where(colon > 0).join(blocks, ["path", "start"]).select(
        F.col("file").alias("chunk"), (F.col("at") + F.col("shift")).alias("line_no"),
        F.substring("value", F.lit(1), colon - 1).alias("page"), F.substring("value", colon + 1, F.length("value")).alias("html"),
    )
