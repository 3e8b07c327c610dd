"""Matrix form of the link graph: dense integer ids, encoded lists and a sparse matrix.

Integer keys make every join and shuffle of the ranking loop cheaper than name keys;
names are encoded once and decoded only for the rows that are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.session import checkpoint_dir


def assign_ids(names: DataFrame, column: str = "page") -> DataFrame:
    """Dense ids 0..V-1 for distinct ``column`` values, in ascending code-point order.

    The names are range-partitioned (Spark samples the boundaries), the bucket of each
    name is checkpointed so a retry cannot move it, each bucket is numbered locally and
    shifted by the sizes of the buckets before it.  The only data brought to the driver
    are the bucket sizes, one number per partition; no window spans all names.
    """
    spark = names.sparkSession
    checkpoint_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        names.select(column)
        .repartitionByRange(n, column)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint()
    )
    sizes = dict(ranged.groupBy("_bucket").count().collect())
    offsets, running = [], 0
    for bucket in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(bucket, 0)
    if not offsets:
        return ranged.select(column, F.lit(None).cast("long").alias("id"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_bucket") + 1)
    numbered = F.row_number().over(Window.partitionBy("_bucket").orderBy(column))
    return ranged.select(column, (offset + numbered - 1).cast("long").alias("id"))


def encode_links(adj: DataFrame, ids: DataFrame) -> DataFrame:
    """Replace the page and every link of ``adj (page, links)`` by ids, keeping order,
    repeats and empty lists.  Returns ``(id, links ARRAY<BIGINT>)``."""
    occ = adj.select("page", F.posexplode_outer("links").alias("pos", "dst"))
    with_ids = occ.join(ids.select(F.col("page").alias("dst"), F.col("id").alias("dst_id")), "dst", "left")
    regrouped = with_ids.groupBy("page").agg(
        F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "dst_id")))).alias("_links")
    )
    encoded = regrouped.join(ids, "page").select("id", F.transform("_links", lambda x: x["dst_id"]).alias("links"))
    return encoded


def transition_matrix(encoded: DataFrame) -> DataFrame:
    """Sparse column-stochastic matrix ``(row, col, weight)``: entry (target, source) is
    occurrences of the target in the source's list / length of that list."""
    occ = encoded.select(F.col("id").alias("col"), F.explode("links").alias("row"), F.size("links").alias("out_degree"))
    return occ.groupBy("row", "col").agg((F.count(F.lit(1)).cast("double") / F.max("out_degree")).alias("weight"))


def in_link_rows(matrix: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per vertex ``(id, is_dangling)``: its in-links ``(col, weight)`` sorted by col.

    This is an output layout: a row holds all in-links of its vertex.  Ranking iterates
    on the flat matrix instead, where partial sums absorb popular targets.
    """
    rows = matrix.groupBy(F.col("row").alias("id")).agg(F.sort_array(F.collect_list(F.struct("col", "weight"))).alias("in_links"))
    empty = F.array().cast("array<struct<col:bigint,weight:double>>")
    return vertices.select("id", "is_dangling").join(rows, "id", "left").select(
        "id", "is_dangling", F.coalesce("in_links", empty).alias("in_links")
    )


def matrix_vector_product(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """``(id, value)`` = sum over col of weight(id, col) * x(col); absent entries of
    ``vector (id, value)`` count 0.  One row per matrix row.

    The vector is joined by a shuffle (its size grows with the graph), and the
    products are partially summed per task before the shuffle to their rows.
    """
    x = vector.select(F.col("id").alias("col"), F.col("value").alias("x"))
    products = matrix.join(x, "col", "left").select("row", (F.col("weight") * F.coalesce("x", F.lit(0.0))).alias("p"))
    return products.groupBy(F.col("row").alias("id")).agg(F.sum("p").alias("value"))


def decode_ids(df: DataFrame, ids: DataFrame, id_column: str = "id") -> DataFrame:
    """Add ``page`` to ``df`` by looking its ids up in the dictionary ``(page, id)``."""
    return df.join(ids.select(F.col("id").alias(id_column), "page"), id_column, "left")
