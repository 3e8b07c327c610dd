"""Mixing documents of several sources to target weights by dependent rounding.

A source's target divided by its size says how often its documents should appear.  The
whole part is certain; the fraction is a probability.  Pivotal rounding pairs two
documents of a source and moves probability from one to the other, at random but keeping
the expected words, until one of them is 0 or 1.  What remains is a single fractional
document per group, and groups are combined in a tree until one remains per source.  That one is rounded to the
nearer side, so a source misses its target by at most half a document, however large it is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.llm.common import stored, words

#: Documents that one task rounds, and groups that one task combines.
GROUP_ROWS, FAN_IN = 4096, 256


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: float = 3) -> DataFrame:
    """Target words of each source: ``source``, ``source_size``, ``source_rows``, ``target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last, take
    the weights in turn and share all words by weight.  No target exceeds ``most_copies``
    times its source; what that leaves over goes to the others by weight, which raises a
    common level of words per weight until everything is shared out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = totals.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    rows = rows.withColumn("room", F.col("most") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.sum("most").over(by_room) + F.col("most")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")
    rows = rows.withColumn("level", left / open_weight)
    target = F.least("most", F.col("weight") * F.max("level").over(everything))
    return rows.select("source", "source_size", "source_rows", target.cast("double").alias("target"))


def pivotal(sizes: np.ndarray, chance: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Round ``chance`` to 0 or 1 in place of all but at most one row, keeping the
    expected and (but for that row) the actual sum of ``sizes * chance``.

    Returns the new chances and the row left fractional, or -1.
    """
    chance, draws, held = chance.tolist(), rng.random(len(chance)).tolist(), -1
    sizes = sizes.tolist()
    for i, size in enumerate(sizes):
        if not 0 < chance[i] < 1:
            continue
        if not size:
            chance[i] = float(draws[i] < chance[i])
            continue
        if held < 0:
            held = i
            continue
        ratio, x, y = size / sizes[held], chance[held], chance[i]
        up, down = min(1 - x, y * ratio), min(x, (1 - y) * ratio)
        move = up if draws[i] * (up + down) < down else -down
        x, y = x + move, y - move / ratio
        x, y = (round(v) if min(v, 1 - v) < 1e-9 else v for v in (x, y))
        chance[held], chance[i] = x, y
        held = held if 0 < x < 1 else i if 0 < y < 1 else -1
    return np.array(chance, float), held


def _rounding(seed: int, level: int, last: bool):
    """The function that rounds one group of documents, or at later levels of leftovers."""
    return lambda rows: _rounded(rows, seed, level, last)


def _rounded(rows: pd.DataFrame, seed: int, level: int, last: bool) -> pd.DataFrame:
    # Large documents first, so that small ones settle what is left over.
    by = ["leaf", "place"] if level else ["doc_id"]
    rows = rows.sort_values(["size", *by], ascending=[False, *(True for _ in by)], na_position="last", ignore_index=True)
    if not level:
        rows["place"] = np.arange(len(rows))
    source = str(rows["source"].iloc[0]).encode()
    node = int(rows["node"].iloc[0])
    rng = np.random.default_rng([seed, level, node, len(source), *source])
    rows["chance"], held = pivotal(rows["size"].to_numpy(), rows["chance"].to_numpy(), rng)
    if last and held >= 0:
        rows.loc[held, "chance"] = float(rows["chance"][held] >= 0.5)
    return rows


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_copies: float = 3, seed: int = 17
) -> DataFrame:
    """How often each document appears in the mix.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for null or empty texts),
    ``source_size``, ``target`` and ``copies``, one row per input row: repeated rows are
    rounded each on their own.  Null sources form a source of their own.  An empty table
    gives an empty result.  The same rows and seed always give the same copies.
    """
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"))
    sizes = stored(sizes, "mix-sizes")
    targets = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "_source")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    leaves = F.ceil(F.col("source_rows") / GROUP_ROWS)
    rows = (
        sizes.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target",
            F.floor(ratio).alias("whole"),
            (ratio - F.floor(ratio)).alias("chance"),
            F.pmod(F.xxhash64("doc_id", "size"), leaves).alias("node"),
            F.pmod(F.xxhash64("doc_id", "size"), leaves).alias("leaf"),
            F.lit(0).cast("long").alias("place"),
        )
    )
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    rounded = stored(
        rows.groupBy("source", "node").applyInPandas(_rounding(seed, 0, False), schema), "mix-rounded"
    )
    open_rows = rounded.where("chance > 0 and chance < 1")
    settled, level = None, 0
    nodes = rounded.agg(F.coalesce(F.max("leaf") + 1, F.lit(0))).first()[0]
    while nodes:
        level, nodes = level + 1, -(-nodes // FAN_IN)
        grouped = open_rows.withColumn("node", F.floor(F.col("node") / FAN_IN)).groupBy("source", "node")
        step = stored(
            grouped.applyInPandas(_rounding(seed, level, nodes == 1), schema), "mix-combined"
        )
        done = step.where("chance <= 0 or chance >= 1")
        settled = done if settled is None else settled.unionByName(done)
        open_rows = step.where("chance > 0 and chance < 1")
        if nodes == 1:
            break
    copies = F.col("whole") + F.col("chance").cast("long")
    columns = ["doc_id", "source", "size", "source_size", "target", copies.alias("copies")]
    whole = rounded.where("chance <= 0 or chance >= 1")
    return (whole if settled is None else whole.unionByName(settled)).select(*columns)


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with every row as often as ``mix`` (from ``mix_sources``) says.

    Rows that share a doc_id are told apart by source and size; rows that agree in these are
    the same to the mix.
    """
    keys = ["id", "source", "size"]
    place = lambda order: F.row_number().over(Window.partitionBy(*keys).orderBy(order)).alias("place")
    # All columns travel in one, so that none can clash with those added here.
    size = F.size(words(F.col("text"))).cast("long").alias("size")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").alias("id"), "source", size)
    left = rows.select("row", *keys, place(F.xxhash64("row.text"))).alias("left")
    right = mix.select(F.col("doc_id").alias("id"), "source", "size", "copies")
    right = right.select(*keys, "copies", place(F.col("copies"))).where("copies > 0").alias("right")
    same = [F.col(f"left.{k}").eqNullSafe(F.col(f"right.{k}")) for k in (*keys, "place")]
    joined = left.join(right, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return joined.select("row.*")
