"""Link-graph tables built from adjacency rows ``(line_id, page, links)``.

The graph is a directed multigraph: repeated links and self-links count, and a
page's out-degree is the total length of its link lists.  A *ghost* is a link
target without a page of its own; a *dangling* vertex has no out-links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_edges(adj: DataFrame) -> DataFrame:
    """One row per link occurrence: line_id, src, dst, pos (0-based) and the line's out_degree."""
    return adj.select(
        "line_id",
        F.col("page").alias("src"),
        F.posexplode("links").alias("pos", "dst"),
        F.size("links").alias("out_degree"),
    ).select("line_id", "src", "dst", "pos", "out_degree")


def merge_duplicate_pages(adj: DataFrame) -> DataFrame:
    """One row per page name, its link lists concatenated in ascending line_id order.

    The merged row holds every link of the name by definition; ranking jobs never
    build it and work on edge rows instead.
    """
    grouped = adj.groupBy("page").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "links"))).alias("_parts"),
        F.count(F.lit(1)).cast("int").alias("n_lines"),
    )
    return grouped.select("page", F.flatten(F.transform("_parts", lambda p: p["links"])).alias("links"), "n_lines")


def deduplicate_pages(adj: DataFrame, keep: str = "first") -> DataFrame:
    """One row per page name: the row with the smallest (``first``) or largest (``last``) line_id.

    ``min_by``/``max_by`` keep one candidate per group in each task, so a name repeated
    many times never gathers its rows in one place.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    pick = F.min_by if keep == "first" else F.max_by
    best = adj.groupBy("page").agg(pick(F.struct("line_id", "links"), F.col("line_id")).alias("_row"))
    return best.select("page", F.col("_row.line_id").alias("line_id"), F.col("_row.links").alias("links"))


def revision_changes(adj: DataFrame) -> DataFrame:
    """Links that a page's last version has more or less often than its first one.

    Pages with one version are left out before any link is looked at; the links of the others
    are counted as rows, so repeated links count exactly and no list is gathered.
    """
    versions = adj.groupBy("page").agg(F.min("line_id").alias("first"), F.max("line_id").alias("last")).where("first < last")
    links = adj.join(versions, "page").where("line_id in (first, last)")
    links = links.select("page", (F.col("line_id") == F.col("first")).alias("old"), F.explode("links").alias("target"))
    counts = links.groupBy("page", "target").agg(F.count_if("old").alias("old_count"), F.count_if(~F.col("old")).alias("new_count"))
    return counts.where("old_count != new_count")


def link_targets(adj: DataFrame) -> DataFrame:
    """Distinct linked-to names, whether or not they have a page."""
    return adj.select(F.explode("links").alias("page")).distinct()


def complete_vertices(merged: DataFrame, targets: DataFrame) -> DataFrame:
    """Merged pages united with ghost vertices (targets without a page, empty links)."""
    ghosts = targets.join(merged.select("page"), "page", "left_anti")
    return merged.select("page", "links", F.lit(False).alias("is_ghost")).unionByName(
        ghosts.select("page", F.array().cast("array<string>").alias("links"), F.lit(True).alias("is_ghost"))
    )


def graph_tables(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The graph in the form the ranking loop uses, built without gathering any list.

    ``adj`` rows are ``(page, links)``; a page name on several rows is one vertex whose
    links are all of its rows' links.  Returns

    * vertices ``(key, is_page, is_dangling, out_degree)``: one row per page or link target;
    * edges ``(src, dst, weight)``: one row per distinct link pair, weight = occurrences
      of the pair / out-degree of ``src`` (each source's weights sum to 1).

    Counting runs as partial aggregations, so a hub page or a very popular target
    costs one row per task before each shuffle.
    """
    occurrences = adj.select(F.col("page").alias("src"), F.explode("links").alias("dst"))
    pair_counts = occurrences.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    degrees = adj.groupBy(F.col("page").alias("src")).agg(F.sum(F.size("links")).alias("out_degree"))
    edges = pair_counts.join(degrees, "src").select(
        "src", "dst", (F.col("n").cast("double") / F.col("out_degree")).alias("weight")
    )
    pages = degrees.select(
        F.col("src").alias("key"),
        F.lit(True).alias("is_page"),
        (F.col("out_degree") == 0).alias("is_dangling"),
        F.col("out_degree").cast("long").alias("out_degree"),
    )
    ghosts = (
        occurrences.select(F.col("dst").alias("key"))
        .distinct()
        .join(pages.select("key"), "key", "left_anti")
        .select("key", F.lit(False).alias("is_page"), F.lit(True).alias("is_dangling"), F.lit(0).cast("long").alias("out_degree"))
    )
    return pages.unionByName(ghosts), edges
