"""Jobs over saved graph files: ranking states (``ranked_adjacency``), tilde-separated
adjacency (``link_lists``) and the tagged id-encoded graph (``encoded_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.operators import graph as G
from linnet.operators import matrix as M
from linnet.operators import ranking as R
from linnet.operators.selection import top_k
from linnet.session import run_dir
from linnet.sources import adjacency as A
from linnet.sources.tables import read_table
from linnet.sources.text_files import save_table

TOP_K = 100
#: Rounds run by a resumed adjacency ranking.
RESUME_STEPS = 5
#: The adjacency-file recurrence over a fixed vertex set: no dangling term, N = V.
RESUMED_ROUNDS = R.Profile(start="uniform", norm="vertices", dangling="none", steps=RESUME_STEPS)


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_ranked_adjacency(read_table(spark, data_dir, "ranked_adjacency"))


def read_ranked_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid ``page->links->rank`` lines as (page, links, rank); cut-off lines are set aside."""
    out = out_dir or run_dir(spark, "read_ranked_adjacency")
    A.invalid_ranked_adjacency(read_table(spark, data_dir, "ranked_adjacency")).write.parquet(f"{out}/set_aside")
    return _state(spark, data_dir)


def read_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page->T1~T2`` lines as (page, links)."""
    return A.read_link_lists(read_table(spark, data_dir, "link_lists"))


def read_encoded_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (id, name) dictionary lines of the tagged encoded graph."""
    return A.read_encoded_dictionary(read_table(spark, data_dir, "encoded_lines"))


def read_encoded_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (id, links) adjacency lines of the tagged encoded graph."""
    return A.read_encoded_adjacency(read_table(spark, data_dir, "encoded_lines"))


def dangling_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rank held by pages without links in a saved state."""
    return R.dangling_mass(_state(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link target, the rank it receives from a saved state."""
    return R.rank_contributions(_state(spark, data_dir))


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest-ranked pages of a saved state."""
    return top_k(_state(spark, data_dir).select("page", "rank"), TOP_K, "rank", "page")


def matrix_vector_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One multiply of the encoded graph's link matrix with the uniform vector 1/V over the dictionary."""
    lines = read_table(spark, data_dir, "encoded_lines")
    matrix = M.transition_matrix(A.read_encoded_adjacency(lines))
    ids = A.read_encoded_dictionary(lines).select("id")
    v = ids.count()
    vector = ids.select("id", F.lit(1.0 / v if v else 0.0).alias("value"))
    return M.matrix_vector_product(matrix, vector)


def resume_ranked_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = RESUME_STEPS) -> DataFrame:
    """Restart the lossy adjacency rounds from a saved state and run ``steps`` more,
    writing each round's state in the ``page->links->rank`` layout."""
    out = out_dir or run_dir(spark, "resume_ranked_adjacency")
    raw = read_table(spark, data_dir, "ranked_adjacency")
    A.invalid_ranked_adjacency(raw).write.parquet(f"{out}/set_aside")
    state = save_table(A.read_ranked_adjacency(raw), f"{out}/state/round=0")
    verts, edges = G.graph_tables(state.select("page", "links"))
    start = state.groupBy(F.col("page").alias("key")).agg(F.max("rank").alias("rank"))
    # bucketed as the ranks are, so the rounds do not move the lists again
    lists = state.groupBy("page").agg(F.flatten(F.collect_list("links")).alias("links"))
    lists = R.RunTables(spark, "link-lists").save(lists, "page", "lists")

    def write_round(step: int, ranks: DataFrame, _stats: R.StepStats) -> None:
        rows = ranks.select(F.col("key").alias("page"), "rank").join(lists, "page", "left")
        links = F.coalesce("links", F.array().cast("array<string>"))
        rows.select(A.ranked_adjacency_line(F.col("page"), links, F.col("rank")).alias("value")).write.text(
            f"{out}/state_text/round={step}"
        )

    ranks = R.pagerank(verts, edges, R.with_profile(RESUMED_ROUNDS, steps=steps), start=start, on_step=write_round)
    return ranks.select(F.col("key").alias("page"), "rank")


def rank_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard PageRank over the tilde-separated adjacency file, top 100."""
    verts, edges = G.graph_tables(read_link_lists(spark, data_dir))
    ranks = R.pagerank(verts, edges, R.STANDARD)
    return top_k(ranks.select(F.col("key").alias("page"), "rank"), TOP_K, "rank", "page")


def top_decoded(ranks: DataFrame, dictionary: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` of ``ranks (id, rank)`` with names, ties by name (nulls last) then id.

    Only rows whose rank reaches the k-th highest are looked up in the dictionary, so
    names are decoded for the reported rows and their exact ties, not for the graph.
    """
    best = top_k(ranks, k, "rank", "id")
    threshold = best.agg(F.min("rank")).first()[0]
    if threshold is None:
        return best.select("id", F.lit(None).cast("string").alias("name"), "rank", "position")
    candidates = ranks.where(F.col("rank") >= F.lit(threshold))
    named = candidates.join(dictionary.select("id", "name"), "id", "left")
    return top_k(named, k, "rank", ["name", "id"], nulls_last_ties=True).select("id", "name", "rank", "position")


def rank_encoded_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-damping PageRank over the id-encoded graph file; the top 100 ids decoded to names."""
    lines = read_table(spark, data_dir, "encoded_lines")
    adjacency = A.read_encoded_adjacency(lines)
    dictionary = A.read_encoded_dictionary(lines)
    matrix = M.transition_matrix(adjacency)
    pages = adjacency.groupBy(F.col("id").alias("key")).agg(F.sum(F.size("links")).alias("out_degree")).select(
        "key", F.lit(True).alias("is_page"), (F.col("out_degree") == 0).alias("is_dangling"), "out_degree"
    )
    others = (
        dictionary.select(F.col("id").alias("key"))
        .unionByName(adjacency.select(F.explode("links").alias("key")))
        .distinct()
        .join(pages.select("key"), "key", "left_anti")
        .select("key", F.lit(False).alias("is_page"), F.lit(True).alias("is_dangling"), F.lit(0).alias("out_degree"))
    )
    edges = matrix.select(F.col("col").alias("src"), F.col("row").alias("dst"), "weight")
    ranks = R.pagerank(pages.unionByName(others), edges, R.LOW_DAMPING)
    return top_decoded(ranks.select(F.col("key").alias("id"), "rank"), dictionary)
