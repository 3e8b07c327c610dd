"""Link-graph and ranking jobs over the ``dump_lines`` page dump."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.operators import graph as G
from linnet.operators import links as L
from linnet.operators import matrix as M
from linnet.operators import ranking as R
from linnet.operators.selection import top_k
from linnet.operators.text import word_count
from linnet.session import run_dir
from linnet.sources import adjacency as A
from linnet.sources.tables import read_dump_text, read_table
from linnet.sources.text_files import save_table, table_if_present

TOP_K = 100


def _dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_lines")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_dump(_dump(spark, data_dir))


def _adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.page_adjacency(_parsed(spark, data_dir))


def _saved_adjacency(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Parse the dump once and keep the adjacency as a table for the rest of the job."""
    return save_table(_adjacency(spark, data_dir), f"{out}/adjacency")


# --- reading and parsing -------------------------------------------------------------


def read_page_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines split into page name and HTML."""
    return L.read_page_dump(_dump(spark, data_dir))


def valid_page_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines whose page name is non-empty and has no tilde."""
    return L.valid_page_names(_dump(spark, data_dir))


def body_hrefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-div hrefs per usable page, with the well-formedness flag."""
    return L.body_hrefs(_dump(spark, data_dir))


def body_hrefs_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-div hrefs per usable page, read with a forgiving HTML parser."""
    return L.body_hrefs_lenient(_dump(spark, data_dir))


def normalized_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct href of well-formed pages with the page name it links to."""
    return L.normalize_links(L.body_hrefs(_dump(spark, data_dir)))


def link_attributes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every link of the pages' content with all its attributes, stored so that later jobs need
    not parse the dump again."""
    return save_table(L.link_attributes(_dump(spark, data_dir)), f"{out_dir or run_dir(spark, 'link_attributes')}/links")


def page_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, well-formed pages with their linked page names."""
    return _adjacency(spark, data_dir)


def malformed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump lines that yield no page, with the reason."""
    return L.malformed_pages(_parsed(spark, data_dir))


# --- graph tables --------------------------------------------------------------------


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per link occurrence with the source line's out-degree."""
    return G.explode_edges(_adjacency(spark, data_dir))


def merged_duplicate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page name with its link lists concatenated in dump order."""
    return G.merge_duplicate_pages(_adjacency(spark, data_dir))


def deduplicated_pages_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page name: its first occurrence in the dump."""
    return G.deduplicate_pages(_adjacency(spark, data_dir), "first")


def deduplicated_pages_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per page name: its last occurrence in the dump."""
    return G.deduplicate_pages(_adjacency(spark, data_dir), "last")


def page_revision_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links added to or removed from each page between its first and last version in the dump."""
    return G.revision_changes(_saved_adjacency(spark, data_dir, out_dir or run_dir(spark, "page_revisions")))


def link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct linked-to page names."""
    return G.link_targets(_adjacency(spark, data_dir))


def _complete(adj: DataFrame) -> DataFrame:
    return G.complete_vertices(G.merge_duplicate_pages(adj), G.link_targets(adj))


def complete_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages united with ghost vertices (link targets without a page)."""
    return _complete(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, dangling pages, ghosts, vertices and edges of the parsed graph."""
    verts, _ = G.graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return verts.agg(
        F.count_if("is_page").cast("long").alias("pages"),
        F.count_if(F.col("is_page") & F.col("is_dangling")).cast("long").alias("dangling_pages"),
        F.count_if(~F.col("is_page")).cast("long").alias("ghosts"),
        F.count(F.lit(1)).cast("long").alias("vertices"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("long").alias("edges"),
    )


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform start vector 1/V over all vertices."""
    verts, _ = G.graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return R.initial_ranks(verts, R.STANDARD).select(F.col("key").alias("page"), "rank")


# --- ranking by page name ------------------------------------------------------------


def _rank(spark: SparkSession, data_dir: str, profile: R.Profile, steps: int | None = None, **kwargs) -> DataFrame:
    verts, edges = G.graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return R.pagerank(verts, edges, profile, steps, **kwargs)


def _named(ranks: DataFrame) -> DataFrame:
    return ranks.select(F.col("key").alias("page"), "rank")


def pagerank_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook PageRank, ten steps, dangling rank spread evenly."""
    return _named(_rank(spark, data_dir, R.STANDARD))


def pagerank_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard step from the uniform start."""
    return _named(_rank(spark, data_dir, R.STANDARD, steps=1))


def pagerank_leaky(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank that loses the rank of dangling vertices each step."""
    return _named(_rank(spark, data_dir, R.LEAKY))


def pagerank_linked_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank in which vertices that receive nothing drop out."""
    return _named(_rank(spark, data_dir, R.LINKED_ONLY))


def pagerank_converged(spark: SparkSession, data_dir: str, tolerance: float = 1e-10) -> DataFrame:
    """Standard PageRank iterated until no rank changes by more than ``tolerance`` of itself."""
    ranks = _rank(spark, data_dir, R.STANDARD, tolerance=tolerance)
    return ranks.select(F.col("key").alias("page"), "rank", F.col("steps").cast("int"))


def rank_mass_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling mass used and total rank after each of the ten standard steps."""
    verts, edges = G.graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    stats = R.rank_mass_by_step(verts, edges, R.STANDARD)
    return spark.createDataFrame(
        [(s.step, s.dangling_mass, s.total_rank) for s in stats], "step INT, dangling_mass DOUBLE, total_rank DOUBLE"
    )


def pagerank_by_step(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every vertex's rank after each of the ten standard steps."""
    out = out_dir or run_dir(spark, "pagerank_by_step")
    schema = "step INT, page STRING, rank DOUBLE"
    spark.createDataFrame([], schema).write.parquet(f"{out}/ranks")

    def keep(step: int, ranks: DataFrame, _stats: R.StepStats) -> None:
        _named(ranks).select(F.lit(step).alias("step"), "page", "rank").write.mode("append").parquet(f"{out}/ranks")

    _rank(spark, data_dir, R.STANDARD, on_step=keep)
    return spark.read.schema(schema).parquet(f"{out}/ranks")


def _top(ranks: DataFrame) -> DataFrame:
    return top_k(_named(ranks), TOP_K, "rank", "page")


def top_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranking job: dump to the 100 top pages under standard PageRank, written as
    ``rank<TAB>page`` lines, highest first."""
    out = out_dir or run_dir(spark, "top_pages")
    adj = _saved_adjacency(spark, data_dir, out)
    verts, edges = G.graph_tables(adj)
    best = save_table(_top(R.pagerank(verts, edges, R.STANDARD)), f"{out}/top")
    _write_ranking(best, f"{out}/ranking", "rank_page")
    return best


def _write_ranking(best: DataFrame, path: str, layout: str, mode: str = "errorifexists") -> None:
    """Write ranked rows in position order into one text file."""
    rank_text = F.col("rank").cast("string")
    if layout == "rank_page":
        line = F.concat(rank_text, F.lit("\t"), F.col("page"))
    elif layout == "tuple":
        line = F.concat(F.lit("("), F.col("page"), F.lit(","), rank_text, F.lit(")"))
    elif layout == "page_rank":
        line = F.concat(F.col("page"), F.lit("\t"), rank_text)
    else:
        raise ValueError(f"unknown ranking layout {layout!r}")
    # at most k rows: one ordered file
    best.select(line.alias("value"), "position").coalesce(1).sortWithinPartitions("position").select("value").write.mode(mode).text(path)


def rank_dump_files(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """From dump files (plain or bzip2) to the complete ranking, highest first.

    Lines that yield no page are set aside with the reason.  The ranking is also written as
    ``rank<TAB>page`` lines, in order from one text file to the next.
    """
    out = out_dir or run_dir(spark, "rank_dump_files")
    parsed = save_table(L.parse_dump(read_dump_text(spark, dump_dir)), f"{out}/parsed")
    L.malformed_pages(parsed).write.parquet(f"{out}/set_aside")
    verts, edges = G.graph_tables(L.page_adjacency(parsed))
    complete = top_k(_named(R.pagerank(verts, edges, R.STANDARD)), None, "rank", "page")
    complete.select(F.concat_ws("\t", F.col("rank").cast("string"), "page").alias("value")).write.text(f"{out}/ranking")
    return complete


#: The recurrences of the ranking programs, and the layout of each program's report.
PROGRAMS = {
    "standard": (R.STANDARD, None),
    "leaky": (R.LEAKY, "rank_page"),
    "linked_only": (R.LINKED_ONLY, "tuple"),
    "low_damping": (R.LOW_DAMPING, "page_rank"),
}


def compare_ranking_programs(spark: SparkSession, dump_dir: str, out_dir: str | None = None) -> DataFrame:
    """From dump files (plain or bzip2) to every vertex's rank under each recurrence.

    The dump is parsed once and the graph is stored once for all of them.  A vertex that the
    linked-only recurrence drops has no rank there.  Lines that yield no page are set aside,
    and each program's top 100 is written as text in the program's own layout.
    """
    out = out_dir or run_dir(spark, "compare_ranking_programs")
    parsed = save_table(L.parse_dump(read_dump_text(spark, dump_dir)), f"{out}/parsed")
    L.malformed_pages(parsed).write.parquet(f"{out}/set_aside")
    graph = R.store_graph(*G.graph_tables(L.page_adjacency(parsed)), R.RunTables(spark, "compared-graph"))
    compared = graph.vertices.select(F.col("key").alias("page"), (~F.col("is_page")).alias("is_ghost"))
    for name, (profile, layout) in PROGRAMS.items():
        ranks = R.pagerank(graph.vertices, graph.edges, profile, stored=graph)
        if layout is not None:
            _write_ranking(_top(ranks), f"{out}/{name}_ranking", layout)
        compared = compared.join(_named(ranks).withColumnRenamed("rank", name), "page", "left")
    return compared


def page_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which pages contain a word, how often, and each page's standard rank.

    The stored index is ordered by word and, within a word, from the highest rank down, so a
    search reads one stretch of it and meets the best pages first.  Pages of a frequent word may
    span several files.  Text and links come from one pass over the dump.
    """
    out = out_dir or run_dir(spark, "page_search_index")
    parsed = save_table(L.parse_dump(_dump(spark, data_dir), with_text=True), f"{out}/parsed")
    L.malformed_pages(parsed).write.parquet(f"{out}/set_aside")
    ranks = _named(R.pagerank(*G.graph_tables(L.page_adjacency(parsed)), R.STANDARD))
    found = word_count(parsed.where("reason is null"), by=("page",)).join(ranks, "page")
    return save_table(found.select("word", "page", "count", "rank").orderBy("word", F.desc("rank"), "page"), f"{out}/index")


# --- matrix form ---------------------------------------------------------------------


def _matrix_graph(adj: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Encode the graph once: ``ids (page, id)``, ``vertices (key=id, is_page, is_dangling, out_degree)``
    and ``matrix (row, col, weight)``, all built from edge rows (no list is gathered).

    Vertices and edges are stored first, since each of the three reads them."""
    out = run_dir(adj.sparkSession, "graph_tables")
    verts, edges = (save_table(t, f"{out}/{name}") for name, t in zip(("vertices", "edges"), G.graph_tables(adj)))
    ids = M.assign_ids(verts.select(F.col("key").alias("page")))
    by_name = ids.select(F.col("page").alias("key"), F.col("id"))
    vertices = verts.join(by_name, "key").select(F.col("id").alias("key"), "is_page", "is_dangling", "out_degree")
    matrix = (
        edges.join(by_name.withColumnRenamed("key", "src").withColumnRenamed("id", "col"), "src")
        .join(by_name.withColumnRenamed("key", "dst").withColumnRenamed("id", "row"), "dst")
        .select("row", "col", "weight")
    )
    return ids, vertices, matrix


def dense_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids 0..V-1 for all vertices in name order."""
    verts, _ = G.graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return M.assign_ids(verts.select(F.col("key").alias("page")))


def _encoded(adj: DataFrame, ids: DataFrame) -> DataFrame:
    return M.encode_links(G.merge_duplicate_pages(adj).select("page", "links"), ids)


def encoded_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's merged link list with names replaced by dense ids."""
    adj = _saved_adjacency(spark, data_dir, run_dir(spark, "parsed"))
    ids, _, _ = _matrix_graph(adj)
    return _encoded(adj, ids)


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse column-stochastic link matrix (row = target id, col = source id)."""
    _, _, matrix = _matrix_graph(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return matrix


def in_link_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex id: dangling flag and weighted in-links sorted by source id."""
    _, vertices, matrix = _matrix_graph(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")))
    return M.in_link_rows(matrix, vertices.select(F.col("key").alias("id"), "is_dangling"))


def _rank_matrix(adj: DataFrame, profile: R.Profile, **kwargs) -> tuple[DataFrame, DataFrame]:
    ids, vertices, matrix = _matrix_graph(adj)
    edges = matrix.select(F.col("col").alias("src"), F.col("row").alias("dst"), "weight")
    return ids, R.pagerank(vertices, edges, profile, **kwargs)


def pagerank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard PageRank computed over dense ids and the sparse matrix, decoded at the end."""
    ids, ranks = _rank_matrix(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")), R.STANDARD)
    return M.decode_ids(ranks.select(F.col("key").alias("id"), "rank"), ids).select("id", "page", "rank")


def pagerank_low_damping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sparse-matrix program's recurrence: d = 0.15, zero start, nine steps."""
    ids, ranks = _rank_matrix(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")), R.LOW_DAMPING)
    return M.decode_ids(ranks.select(F.col("key").alias("id"), "rank"), ids).select("page", "rank")


# --- text layouts of the parsed graph ------------------------------------------------


def dump_to_ranked_adjacency(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged pages as ``page->links->0.0`` lines; pages holding a comma are set aside."""
    out = out_dir or run_dir(spark, "dump_to_ranked_adjacency")
    merged = save_table(G.merge_duplicate_pages(_adjacency(spark, data_dir)), f"{out}/merged")
    comma = A.has_comma(F.col("page"), F.col("links"))
    merged.where(comma).select("page").write.parquet(f"{out}/set_aside")
    lines = merged.where(~comma).select("page", A.ranked_adjacency_line(F.col("page"), F.col("links"), F.lit(0.0)).alias("line"))
    saved = save_table(lines, f"{out}/result")
    saved.select(F.col("line").alias("value")).write.text(f"{out}/lines")
    return saved


def ranked_adjacency_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged pages written as ``page->links->0.0`` lines and read back from them.

    Pages that the layout cannot hold are set aside; they keep their parsed links and have
    no rank.
    """
    out = out_dir or run_dir(spark, "ranked_adjacency_round_trip")
    merged = G.merge_duplicate_pages(_adjacency(spark, data_dir)).select(
        "page", "links", F.contains("page", F.lit(",")).alias("comma_in_name"), (~A.fits_ranked_adjacency(F.col("page"), F.col("links"))).alias("set_aside")
    )
    merged = save_table(merged, f"{out}/merged")
    aside = merged.where("set_aside")
    aside.select("page").write.parquet(f"{out}/set_aside")
    merged.where("not set_aside").select(A.ranked_adjacency_line(F.col("page"), F.col("links"), F.lit(0.0)).alias("value")).write.text(f"{out}/lines")
    read = A.read_ranked_adjacency(spark.read.text(f"{out}/lines"), "value")
    columns = ["page", "links", "rank", "comma_in_name", "set_aside"]
    read = read.withColumns({"comma_in_name": F.lit(False), "set_aside": F.lit(False)})
    return read.select(*columns).union(aside.withColumn("rank", F.lit(None).cast("double")).select(*columns))


def dump_to_link_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every kept page line as ``page->T1~T2`` (repeated names not merged)."""
    out = out_dir or run_dir(spark, "dump_to_link_lists")
    lines = _adjacency(spark, data_dir).select("line_id", "page", A.link_list_line(F.col("page"), F.col("links")).alias("line"))
    saved = save_table(lines, f"{out}/result")
    saved.select(F.col("line").alias("value")).write.text(f"{out}/lines")
    return saved


def _encoded_graph_lines(ids: DataFrame, encoded: DataFrame) -> DataFrame:
    adjacency = encoded.select(F.lit("adjacency").alias("kind"), A.encoded_adjacency_line(F.col("id"), F.col("links")).alias("line"))
    mapping = ids.select(F.lit("mapping").alias("kind"), A.mapping_line(F.col("page"), F.col("id")).alias("line"))
    return adjacency.unionByName(mapping)


def dump_to_encoded_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Id-encoded adjacency lines and the name dictionary in one tagged text folder."""
    out = out_dir or run_dir(spark, "dump_to_encoded_graph")
    adj = _saved_adjacency(spark, data_dir, out)
    ids = save_table(_matrix_graph(adj)[0], f"{out}/ids")
    saved = save_table(_encoded_graph_lines(ids, _encoded(adj, ids)), f"{out}/result")
    saved.select(F.col("line").alias("value")).write.text(f"{out}/lines")
    return saved


# --- stored graph --------------------------------------------------------------------

GRAPH_TABLES = ("dictionary", "encoded_links", "matrix", "start_ranks")


def save_graph_tables(adj: DataFrame, path: str) -> DataFrame:
    """Store dictionary, encoded links, matrix and start vector under ``path``; return the dictionary."""
    ids, vertices, matrix = _matrix_graph(adj)
    ids = save_table(ids, f"{path}/dictionary")
    save_table(_encoded(adj, ids), f"{path}/encoded_links")
    save_table(matrix, f"{path}/matrix")
    start = R.initial_ranks(vertices, R.STANDARD).select(F.col("key").alias("id"), "rank")
    save_table(start, f"{path}/start_ranks")
    return ids


def save_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump once and store the graph tables; returns the dictionary."""
    out = out_dir or run_dir(spark, "save_graph")
    return save_graph_tables(_saved_adjacency(spark, data_dir, run_dir(spark, "parsed")), out)


def load_graph_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the four stored graph tables; a missing table is an error."""
    tables = {}
    for name in GRAPH_TABLES:
        try:
            tables[name] = spark.read.parquet(f"{path}/{name}")
        except AnalysisException as err:
            raise FileNotFoundError(f"stored graph table {name!r} is missing under {path}") from err
    return tables


def rank_stored_graph(spark: SparkSession, path: str, k: int = TOP_K) -> DataFrame:
    """Standard PageRank from stored graph tables, top ``k`` pages by name."""
    tables = load_graph_tables(spark, path)
    encoded = tables["encoded_links"]
    ids = tables["dictionary"]
    degree = F.size("links")
    pages = encoded.select(F.col("id").alias("key"), F.lit(True).alias("is_page"), (degree == 0).alias("is_dangling"), degree.alias("out_degree"))
    ghosts = ids.select(F.col("id").alias("key")).join(pages.select("key"), "key", "left_anti").select(
        "key", F.lit(False).alias("is_page"), F.lit(True).alias("is_dangling"), F.lit(0).alias("out_degree")
    )
    edges = tables["matrix"].select(F.col("col").alias("src"), F.col("row").alias("dst"), "weight")
    start = tables["start_ranks"].select(F.col("id").alias("key"), "rank")
    ranks = R.pagerank(pages.unionByName(ghosts), edges, R.STANDARD, start=start)
    best = top_k(ranks.select(F.col("key").alias("id"), "rank"), k, "rank", "id")
    named = M.decode_ids(best.drop("position"), ids).select("page", "rank")
    return top_k(named, k, "rank", "page")


def load_graph_and_rank(spark: SparkSession, data_dir: str, graph_dir: str | None = None) -> DataFrame:
    """Rank from stored graph tables (stored first from the dump when no folder is given)."""
    path = graph_dir
    if path is None:
        path = run_dir(spark, "stored_graph")
        save_graph(spark, data_dir, path)
    return rank_stored_graph(spark, path)


def _last_logged(spark: SparkSession, log: str) -> int | None:
    """The last round in a log of finished work; None for a log that is missing or empty."""
    rounds = table_if_present(spark, log, "round INT")
    return None if rounds is None else rounds.agg(F.max("round")).first()[0]


def _log(spark: SparkSession, log: str, step: int) -> None:
    spark.createDataFrame([(step,)], "round INT").write.mode("append").parquet(log)


def refresh_ranking(dump: DataFrame, store_dir: str, tolerance: float = 1e-8) -> DataFrame:
    """Bring the ranking stored under ``store_dir`` up to date with newly arrived dump lines.

    Only the new lines are parsed.  A revised page replaces its stored version, and the
    standard recurrence goes on from the stored ranks until none changes by more than
    ``tolerance`` of itself.  Each update is a new copy of graph and ranks, used once it is
    complete; lines that were delivered before change nothing.
    """
    spark = dump.sparkSession
    last = _last_logged(spark, f"{store_dir}/updates")
    update = 0 if last is None else last + 1
    adj, start = L.page_adjacency(L.parse_dump(dump)), None
    if last is not None:
        stored = spark.read.parquet(f"{store_dir}/graph/update={last}")
        start = spark.read.parquet(f"{store_dir}/ranks/update={last}")
        adj = stored.unionByName(adj)
    adj = save_table(G.deduplicate_pages(adj, "last"), f"{store_dir}/graph/update={update}", mode="overwrite")
    if start is not None:
        if adj.join(stored.select("page", "line_id"), ["page", "line_id"], "left_anti").isEmpty():
            return start
        start = start.withColumnRenamed("page", "key")
    verts, edges = G.graph_tables(adj)
    ranks = _named(R.pagerank(verts, edges, R.STANDARD, start=start, tolerance=tolerance, extrapolate=True))
    ranks = save_table(ranks, f"{store_dir}/ranks/update={update}", mode="overwrite")
    _log(spark, f"{store_dir}/updates", update)
    return ranks


# --- end-to-end ranking jobs of each recurrence --------------------------------------


def leaky_top100(spark: SparkSession, data_dir: str, out_dir: str | None = None, steps: int = 10) -> DataFrame:
    """The adjacency-file ranking job: parse, write ``page->links->0.0`` lines, run the
    lossy rounds writing each round's state, and report the top 100 as
    ``rank<TAB>page`` lines.  Pages holding a comma do not fit that layout; they are set
    aside by name and take part in the rounds, whose exact state is a table.  Rerun with the
    same ``out_dir`` after a stop, the job resumes from the last complete round."""
    out = out_dir or run_dir(spark, "leaky_top100")

    parsed = _last_logged(spark, f"{out}/parsed") is not None
    done = _last_logged(spark, f"{out}/rounds") or 0
    if not parsed:
        save_table(_adjacency(spark, data_dir), f"{out}/adjacency", mode="overwrite")
    adj = spark.read.parquet(f"{out}/adjacency")
    lists = G.merge_duplicate_pages(adj).select("page", "links")
    # bucketed as the ranks are, so the rounds do not move the lists again
    lists = R.RunTables(spark, "link-lists").save(lists, "page", "lists")
    if not parsed:
        comma = A.has_comma(F.col("page"), F.col("links"))
        lists.where(comma).select("page").write.mode("overwrite").parquet(f"{out}/set_aside")
        lines = lists.where(~comma).select(A.ranked_adjacency_line(F.col("page"), F.col("links"), F.lit(0.0)).alias("value"))
        lines.write.mode("overwrite").text(f"{out}/graph")
        _log(spark, f"{out}/parsed", 0)

    def write_round(step: int, ranks: DataFrame, _stats: R.StepStats) -> None:
        state = ranks.select(F.col("key").alias("page"), "rank")
        state.write.mode("overwrite").parquet(f"{out}/state/round={step}")
        text = state.join(lists, "page", "left").select(
            "page", F.coalesce("links", F.array().cast("array<string>")).alias("links"), "rank"
        )
        text.where(~A.has_comma(F.col("page"), F.col("links"))).select(
            A.ranked_adjacency_line(F.col("page"), F.col("links"), F.col("rank")).alias("value")
        ).write.mode("overwrite").text(f"{out}/state_text/round={step}")
        _log(spark, f"{out}/rounds", step)

    verts, edges = G.graph_tables(adj)
    if done >= steps:
        final = spark.read.parquet(f"{out}/state/round={done}")
    else:
        start = None
        if done > 0:
            start = spark.read.parquet(f"{out}/state/round={done}").select(F.col("page").alias("key"), "rank")
        ranks = R.pagerank(verts, edges, R.LEAKY, steps=steps, start=start, first_step=done + 1, on_step=write_round)
        final = _named(ranks)
    best = save_table(top_k(final, TOP_K, "rank", "page"), f"{out}/top", mode="overwrite")
    _write_ranking(best, f"{out}/ranking", "rank_page", mode="overwrite")
    return best


def linked_only_top100(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The in-memory ranking job: ten rounds that drop unreached vertices, top 100
    written as ``(page,rank)`` lines."""
    out = out_dir or run_dir(spark, "linked_only_top100")
    adj = _saved_adjacency(spark, data_dir, out)
    verts, edges = G.graph_tables(adj)
    best = save_table(_top(R.pagerank(verts, edges, R.LINKED_ONLY)), f"{out}/top")
    _write_ranking(best, f"{out}/ranking", "tuple")
    return best


def low_damping_top100(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The sparse-matrix ranking job: encode, build the matrix, nine multiplies writing
    each vector, decode the top 100 and write ``page<TAB>rank`` lines."""
    out = out_dir or run_dir(spark, "low_damping_top100")
    adj = _saved_adjacency(spark, data_dir, out)
    ids, vertices, matrix = _matrix_graph(adj)
    ids = save_table(ids, f"{out}/dictionary")
    encoded = save_table(_encoded(adj, ids), f"{out}/encoded_links")
    _encoded_graph_lines(ids, encoded).select(F.col("line").alias("value")).write.text(f"{out}/encoded_graph")
    matrix = save_table(matrix, f"{out}/matrix")
    edges = matrix.select(F.col("col").alias("src"), F.col("row").alias("dst"), "weight")
    ranks = R.pagerank(vertices, edges, R.LOW_DAMPING, vectors_dir=f"{out}/vectors")
    best_ids = top_k(ranks.select(F.col("key").alias("id"), "rank"), TOP_K, "rank", "id")
    named = M.decode_ids(best_ids.drop("position"), ids).select("page", "rank")
    best = save_table(top_k(named, TOP_K, "rank", "page"), f"{out}/top")
    _write_ranking(best, f"{out}/ranking", "page_rank")
    return best
