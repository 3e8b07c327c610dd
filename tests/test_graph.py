from collections import Counter

from linnet.operators import graph as G
from linnet.plans import graph as P


def _adj(spark):
    rows = [(1, "A", ["B", "B", "C"]), (2, "B", ["C", "G"]), (3, "A", ["D"]), (4, "D", []), (5, "E", ["A", "E"])]
    return spark.createDataFrame(rows, "line_id long, page string, links array<string>")


def test_merge_and_deduplicate(spark):
    adj = _adj(spark)
    merged = {r.page: (r.links, r.n_lines) for r in G.merge_duplicate_pages(adj).collect()}
    assert merged["A"] == (["B", "B", "C", "D"], 2)
    first = {r.page: (r.line_id, r.links) for r in G.deduplicate_pages(adj, "first").collect()}
    last = {r.page: (r.line_id, r.links) for r in G.deduplicate_pages(adj, "last").collect()}
    assert first["A"] == (1, ["B", "B", "C"]) and last["A"] == (3, ["D"])


def test_vertices_and_ghosts(spark):
    adj = _adj(spark)
    verts = G.complete_vertices(G.merge_duplicate_pages(adj), G.link_targets(adj))
    ghosts = {r.page for r in verts.where("is_ghost").collect()}
    assert ghosts == {"C", "G"}


def test_graph_tables_weights_sum_to_one_per_source(spark):
    verts, edges = G.graph_tables(_adj(spark))
    sums = {r.src: r.s for r in edges.groupBy("src").sum("weight").withColumnRenamed("sum(weight)", "s").collect()}
    assert all(abs(s - 1.0) < 1e-12 for s in sums.values())
    weights = {(r.src, r.dst): r.weight for r in edges.collect()}
    assert weights[("A", "B")] == 0.5 and weights[("E", "E")] == 0.5
    v = {r.key: (r.is_page, r.is_dangling, r.out_degree) for r in verts.collect()}
    assert v["G"] == (False, True, 0) and v["A"] == (True, False, 4) and v["D"] == (True, True, 0)


def test_edges_keep_positions(spark):
    rows = {(r.line_id, r.pos): (r.src, r.dst, r.out_degree) for r in G.explode_edges(_adj(spark)).collect()}
    assert rows[(1, 1)] == ("A", "B", 3) and (4, 0) not in rows


def test_revision_changes_count_repeated_links(spark, small_dir, odd_dir, scratch):
    adj = spark.createDataFrame(
        [(1, "A", ["B", "B", "B", "C"]), (2, "B", ["A"]), (5, "A", ["X"]), (9, "A", ["C", "B", "A", "A"]), (3, "C", ["A"]), (4, "C", ["A"]), (7, "D", []), (8, "D", ["D"])],
        "line_id long, page string, links array<string>",
    )
    assert sorted(map(tuple, G.revision_changes(adj).collect())) == [("A", "A", 0, 2), ("A", "B", 3, 1), ("D", "D", 0, 1)]
    for folder in (small_dir, odd_dir):
        first, last = ({r.page: Counter(r.links) for r in job(spark, folder).collect()} for job in (P.deduplicated_pages_first, P.deduplicated_pages_last))
        want = {(p, t, first[p][t], last[p][t]) for p in first for t in first[p] | last[p] if first[p][t] != last[p][t]}
        assert {tuple(r) for r in P.page_revision_changes(spark, folder, out_dir=f"{scratch}/{folder[-3:]}").collect()} == want
