import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from linnet.operators import graph as G
from linnet.operators import matrix as M
from linnet.operators import ranking as R
from linnet.plans import graph as P
from tests import brute

SMALL = {"A": ["B", "B", "C"], "B": ["C", "G"], "C": ["A", "C", "D"], "D": [], "E": ["A"]}


def _tables(spark, graph=SMALL):
    rows = [(i, page, links) for i, (page, links) in enumerate(graph.items())]
    adj = spark.createDataFrame(rows, "line_id long, page string, links array<string>")
    return G.graph_tables(adj)


def _ranks(df):
    return {r.key: r.rank for r in df.select("key", "rank").collect()}


@pytest.mark.parametrize(
    "profile, expected",
    [
        (R.STANDARD, {"A": 0.198490497470, "E": 0.065201304482, "G": 0.140724188267}),
        (R.LEAKY, {"A": 0.077162555636, "E": 0.025}),
        (R.LINKED_ONLY, {"A": 0.116709614020}),
        (R.LOW_DAMPING, {"A": 0.212500098972, "E": 0.175584870692}),
    ],
)
def test_profiles_on_the_six_vertex_graph(spark, profile, expected):
    verts, edges = _tables(spark)
    got = _ranks(R.pagerank(verts, edges, profile))
    for page, value in expected.items():
        assert math.isclose(got[page], value, abs_tol=1e-12)
    reference = brute.pagerank(SMALL, profile.damping, profile.steps, profile.start, profile.norm, profile.dangling, profile.first_dangling, profile.drop_unreached)
    assert got.keys() == reference.keys()
    for k in got:
        assert math.isclose(got[k], reference[k], rel_tol=1e-12)


def test_totals_of_the_variants(spark):
    verts, edges = _tables(spark)
    assert math.isclose(sum(_ranks(R.pagerank(verts, edges, R.STANDARD)).values()), 1.0, abs_tol=1e-12)
    assert math.isclose(sum(_ranks(R.pagerank(verts, edges, R.LEAKY)).values()), 0.389440973176, abs_tol=1e-12)
    linked = _ranks(R.pagerank(verts, edges, R.LINKED_ONLY))
    assert "E" not in linked and math.isclose(sum(linked.values()), 0.674413172246, abs_tol=1e-12)
    assert math.isclose(sum(_ranks(R.pagerank(verts, edges, R.LOW_DAMPING)).values()), 1.172979690880, abs_tol=1e-12)


def test_one_step(spark):
    verts, edges = _tables(spark)
    got = _ranks(R.pagerank(verts, edges, R.STANDARD, steps=1))
    for page, value in {"A": 0.261111111111, "B": 0.166666666667, "D": 0.119444444444, "G": 0.143055555556}.items():
        assert math.isclose(got[page], value, abs_tol=1e-12)


def test_converged_matches_the_linear_solution(spark):
    verts, edges = _tables(spark)
    got = R.pagerank(verts, edges, R.STANDARD, tolerance=1e-10).collect()
    names = sorted(SMALL.keys() | {"G"})
    idx = {n: i for i, n in enumerate(names)}
    v, d = len(names), 0.85
    m = np.zeros((v, v))
    for u, links in SMALL.items():
        for t in links:
            m[idx[t], idx[u]] += 1 / len(links)
    dangling = np.array([0.0 if SMALL.get(n) else 1.0 for n in names])
    a = np.eye(v) - d * (m + np.outer(np.ones(v), dangling) / v)
    exact = np.linalg.solve(a, np.full(v, (1 - d) / v))
    for r in got:
        assert math.isclose(r.rank, exact[idx[r.key]], rel_tol=1e-6)


def test_matrix_form_equals_name_form_on_the_dump(spark, small_dir):
    named = {r.page: r.rank for r in P.pagerank_standard(spark, small_dir).collect()}
    by_id = P.pagerank_matrix(spark, small_dir).collect()
    assert {r.page for r in by_id} == named.keys()
    assert sorted(r.id for r in by_id) == list(range(len(named)))
    for r in by_id:
        assert math.isclose(r.rank, named[r.page], rel_tol=1e-9)
    assert math.isclose(sum(named.values()), 1.0, abs_tol=1e-9)


def test_dump_ranks_equal_brute_force(spark, small_dir):
    adjacency = {}
    for r in sorted(P.page_adjacency(spark, small_dir).collect(), key=lambda r: r.line_id):
        adjacency.setdefault(r.page, []).extend(r.links)
    want = brute.pagerank(adjacency)
    got = {r.page: r.rank for r in P.pagerank_standard(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)
    top = sorted(P.top_pages(spark, small_dir).collect(), key=lambda r: r.position)
    expected = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[: len(top)]
    assert [r.page for r in top] == [k for k, _ in expected]


def test_dense_ids_are_in_name_order_for_any_partitioning(spark):
    names = spark.createDataFrame([(f"p{i:04d}",) for i in range(500)] + [("Ä",), ("a",), ("Z",)], "page string")
    for parts in (1, 7):
        ids = M.assign_ids(names.repartition(parts))
        rows = sorted(ids.collect(), key=lambda r: r.id)
        assert [r.id for r in rows] == list(range(503))
        assert [r.page for r in rows] == sorted((r.page for r in rows), key=lambda s: s.encode("utf-8"))


def test_transition_matrix_and_in_links(spark):
    encoded = spark.createDataFrame([(0, [1, 1, 2]), (1, [2, 3]), (2, [0, 2, 3]), (3, []), (4, [0])], "id long, links array<bigint>")
    matrix = M.transition_matrix(encoded)
    cols = {r.col: r.s for r in matrix.groupBy("col").agg(F.sum("weight").alias("s")).collect()}
    assert all(math.isclose(s, 1.0) for s in cols.values())
    assert {(r.row, r.col): r.weight for r in matrix.collect()}[(1, 0)] == 2 / 3
    vertices = spark.createDataFrame([(i, i in (3, 5)) for i in range(6)], "id long, is_dangling boolean")
    rows = {r.id: r for r in M.in_link_rows(matrix, vertices).collect()}
    assert [x.col for x in rows[2].in_links] == [0, 1, 2] and rows[5].in_links == [] and rows[5].is_dangling
    product = {r.id: r.value for r in M.matrix_vector_product(matrix, spark.createDataFrame([(i, 0.2) for i in range(4)], "id long, value double")).collect()}
    assert math.isclose(product[0], 1 / 3 * 0.2)


def test_rank_mass_by_step_conserves(spark, small_dir):
    rows = P.rank_mass_by_step(spark, small_dir).collect()
    assert [r.step for r in rows] == list(range(1, 11))
    assert all(math.isclose(r.total_rank, 1.0, abs_tol=1e-9) for r in rows)


def test_a_hub_holding_a_third_of_all_links_is_spread_and_changes_no_rank(spark, monkeypatch):
    graph = {f"p{i}": [f"p{(i * 7 + k) % 60}" for k in range(2)] for i in range(60)} | {"hub": [f"p{i}" for i in range(60)]}
    want = brute.pagerank(graph)
    monkeypatch.setattr(R, "HUB_LINKS", 10)
    verts, edges = _tables(spark, graph)
    tables = R.RunTables(spark, "hub-test")
    stored = R.store_graph(verts, edges, tables)
    assert stored.hubs == ["hub"] and stored.hub_edges.count() == 60 and stored.edges.where("src = 'hub'").count() == 0
    got = _ranks(R.pagerank(verts, edges, R.STANDARD))
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)


def test_a_small_graph_is_ranked_in_few_tasks(spark):
    graph = {f"p{i}": [f"p{(i * 7 + k) % 60}" for k in range(1 + i % 3)] for i in range(50)}
    want, files = brute.pagerank(graph), []
    start = spark.createDataFrame([(f"p{i}", 1 / 60) for i in range(60)], "key string, rank double")
    for given in (None, start):
        ranks = R.pagerank(*_tables(spark, graph), R.STANDARD, start=given, on_step=lambda _n, step, _s: files.append(len(step.inputFiles())))
        got = _ranks(ranks)
        assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-12) for k in want)
    assert files == [1] * 20


def test_only_the_last_step_stays_stored(spark):
    before = {d.name for d in spark.catalog.listDatabases()}
    ranks = R.pagerank(*_tables(spark), R.STANDARD)
    (database,) = {d.name for d in spark.catalog.listDatabases()} - before
    assert [t.name for t in spark.catalog.listTables(database)] == ["step_10"] and ranks.count() == 6


def test_no_pages(spark):
    got = R.pagerank(*_tables(spark, {}), R.STANDARD, tolerance=1e-9)
    assert got.columns[-1] == "steps" and got.count() == 0


def test_ranks_by_step(spark, odd_dir):
    rows = P.pagerank_by_step(spark, odd_dir)
    sums = rows.groupBy("step").agg(F.sum("rank").alias("total"), F.count("*").alias("n")).collect()
    assert {r.step for r in sums} == set(range(1, 11)) and len({r.n for r in sums}) == 1
    assert all(math.isclose(r.total, 1.0, abs_tol=1e-9) for r in sums)
    last = {r.page: r.rank for r in rows.where("step = 10").collect()}
    for r in P.pagerank_standard(spark, odd_dir).collect():
        assert math.isclose(r.rank, last[r.page], rel_tol=1e-12)


def test_lossy_job_restarts_and_sets_comma_pages_aside(spark, odd_dir, scratch):
    (whole, parts) = (f"{scratch}/whole", f"{scratch}/parts")
    want = P.leaky_top100(spark, odd_dir, whole).orderBy("position").collect()
    # a stop while the graph was first written leaves a part of it behind
    spark.createDataFrame([("x",)], "page string").write.parquet(f"{parts}/adjacency")
    P.leaky_top100(spark, odd_dir, parts, steps=4)
    got = P.leaky_top100(spark, odd_dir, parts).orderBy("position").collect()
    assert [r.page for r in got] == [r.page for r in want]
    assert all(math.isclose(a.rank, b.rank, rel_tol=1e-12) for a, b in zip(got, want))
    merged = {r.page: r.links for r in P.merged_duplicate_pages(spark, odd_dir).collect()}
    comma = {p for p, links in merged.items() if any("," in name for name in [p, *links])}
    assert {r.page for r in spark.read.parquet(f"{parts}/set_aside").collect()} == comma != set()
    assert {r.value.split("->")[0] for r in spark.read.text(f"{parts}/graph").collect()} == merged.keys() - comma
    assert [r.value for r in spark.read.text(f"{parts}/ranking").collect()] == [f"{r.value}" for r in spark.read.text(f"{whole}/ranking").collect()]


def test_ranked_adjacency_round_trip(spark, odd_dir):
    merged = {r.page: r.links for r in P.merged_duplicate_pages(spark, odd_dir).collect()}
    rows = P.ranked_adjacency_round_trip(spark, odd_dir).collect()
    assert sorted(r.page for r in rows) == sorted(merged)
    for r in rows:
        assert r.links == merged[r.page] and r.comma_in_name == ("," in r.page)
        assert r.set_aside == any(mark in name for name in [r.page, *r.links] for mark in (",", "->", "\n", "\r"))
        assert r.rank == (None if r.set_aside else 0.0)
