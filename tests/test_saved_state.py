import math

from pyspark.sql import functions as F

from linnet.plans import graph as GP
from linnet.plans import saved_state as P
from linnet.sources import adjacency as A


def test_ranked_adjacency_reader(spark):
    # made-up state lines, one cut off by a stop
    lines = spark.createDataFrame(
        [("A->B,C,B->0.25",), ("D->->7.72E-7",), ("E->F,G",), ("->X->0.1",), ("H->I->abc",), ("J->K,,L->0.5",)], "line string"
    )
    rows = {r.page: (r.links, r.rank) for r in A.read_ranked_adjacency(lines).collect()}
    assert rows == {"A": (["B", "C", "B"], 0.25), "D": ([], 7.72e-7), "J": (["K", "L"], 0.5)}
    assert A.invalid_ranked_adjacency(lines).count() == 3


def test_link_list_reader(spark):
    lines = spark.createDataFrame([("A->B~C~B",), ("invalid",), ("D->",), ("->E",), ("invalidation_page->F",)], "line string")
    rows = [(r.page, r.links) for r in A.read_link_lists(lines).collect()]
    assert sorted(rows) == [("A", ["B", "C", "B"]), ("D", []), ("invalidation_page", ["F"])]


def test_encoded_readers(spark):
    lines = spark.createDataFrame([("Mapping\tA:B:0",), ("Mapping\tC:1",), ("0\t1,1,2",), ("1\t",)], "line string")
    assert sorted((r.id, r.name) for r in A.read_encoded_dictionary(lines).collect()) == [(0, "A:B"), (1, "C")]
    assert sorted((r.id, r.links) for r in A.read_encoded_adjacency(lines).collect()) == [(0, [1, 1, 2]), (1, [])]


def test_layout_round_trips(spark):
    df = spark.createDataFrame([("A", ["B", "C"], 0.5), ("D", [], 3.2e-7)], "page string, links array<string>, rank double")
    text = df.select(A.ranked_adjacency_line(F.col("page"), F.col("links"), F.col("rank")).alias("line"))
    back = {r.page: (r.links, r.rank) for r in A.read_ranked_adjacency(text).collect()}
    assert back == {"A": (["B", "C"], 0.5), "D": ([], 3.2e-7)}
    tilde = df.select(A.link_list_line(F.col("page"), F.col("links")).alias("line"))
    assert sorted(r.line for r in tilde.collect()) == ["A->B~C", "D->"]


def test_state_aggregates(spark, small_dir):
    state = P.read_ranked_adjacency(spark, small_dir).collect()
    mass = P.dangling_mass(spark, small_dir).first().mass
    assert math.isclose(mass, sum(r.rank for r in state if not r.links), abs_tol=1e-15)
    want = {}
    for r in state:
        for t in r.links:
            want[t] = want.get(t, 0.0) + r.rank / len(r.links)
    got = {r.page: r.contribution for r in P.rank_contributions(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_leaky_job_resumes_from_the_last_round(spark, small_dir, scratch):
    out = f"{scratch}/leaky"
    first = {r.page: r.rank for r in GP.leaky_top100(spark, small_dir, out_dir=out, steps=4).collect()}
    assert spark.read.parquet(f"{out}/rounds").count() == 4
    resumed = {r.page: r.rank for r in GP.leaky_top100(spark, small_dir, out_dir=out, steps=10).collect()}
    assert spark.read.parquet(f"{out}/rounds").count() == 10
    fresh = {r.page: r.rank for r in GP.leaky_top100(spark, small_dir, out_dir=f"{scratch}/fresh").collect()}
    assert resumed.keys() == fresh.keys() and first
    assert all(math.isclose(resumed[k], fresh[k], rel_tol=1e-12) for k in fresh)
    lines = spark.read.text(f"{out}/ranking").collect()
    assert len(lines) == len(fresh) and "\t" in lines[0].value


def test_stored_graph_ranks_equal_top_pages(spark, small_dir, scratch):
    GP.save_graph(spark, small_dir, f"{scratch}/g")
    stored = [(r.page, r.position) for r in GP.rank_stored_graph(spark, f"{scratch}/g").collect()]
    direct = [(r.page, r.position) for r in GP.top_pages(spark, small_dir).collect()]
    assert sorted(stored, key=lambda x: x[1]) == sorted(direct, key=lambda x: x[1])
