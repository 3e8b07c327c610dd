"""Iterative PageRank over a vertex table and a weighted edge table.

Inputs (from ``graph.graph_tables`` or the matrix form):

* vertices ``(key, is_page, is_dangling, out_degree)`` -- ``key`` is a page name or an integer id;
* edges ``(src, dst, weight)`` -- each source's weights sum to 1.

Each step computes, with ``N`` and the dangling mass ``D`` set by the profile,

    r'(v) = (1 - d) / N + d * (D / N + sum over edges u->v of weight(u, v) * r(u))

Plan shape: vertices and edges are written once as tables bucketed on ``key`` and
``src`` (as many buckets as shuffle partitions, or fewer for a small graph, whose steps would
otherwise spend their time on starting tasks and writing files), and every step's ranks are written
bucketed on ``key``.  The join of edges with ranks therefore needs no exchange, the
contributions are partially summed before their one shuffle to the targets, and that
shuffle already matches the vertices' buckets for the final join.  The edges are
never shuffled again after the first write.  Writing each step into the session's
checkpoint folder cuts lineage and plan statistics and survives executor loss.
``D`` is one number per step, observed while the step's ranks are written, so a
step is a single Spark job.

A source with more than an even task's share of all links would make its bucket the
slowest task of every step.  The links of such hubs are kept apart, spread over all tasks,
and joined to the hubs' own ranks.  No more sources than tasks can have that many links,
so those ranks are few at any size and are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linnet.session import checkpoint_dir, run_dir


@dataclass(frozen=True)
class Profile:
    """How a PageRank variant starts, normalises and treats dangling rank.

    start:     ``uniform`` (1/V everywhere), ``pages`` (1/P on pages, 0 on ghosts) or ``zero``.
    norm:      ``vertices`` (N = V), ``pages`` (N = P) or ``pages_then_vertices`` (P in step 1, then V).
    dangling:  ``all`` (rank of every dangling vertex), ``pages`` (dangling pages only) or ``none``.
    first_dangling: ``count_over_pages`` makes step 1 use D = (number of dangling pages) / P.
    drop_unreached: a vertex keeps a rank only while it receives a contribution.
    """

    damping: float = 0.85
    steps: int = 10
    start: str = "uniform"
    norm: str = "vertices"
    dangling: str = "all"
    first_dangling: str | None = None
    drop_unreached: bool = False


#: Textbook PageRank: dangling rank spread evenly, ranks sum to 1.
STANDARD = Profile()
#: The adjacency-file rounds: dangling rank is lost; ghosts join after step 1.
LEAKY = Profile(start="pages", norm="pages_then_vertices", dangling="none")
#: The in-memory rounds: vertices that receive nothing drop out for good.
LINKED_ONLY = Profile(drop_unreached=True)
#: The sparse-matrix rounds: links followed with probability 0.15, zero start, nine steps.
LOW_DAMPING = Profile(damping=0.15, steps=9, start="zero", norm="pages", dangling="pages", first_dangling="count_over_pages")

#: Links that one task joins without trouble; a source with fewer is never treated as a hub, and
#: a graph gets no more buckets than it has this many links or vertices.
HUB_LINKS = 100_000

#: Steps before the first of the two rank tables that are extrapolated from, and steps between them.
#: The latter suit groups of pages that pass rank around in circles of 1, 2, 3 or 6.
SETTLING_STEPS, CYCLE_STEPS = 8, 6


@dataclass(frozen=True)
class StepStats:
    step: int
    dangling_mass: float
    total_rank: float
    max_relative_change: float | None = None


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class RunTables:
    """Bucketed tables of one run, in a database of their own below the checkpoint folder.

    Bucketed tables keep their hash partitioning when read, so joins between tables
    bucketed on the join key with the same bucket count need no exchange, and the
    write cuts lineage and plan statistics like a checkpoint does.  Dropping a table
    also frees its storage.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        path = run_dir(spark, label)
        self.spark, self.database = spark, "linnet_" + path.rsplit("/", 1)[-1].replace("-", "_")
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{path}'")

    def save(self, df: DataFrame, column: str, name: str, keep_at: str | None = None, buckets: int | None = None) -> DataFrame:
        """Write ``df`` bucketed on ``column``, by default one bucket per shuffle partition, and read it back.

        Files at ``keep_at`` stay when the table is dropped.
        """
        table = f"{self.database}.{name}"
        writer = df.write.format("parquet").bucketBy(buckets or _partitions(df), column)
        if keep_at is not None:
            writer = writer.option("path", keep_at)
        writer.saveAsTable(table)
        return self.spark.table(table)

    def drop(self, *names: str) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")


@dataclass(frozen=True)
class GraphCounts:
    vertices: int
    pages: int
    dangling: int
    dangling_pages: int


@dataclass(frozen=True)
class StoredGraph:
    """Vertices, the edges of ordinary sources, and those of hubs (None without hubs)."""

    vertices: DataFrame
    edges: DataFrame
    counts: GraphCounts
    hubs: list
    hub_edges: DataFrame | None
    buckets: int


def store_graph(vertices: DataFrame, edges: DataFrame, tables: RunTables) -> StoredGraph:
    """Store vertices by key and edges by source, and count the vertex kinds."""
    n = _partitions(vertices)
    rows = vertices.select("key", "is_page", "is_dangling", "out_degree")
    verts = tables.save(rows.repartition(n, "key"), "key", "vertices")
    c = verts.agg(
        F.count(F.lit(1)).alias("v"),
        F.count_if("is_page").alias("p"),
        F.count_if("is_dangling").alias("d"),
        F.count_if(F.col("is_dangling") & F.col("is_page")).alias("dp"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).alias("links"),
    ).first()
    few = max(1, -(-max(c["links"], c["v"]) // HUB_LINKS))
    if few < n:
        n = few
        verts = tables.save(verts.repartition(n, "key"), "key", "few_vertices", buckets=n)
        tables.drop("vertices")
    # at most n sources can have more than an n-th of all links
    hubs = [r["key"] for r in verts.where(F.col("out_degree") > max(HUB_LINKS, c["links"] / n)).select("key").collect()]
    edges = edges.select("src", "dst", "weight")
    hub_edges = None
    if hubs:
        of_hub = F.col("src").isin(hubs)
        hub_edges = tables.save(edges.where(of_hub).repartition(n, "dst"), "dst", "hub_edges", buckets=n)
        edges = edges.where(~of_hub)
    links = tables.save(edges.repartition(n, "src"), "src", "edges", buckets=n)
    return StoredGraph(verts, links, GraphCounts(int(c["v"]), int(c["p"]), int(c["d"]), int(c["dp"])), hubs, hub_edges, n)


def initial_ranks(vertices: DataFrame, profile: Profile = STANDARD, counts: tuple[int, int] | None = None) -> DataFrame:
    """The start vector of ``profile`` as ``(key, is_page, is_dangling, rank)``."""
    v, p = counts if counts is not None else _counts(vertices)
    if profile.start == "uniform":
        rank = F.lit(1.0 / v) if v else F.lit(0.0)
    elif profile.start == "pages":
        rank = F.when(F.col("is_page"), F.lit(1.0 / p) if p else F.lit(0.0)).otherwise(F.lit(0.0))
    elif profile.start == "zero":
        rank = F.lit(0.0)
    else:
        raise ValueError(f"unknown start {profile.start!r}")
    return vertices.select("key", "is_page", "is_dangling", rank.alias("rank"))


def _initial_dangling_mass(profile: Profile, counts: GraphCounts) -> float:
    """Dangling mass of the start vector, from the counts alone."""
    if profile.start == "uniform":
        held = counts.dangling_pages if profile.dangling == "pages" else counts.dangling
        return held / counts.vertices if counts.vertices else 0.0
    if profile.start == "pages":
        return counts.dangling_pages / counts.pages if counts.pages else 0.0
    return 0.0


def _counts(vertices: DataFrame) -> tuple[int, int]:
    row = vertices.agg(F.count(F.lit(1)).alias("v"), F.count_if("is_page").alias("p")).first()
    return int(row["v"]), int(row["p"])


def _dangling_filter(profile: Profile):
    dangling = F.col("is_dangling")
    if profile.dangling == "pages":
        dangling = dangling & F.col("is_page")
    return dangling


def _mass(ranks: DataFrame, profile: Profile) -> tuple[float, float]:
    """(total rank, dangling rank under the profile) of a rank table."""
    row = ranks.agg(
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(F.when(_dangling_filter(profile), F.col("rank"))), F.lit(0.0)).alias("dangling"),
    ).first()
    return float(row["total"]), float(row["dangling"])


def pagerank_step(
    graph: StoredGraph,
    ranks: DataFrame,
    damping: float,
    n: int,
    dangling_mass: float,
    drop_unreached: bool = False,
    keep_previous: bool = False,
) -> DataFrame:
    """One update of the recurrence; returns ``(key, is_page, is_dangling, rank)``
    (plus ``previous``, the rank before the step, with ``keep_previous``)."""
    share = (F.col("weight") * F.col("rank")).alias("share")
    sources = ranks.select(F.col("key").alias("src"), "rank")
    shares = graph.edges.join(sources, "src").select("dst", share)
    if graph.hub_edges is not None:
        hub_ranks = F.broadcast(sources.where(F.col("src").isin(graph.hubs)))
        shares = shares.union(graph.hub_edges.join(hub_ranks, "src").select("dst", share))
    if graph.buckets < _partitions(shares):
        shares = shares.repartition(graph.buckets, "dst")
    contributions = shares.groupBy("dst").agg(F.sum("share").alias("incoming"))
    verts = graph.vertices
    how = "inner" if drop_unreached else "left"
    joined = verts.join(contributions, verts["key"] == contributions["dst"], how)
    base = (1.0 - damping) / n + damping * dangling_mass / n
    rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("incoming"), F.lit(0.0))
    step = joined.select("key", "is_page", "is_dangling", rank.alias("rank"))
    if keep_previous:
        step = step.join(ranks.select("key", F.col("rank").alias("previous")), "key", "left")
    return step


def extrapolated(earlier: DataFrame, later: DataFrame, left: float) -> DataFrame:
    """The ranks that two tables of the same recurrence lead to, if a share ``left`` of the
    earlier one's error is left in the later one.

    Groups of pages without links to others gain or lose rank as a whole, and what is wrong with
    it shrinks by just the damping factor in each step: slower than any other error.
    """
    before = earlier.select("key", F.col("rank").alias("before"))
    rank = (F.col("rank") - F.lit(left) * F.col("before")) / F.lit(1 - left)
    return later.join(before, "key").select("key", "is_page", "is_dangling", rank.alias("rank"))


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    profile: Profile = STANDARD,
    steps: int | None = None,
    start: DataFrame | None = None,
    on_step: Callable[[int, DataFrame, StepStats], None] | None = None,
    tolerance: float | None = None,
    max_steps: int = 1000,
    first_step: int = 1,
    vectors_dir: str | None = None,
    stored: StoredGraph | None = None,
    extrapolate: bool = False,
) -> DataFrame:
    """Run the profile's recurrence and return the final ``(key, is_page, is_dangling, rank)``.

    ``steps`` overrides the profile's count.  ``start`` replaces the start vector
    (a table with ``key`` and ``rank``; missing vertices start at 0).  ``on_step`` is
    called after each step with the step's stored ranks, e.g. to write each round; it must
    not keep them, since a step's table is dropped once the next one is written.
    With ``tolerance``, steps continue until no rank changes by more than that
    fraction of itself (at most ``max_steps``; exceeding it raises).  ``first_step``
    numbers the first step run, so a job resumed after step k passes k + 1 and runs
    the remaining steps with the right per-step settings.  With ``vectors_dir``, each
    step's ranks stay there as ``step=1``, ``step=2`` and so on.  Several profiles can share
    one ``stored`` graph (see ``store_graph``), which then takes the place of the given tables.

    With ``extrapolate``, the ranks where the recurrence settles are reached in fewer steps (see
    ``extrapolated``); the ranks after each step are then not those of plain steps.

    Each step is one Spark job: the step's ranks are written as a bucketed table and
    the total and dangling rank (and the largest change) are observed in that same job.
    """
    checkpoint_dir(vertices.sparkSession)
    tables = RunTables(vertices.sparkSession, "pagerank")
    graph = stored or store_graph(vertices, edges, tables)
    verts, counts = graph.vertices, graph.counts
    v, p = counts.vertices, counts.pages
    if v == 0:
        empty = verts.select("key", "is_page", "is_dangling", F.lit(0.0).alias("rank"))
        return empty if tolerance is None else empty.withColumn("steps", F.lit(0))
    if start is not None:
        joined = verts.join(start.select("key", "rank"), "key", "left")
        begun = joined.select("key", "is_page", "is_dangling", F.coalesce("rank", F.lit(0.0)).alias("rank"))
        ranks = tables.save(begun.repartition(graph.buckets, "key"), "key", f"step_{first_step - 1}", buckets=graph.buckets)
        _, dangling_mass = _mass(ranks, profile)
    else:
        ranks = initial_ranks(verts, profile, (v, p))
        dangling_mass = _initial_dangling_mass(profile, counts)
    total_steps = steps if steps is not None else profile.steps
    if tolerance is not None:
        total_steps = max_steps
    step = first_step - 1
    settled, settled_at, since = None, 0, first_step - 1
    while step < total_steps:
        step += 1
        if profile.norm == "vertices":
            n = v
        elif profile.norm == "pages":
            n = p
        else:
            n = p if step == 1 else v
        d_mass = dangling_mass
        if profile.dangling == "none":
            d_mass = 0.0
        elif step == 1 and profile.first_dangling == "count_over_pages":
            d_mass = counts.dangling_pages / p if p else 0.0
        measured = Observation(f"pagerank_step_{step}")
        metrics = [
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"),
            F.coalesce(F.sum(F.when(_dangling_filter(profile), F.col("rank"))), F.lit(0.0)).alias("dangling"),
        ]
        if tolerance is not None:
            change = F.abs(F.col("rank") - F.coalesce("previous", F.lit(0.0))) / F.greatest(F.abs("rank"), F.lit(1e-300))
            metrics.append(F.coalesce(F.max(change), F.lit(0.0)).alias("change"))
        new_ranks = pagerank_step(graph, ranks, profile.damping, n, d_mass, profile.drop_unreached, tolerance is not None)
        new_ranks = tables.save(new_ranks.observe(measured, *metrics), "key", f"step_{step}", vectors_dir and f"{vectors_dir}/step={step}", graph.buckets)
        if tolerance is not None:
            new_ranks = new_ranks.drop("previous")
        m = measured.get
        dangling_mass = float(m["dangling"])
        stats = StepStats(step, d_mass, float(m["total"]), float(m["change"]) if tolerance is not None else None)
        if on_step is not None:
            on_step(step, new_ranks, stats)
        tables.drop(f"extrapolated_{step - 1}", *([] if settled is not None and settled_at == step - 1 else [f"step_{step - 1}"]))
        ranks = new_ranks
        if tolerance is not None and stats.max_relative_change <= tolerance:
            if settled is not None:
                tables.drop(f"step_{settled_at}")
            break
        if extrapolate and step - since == SETTLING_STEPS:
            settled, settled_at = ranks, step
        elif extrapolate and step - since == SETTLING_STEPS + CYCLE_STEPS:
            ranks = tables.save(extrapolated(settled, ranks, profile.damping**CYCLE_STEPS), "key", f"extrapolated_{step}", buckets=graph.buckets)
            _, dangling_mass = _mass(ranks, profile)
            tables.drop(f"step_{settled_at}")
            settled, since = None, step
    else:
        if tolerance is not None:
            raise RuntimeError(f"PageRank did not converge to {tolerance} within {max_steps} steps")
    if stored is None and step >= first_step:  # otherwise the start vector is returned, which reads the vertices
        tables.drop("vertices", "few_vertices", "edges", "hub_edges")
    return ranks if tolerance is None else ranks.withColumn("steps", F.lit(step))


def rank_mass_by_step(vertices: DataFrame, edges: DataFrame, profile: Profile = STANDARD, steps: int | None = None) -> list[StepStats]:
    """Per step: the dangling mass used and the total rank after it."""
    stats: list[StepStats] = []
    pagerank(vertices, edges, profile, steps, on_step=lambda _s, _r, st: stats.append(st))
    return stats


def with_profile(profile: Profile, **changes) -> Profile:
    return replace(profile, **changes)


def dangling_mass(adj_with_rank: DataFrame) -> DataFrame:
    """One row: total rank of rows with no links (0 when there are none)."""
    return adj_with_rank.agg(
        F.coalesce(F.sum(F.when(F.size("links") == 0, F.col("rank"))), F.lit(0.0)).alias("mass")
    )


def rank_contributions(adj_with_rank: DataFrame) -> DataFrame:
    """Per link target, the sum over link occurrences u->t of rank(u) / length of u's links."""
    occ = adj_with_rank.select(F.explode("links").alias("page"), (F.col("rank") / F.size("links")).alias("share"))
    return occ.groupBy("page").agg(F.sum("share").alias("contribution"))
