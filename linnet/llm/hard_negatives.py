"""Hard negatives for training embedding models, searched with cover trees.

Every vector gets one more component, chosen so that all have the same length.  Then the
nearer a vector is to a query, the larger is their inner product, and a ball around a set of
vectors bounds their inner products from both sides.

A few centres, taken from a bounded sample, deal the vectors to cells.  Cells are cut into
tiles of bounded size, and each tile gets a cover tree: every node has a centre and a radius
that covers its rows, and its children cover them with smaller radii.  A search for the best
rows within a window of scores skips cells whose ball lies outside, then walks the trees of the
others best node first, skips nodes in the same way, and scores the rows of leaves exactly.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.llm.common import stored

#: Rows that the centres of cells are chosen from at most, and the most cells.
SAMPLE_ROWS, MOST_CELLS = 8_192, 1_024
#: Rows of a tile and queries of a block, about.  A task searches one tile for one block.
TILE_ROWS, BLOCK_QUERIES = 8_192, 256
#: Most children of a node of a cover tree, and most rows of a leaf.
CHILDREN, LEAF_ROWS = 8, 512
#: Scores are whole numbers in steps of one over this, squared.
SCALE = 256
NO_LIMIT = 1 << 62


def level(vectors: np.ndarray, length: float) -> np.ndarray:
    """Vectors with a component that brings them all to ``length``."""
    x = vectors.astype(float)
    rest = np.sqrt(np.maximum(length**2 - (x**2).sum(axis=1), 0))
    return np.concatenate((x, rest[:, None]), axis=1)


def spread_centres(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres far from one another: each is the point farthest from those before it.

    Returns their places, and each point's nearest centre and distance to it.  Stops early when
    the radius has halved, so that the next level starts from there.
    """
    chosen, nearest = [0], np.zeros(len(points), int)
    distance = np.linalg.norm(points - points[0], axis=1)
    enough = distance.max() / 2
    while len(chosen) < most and distance.max() > enough:
        chosen.append(int(distance.argmax()))
        own = np.linalg.norm(points - points[chosen[-1]], axis=1)
        nearer = own < distance
        nearest[nearer], distance[nearer] = len(chosen) - 1, own[nearer]
    return np.array(chosen), nearest, distance


def score_bounds(distance: np.ndarray, radius: np.ndarray, length: float, size: float) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of a query of length ``size`` with rows of a ball.

    ``distance`` is from the ball's centre to the query, stretched to ``length`` as all rows are.
    """
    if not length:
        return np.zeros_like(distance), np.zeros_like(distance)
    slack = 1e-9 * size * length + 1e-6
    inner = lambda d: (length**2 - d**2 / 2) * size / length
    far = np.minimum(distance + radius, 2 * length)
    return inner(far) - slack, inner(np.maximum(distance - radius, 0)) + slack


class CoverTree:
    """Rows with ids, labels and whole-number vectors, to be searched by inner product."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, places: np.ndarray, length: float) -> None:
        self.length, points = length, level(rows, length)
        order, self.children, self.spans, centres, radii = np.arange(len(rows)), [], [], [], []

        def add(start: int, stop: int, centre: np.ndarray, radius: float) -> int:
            self.spans.append((start, stop))
            self.children.append([])
            centres.append(centre)
            radii.append(radius)
            return len(radii) - 1

        waiting = [add(0, len(rows), points[0], float(np.linalg.norm(points - points[0], axis=1).max()))]
        while waiting:
            node = waiting.pop()
            start, stop = self.spans[node]
            if stop - start <= LEAF_ROWS or radii[node] <= 1e-9 * length:
                continue
            own = points[order[start:stop]]
            chosen, nearest, distance = spread_centres(own, CHILDREN)
            by_child = np.argsort(nearest, kind="stable")
            order[start:stop] = order[start:stop][by_child]
            for c, n in enumerate(np.bincount(nearest)):
                self.children[node].append(add(start, start + n, own[chosen[c]], distance[nearest == c].max()))
                start += n
            waiting += self.children[node]
        self.centres, self.radii = np.array(centres), np.array(radii)
        # Products of doubles are as exact as whole numbers up to 2**53, and much faster.
        self.rows = rows[order].astype(float if length**2 < 2**53 else np.int64)
        self.ids, self.labels, self.places = ids[order], labels[order], places[order]

    def best(self, query: np.ndarray, label: int, alike: bool, place: int, low: int, high: int, k: int) -> list[tuple[int, int]]:
        """The first ``k`` rows, as (score, id), with scores from ``low`` to ``high`` and a label
        that equals ``label`` or differs from it.  The row at ``place`` itself is left out."""
        size = float(np.linalg.norm(query.astype(float)))
        stretched = np.append(query * (self.length / size if size else 0.0), 0.0)
        exact = query.astype(self.rows.dtype)
        found: list[tuple[int, int]] = []  # a heap of (score, -id) with the last of the best on top

        def push(nodes: list[int]) -> None:
            distance = np.linalg.norm(self.centres[nodes] - stretched, axis=1)
            least, most = score_bounds(distance, self.radii[nodes], self.length, size)
            for node, a, b in zip(nodes, least, most):
                if b >= low and a <= high:
                    heapq.heappush(waiting, (-b, node))

        waiting: list[tuple[float, int]] = []
        push([0])
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(found) == k and -bound < found[0][0]:
                break
            if self.children[node]:
                push(self.children[node])
                continue
            span = slice(*self.spans[node])
            scores = self.rows[span] @ exact
            least = found[0][0] if len(found) == k else low
            fits = (scores >= max(low, least)) & (scores <= high) & ((self.labels[span] == label) == alike) & (self.places[span] != place)
            for i in np.flatnonzero(fits):
                row = (int(scores[i]), -int(self.ids[span][i]))
                if len(found) < k:
                    heapq.heappush(found, row)
                elif row > found[0]:
                    heapq.heapreplace(found, row)
        return [(score, -i) for score, i in found]


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(len(column), -1)


def whole_numbers(vectors: DataFrame, width: int) -> DataFrame:
    """Rows with their vector in whole steps of 1/SCALE, filled with zeros to ``width``."""

    def convert(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                x = np.zeros((part.num_rows, width))
                for i, v in enumerate(part.column("vector")):
                    own = v.values.to_numpy(zero_copy_only=False)
                    x[i, : len(own)] = np.floor(own * SCALE)
                squares = (x**2).sum(axis=1)
                fits = squares < NO_LIMIT
                yield pa.RecordBatch.from_pydict(
                    {
                        "place": part.column("place"), "id": part.column("id"), "label": part.column("label"), "asks": part.column("asks"),
                        "x": pa.array([v.tobytes() for v in np.where(fits[:, None], x, 0).astype(np.int64)]), "size": np.sqrt(squares),
                    }
                ).filter(pa.array(fits))

    return vectors.mapInArrow(convert, "place long, id long, label long, asks boolean, x binary, size double")


def search(queries: DataFrame, rows: DataFrame, cells: DataFrame, balls, n_blocks: int, k: int) -> DataFrame:
    """The first ``k`` rows for each query (``place``, ``turn``) within its window of scores.

    ``queries`` have ``x``, ``label``, ``alike``, ``low``, ``high`` and ``home``: null to search all
    cells, true for the most promising one only, false for all others.
    """

    def route(batches):
        centres, radii, length = balls.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                low, high = part.column("low").to_numpy(), part.column("high").to_numpy()
                home, chosen, wanted = part.column("home").to_pylist(), [], []
                for i, q in enumerate(_matrix(part.column("x"))):
                    size = float(np.linalg.norm(q.astype(float)))
                    stretched = np.append(q * (length / size if size else 0.0), 0.0)
                    least, most = score_bounds(np.linalg.norm(centres - stretched, axis=1), radii, length, size)
                    fits = (most >= low[i]) & (least <= high[i])
                    if home[i] is not None:
                        fits &= (np.arange(len(radii)) == most.argmax()) == home[i]
                    wanted.append(np.flatnonzero(fits))
                    chosen.append(np.full(len(wanted[-1]), i))
                sent = part.take(pa.array(np.concatenate(chosen)))
                yield sent.append_column("cell", pa.array(np.concatenate(wanted).astype(np.int64)))

    fields = "place long, turn int, label long, alike boolean, low long, high long, home boolean, x binary"
    names = [f.split()[0] for f in fields.split(", ")]
    asked = queries.select(*names).mapInArrow(route, f"{fields}, cell long").drop("home")
    asked = asked.join(F.broadcast(cells), "cell").withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")
    asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("place"), F.lit(n_blocks)).cast("int")), "negative-queries")
    keys = ["cell", "tile", "block"]
    wanted = asked.select(*[F.col(c).alias(f"for_{c}") for c in keys]).distinct()
    held = rows.join(wanted, (F.col("cell") == F.col("for_cell")) & (F.col("tile") == F.col("for_tile"))).drop("cell", "tile")
    length = balls.value[2]

    def look(queries: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and held.num_rows:
            columns = [held.column(c).to_numpy() for c in ("id", "label", "place")]
            tree = CoverTree(_matrix(held.column("x")), *columns, length)
            for q, x in zip(queries.drop_columns(["x"]).to_pylist(), _matrix(queries.column("x"))):
                for score, i in tree.best(x, q["label"], q["alike"], q["place"], q["low"], q["high"], k):
                    out.append((q["place"], q["turn"], score, i))
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], ["place", "turn", "score", "id"])

    found = asked.groupBy(*keys).cogroup(held.groupBy(*wanted.columns)).applyInArrow(look, "place long, turn int, score long, id long")
    return first_of(found, k)


def first_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``."""
    order = Window.partitionBy("place", "turn").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: str = "true", n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows for which the SQL condition
    ``anchors`` holds are anchors.  Components are rounded down to steps of 1/256, and a score is
    the inner product in those steps, exactly.  An anchor's positives are the ``n_positives`` other
    rows of its label with the highest scores.  For each of them the ``n_negatives`` rows of other
    labels are returned that score highest, but not above the positive and not below
    ``least_percent`` of it.  Ties go to the smaller vec_id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without a label or vec_id, and vectors that are null or have null or
    non-finite components, take no part; nor do vectors too long for scores of 64 bits.  Shorter
    vectors count as filled up with zeros.  Repeated rows stand for themselves, so a copy of an
    anchor can be its positive.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.monotonically_increasing_id().alias("place"), F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("asks"), F.when(finite, values).alias("vector"),
    ).where("id is not null and label is not null and vector is not null")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    rows = stored(whole_numbers(rows, width), "whole-vectors")
    total, n_asking, length = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max("size"), F.lit(0.0))).first()
    n_blocks = max(1, -(-n_asking // BLOCK_QUERIES))

    sample = rows.orderBy(F.xxhash64("place")).limit(SAMPLE_ROWS).select("x").toArrow().column("x")
    points = level(_matrix(sample), length) if len(sample) else np.zeros((1, width + 1))
    centres = points[spread_centres(points, min(MOST_CELLS, -(-total // TILE_ROWS) or 1))[0]]
    sent = spark.sparkContext.broadcast((centres, length))

    def assign(batches):
        centres, length = sent.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                points = level(_matrix(part.column("x")), length)
                nearest = ((centres**2).sum(axis=1) / 2 - points @ centres.T).argmin(axis=1)
                distance = np.linalg.norm(points - centres[nearest], axis=1)
                yield part.append_column("cell", pa.array(nearest.astype(np.int64))).append_column("distance", pa.array(distance))

    fields = "place long, id long, label long, asks boolean, x binary, size double, cell long, distance double"
    rows = stored(rows.mapInArrow(assign, fields), "vector-cells")
    # One row for each of at most MOST_CELLS cells.
    shape = rows.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    radii = np.full(len(centres), -np.inf)
    radii[shape["cell"]] = shape["radius"]
    filled = np.flatnonzero(radii >= 0)
    number = {int(c): i for i, c in enumerate(filled)}
    balls = spark.sparkContext.broadcast((centres[filled], radii[filled], length))
    cells = spark.createDataFrame(
        [(int(c), number[int(c)], -(-int(n) // TILE_ROWS)) for c, n in zip(shape["cell"], shape["n"])], "old long, cell long, tiles int"
    )
    tiled = rows.withColumnRenamed("cell", "old").join(F.broadcast(cells), "old")
    tiled = tiled.select("cell", F.pmod(F.xxhash64("place", F.lit(3)), F.col("tiles")).cast("int").alias("tile"), "place", "id", "label", "x")
    look = lambda queries, k: stored(search(queries, tiled, cells.drop("old"), balls, n_blocks, k), "best-rows")

    asking = rows.where("asks").select("place", "id", "label", "x")
    window = lambda low, high, home: [low.cast("long").alias("low"), high.cast("long").alias("high"), home.cast("boolean").alias("home")]
    # The most promising cell gives each anchor a score that its positives elsewhere must reach.
    alike = asking.withColumn("turn", F.lit(0)).withColumn("alike", F.lit(True))
    near = look(alike.select("*", *window(F.lit(-NO_LIMIT), F.lit(NO_LIMIT), F.lit(True))), n_positives)
    reached = near.where(F.col("rank") == n_positives).select("place", F.col("score").alias("reached"))
    alike = alike.join(reached, "place", "left")
    far = look(alike.select("*", *window(F.coalesce("reached", F.lit(-NO_LIMIT)), F.lit(NO_LIMIT), F.lit(False))), n_positives)
    positives = first_of(near.drop("rank").union(far.drop("rank")), n_positives)
    positives = positives.select("place", F.col("rank").alias("turn"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    positives = stored(positives.where("positive_score >= 0"), "positives")

    lowest = F.expr(f"(positive_score * {least_percent} + 99) div 100")
    other = asking.join(positives, "place").withColumn("alike", F.lit(False))
    negatives = look(other.select("*", *window(lowest, F.col("positive_score"), F.lit(None))), n_negatives)
    named = positives.join(asking.select("place", F.col("id").alias("anchor_id")), "place")
    return negatives.join(named, ["place", "turn"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
