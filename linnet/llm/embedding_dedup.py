"""Near-duplicate embeddings by product quantisation.

Unit vectors belong to the inverted list of their nearest coarse centroid and are stored as
codes of their residual, one byte per subspace.  Neighbouring rows of the lists are packed into
tiles, which are compared in pairs straight from storage: no vector is copied for the lists near
it, so disk grows with the number of vectors only.  A pair of tiles is left out if no vector of
either is near a list of the other.  Cosines with the coded vectors come first; the quantisation
error of a code is known, so only pairs that cannot reach the wanted cosine are discarded.
The rest are compared exactly in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import stored
from linnet.llm.components import connected_components

#: Rows that the centroids and codebooks are fitted on at most; every row is indexed.
FIT_ROWS = 32_768
SUBSPACES, CODES = 8, 256
#: Columns of what comparing one pair of tiles finds.
LINKS = "id long, links long, root long"
#: Numbers in the vectors of one tile: 8,192 vectors of 64 dimensions.
TILE_NUMBERS = 2**19
#: Vectors of a tile that are compared with another tile at once.
STEP_ROWS = 512
#: How far from the boundary of a list, as part of the largest distance of a linked pair, a
#: vector still counts as near it.  One of two linked vectors in different lists always is.
MARGIN = 0.5
#: More than single precision can change a cosine by.
ROUNDING = 1e-4
#: Stands for a missing id, which has no links to report.
NO_ID = np.iinfo(np.int64).max


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def k_means(rows: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centers = rows[rng.choice(len(rows), k, replace=False)].copy()
    for _ in range(rounds):
        nearest = nearest_center(rows, centers)
        order = np.argsort(nearest, kind="stable")
        found, starts = np.unique(nearest[order], return_index=True)
        centers[found] = np.add.reduceat(rows[order], starts) / np.diff([*starts, len(rows)])[:, None]
    return centers


def nearest_center(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    half = (centers**2).sum(axis=1) / 2
    return np.concatenate([(part @ centers.T - half).argmax(axis=1) for part in np.array_split(rows, len(rows) // 8192 + 1)])


class Quantizer:
    """Coarse centroids and residual codebooks, fitted on a sample of unit vectors."""

    def __init__(self, centers: np.ndarray, cuts: np.ndarray, books: list[np.ndarray]) -> None:
        self.centers, self.cuts, self.books = centers, cuts, books

    @classmethod
    def fitted(cls, sample: np.ndarray, lists: int, seed: int = 5) -> Quantizer:
        rng = np.random.default_rng(seed)
        centers = k_means(sample, min(lists, len(sample)), rng)
        residuals = sample - centers[nearest_center(sample, centers)]
        cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        books = [k_means(residuals[:, a:b], min(CODES, len(sample)), rng) for a, b in zip(cuts, cuts[1:])]
        return cls(centers, cuts, books)

    def _subspaces(self):
        return list(zip(self.cuts, self.cuts[1:]))

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and quantisation error of each row."""
        home = nearest_center(rows, self.centers)
        residuals = rows - self.centers[home]
        codes = np.stack([nearest_center(residuals[:, a:b], c) for (a, b), c in zip(self._subspaces(), self.books)], axis=1)
        guess = np.concatenate([c[codes[:, i]] for i, c in enumerate(self.books)], axis=1)
        return home, codes.astype(np.uint8), np.linalg.norm(residuals - guess, axis=1)

    def probes(self, rows: np.ndarray, home: np.ndarray, reach: float) -> list[np.ndarray]:
        """For each row the lists whose boundary with its own list is within ``reach``."""
        half = (self.centers**2).sum(axis=1) / 2
        score = rows @ self.centers.T - half
        gap = score[np.arange(len(rows)), home][:, None] - score
        apart = np.sqrt(np.maximum(2 * (half[home][:, None] + half - self.centers[home] @ self.centers.T), 0))
        near = gap <= reach * apart
        near[np.arange(len(rows)), home] = True
        return [np.flatnonzero(x) for x in near]

    def decode(self, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The vectors that codes of rows of the given lists stand for."""
        return self.centers[home] + np.concatenate([c[codes[:, i]] for i, c in enumerate(self.books)], axis=1)


def _linked(queries: np.ndarray, members: np.ndarray, likely: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the likely pairs whose exact cosine is ``least`` or more."""
    if np.count_nonzero(likely) * 64 > likely.size:
        return np.nonzero(likely & (queries @ members.T >= least))
    rows, columns = np.nonzero(likely)
    near = np.einsum("ij,ij->i", queries[rows], members[columns]) >= least
    return rows[near], columns[near]


def _compare_tiles(x: np.ndarray, y: np.ndarray, coded: np.ndarray, error: np.ndarray, a: dict, b: dict, min_cosine: float) -> pd.DataFrame:
    """Links between unit vectors ``x`` and ``y`` of two tiles, or of one with itself.

    Each vector with links has a row with their number.  Other rows connect every linked vector
    with another one of its component.
    """
    links, label, found = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)], b["ids"].copy(), []
    single, coded, least = x.astype(np.float32), coded.astype(np.float32).T, (min_cosine - error - ROUNDING).astype(np.float32)
    for start in range(0, len(x), STEP_ROWS):
        likely = single[start : start + STEP_ROWS] @ coded >= least
        if a is b:  # each pair once
            likely &= np.arange(start, start + len(likely))[:, None] < np.arange(len(y))
        rows, columns = _linked(x[start : start + STEP_ROWS], y, likely, min_cosine)
        if not len(rows):
            continue
        rows += start
        np.add.at(links[0], rows, b["copies"][columns])
        np.add.at(links[1], columns, a["copies"][rows])
        # The smallest id spreads along the links; what a label was before stays connected.
        own, before = a["ids"].copy(), label.copy()
        while True:
            last = own.copy()
            np.minimum.at(label, columns, own[rows])
            np.minimum.at(own, rows, label[columns])
            if (own == last).all():
                break
        moved, used = before != label, np.unique(rows)
        found += [(a["ids"][used], own[used]), (before[moved], label[moved])]
    counted = [(ids[n > 0], n[n > 0]) for ids, n in zip((a["ids"], b["ids"]), links)]
    rows = [pd.DataFrame({"id": i, "links": n, "root": i}) for i, n in counted]
    rows += [pd.DataFrame({"id": i, "links": 0, "root": root}).drop_duplicates() for i, root in found]
    rows = pd.concat(rows)
    return rows[rows["id"] != NO_ID]


def compare_vectors(alike: DataFrame, count: int, min_cosine: float) -> DataFrame:
    """Compare ``count`` different vectors of one length (``id``, ``vector``, ``copies``).

    Returns rows whose ``links`` add up to each vector's links, and whose ``root`` is
    another vector of its component.
    """
    sample = alike.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("vector").toPandas()["vector"]
    sample = unit(np.array(sample.tolist(), np.float64))
    model = Quantizer.fitted(sample, min(int(np.ceil(np.sqrt(count))), max(1, len(sample) // 8)))
    # Its size is bounded by FIT_ROWS.
    parts = alike.sparkSession.sparkContext.broadcast((model.centers, model.cuts, model.books))
    reach = MARGIN * np.sqrt(2 - 2 * min_cosine)
    length = sample.shape[1]
    size = max(1, TILE_NUMBERS // length)
    rows = alike.select(F.col("id").cast("long"), "copies", "vector")
    kind = np.float32 if rows.schema["vector"].dataType.elementType.typeName() == "float" else np.float64

    def matrix(column: pa.Array) -> np.ndarray:
        return unit(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), length).astype(np.float64))

    def place(batches):
        model = Quantizer(*parts.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                home = nearest_center(matrix(part.column("vector")), model.centers)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int64())], names=[*part.schema.names, "home"])

    def pack(batches):
        model, rows = Quantizer(*parts.value), list(batches)
        rows = pa.Table.from_batches(rows).combine_chunks() if rows else []
        for start in range(0, len(rows), size):
            own = rows.slice(start, size).combine_chunks()
            vectors = own.column("vector").combine_chunks()
            tile, near = {"ids": pc.fill_null(own.column("id"), NO_ID).to_numpy(), "copies": own.column("copies").to_numpy()}, []
            encoded = []
            for x in np.array_split(matrix(vectors), len(vectors) // 2048 + 1):
                encoded.append(model.encode(x))
                near.append(np.unique(np.concatenate(model.probes(x, encoded[-1][0], reach))))
            tile["home"], tile["codes"], tile["error"] = map(np.concatenate, zip(*encoded))
            tile["x"] = vectors.flatten().to_numpy(zero_copy_only=False)
            lists = {"lists": np.unique(tile["home"]), "near": np.unique(np.concatenate(near))}
            columns = {"tile": pa.array([start])} | {k: pa.array([v], pa.list_(pa.int64())) for k, v in lists.items()}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array([v.tobytes()]) for k, v in tile.items()})

    held = {"ids": np.int64, "copies": np.int64, "home": np.int64, "codes": np.uint8, "error": np.float64, "x": kind}
    placed = rows.mapInArrow(place, "id long, copies long, vector " + rows.schema["vector"].dataType.simpleString() + ", home long")
    # One tile for each partition or so; ids part long lists.
    placed = placed.repartitionByRange(-(-count // size), "home", F.xxhash64("id"))
    tiles = placed.mapInArrow(pack, "tile long, lists array<long>, near array<long>, " + ", ".join(f"{c} binary" for c in held))
    tiles = stored(tiles.withColumn("tile", F.monotonically_increasing_id()), "vector-tiles")
    side = lambda n: tiles.select(*(F.col(c).alias(f"{c}_{n}") for c in tiles.columns))
    # Each pair meets in one order only, and the orders are mixed, so all tasks have a like share.
    once = (F.col("tile_a") == F.col("tile_b")) | ((F.col("tile_a") < F.col("tile_b")) == (F.xxhash64(F.col("tile_a") + F.col("tile_b")) % 2 == 0))
    close = F.arrays_overlap("near_a", "lists_b") | F.arrays_overlap("near_b", "lists_a")
    pairs = side("a").join(side("b").hint("shuffle_replicate_nl"), once & close)

    def compare(batches):
        model = Quantizer(*parts.value)
        for batch in batches:
            for i in range(batch.num_rows):
                a, b = ({c: np.frombuffer(batch.column(f"{c}_{n}")[i].as_py(), t) for c, t in held.items()} for n in "ab")
                b = a if batch.column("tile_a")[i] == batch.column("tile_b")[i] else b
                x, y = (unit(t["x"].reshape(-1, length).astype(np.float64)) for t in (a, b))
                coded = model.decode(b["home"], b["codes"].reshape(len(y), -1))
                found = _compare_tiles(x, y, coded, b["error"], a, b, min_cosine)
                yield pa.RecordBatch.from_pydict({c: found[c].to_numpy(np.int64) for c in ("id", "links", "root")})

    fields = [f"{c}_{n}" for n in "ab" for c in ("tile", *held)]
    return stored(pairs.select(*fields).mapInArrow(compare, LINKS), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Links between vectors (``vec_id``, ``embedding``) of cosine ``min_cosine`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest vec_id reachable by links) and ``kept`` (whether that is the vector itself).
    A vector that is null, empty or zero, or has null or non-finite components, has no link.
    Vectors of different lengths are not comparable: each length has an index of its own.
    Equal vectors are compared once, and repeated rows are vectors of their own.  An empty
    table gives an empty result.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    single = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    values = F.col("embedding") if single else F.col("embedding").cast("array<double>")
    usable = F.forall(values, finite) & F.exists(values, lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, values).alias("vector"))
    groups = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    groups = stored(groups, "distinct-vectors")
    lengths = groups.groupBy(F.size("vector").alias("n")).count().where("count > 1").orderBy("n").collect()
    compared = vectors.sparkSession.createDataFrame([], LINKS)
    for n, count in lengths:
        compared = compared.union(compare_vectors(groups.where(F.size("vector") == n), count, min_cosine))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    edges = compared.where("id != root").select(F.col("id").alias("a"), F.col("root").alias("b"))
    component = connected_components(edges, "vector-components")
    found = groups.join(counts, "id", "left").join(component, F.col("id") == F.col("node"), "left")
    found = found.select(
        F.col("vector").alias("_vector"), F.coalesce("component", "id").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    result = rows.join(found, F.col("vector") == F.col("_vector"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
