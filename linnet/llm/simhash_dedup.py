"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

The Hamming distance of a fingerprint to a few fixed reference fingerprints (pivots) is
computed once.  By the triangle inequality two fingerprints that differ in at most ``d``
bits have distances to every pivot that differ by at most ``d``; pairs that break this
for any pivot are discarded, and the rest are verified.  Pairs to look at come from five
blocks of bits: at most three differing bits leave at least two blocks equal, so fingerprints
meet under each pair of equal blocks, and none within the distance is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import steps, stored, text_bytes
from linnet.llm.components import connected_components

#: Reference fingerprints: bit patterns half of whose bits are set, far from each other.
PIVOTS = (
    0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
    0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6969696969696969, 0x3C3C3C3C3C3C3C3C,
)
SEED = 42


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words (A-Z as a-z, joined by one space); of all words
    together if there are fewer; none for a text without words."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    digest = xxhash.xxh64_intdigest
    if len(found) <= size:
        return np.array([digest(joined, SEED)], np.uint64)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts = [0, *[s + 1 for s in spaces]]
    ends = [*spaces[size - 1 :], len(joined)]
    return np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends)), np.uint64, len(ends))


def simhash(text: bytes, size: int) -> int:
    """64-bit fingerprint: a bit is set if it is set in over half of the shingles' hashes."""
    hashes = shingle_hashes(text, size)
    if not len(hashes):
        return 0
    half, total = len(hashes) / 2, np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start : start + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total > half).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number, of each document."""

    def compute(batches):
        for part in steps(batches, "text"):
            values = [simhash(t, shingle_words) for t in text_bytes(part.column("text"))]
            bits = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(bits)], names=["doc_id", "bits"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def close_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """All pairs ``a`` < ``b`` of ``bits`` that differ in at most ``max_distance`` bits.

    A fingerprint has a bounded number of neighbours, so the pairs grow with the rows.
    """
    blocks = max_distance + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = [
        F.struct(F.lit(i).alias("blocks"), F.col("bits").bitwiseAND(F.lit(signed(x | y)).cast("long")).alias("shared"))
        for i, (x, y) in enumerate(combinations(masks, 2))
    ]
    distances = [
        F.bit_count(F.col("bits").bitwiseXOR(F.lit(signed(p)).cast("long"))).cast("byte").alias(f"p{i}")
        for i, p in enumerate(PIVOTS)
    ]
    table = distinct.select("bits", *distances).withColumn("key", F.explode(F.array(*keys)))
    table = table.select("bits", *(f"p{i}" for i in range(len(PIVOTS))), "key.blocks", "key.shared")
    a, b = table.alias("a"), table.alias("b")
    near = [F.abs(F.col(f"a.p{i}").cast("int") - F.col(f"b.p{i}")) <= max_distance for i in range(len(PIVOTS))]
    match = (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.shared") == F.col("b.shared"))
    match &= F.col("a.bits") < F.col("b.bits")
    for condition in near:
        match &= condition
    match &= F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_distance
    return a.join(b, match).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest doc_id reachable by links.  Null and empty texts have
    the fingerprint zero and are linked like any other.  Repeated rows get equal results.
    Documents with one fingerprint are one node, so large groups of copies cost one row.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_fingerprints(nodes, max_distance), "fingerprint-components")
    nodes = nodes.join(groups, nodes.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component")
    )
    least = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(least, "component").select(F.col("bits").alias("node_bits"), "component_id")
    rows = marked.join(nodes, marked.bits == nodes.node_bits)
    return rows.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the smallest doc_id.

    Each row is judged by its own text.  Of rows that share an id, the one whose text has the
    smallest hash counts as first; rows without an id come last.  Of equal rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("hash"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words, max_distance)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    # All columns travel in one, so that none can clash with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))
    kept = rows.join(first, F.col("key").eqNullSafe(F.col("first")), "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")
