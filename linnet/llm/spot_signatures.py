"""Document fingerprints made of spot signatures.

Common words are spread evenly over running text and rare in headings, menus and lists.  Each
place where a common word is followed by a content word is a spot; its signature is the chain
of content words that start there.  A fingerprint is the set of a text's signatures, and the
likeness of two texts is the Jaccard similarity of their sets.

Similar documents are found without comparing all: sets of very different sizes cannot be
alike, so documents meet only within a range of sizes, and only if they share one of the few
signatures that two sets alike enough must share.

Everything here is column expressions and joins; whole texts stay in the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "a an and are as at be been but by for from had has have he her his i if in is it its more not of on or our said she so "
    "that the their there they this to was we were which who will with would you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer eines er es für hat ich im ist man "
    "mit nach nicht noch nur oder sich sie sind um und uns vom von vor war was wie wir wird zu zum zur "
    "au aux avec ce ces cette dans de des du elle en est et eux il ils je la le les leur lui mais ne nous on ou où par pas pour "
    "plus qui que sa se ses son sont sur un une vous "
    "al como con cuando del dos ella el entre era es esta este ha hay las lo los me mi muy no o para pero por sin sobre su sus "
    "también todo una y ya"
).split()
#: Content words in a signature.
CHAIN = 3


def spot_signatures(docs: DataFrame, text: str, name: str, chain: int = CHAIN) -> DataFrame:
    """Add a column ``name`` with the sorted signatures (32-bit hashes) of the column ``text``.

    Words are runs of letters and digits in lower case.  The start of a text counts as a common
    word.  A text without any signature, such as one of common words or signs only, has the hash
    of the whole text instead; a null or empty text has none.
    """
    w, h, c = f"_{name}_words", f"_{name}_hashes", f"_{name}_content"
    raw = F.coalesce(F.col(text), F.lit(""))
    # Zero for a common word, an even number for a content word.
    hashed = F.transform(w, lambda x: F.when(x.isin(COMMON_WORDS), 0).otherwise(F.shiftleft(F.hash(x).cast("long"), 1)))
    rows = docs.withColumn(w, F.array_remove(F.split(F.lower(raw), r"[^\p{L}\p{N}]+"), "")).withColumn(h, hashed).drop(w)
    # A content word after a common one starts a chain, and becomes odd.
    spots = F.transform(h, lambda x, i: F.when((x != 0) & (F.coalesce(F.get(h, i - 1), F.lit(0)) == 0), x + 1).otherwise(x))
    rows = rows.withColumn(c, F.filter(spots, lambda x: x != 0)).drop(h)
    follow = lambda i: [F.shiftright(F.get(c, i + k), 1) for k in range(1, chain)]
    chains = F.transform(c, lambda x, i: F.when(x.bitwiseAND(F.lit(1)) == 1, F.hash(F.shiftright(x, 1), *follow(i))))
    rows = rows.withColumn(name, F.sort_array(F.array_distinct(F.array_compact(chains)))).drop(c)
    whole = F.when(raw == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(raw)))
    return rows.withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))


def fingerprint(signatures: Column) -> Column:
    """Signatures as text, eight hexadecimal digits each."""
    digits = lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
    return F.array_join(F.transform(signatures, digits), "")


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; two empty sets are alike.

    Pairs that cannot reach ``at_least``, by their sizes alone, get 0 without being compared.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when((small == 0) | (small < large * at_least), 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def similar_documents(queries: DataFrame, docs: DataFrame, at_least: float = 0.8) -> DataFrame:
    """Documents whose fingerprint is alike that of a query: ``query_id``, ``doc_id``, ``likeness``.

    Both tables have ``doc_id`` and ``signatures``.  Sets belong to ranges of sizes that grow by
    ``1 / at_least``, so a query looks into its own range and its two neighbours.  With the
    signatures of all sets ordered from the rarest to the most common, two sets that are alike
    enough share one of their first few, so a common signature seldom brings sets together.
    A query finds itself if it is one of ``docs``, each repeated row gives rows of its own, and
    empty sets and rows without an id are neither found nor asked for.
    """
    own = lambda rows: rows.where((F.size("signatures") > 0) & F.col("doc_id").isNotNull()).select("doc_id", "signatures")
    queries, docs = own(queries).dropDuplicates(), own(docs)
    common = docs.select(F.explode("signatures").alias("signature")).groupBy("signature").agg(F.count("*").alias("held"))
    band = F.floor(F.log(F.size("signatures").cast("double")) / -math.log(at_least) + 1e-9)

    def first_signatures(rows: DataFrame) -> DataFrame:
        """The rarest signatures of each set, one of which any similar set must share."""
        sets = rows.distinct().select("doc_id", "signatures", band.alias("band"))
        spelled = sets.select(F.xxhash64("doc_id", "signatures").alias("row"), "doc_id", "band", F.explode("signatures").alias("signature"))
        ranked = spelled.join(common, "signature", "left").groupBy("row", "doc_id", "band").agg(
            F.sort_array(F.collect_list(F.struct(F.coalesce("held", F.lit(0)), "signature"))).alias("ranked")
        )
        n = F.size("ranked") - F.ceil(F.size("ranked") * at_least - 1e-9).cast("int") + 1
        return ranked.select("doc_id", "band", F.explode(F.slice("ranked", 1, n)["signature"]).alias("signature"))

    asked = first_signatures(queries).withColumnRenamed("doc_id", "query_id")
    asked = asked.withColumn("band", F.explode(F.array(F.col("band") - 1, "band", F.col("band") + 1)))
    pairs = asked.join(first_signatures(docs), ["band", "signature"]).select("query_id", "doc_id").distinct()
    pairs = pairs.join(queries.select(F.col("doc_id").alias("query_id"), F.col("signatures").alias("asked")), "query_id").join(docs, "doc_id")
    found = pairs.select("query_id", "doc_id", likeness(F.col("asked"), F.col("signatures"), at_least).alias("likeness"))
    return found.where(F.col("likeness") >= at_least)
