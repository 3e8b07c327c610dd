"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is learned from toxic documents and one from ordinary ones.  Each discounts its
counts of words and gives the discounted mass to the word's stem, whose counts are discounted
in turn in favour of counts that both classes share.  Counts are of different words before
an expression, so copies of a document add nothing.  An expression that is rare in both classes so gets nearly the same probability from
both, and only what really differs moves the score: the mean log-likelihood ratio per word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import steps, stored

#: Labelled documents of each class that are learned from at most, with their whole texts.
SAMPLE_DOCS = 3000
#: Expressions whose log-likelihoods differ by less have the shared probability in both
#: models: such differences come from topics and languages.
EVIDENCE = 1.5
#: Standard deviations by which an expression's counts must differ from the classes' shares:
#: in small samples many ordinary words differ by less.
CHANCE = 3
#: Letters of a word's stem.
STEM = 5


def class_ratios(counts: pd.DataFrame, totals: dict[str, float], discount: float, lower: dict[str, float] | None) -> tuple[dict[str, float], float]:
    """Log-likelihood ratio, toxic to ordinary, of each expression, and of an unseen one.

    ``counts`` holds the contexts of each ``name`` in ``ordinary`` and ``toxic`` text, and
    ``totals`` their sums over all expressions, before and after capping each at the discount;
    ``lower`` has the ratios of the expressions' stems, if they have any.
    """
    classes = counts[["ordinary", "toxic"]].to_numpy(float)
    total = np.maximum([totals["ordinary"], totals["toxic"]], 1)
    back = np.maximum([totals["ordinary_back"], totals["toxic_back"]], 1) / total
    shared = classes.sum(axis=1) / max(totals["ordinary"] + totals["toxic"], 1)
    tilt = np.array([lower.get(n[:STEM], 0.0) for n in counts["name"]]) if lower else np.zeros(len(counts))
    fallen = back * shared[:, None] * np.exp(np.stack([-tilt / 2, tilt / 2], axis=1))
    chance = np.maximum(classes - discount, 0) / total + fallen
    ratio = np.log(chance[:, 1]) - np.log(chance[:, 0])
    share = max(totals["toxic"], 1) / max(totals["ordinary"] + totals["toxic"], 1)
    both = classes.sum(axis=1)
    by_chance = np.abs(classes[:, 1] - both * share) < CHANCE * np.sqrt(both * share * (1 - share))
    ratio[(np.abs(ratio) < EVIDENCE) | by_chance] = 0
    unseen = float(np.log(back[1] / back[0]))
    return dict(zip(counts["name"], ratio.tolist())), unseen * (abs(unseen) >= EVIDENCE)


def contexts(texts: DataFrame) -> DataFrame:
    """In how many contexts each word (``name``) occurs in ``ordinary`` and ``toxic`` texts.

    A word counts once after each different word, so copies add nothing.
    """

    def pairs(batches):
        for part in steps(batches, "text"):
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                found = text.lower().split()
                before, name = zip(*set(zip(["", *found], found))) if found else ((), ())
                yield pa.RecordBatch.from_pydict(
                    {"before": pa.array(before, pa.string()), "name": pa.array(name, pa.string()), "toxic": pa.array([toxic] * len(name), pa.int32())}
                )

    found = texts.select("text", "toxic").mapInArrow(pairs, "before string, name string, toxic int").distinct()
    return found.groupBy("name").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))


def fit_ratios(texts: DataFrame, size: int) -> tuple[dict[str, float], dict[str, float], float, float]:
    """Ratios of words and of stems that differ from those of unseen ones, and the latter.

    ``texts`` are ``size`` documents.  Only expressions that are commoner than the discount
    reach the driver: all others have the ratio of their stem or of an unseen one.
    """
    # Chance differences between the classes grow with the square root of the sample.
    discount = max(1.0, np.sqrt(size / 2) / 4)
    words = stored(contexts(texts), "toxicity-contexts")
    stems = words.groupBy(F.substring("name", 1, STEM).alias("name")).agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic")))
    ratios: dict[str, float] | None = None
    found = []
    for table in (stems, words):
        sums = [F.sum(c).alias(c) for c in ("ordinary", "toxic")] + [F.sum(F.least(c, F.lit(discount))).alias(f"{c}_back") for c in ("ordinary", "toxic")]
        totals = {k: float(v or 0) for k, v in table.agg(*sums).first().asDict().items()}
        common = table.where(F.greatest("ordinary", "toxic") > discount).toPandas()
        ratios, unseen = class_ratios(common, totals, discount, ratios)
        found.append((ratios, unseen))
    (by_stem, new_stem), (by_word, new_word) = found
    return by_word, by_stem, new_word, new_stem


def mean_ratio(text: str, by_word: dict[str, float], by_stem: dict[str, float], new_word: float, new_stem: float) -> float:
    """Mean log-likelihood ratio of a text's words; 0 for a text without words."""
    found = text.lower().split()
    if not found:
        return 0.0
    total = 0.0
    for word in found:
        ratio = by_word.get(word)
        total += by_stem.get(word[:STEM], new_stem) + new_word if ratio is None else ratio
    return total / len(found)


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised one-variable logistic regression."""
    middle, scale = float(np.median(x)), float(x.std()) or 1.0
    z, b = np.stack([(x - middle) / scale, np.ones(len(x))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ b, -30, 30)))
        slope = z.T @ (weight * (y - p)) - 0.01 * b
        b += np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + 0.01 * np.eye(2), slope).clip(-2, 2)
    return b[0] / scale, b[1] - b[0] * middle / scale


def toxicity_model(docs: DataFrame, labels: DataFrame) -> Callable[[list[str | None]], np.ndarray]:
    """Learn from ``docs`` and their ``labels``; the result gives the scores of a list of texts."""
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    size = min([SAMPLE_DOCS, *shares.values()])  # as many of each class
    place = F.xxhash64("doc_id")
    first = lambda toxic: marked.where(F.col("toxic") == toxic).orderBy(place, "doc_id").limit(size)
    chosen = first(0).union(first(1)).select(
        F.col("doc_id").alias("labelled_id"), "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("tests")
    )
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))  # at most two samples of ids
    sample = stored(sample.select("tests", "toxic", "text"), "toxicity-sample")
    found = {(r["tests"], r["toxic"]): r["count"] for r in sample.groupBy("tests", "toxic").count().collect()}
    total = sum(shares.values())
    model, slope, base = ({}, {}, 0.0, 0.0), 0.0, -30.0
    if total:
        chance = np.clip(shares.get(1, 0) / total, 1e-9, 1 - 1e-9)
        base = float(np.log(chance / (1 - chance)))
    if (False, 0) in found and (False, 1) in found:
        model = fit_ratios(sample.where("not tests"), found[False, 0] + found[False, 1])
        tests = sample.where("tests") if (True, 0) in found and (True, 1) in found else sample

        def measure(batches):
            for part in steps(batches, "text"):
                ratio = [mean_ratio(t, *model) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(ratio, pa.float64()), part.column("toxic")], names=["ratio", "toxic"])

        measured = tests.select("text", "toxic").mapInArrow(measure, "ratio double, toxic int").toPandas().sort_values(["toxic", "ratio"])
        ratio, truth = measured["ratio"].to_numpy(), measured["toxic"].to_numpy(float)
        # Each class counts as much as it does among all labels.
        weight = np.where(truth == 1, shares[1] / truth.sum(), shares[0] / (1 - truth).sum())
        slope, base = logistic(ratio, truth, weight * len(truth) / total)
    # The model's size is bounded by the sample.
    parts = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: list[str | None]) -> np.ndarray:
        ratio = np.array([mean_ratio(t or "", *parts.value) for t in texts], float)
        return 1 / (1 + np.exp(-np.clip(slope * ratio + base, -30, 30)))

    return scores


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) of each document.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) says what to learn from: equally
    many documents of each class, SAMPLE_DOCS at most, chosen by hash.  Three quarters of them make the models and the
    rest turn ratios into scores.  Labels that are null are ignored, repeated ones count once, and
    a document with both labels counts as toxic.  Null and empty texts get the score of a text
    that says nothing either way.  Texts of any length are read whole, and repeated rows are
    scored each.  If a class has no labelled document, the score is the share of toxic labels
    (0 without labels).  An empty table gives an empty result.
    """
    scores = toxicity_model(docs, labels)

    def score(batches):
        for part in steps(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores(part.column("text").to_pylist()))], names=["doc_id", "score"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    rows = rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text is predicted to be toxic.

    Each row is judged by its own text, so rows without an id or with a shared one are safe.
    """
    scores = toxicity_model(docs, labels)

    def keep(batches):
        for part in steps(batches, "text"):
            yield part.filter(pa.array(scores(part.column("text").to_pylist()) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
