"""Spot signatures against plain Python; the texts are made up for the test."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from linnet.llm.queries import document_signatures
from linnet.llm.spot_signatures import COMMON_WORDS, fingerprint, likeness, similar_documents, spot_signatures

COMMON = set(COMMON_WORDS)
SCHEMA = "doc_id long, text string, signatures string, likeness string"


def chains(text):
    """Each spot's chain of content words, as sets of texts."""
    found, content, after_common = set(), [], True
    for word in re.split(r"[\W_]+", (text or "").lower()):
        if word and word not in COMMON:
            content.append((word, after_common))
        after_common = word in COMMON if word else after_common
    for i, (_, starts) in enumerate(content):
        if starts:
            found.add(tuple(w for w, _ in content[i : i + 3]))
    return found or ({(text,)} if text else set())


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "und", "la", "The", "is"] * 30
    texts = [None, "", " \n", "!?", "the of and", "Single", "a b c. The end, of it!"]
    texts += [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 9, 60, 120, 240, 5000)]
    for i in range(60):
        own = texts[8 + i % 5].split()
        for _ in range(i % 12):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts.append(" ".join(own))
    return texts


@pytest.fixture(scope="module")
def signed(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return spot_signatures(docs.select("doc_id", "text"), "text", "signatures").cache()


def test_signatures_are_the_chains_at_spots(signed, texts):
    rows = {r.doc_id: r for r in signed.withColumn("mark", fingerprint(F.col("signatures"))).collect()}
    for i, text in enumerate(texts):
        assert len(rows[i].signatures) == len(chains(text)), text
        assert rows[i].mark == "".join(f"{s & 0xFFFFFFFF:08x}" for s in rows[i].signatures)
    assert len({rows[i].mark for i in range(1, 7)}) == 6


def test_likeness_is_that_of_the_chains(signed, texts):
    sets = [chains(t) for t in texts]
    a, b = signed.alias("a"), signed.alias("b")
    found = a.join(b, F.expr("a.doc_id <= b.doc_id")).select("a.doc_id", "b.doc_id", likeness(F.col("a.signatures"), F.col("b.signatures")))
    for i, j, near in found.collect():
        assert near == pytest.approx(jaccard(sets[i], sets[j]))


def test_search_finds_every_similar_document(signed, texts):
    for at_least in (0.8, 0.5):
        got = {(r.query_id, r.doc_id) for r in similar_documents(signed.where("doc_id % 3 = 0"), signed, at_least).collect()}
        sets = [chains(t) for t in texts]
        want = {(i, j) for i in range(0, len(texts), 3) for j in range(len(texts)) if sets[i] and sets[j] and jaccard(sets[i], sets[j]) >= at_least}
        assert got == want


def test_edited_texts(spark, texts, scratch):
    rows = [(3 * i, t, "x", "y") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_signatures(spark, scratch).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[3 * i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(jaccard(chains(text), chains(edited)))
        assert row.near_next == pytest.approx(jaccard(chains(text), chains(following)))


def test_no_rows(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert document_signatures(spark, scratch).collect() == []
