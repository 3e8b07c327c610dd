"""Phrase mining against a count of all phrases; the texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linnet.llm import phrase_mining
from linnet.llm.phrase_mining import mine_phrases

SCHEMA = "lang string, text string, score string, key string"


def brute_force(rows, min_count, most):
    counts, total = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]}
        found = []
        for p, a in frequent.items():
            score, cut = min((1000 * a * total[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), own[p[:cut]], own[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "a", "x\x1cy", "é", "漢", "it's", *(f"w{i}" for i in range(25))]
    fixed = ["new york city", "as soon as possible", "one two three four five six", "a a a a a a", "of the"]
    rows = [(None, None), ("en", ""), ("en", " \t ,;.\n"), ("de", "allein"), (None, "one two. " * 30)]
    for i in range(400):
        text = ""
        for _ in range(rng.randrange(1, 30)):
            text += rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words)
            text += rng.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n", "\r\n", "!"])
        rows.append((rng.choice(["en", "en", "fr", None]), text))
    rows.append(("en", " ".join(rng.choice(words) for _ in range(20000))))
    rows += rows[10:14] * 2
    return [(lang, text, "x", "y") for lang, text in rows]


@pytest.mark.parametrize("packet", [300, 1_500_000])
def test_phrases_equal_a_full_count(spark, rows, monkeypatch, packet):
    monkeypatch.setattr(phrase_mining, "PACKET_TOKENS", packet)
    got = sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), min_count=12, most=60).collect()))
    assert got == brute_force(rows, 12, 60)


def test_shared_marks_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_mining, "SLOT_BITS", 5)
    got = sorted(map(tuple, mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), min_count=12, most=60).collect()))
    assert got == brute_force(rows, 12, 60)


def test_a_task_passes_on_each_phrase_once(spark):
    docs = spark.createDataFrame([("en", "one two three four")] * 200, "lang string, text string").repartition(12)
    packed = phrase_mining.packets(docs).localCheckpoint().coalesce(1)
    marks = phrase_mining.sent_marks(spark, np.full(1 << phrase_mining.SLOT_BITS, phrase_mining.RECENT, np.uint8))
    assert packed.count() == 12
    # four words, and six phrases of two to four
    assert [r.n for r in phrase_mining.scan(packed, marks, 0).collect()] == [200] * 10


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None, "", "")], SCHEMA)).collect() == []
