"""Phrases whose words belong together, found by dynamic itemset counting.

The corpus is cut into shards, which are scanned in a cycle.  Single words are counted from
the first scan on.  As soon as both parts of a longer phrase (all but its last, and all but
its first word) have reached the threshold, it is counted too, whatever shard comes next, and
for exactly one full cycle.  Lengths are so counted side by side, and most of the corpus is
read two or three times instead of once for each length.

A phrase is active for as many scans as there are shards, so the counts of the last full
cycle hold every shard once: their sum never exceeds a phrase's total, and equals it when
the phrase completes.

Tasks learn which phrases have reached the threshold from a table of marks of fixed size.
Two phrases may share a mark; then some phrases are counted that need not be, which costs
time but changes no result.  Phrases are told apart by 61-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linnet.llm.common import mixed, steps, stored, text_bytes
from linnet.llm.language_model import squeeze, unsqueeze
from linnet.session import run_dir

LONGEST = 5
SHARDS = 2
#: Words in a packet of text, about; a task holds a few packets.
PACKET_TOKENS = 1_500_000
#: Marks in the table sent to all tasks, one byte each, by the first bits of a phrase's hash.
SLOT_BITS = 24
#: ``RECENT`` phrases make longer ones active for more than one scan from now, ``LAST`` ones for one.
OLD, LAST, RECENT = 1, 2, 4
#: Counts of phrases that a task gathers before it passes on their sums; bounds its memory.
WAITING_COUNTS = 1_000_000
#: Packets that most phrases are spelled out from.
SPELLING_PACKETS = 32

#: Ends of pieces become a byte that UTF-8 never uses.
BREAK = b"\xff"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + BREAK * 10)


def tokens_of(text: bytes) -> list[bytes]:
    """Words of a text (A-Z as a-z) with ``BREAK`` between its pieces."""
    return text.translate(_LETTERS).replace(BREAK, b" \xff ").split()


def packets(docs: DataFrame) -> DataFrame:
    """Texts of one language as numbers: ``words`` has a packet's distinct words, ``tokens``
    their places in it, 0 being a break.  Each packet belongs to one ``shard``."""

    def build(batches):
        waiting, place = {}, TaskContext.get().partitionId()

        def packet(lang):
            nonlocal place
            place += 1
            coded = pa.concat_arrays([pa.array([BREAK]), *waiting.pop(lang)]).dictionary_encode()
            tokens = coded.indices.to_numpy().astype(np.uint32)
            return pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang]), "shard": pa.array([place % SHARDS], pa.int32()),
                    "n_words": pa.array([int((tokens > 0).sum())]),
                    "words": pa.array([coded.dictionary.to_pylist()], pa.list_(pa.binary())), "tokens": pa.array([squeeze(tokens)]),
                }
            )

        for part in steps(batches, "text"):
            found = {}
            for lang, text in zip(part.column("lang").to_pylist(), text_bytes(part.column("text"))):
                found.setdefault(lang, []).extend(tokens_of(text))
                found[lang].append(BREAK)
            for lang, tokens in found.items():
                waiting.setdefault(lang, []).append(pa.array(tokens, pa.binary()))
            while sum(len(a) for own in waiting.values() for a in own) >= PACKET_TOKENS:
                yield packet(max(waiting, key=lambda lang: sum(map(len, waiting[lang]))))
        for lang in list(waiting):
            yield packet(lang)

    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(build, "lang string, shard int, n_words long, words array<binary>, tokens binary")


def sized(hashes: np.ndarray, size: int) -> np.ndarray:
    """The last three bits of a phrase's key are its number of words."""
    return hashes & ~np.uint64(7) | np.uint64(size)


def extended(keys: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Keys of phrases with one more word at the end, ``size`` words in all."""
    return sized(mixed(keys * np.uint64(0xD6E8FEB86659FD93) + words), size)


def known_phrases(row: dict, marks: np.ndarray):
    """For each length the places in a packet where both parts of a phrase are marked.

    Yields ``(size, places, keys, parts, own)``: ``parts`` joins the marks of the two parts,
    ``own`` has the phrases' own.  For single words, ``places`` are all tokens and ``keys`` the
    packet's distinct words.
    """
    seed = xxhash.xxh64_intdigest(row["lang"])
    words = sized(np.array([xxhash.xxh64_intdigest(w, seed) for w in row["words"]], np.uint64), 1)
    own = marks[words >> np.uint64(64 - SLOT_BITS)]
    own[0] = 0  # a break
    tokens = unsqueeze(row["tokens"], np.uint32)
    yield 1, tokens, words, own, own
    places = np.flatnonzero(own[tokens])
    keys, found = words[tokens[places]], own[tokens[places]]
    for size in range(2, LONGEST + 1):
        first = np.flatnonzero(places[1:] == places[:-1] + 1)
        parts, places = found[first] | found[first + 1], places[first]
        keys = extended(keys[first], words[tokens[places + size - 1]], size)
        found = marks[keys >> np.uint64(64 - SLOT_BITS)]
        yield size, places, keys, parts, found
        places, keys, found = places[found > 0], keys[found > 0], found[found > 0]


def summed(found: list[tuple[np.ndarray, np.ndarray]], last: bool) -> pa.RecordBatch:
    """Counts of several packets as one row for each key, in the order of the keys."""
    keys, n = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(keys, kind="stable")  # quick, since it merges runs that are in order
    keys, n = keys[order], n[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    n = np.add.reduceat(n, starts) if len(starts) else n
    return pa.RecordBatch.from_pydict({"key": keys[starts].view(np.int64), "n": n.astype(np.int64), "last": np.full(len(starts), last)})


def scan(packed: DataFrame, marks, step: int) -> DataFrame:
    """Occurrences of active phrases: ``key``, ``n``, and whether this scan is the ``last`` of the
    phrase's cycle.  A task sums up its packets first, so a phrase has few rows."""

    def count(batches):
        known, waiting = received(marks), {False: [], True: []}
        for batch in batches:
            for row in batch.to_pylist():
                for size, places, keys, parts, _ in known_phrases(row, known):
                    if size == 1:
                        if step < SHARDS:
                            waiting[step == SHARDS - 1].append((keys[1:], np.bincount(places, minlength=len(keys))[1:]))
                    else:
                        more = (parts & RECENT) > 0
                        waiting[False].append(np.unique(keys[more], return_counts=True))
                        waiting[True].append(np.unique(keys[~more & ((parts & LAST) > 0)], return_counts=True))
                for last, found in waiting.items():
                    if sum(len(keys) for keys, _ in found) >= WAITING_COUNTS:
                        yield summed(found, last)
                        found.clear()
        for last, found in waiting.items():
            if found:
                yield summed(found, last)

    return packed.select("lang", "words", "tokens").mapInArrow(count, "key long, n long, last boolean")


def sent_marks(spark: SparkSession, marks: np.ndarray):
    """Marks for all tasks; most are zero, so they are sent compressed."""
    return spark.sparkContext.broadcast(zstandard.ZstdCompressor(3).compress(marks.tobytes()))


def received(sent) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(sent.value), np.uint8)


def marks_of(reached: DataFrame, step: int, longest: int = LONGEST - 1) -> np.ndarray:
    """Marks of phrases up to ``longest`` words for the scan after ``step``: ``RECENT`` or ``LAST``
    for those that reached the threshold within the last cycle, ``OLD`` for earlier ones.  At most
    one row for each slot reaches the driver."""
    marks = np.zeros(1 << SLOT_BITS, np.uint8)
    reached = reached.where(F.col("key").bitwiseAND(F.lit(7)) <= longest)
    age = step - F.col("since")
    mark = F.when(age < SHARDS - 1, RECENT).when(age == SHARDS - 1, LAST).otherwise(OLD).cast("byte")
    slots = reached.groupBy(F.shiftrightunsigned("key", 64 - SLOT_BITS).alias("slot")).agg(F.bit_or(mark).alias("mark")).toArrow()
    marks[slots.column("slot").to_numpy()] = slots.column("mark").to_numpy()
    return marks


def count_phrases(packed: DataFrame, min_count: int) -> DataFrame:
    """Every word and phrase that occurs ``min_count`` times or more: ``key``, total ``n``, and
    ``since``, the scan in which it reached that count."""
    counts, reached, step, marks = [], None, 0, np.zeros(1 << SLOT_BITS, np.uint8)
    while step < SHARDS or (marks & (LAST | RECENT)).any():
        sent = sent_marks(packed.sparkSession, marks)
        shard = packed.where(F.col("shard") == step % SHARDS)
        # This version stores keys that are in order by their differences, which are smaller.
        counts.append(stored(scan(shard, sent, step), "phrase-counts", **{"parquet.writer.version": "v2"}))
        sent.destroy()
        step += 1
        # A phrase whose cycle ended in an earlier scan was summed up then.
        rows = reduce(DataFrame.union, [*(c.where("not last") for c in counts[-SHARDS:-1]), counts[-1]]).select("key", F.col("n").alias("now"), F.lit(0).alias("n"), F.lit(step).alias("since"))
        if reached is not None:
            rows = rows.union(reached.select("key", F.lit(0), "n", "since"))
        rows = rows.groupBy("key").agg(F.greatest(F.sum("now"), F.max("n")).alias("n"), F.min("since").alias("since"))
        reached = stored(rows.where(F.col("n") >= min_count), "reached-phrases")
        marks = marks_of(reached, step)
    return reached


def spell_out(packed: DataFrame, marks) -> DataFrame:
    """Text and cuts of phrases marked ``RECENT``: one row for each phrase and number of words
    before the cut, with the keys of both parts."""

    def spell(batches):
        known = received(marks)
        for batch in batches:
            for row in batch.to_pylist():
                words = row["words"]
                for size, places, keys, _, found in known_phrases(row, known):
                    if size == 1:
                        tokens, own = places, keys
                        continue
                    wanted = (found & RECENT) > 0
                    keys, first = np.unique(keys[wanted], return_index=True)
                    first = places[wanted][first]
                    inside = [tokens[first + i] for i in range(size)]
                    phrases = pa.array([b" ".join(words[t] for t in p) for p in zip(*inside)], pa.binary()).cast(pa.string())

                    def part(start, stop):
                        key = own[inside[start]]
                        for i in range(start + 1, stop):
                            key = extended(key, own[inside[i]], i - start + 1)
                        return key.view(np.int64)

                    for cut in range(1, size):
                        yield pa.RecordBatch.from_pydict(
                            {
                                "key": keys.view(np.int64), "lang": pa.array([row["lang"]] * len(keys), pa.string()), "phrase": phrases,
                                "size": np.full(len(keys), size), "cut": np.full(len(keys), cut),
                                "left": part(0, cut), "right": part(cut, size),
                            }
                        )

    return packed.select("lang", "words", "tokens").mapInArrow(
        spell, "key long, lang string, phrase string, size long, cut long, left long, right long"
    )


def spelled_phrases(packed: DataFrame, totals: DataFrame) -> DataFrame:
    """Text and cuts of all phrases in ``totals``.

    Common phrases are in any few packets, so these are looked at first; only what they lack is
    looked for in all packets.  Rows so grow with the phrases, not with phrases times packets.
    """
    spark = packed.sparkSession
    wanted = lambda rows: sent_marks(spark, marks_of(rows, 0, LONGEST))
    some = F.pmod(F.xxhash64("tokens"), F.lit(packed.count() // SPELLING_PACKETS + 1)) == 0
    first = spell_out(packed.where(some), wanted(totals.withColumn("since", F.lit(0))))
    first = stored(first.dropDuplicates(["key", "cut"]), "common-phrases")
    found = first.select("key", F.lit(-SHARDS).alias("found")).distinct()
    rest = totals.join(found, "key", "left").withColumn("since", F.coalesce("found", F.lit(0)))
    # Single words are parts of phrases, but are not spelled out themselves.
    rest = spell_out(packed, wanted(rest)).dropDuplicates(["key", "cut"])
    return first.union(rest.join(found, "key", "left_anti"))


def mine_phrases(docs: DataFrame, min_count: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language whose words attract each other most.

    Words are separated by spaces and tabs, A-Z count as a-z, and a phrase of two to five
    words never crosses one of ``.,;:!?`` or a line end.  ``a`` is how often a phrase occurs
    (``min_count`` or more), ``n`` how many words its language has.  Cutting the phrase in two
    parts that occur ``l`` and ``r`` times gives ``1000 * a * n / (l * r)``, rounded down; the
    cut with the lowest score counts, the first one among equals.  A phrase that occurs only
    inside one longer phrase is left out.

    Returns ``lang``, ``rank`` (by score, then ``a``, then the phrase's bytes), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.  A null ``lang`` is the language ``und``, a null
    text is empty, and repeated rows count each time.  Texts of any length are read whole.
    An empty table gives an empty result; columns other than ``lang`` and ``text`` are not read.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "phrase-packets")
    made = packets(docs)
    made.write.partitionBy("shard").parquet(path)
    packed = spark.read.schema(made.schema).parquet(path)
    totals = count_phrases(packed, min_count)

    cuts = spelled_phrases(packed, totals)
    occurs = lambda name, key: totals.select(F.col("key").alias(key), F.col("n").alias(name))
    cuts = stored(cuts.join(occurs("a", "key"), "key").join(occurs("l", "left"), "left").join(occurs("r", "right"), "right"), "phrase-cuts")

    longer = cuts.where("size > 2")
    within = longer.where("cut = size - 1 and a >= l").select(F.col("left").alias("key"))
    within = within.union(longer.where("cut = 1 and a >= r").select(F.col("right").alias("key")))
    words = packed.groupBy("lang").agg(F.sum("n_words").alias("n"))
    wide = lambda column: f"cast({column} as decimal(19, 0))"
    score = F.expr(f"{wide('1000 * a')} * {wide('n')} div ({wide('l')} * {wide('r')})")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r"))
    scored = cuts.join(within, "key", "left_anti").join(words, "lang").groupBy("lang", "phrase", "a", "n").agg(lowest.alias("best"))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
