"""Scoring texts with an interpolated bigram model, learned and applied by Spark jobs.

The probability of a word after another is a mixture of three estimates: how often it
followed that word, how often it occurs at all, and one over the vocabulary.  The weights
depend on how often the context occurs and are learned by expectation-maximisation on
documents whose own counts are taken out of the model (deleted interpolation).

Counting all bigrams as rows would move several times the corpus.  Instead each batch of
documents becomes a packet holding its words as numbers; it asks for the counts of its
distinct words and bigrams with sorted key lists, one for each range of keys, and gets one
list of counts back for each.  No task holds more than a packet or a key range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linnet.llm.common import WordHasher, mixed, steps, stored, text_bytes

#: Text in a packet, and distinct keys that one task adds up, about.
PACKET_BYTES, RANGE_KEYS = 12_000_000, 3_000_000
#: Context frequencies are bucketed by powers of two up to this many.
BUCKETS = 20
#: Steps per factor of two when probabilities are tabulated to learn the weights.
GRID = 8
#: Part of the training documents that the weights are learned on.
DELETED_FOLD, FOLDS = 0, 8

_END = np.array([0x5E17_0E4D], np.uint64)


def squeeze(values: np.ndarray) -> bytes:
    """Compress whole numbers byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T) if len(values) else values
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unsqueeze(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(width, -1).T).reshape(-1).view(dtype)


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Compress sorted distinct keys by their differences."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def unsqueeze_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unsqueeze(data, np.uint64), dtype=np.uint64)


def bigram_keys(hashes: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; a text's first token follows an end."""
    own = hashes[tokens]
    before = np.concatenate((_END, own[:-1]))
    starts = np.cumsum(lengths) - lengths
    before[starts] = _END
    return mixed(before * np.uint64(0xD6E8FEB86659FD93) + own)


def packets(docs: DataFrame) -> DataFrame:
    """Batches of documents with their words as numbers.

    A packet has ``kind`` (``train``, ``deleted`` or ``other``), its documents' ids and
    token counts, the sorted hashes of its distinct tokens, and all tokens as places in them.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def build(batches):
        hasher, waiting = WordHasher(), {}

        def packet(kind):
            ids, lengths, hashes = waiting.pop(kind)
            keys, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
            lengths = np.concatenate(lengths)
            pairs = np.unique(bigram_keys(keys, tokens, lengths))
            # Unique, and a repeated task gives its packets other names without harm.
            name = int(np.random.default_rng().integers(1 << 62))
            return pa.RecordBatch.from_pydict(
                {
                    "packet": pa.array([name]), "kind": pa.array([kind]), "n_keys": pa.array([len(pairs)]),
                    "doc_ids": pa.array([[i for x in ids for i in x.to_pylist()]], pa.list_(ids[0].type)),
                    "lengths": pa.array([squeeze(lengths)]), "keys": pa.array([squeeze_keys(keys)]),
                    "tokens": pa.array([squeeze(tokens.astype(np.uint32))]),
                }
            )

        size = {}
        for part in steps(batches, "text"):
            kinds = part.column("kind").to_numpy(zero_copy_only=False)
            texts = text_bytes(part.column("text"))
            for kind in np.unique(kinds):
                at = np.flatnonzero(kinds == kind)
                counts, hashes = hasher([texts[i] for i in at])
                ends = np.cumsum(counts)
                with_ends = np.insert(hashes, ends, _END)
                ids, lengths, found = waiting.setdefault(kind, ([], [], []))
                ids.append(part.column("doc_id").take(pa.array(at)))
                lengths.append(counts + 1)
                found.append(with_ends)
                size[kind] = size.get(kind, 0) + sum(len(texts[i]) for i in at)
                if size[kind] >= PACKET_BYTES:
                    size[kind] = 0
                    yield packet(kind)
        for kind in list(waiting):
            yield packet(kind)

    schema = f"packet long, kind string, n_keys long, doc_ids array<{id_type}>, lengths binary, keys binary, tokens binary"
    return docs.mapInArrow(build, schema)


def count_keys(packed: DataFrame) -> DataFrame:
    """For each packet and key range: counts of its keys over all training documents.

    ``words`` and ``pairs`` hold, in the order of the packet's sorted keys, the count in all
    training packets; ``deleted_words`` and ``deleted_pairs`` the part from the deleted fold.
    """
    keys = packed.agg(F.sum("n_keys")).first()[0] or 0
    ranges = max(1, -(-keys // RANGE_KEYS))
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], np.uint64)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys, tokens = unsqueeze_keys(row["keys"]), unsqueeze(row["tokens"], np.uint32)
                asked = [(keys, np.bincount(tokens, minlength=len(keys)))]
                asked.append(np.unique(bigram_keys(keys, tokens, unsqueeze(row["lengths"], np.int64)), return_counts=True))
                cuts = [[0, *np.searchsorted(k, limits).tolist(), len(k)] for k, _ in asked]
                for r in range(ranges):
                    (k, n), (p, m) = ((k[c[r] : c[r + 1]], n[c[r] : c[r + 1]]) for (k, n), c in zip(asked, cuts))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "range": pa.array([r]), "packet": pa.array([row["packet"]]), "kind": pa.array([row["kind"]]),
                            "words": pa.array([squeeze_keys(k)]), "word_counts": pa.array([squeeze(n.astype(np.uint32))]),
                            "pairs": pa.array([squeeze_keys(p)]), "pair_counts": pa.array([squeeze(m.astype(np.uint32))]),
                        }
                    )

    def answer(rows: pa.Table) -> pa.Table:
        rows = rows.to_pylist()
        out = {c: [] for c in ("range", "packet", "words", "deleted_words", "pairs", "deleted_pairs", "range_tokens", "range_words")}
        results = {}
        for column, counts in (("words", "word_counts"), ("pairs", "pair_counts")):
            keys = [unsqueeze_keys(r[column]) for r in rows]
            sizes = np.cumsum([0, *map(len, keys)])
            _, place = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(place.max(initial=-1) + 1, np.int64)
            deleted = total.copy()
            for r, a, b in zip(rows, sizes, sizes[1:]):
                if r["kind"] != "other":
                    own = unsqueeze(r[counts], np.uint32)
                    total[place[a:b]] += own
                    if r["kind"] == "deleted":
                        deleted[place[a:b]] += own
            results[column] = [(total[place[a:b]], deleted[place[a:b]]) for a, b in zip(sizes, sizes[1:])]
            if column == "words":
                tokens, distinct = int(total.sum()), int((total > 0).sum())
        for i, r in enumerate(rows):
            held = r["kind"] == "deleted"
            (words, less_words), (pairs, less_pairs) = results["words"][i], results["pairs"][i]
            none = np.zeros(0, np.int64)
            values = (r["range"], r["packet"], squeeze(words), squeeze(less_words if held else none), squeeze(pairs), squeeze(less_pairs if held else none))
            for column, value in zip(out.values(), (*values, tokens if i == 0 else 0, distinct if i == 0 else 0)):
                column.append(value)
        return pa.table(out)

    asked = packed.select("packet", "kind", "lengths", "keys", "tokens").mapInArrow(
        ask, "range long, packet long, kind string, words binary, word_counts binary, pairs binary, pair_counts binary"
    )
    schema = "range long, packet long, words binary, deleted_words binary, pairs binary, deleted_pairs binary, range_tokens long, range_words long"
    return asked.groupBy("range").applyInArrow(answer, schema)


def _counts(answers: list[dict], column: str) -> np.ndarray:
    return np.concatenate([unsqueeze(a[column], np.int64) for a in sorted(answers, key=lambda a: a["range"])])


def _estimates(row: dict, answers: list[dict], deleted: bool, tokens_total: int, vocabulary: int):
    """Counts of each token, context buckets, and the three estimates for each token."""
    keys, tokens = unsqueeze_keys(row["keys"]), unsqueeze(row["tokens"], np.uint32)
    lengths = unsqueeze(row["lengths"], np.int64)
    words, pairs = _counts(answers, "words"), _counts(answers, "pairs")
    if deleted:
        words, pairs = words - _counts(answers, "deleted_words"), pairs - _counts(answers, "deleted_pairs")
    _, place = np.unique(bigram_keys(keys, tokens, lengths), return_inverse=True)
    count, pair = words[tokens], pairs[place]
    ends = words[np.searchsorted(keys, _END)]
    context = np.concatenate((ends, count[:-1]))
    context[np.cumsum(lengths) - lengths] = ends
    bucket = np.minimum(np.log2(context + 1).astype(np.int64), BUCKETS - 1)
    after = pair / np.maximum(context, 1)
    return lengths, count, bucket, after, count / max(tokens_total, 1), 1 / (vocabulary + 1)


def learn_weights(table: pd.DataFrame, rest: float, rounds: int = 60) -> np.ndarray:
    """Mixture weights by context bucket, by expectation-maximisation.

    ``table`` has ``bucket``, the logarithms ``after`` and ``alone`` of the first two
    estimates in steps of 1/GRID (null for zero), and ``n``, how many tokens have them.
    """
    estimate = lambda c: np.where(table[c].isna(), 0, np.exp2(table[c].fillna(0).to_numpy(float) / GRID))
    parts = np.stack([estimate("after"), estimate("alone"), np.full(len(table), rest)], axis=1)
    bucket, n = table["bucket"].to_numpy(int), table["n"].to_numpy(float)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = parts * weights[bucket]
        share *= (n / share.sum(axis=1))[:, None]
        total = np.full((BUCKETS, 3), 1e-3)
        np.add.at(total, bucket, share)
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, train: str = "true") -> DataFrame:
    """Log10 probabilities of whole texts; the documents for which the SQL condition
    ``train`` holds are learned from.

    A text's tokens are its words (A-Z as a-z) and one end.  Returns ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (an add-one unigram model) and ``score`` (the interpolated model).  Null
    and empty texts have just the end.  Repeated rows count and are scored each.  An empty
    table gives an empty result; without training documents every token is unknown.
    """
    trained = F.coalesce(F.expr(train), F.lit(False))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(FOLDS)) == DELETED_FOLD
    kind = F.when(~trained, "other").when(fold, "deleted").otherwise("train")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), kind.alias("kind"))
    packed = stored(packets(rows), "token-packets")
    answers = stored(count_keys(packed), "token-counts")
    total, vocabulary = (x or 0 for x in answers.agg(F.sum("range_tokens"), F.sum("range_words")).first())
    answers = answers.drop("range_tokens", "range_words")

    def tabulate(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers, tables = answers.to_pylist(), []
        for row in rows.to_pylist():
            _, _, bucket, after, alone, _ = _estimates(row, answers, True, total, vocabulary)
            with np.errstate(divide="ignore"):
                steps_of = [np.where(p > 0, np.round(np.log2(p) * GRID), 1).astype(np.int64) for p in (after, alone)]
            codes, n = np.unique((bucket * 4096 - steps_of[0] + 1) * 4096 - steps_of[1] + 1, return_counts=True)
            tables.append(pa.table({"code": codes, "n": n}))
        return pa.concat_tables(tables) if tables else pa.table({"code": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})

    held = packed.where("kind = 'deleted'").drop("doc_ids", "n_keys", "kind")
    held_answers = answers.join(held.select("packet"), "packet", "left_semi")
    table = held.groupBy("packet").cogroup(held_answers.groupBy("packet")).applyInArrow(tabulate, "code long, n long")
    table = table.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    alone, after = table["code"] % 4096, table["code"] // 4096 % 4096
    table["bucket"] = table["code"] // 4096 // 4096
    table["after"], table["alone"] = (1 - after).where(after > 0), (1 - alone).where(alone > 0)
    weights = learn_weights(table, 1 / (vocabulary + 1))

    id_type = rows.schema["doc_id"].dataType.simpleString()

    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        answers, tables = answers.to_pylist(), []
        for row in rows.to_pylist():
            lengths, count, bucket, after, alone, rest = _estimates(row, answers, False, total, vocabulary)
            w = weights[bucket]
            chance = w[:, 0] * after + w[:, 1] * alone + w[:, 2] * rest
            starts = np.cumsum(lengths) - lengths
            sums = lambda x: np.add.reduceat(x, starts)
            tables.append(
                pa.table(
                    {
                        "doc_id": pa.array(row["doc_ids"], rows_type), "trained": [row["kind"] != "other"] * len(lengths),
                        "n_tokens": lengths, "n_known": sums((count > 0).astype(np.int64)),
                        "base_score": sums(np.log10((count + 1) / (total + vocabulary + 1))), "score": sums(np.log10(chance)),
                    }
                )
            )
        return pa.concat_tables(tables)

    from pyspark.sql.pandas.types import to_arrow_type

    rows_type = to_arrow_type(rows.schema["doc_id"].dataType)
    packed = packed.drop("n_keys")
    scored = packed.groupBy("packet").cogroup(answers.groupBy("packet")).applyInArrow(
        score, f"doc_id {id_type}, trained boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select("doc_id", "trained", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
