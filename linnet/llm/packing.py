"""Packing tokenised documents into fixed-length sequences with a controlled source mixture.

Documents wait in one queue per source.  Deficit round-robin gives every queue its share
of each window of tokens as credit; a queue sends its next document when its credit covers
it and carries the rest on.  The stream that results is cut into sequences, so they are full
and follow the target proportions.  Documents are dealt over slices by hash, one task each;
what a source was served too little or too much before a slice is known from the slices'
token counts, and the slice starts with that credit.
"""

from __future__ import annotations

import math
import os
from collections import deque

import numpy as np
import pyarrow as pa
import tokenizers
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.llm.common import steps, stored

#: Tokens in a slice, about: what one task holds and orders.
SLICE_TOKENS = 1 << 19
#: Words whose ids a worker remembers.
MEMORY_WORDS = 600_000


class WordIds:
    """Token ids of texts, remembering the ids of words.

    The tokenizer ignores case, drops white space and never joins what it separates, so a
    text's ids are those of its words in a row.  It also parts letters from punctuation, so a
    word with a full stop or comma takes its ids from the word without.
    """

    #: Separators in Python's eyes that are ordinary characters to the tokenizer.
    ODD = "\x1c\x1d\x1e\x1f\x85"

    def __init__(self, path: str) -> None:
        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        #: Texts that hold one of these are left to the tokenizer as a whole.
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        # How byte-level vocabularies write bytes: printable ones as themselves, the others
        # by the characters from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = (b for b in range(256) if b not in plain)
        self.letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
        # Workers outlive tasks; the library's module is a place that outlives them too.
        self.known = vars(tokenizers).setdefault("_ids_by_word", {}).setdefault(path, {})

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u2").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        known, others, stopped = self.known, [], []
        for word in words:
            base = word[:-1] if word[-1] in ".," else word
            if base.isalpha() and max(base) <= "\xff" and base.islower():  # nothing to normalise or split
                if base not in known:
                    written = base.encode().decode("latin-1").translate(self.letters)
                    known[base] = b"".join([t.id.to_bytes(2, "little") for t in self.model.tokenize(written)])
                if base is not word:
                    stopped.append(word)
            else:
                others.append(word)
        known.update(zip([*others, ".", ","], self._encode([*others, ".", ","])))
        known.update((w, known[w[:-1]] + known[w[-1]]) for w in stopped)

    def _words(self, text: str) -> list[str] | None:
        if any(c in text for c in self.ODD) or any(s in text.lower() for s in self.special):
            return None
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return text.split()
        return text.lower().split()

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 16-bit numbers."""
        if len(self.known) > MEMORY_WORDS:  # forget first what is quickly put together again
            for word in [w for w in self.known if w[-1] in ".," and len(w) > 1]:
                del self.known[word]
            if len(self.known) > MEMORY_WORDS * 3 // 4:
                self.known.clear()
        split = [self._words(t) for t in texts]
        self._learn(set().union(*(ws for ws in split if ws)) - self.known.keys())
        get = self.known.__getitem__
        return [self._encode([t])[0] if ws is None else b"".join(map(get, ws)) for t, ws in zip(texts, split)]


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` and compressed ``ids`` of each text and its end id.

    The tokenizer's vocabulary must have at most 65,536 entries.
    """

    def encode(batches):
        encoder, packer = WordIds(tokenizer_path), zstandard.ZstdCompressor(1)
        end = np.array([end_id], "<u2").tobytes()
        for part in steps(batches, "text"):
            ids = [x + end for x in encoder([t or "" for t in part.column("text").to_pylist()])]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), part.column("source"),
                    pa.array([len(x) // 2 for x in ids], pa.int64()), pa.array([packer.compress(x) for x in ids], pa.binary()),
                ],
                names=["doc_id", "source", "n_tokens", "ids"],
            )

    rows = docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, source string, n_tokens long, ids binary")


def round_robin(queues: dict, shares: dict, credit: dict, window: int):
    """Order in which deficit round-robin sends the documents of ``queues``.

    ``queues`` holds deques of (size, document) by source, ``shares`` the target proportion
    and ``credit`` the tokens a source is owed at the start.
    """
    credit, quantum = dict(credit), {s: share * window for s, share in shares.items()}
    waiting = sorted((s for s in queues if queues[s]), key=lambda s: (s is None, s))
    while waiting:
        # Rounds in which no queue could send anything are added up at once.
        idle = min((queues[s][0][0] - credit[s]) / quantum[s] for s in waiting)
        rounds = max(1, math.ceil(idle))
        for source in waiting:
            queue = queues[source]
            credit[source] += rounds * quantum[source]
            while queue and queue[0][0] <= credit[source]:
                size, doc = queue.popleft()
                credit[source] -= size
                yield doc
        waiting = [s for s in waiting if queues[s]]


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length`` within the
    document's tokens, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and
    ``token_ids`` as little-endian unsigned 32-bit numbers.  Every token lies in exactly one
    piece, sequences have no gaps, and only the very last one may need padding.  The target
    proportion of a source is its share of all tokens.  A null or empty text has only its
    end id; a null source is a source; repeated rows are packed each; an empty table gives
    an empty result.
    """
    ids = stored(tokenized(docs, tokenizer_path, end_id), "token-ids")
    total = ids.agg(F.sum("n_tokens")).first()[0] or 0
    slices = max(1, -(-total // SLICE_TOKENS))
    order = F.xxhash64("doc_id", "n_tokens")
    ids = ids.select("*", order.alias("place"), F.pmod(order, F.lit(slices)).alias("slice"))

    served = ids.groupBy("slice", "source").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    served = served.withColumn("served", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    served = served.withColumn("share", F.sum("tokens").over(Window.partitionBy("source")) / max(total, 1))
    bases = served.groupBy("slice").agg(F.sum("tokens").alias("slice_tokens"))
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = bases.withColumn("base", F.coalesce(F.sum("slice_tokens").over(earlier), F.lit(0)))
    credit = F.col("share") * F.col("base") - F.col("served")
    plan = served.join(bases, "slice").select("slice", "source", "share", "base", credit.alias("credit"))
    plan = stored(plan, "packing-plan")

    doc_type = ids.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {doc_type}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

    def pack(rows: pa.Table, plan: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        names, places, sizes = (rows.column(c).to_pylist() for c in ("source", "place", "n_tokens"))
        doc_ids, packed = rows.column("doc_id").to_pylist(), rows.column("ids")
        queues: dict = {}
        for i in sorted(range(len(names)), key=lambda i: (places[i], sizes[i], str(doc_ids[i]))):
            queues.setdefault(names[i], deque()).append((sizes[i], i))
        plan = plan.to_pydict()
        shares, credit = (dict(zip(plan["source"], plan[c])) for c in ("share", "credit"))
        at, out = plan["base"][0], {c: [] for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids")}
        for i in round_robin(queues, shares, credit, sequence_tokens):
            tokens, start = np.frombuffer(unpack(packed[i].as_py()), "<u2").astype("<u4"), 0
            while start < len(tokens):
                sequence, offset = divmod(at, sequence_tokens)
                length = min(sequence_tokens - offset, len(tokens) - start)
                piece = (doc_ids[i], start, length, len(tokens), sequence, offset, tokens[start : start + length].tobytes())
                for column, value in zip(out.values(), piece):
                    column.append(value)
                start, at = start + length, at + length
        out["doc_id"] = pa.array(out["doc_id"], rows.schema.field("doc_id").type)
        return pa.table(out)

    return ids.groupBy("slice").cogroup(plan.groupBy("slice")).applyInArrow(pack, result)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
