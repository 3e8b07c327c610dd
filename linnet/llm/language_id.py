"""Language identification by cross-parsing.

A text is parsed greedily into the longest phrases that occur somewhere in sample text of a
language.  Text in that language needs few, long phrases; other text needs many.  The
substrings of each sample are held in a suffix automaton, whose transitions become one table,
so many pieces of text are parsed side by side with vector operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linnet.llm.common import steps

#: Excerpts per language and characters in each: the bounded sample a language is learned from.
EXCERPTS, EXCERPT_CHARS = 400, 80
#: Characters told apart besides the word space; rarer ones count as unknown.
ALPHABET = 62
#: Characters of a text that are parsed as one piece.
PIECE = 256


class Alphabet:
    """Small numbers for characters: 0 unknown, 1 anything between words, then letters."""

    def __init__(self, letters: str) -> None:
        self.letters = letters
        self.codes = np.zeros(0x110000, np.uint8)
        self.is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
        self.codes[~self.is_letter] = 1
        for i, letter in enumerate(letters, 2):
            for form in {letter, letter.upper()}:
                if len(form) == 1:
                    self.codes[ord(form)] = i

    def __call__(self, text: str) -> tuple[np.ndarray, int]:
        """The text's codes with one separator between words, and its number of letters."""
        points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        codes = self.codes[points]
        gap = codes == 1
        gap[1:] &= gap[:-1]
        gap[:1] = False
        return codes[~gap], int(np.count_nonzero(self.is_letter[points]))


def suffix_automaton(text: list[int], width: int) -> np.ndarray:
    """Transitions of the automaton of all substrings: state by symbol, 0 where there is none.

    State 0 is the start; nothing leads back to it.
    """
    following, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in following[at]:
            following[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = following[at][symbol]
            if length[at] + 1 == length[target]:
                link[state] = target
            else:
                copy = len(following)
                following.append(dict(following[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and following[at].get(symbol) == target:
                    following[at][symbol] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    table = np.zeros((len(following), width), np.int32)
    for state, row in enumerate(following):
        for symbol, target in row.items():
            table[state, symbol] = target
    return table


class CrossParser:
    """Phrase counts of texts against samples of several languages."""

    def __init__(self, samples: dict[str, str], letters: str) -> None:
        self.names, self.alphabet = sorted(samples), Alphabet(letters)
        self.pad = len(letters) + 2
        self.width, self.tables, self.norms = self.pad + 1, [], []
        for name in self.names:
            codes = [int(c) for c in self.alphabet(samples[name])[0] if c]
            table = suffix_automaton(codes, self.width)
            # No transition: a phrase ends, and its next character begins another.  These
            # entries hold the complement of the state after that character.
            table = np.where(table == 0, ~table[0], table)
            table[:, self.pad] = np.arange(len(table))
            self.tables.append((table * self.width * (table >= 0) + ~(~table * self.width) * (table < 0)).astype(np.int32).ravel())
            self.norms.append(np.log(len(codes) + 2))

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Normalised number of phrases of each coded text (rows) for each language."""
        pieces = [max(1, -(-len(t) // PIECE)) for t in texts]
        grid = np.full((sum(pieces), PIECE), self.pad, np.uint8)
        at = 0
        for text, n in zip(texts, pieces):
            grid[at : at + n].reshape(-1)[: len(text)] = text
            at += n
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        counts = np.empty((len(texts), len(self.names)))
        starts = np.cumsum([0, *pieces[:-1]])
        for k, table in enumerate(self.tables):
            state, found = np.zeros(len(grid), np.int32), np.ones(len(grid), np.int32)
            for symbols in columns:
                state = table[state + symbols]
                ended = state >> 31
                found -= ended
                state ^= ended
            counts[:, k] = np.add.reduceat(found, starts) * self.norms[k]
        return counts


def language_samples(docs: DataFrame) -> dict[str, str]:
    """Sample text of each value of ``lang``: excerpts from the middle of documents chosen by
    hash, EXCERPTS of EXCERPT_CHARS characters at most."""
    middle = F.greatest(F.lit(1), F.floor((F.length("text") - EXCERPT_CHARS) / 2)).cast("int")
    rows = docs.where("lang is not null and length(text) > 0")
    rows = rows.select("lang", F.xxhash64("doc_id").alias("place"), F.substring(F.col("text"), middle, F.lit(EXCERPT_CHARS)).alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))
    chosen = rows.withColumn("rank", rank).where(F.col("rank") <= EXCERPTS).orderBy("lang", "rank").collect()
    samples: dict[str, list[str]] = {}
    for row in chosen:
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(texts) for lang, texts in samples.items()}


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each document.

    ``labelled`` (``doc_id``, ``text``, ``lang``) is what the languages are learned from.
    The language whose sample needs the fewest phrases wins, by name in a tie; the score is
    how far the next one is behind, 0 for a tie.  A text that is null or has no letter is
    ``und`` with score 0, as is every text when nothing is labelled.
    """
    samples = language_samples(labelled)
    counts: dict[str, int] = {}
    for letter in "".join(samples.values()).lower():
        if letter.isalpha():
            counts[letter] = counts.get(letter, 0) + 1
    letters = "".join(sorted(sorted(counts, key=lambda c: (-counts[c], c))[:ALPHABET]))

    def predict(batches):
        parser = None
        for part in steps(batches, "text"):
            parser = parser or CrossParser(samples, letters)
            coded = [parser.alphabet(t or "") for t in part.column("text").to_pylist()]
            names, scores = ["und"] * len(coded), np.zeros(len(coded))
            if samples:
                phrases = parser.phrases([c for c, _ in coded])
                best = phrases.argmin(axis=1)
                least = phrases.min(axis=1)
                phrases[np.arange(len(coded)), best] = np.inf
                scores = 1 - least / phrases.min(axis=1)
                known = [n > 0 for _, n in coded]
                names = [parser.names[b] if k else "und" for b, k in zip(best, known)]
                scores = scores * known
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names), pa.array(scores)], names=["doc_id", "lang_pred", "score"]
            )

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
