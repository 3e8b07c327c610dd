"""What several operators share: stored intermediate tables, text batches, word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.functions.batches import STEP_BYTES, steps
from linnet.session import run_dir
from linnet.sources.tables import table_path

#: White space that separates words everywhere in this package: space and U+0009 to U+000D.
#: ``bytes.split()`` splits on exactly these characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a table below the session's shared checkpoint folder and read it back.
    ``options`` are those of Spark's Parquet writer.

    Later steps then neither repeat the work nor depend on executors that may be lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_PATTERN), "")


def id_bucket(key: Column, buckets: int) -> Column:
    """CRC-32 of an id as text, modulo ``buckets``: splits documents into stable folds."""
    return F.crc32(key.cast("string").cast("binary")) % buckets


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; empty for null."""
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """64-bit hashes of all words of a batch of texts at once.

    A word's hash is the difference of two prefix sums of its bytes' values, each times a
    power of an odd number, divided by the power at its start.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))
        self.power = self.inverse = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.power) < n:
            n = max(n, STEP_BYTES * 5 // 4)
            for name, base in (("power", self.BASE), ("inverse", pow(self.BASE, -1, 2**64))):
                series = np.full(n, base, np.uint64)
                series[0] = 1
                setattr(self, name, np.cumprod(series, dtype=np.uint64))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of words of each text, and the hashes of all their words (A-Z as a-z)."""
        counts, found = np.zeros(len(texts), np.int64), []
        for i, text in enumerate(texts):
            own = text.lower().split()
            counts[i] = len(own)
            found += own
        if not found:
            return counts, np.zeros(0, np.uint64)
        joined = np.frombuffer(b" ".join(found), np.uint8)
        self._grow(len(joined) + 1)
        sums = np.zeros(len(joined) + 1, np.uint64)
        np.cumsum(self.values[joined] * self.power[: len(joined)], out=sums[1:])
        spaces = np.flatnonzero(joined == 32)
        starts = np.concatenate(([0], spaces + 1))
        ends = np.concatenate((spaces, [len(joined)]))
        return counts, mixed((sums[ends] - sums[starts]) * self.inverse[starts])


def gram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, from the words' hashes."""
    size = len(word_hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for i in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + word_hashes[i : i + size]
    return mixed(total)
