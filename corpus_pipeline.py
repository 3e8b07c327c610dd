"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored and
read again as the next stage's ``docs``.  All but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linnet.llm.common import stored, table
from linnet.llm.packing import default_tokenizer, pack_documents
from linnet.llm.passage_dedup import drop_repeated_passages
from linnet.llm.simhash_dedup import drop_near_duplicates
from linnet.llm.source_mixing import mix_sources, repeat_documents
from linnet.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, learned from the labels table, rejects."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document has as well."""
    return drop_repeated_passages(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights."""
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, from the documents table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
