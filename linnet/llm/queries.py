"""The operators applied to the tables of a data folder, with production parameters.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linnet.llm.common import id_bucket, table
from linnet.llm.embedding_dedup import near_duplicate_vectors
from linnet.llm.hard_negatives import mine_hard_negatives
from linnet.llm.language_id import identify_languages
from linnet.llm.language_model import score_texts
from linnet.llm.license_scan import scan_licenses
from linnet.llm.line_cleaning import clean_lines
from linnet.llm.packing import default_tokenizer, pack_documents
from linnet.llm.phrase_mining import mine_phrases
from linnet.llm.simhash_dedup import near_duplicates
from linnet.llm.source_mixing import mix_sources
from linnet.llm.spot_signatures import fingerprint, likeness, spot_signatures
from linnet.llm.toxicity import score_toxicity
from linnet.operators.matrix import assign_ids


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings (cosine 0.95 or more)."""
    return near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of them is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = id_bucket(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of each document."""
    return near_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_documents(table(spark, data_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a fifth of them is held out from learning."""
    held_out = id_bucket(F.col("doc_id"), 5) == 0
    labels = table(spark, data_dir, "labels").where(~held_out)
    found = score_toxicity(table(spark, data_dir, "documents"), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of line-first cleaning for each document."""
    return clean_lines(table(spark, data_dir, "documents")).drop("cleaned_text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return scan_licenses(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes from each document."""
    mix = mix_sources(table(spark, data_dir, "documents"))
    taken = F.col("size") * F.col("copies")
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", "copies")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of them is held out from learning."""
    found = score_texts(table(spark, data_dir, "documents"), "crc32(cast(doc_id as string)) % 7 != 2")
    held_out = id_bucket(F.col("doc_id"), 7) == 2
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words that belong together, the best 2000 of each language."""
    return mine_phrases(table(spark, data_dir, "documents"))


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; a seventh of the labels is moved on by one,
    so that close neighbours with another label exist."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(table(spark, data_dir, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")


def document_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and how alike it stays when half of the text changes.

    In the edited text the second half is replaced by the beginning of the next document, in
    descending order of ids; the first follows the last.  A document without an id has no next one.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    named = docs.where("doc_id is not null")
    ids = assign_ids(named.select("doc_id").distinct(), "doc_id")
    n = ids.count()
    following = ids.select(F.col("doc_id").alias("next_id"), ((F.col("id") + 1) % max(n, 1)).alias("id"))
    following = named.select("doc_id", half.alias("half")).join(ids, "doc_id").join(following, "id")
    following = following.select(F.col("doc_id").alias("for_id"), "next_id", "half")
    # Both joins take the same columns of the same rows, so these are signed and shuffled once.
    signed = spot_signatures(docs, "text", "signatures")
    heads = signed.join(following.hint("merge"), F.col("doc_id") == F.col("next_id")).select(
        "for_id", F.substring("text", F.lit(1), F.col("half")).alias("head"), F.col("signatures").alias("next_signatures")
    )
    nameless = signed.where("doc_id is null").select("*", F.lit("").alias("head"), F.array().cast("array<int>").alias("next_signatures"))
    rows = signed.join(heads.hint("merge"), F.col("doc_id") == F.col("for_id")).drop("for_id").unionByName(nameless)
    rows = rows.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), "signatures", likeness(F.col("signatures"), F.col("next_signatures")).alias("near_next"),
        F.concat(F.substring("text", F.lit(1), n_chars - half), "head").alias("edited"),
    )
    return spot_signatures(rows, "edited", "edited_signatures").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("signatures")).alias("fingerprint"),
        fingerprint(F.col("edited_signatures")).alias("edited_fingerprint"),
        likeness(F.col("signatures"), F.col("edited_signatures")).alias("near_edited"), "near_next",
    )
