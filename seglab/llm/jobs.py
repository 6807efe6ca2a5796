"""Runnable jobs over the document tables; each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seglab.llm.exact_dedup import exact_groups
from seglab.llm.licence_scan import scan_licences
from seglab.llm.maxent_lm import score_texts
from seglab.llm.minhash_dedup import near_duplicates
from seglab.llm.packing import pack
from seglab.llm.personal_data import find_personal_data
from seglab.llm.quality_rules import score_quality
from seglab.llm.secret_scan import find_secrets
from seglab.llm.sentencepiece_codec import decode_documents, encode_documents
from seglab.llm.tables import staged, table
from seglab.llm.token_counts import apply_edits, count_tokens
from seglab.llm.toxicity import score_toxicity


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return exact_groups(table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def quality_rules_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule failures, posterior quality and verdict of every document."""
    return score_quality(table(spark, root, "documents"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document and whether the document stays."""
    return near_duplicates(table(spark, root, "documents"))


def toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens, lexical neighbours together."""
    return pack(table(spark, root, "documents"))


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    return find_personal_data(table(spark, root, "documents"))


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under the maximum-entropy model and a unigram model."""
    return score_texts(table(spark, root, "documents"))


def sentencepiece_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: its number of ids, their hash, and the digest of the restored text."""
    restored = decode_documents(encode_documents(table(spark, root, "documents")))
    return restored.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), F.xxhash64("ids").alias("ids_hash"), F.sha2("text", 256).alias("text_sha256")
    )


def licence_job(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(table(spark, root, "documents"))


def secret_digests(found: DataFrame, kinds: tuple[str, ...] = ("assign", "access", "hex")) -> DataFrame:
    """Per document, the number of secrets of each of ``kinds``, a digest of their places, and all places as text."""
    of_kinds = lambda *some: F.filter("secrets", lambda s: s["kind"].isin(*some))
    places = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kinds(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(places(of_kinds(*kinds)).cast("binary"), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))


def secrets_job(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_digests(find_secrets(table(spark, root, "documents")))


def token_counts_job(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Token counts of all documents before and after their edits."""
    return apply_edits(docs, staged(count_tokens(docs), "count-trees"), edits)
