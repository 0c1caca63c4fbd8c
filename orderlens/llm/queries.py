"""Corpus operators applied to the stored tables.

Each function takes a session and the folder holding the tables (``documents``,
``embeddings``, ``labels``) and returns the operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orderlens.llm import (
    language_id, language_model, license_scan, line_quality, personal_data, pieces, secret_scan, simhash, source_audit, source_mix,
    token_counts, vector_dedup, whitening)
from orderlens.llm.common import bound_batches


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table. The session sends it to Python in batches of bounded size from here on."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document, from the checksum of its id; the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps of the documents, from their exact encoded lengths."""
    return token_counts.context_table(token_counts.length_histogram(table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and line measures of every document, and whether to keep it."""
    docs = table(spark, folder, "documents")
    return line_quality.quality(docs, line_quality.train(docs, table(spark, folder, "labels")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(fold(4) != 2)))
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def source_mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    return source_mix.document_shares(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by known pattern, a digest of their places, and all places."""
    docs = table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in secret_scan.PATTERNS],
                        F.sha2(secret_scan.spans_text("known"), 256).alias("base_sha256"),
                        secret_scan.spans_text("found").alias("spans"))


def vector_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_dedup.near_duplicates(table(spark, folder, "embeddings"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by pattern, a digest of their places, and all places."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.train(docs))
    return found.select("doc_id", *[f"n_{kind}" for kind in personal_data.KINDS],
                        F.sha2("known", 256).alias("base_sha256"), "spans")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a fifth of the documents is held out from learning."""
    return language_model.score(table(spark, folder, "documents").select("doc_id", "text", (fold(5) == 1).alias("held_out")))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The best segmentations of every document into pieces, and the text that each decodes to."""
    return pieces.encode(table(spark, folder, "documents"), decoded=True)


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names: places of known phrases, all labels, and how far they restrict its use."""
    found = license_scan.find_licences(table(spark, folder, "documents"))
    known = F.filter("notices", lambda notice: notice.known)
    return found.select(
        "doc_id", "n_words", F.size(known).cast("long").alias("n_base"), F.array_min(known.word).alias("first_word"),
        F.array_max(known.word).alias("last_word"), license_scan.label_list(known).alias("base_labels"),
        license_scan.label_list(F.col("notices")).alias("labels"), F.col("restriction").alias("score"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first whitened components of every embedding."""
    vectors = table(spark, folder, "embeddings")
    return whitening.whiten(vectors, whitening.train(vectors))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and by which terms."""
    return source_audit.audit(table(spark, folder, "documents"))
