"""Named jobs over a corpus folder: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import (
    alignment,
    language_model,
    licenses,
    near_vectors,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    segmentation,
    simhash,
    token_files,
    toxicity,
)
from fleetflow.llm.corpus import bucket_of, read_corpus
from fleetflow.llm.tokens import tokenizer_path


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text, and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(read_corpus(spark, data_dir, "documents"))
    return judged.drop("removed", "host", "text_key")


def packed_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4,096 tokens."""
    return packing.pack_documents(read_corpus(spark, data_dir, "documents"),
                                  tokenizer_path(), end_id=1)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and list what reading them back gives."""
    files = token_files.write_token_files(read_corpus(spark, data_dir, "documents"),
                                          tokenizer_path(), end_id=2)
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near duplicates it is in."""
    found = simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"), F.col("component").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's near duplicates of its label, and whether it stands for its group."""
    found = near_vectors.near_duplicates(read_corpus(spark, data_dir, "embeddings"))
    return found.withColumnRenamed("component", "component_id")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from three quarters of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 4) == 2
    model = quality_classifier.train(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = licenses.find_licenses(read_corpus(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_exact": "n_base", "exact_labels": "base_labels"}
                                    ).drop("spans")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document, with counts and a digest of the fixed kinds."""
    found = personal_data.find_personal_data(read_corpus(spark, data_dir, "documents"))
    counts = [personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model of four fifths of all documents."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 5) == 1
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three sampled segmentations of each document, with digests of the ids and of the text
    that they decode to."""
    path = tokenizer_path(name=segmentation.MODEL_FILE)
    drawn = segmentation.sample_segmentations(read_corpus(spark, data_dir, "documents"), path)
    sized = drawn.withColumns({"n_tokens": (F.octet_length("ids") / 4).cast("long"),
                               "ids_crc32": F.crc32("ids")})
    return segmentation.decode_ids(sized, path).withColumn(
        "text_crc32", F.crc32(F.col("text").cast("binary"))).drop("text")


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from four fifths of the labelled ones."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = bucket_of(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs, read_corpus(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the SentencePiece tokens of each document lie over each other,
    with a digest of the groups that both cut alike."""
    found = alignment.align_tokens(read_corpus(spark, data_dir, "documents"),
                                   tokenizer_path(name=alignment.BYTE_FILE),
                                   tokenizer_path(name=alignment.PIECE_FILE))
    digest = F.when(F.col("groups") != "", F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", F.coalesce(digest, F.lit(""))).drop("groups")
