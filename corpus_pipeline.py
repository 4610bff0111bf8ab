"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it keeps, with the
columns of ``documents``; the last returns where each piece lies in the packed sequences.
Between stages the documents are written as Parquet and read again, so a lost executor costs
at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetflow.llm import packing, personal_data, quality_classifier, quality_rules, simhash
from fleetflow.llm.corpus import read_corpus
from fleetflow.llm.storage import new_folder
from fleetflow.llm.tokens import tokenizer_path


def with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` brought up to date after a change of text."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that many documents of a source share, and documents that break a rule."""
    return with_length(quality_rules.apply_rules(docs))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score like those labelled as good."""
    model = quality_classifier.train(docs, read_corpus(spark, data_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle_words=3, max_bits=3)


def mask_identifiers(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return with_length(personal_data.mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_path(), end_id=1)


STAGES = [
    ("quality rules", remove_boilerplate),
    ("quality classifier", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last result."""
    folder = new_folder(spark, "corpus_pipeline")
    docs = read_corpus(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
