"""Prepare a corpus for training: filter, deduplicate, mask secrets and pack.

Each stage takes (spark, docs, data_dir) and returns documents for the next one; the
last returns the pieces of training sequences. run() writes the result of each stage
to the session's shared folder and reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import near_duplicates, packing, quality, secrets, substrings
from rentlens.llm.tokens import tokenizer_file
from rentlens.session import new_run_dir, read_table

LEAST_QUALITY = 0.2  # a document goes when it is good with a smaller probability
MOST_TOXIC = 0.5  # or when it is toxic with a greater one
PASSAGE_WORDS = 50


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns; n_chars, if among them, is the length of the text as it is now."""
    return docs.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifiers find bad or toxic; a null doc_id stays."""
    labels = read_table(spark, data_dir, "labels")
    good = quality.judge_quality(docs, quality.learn_quality(docs, labels)).groupBy("doc_id").agg(F.max("p_good").alias("p"))
    toxic = quality.judge_quality(docs, quality.learn_quality(docs, labels, label="toxic")).where(F.col("p_good") > MOST_TOXIC)
    gone = good.where(F.col("p") < LEAST_QUALITY).select("doc_id").unionByName(toxic.select("doc_id"))
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once.

    Rows that share an id but not their text are different documents, and both stay.
    """
    found = near_duplicates.near_duplicates(docs, size=5, percent=80)
    gone = found.where("not kept").select("doc_id").distinct()
    left = docs.join(gone, "doc_id", "left_anti").select(docs.columns)
    return left.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(left.where("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; empty texts stay."""
    return _with_length(substrings.remove_repeats(docs, window=PASSAGE_WORDS), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts by a mark."""
    model = secrets.fit_random_model(secrets.labelled_samples(docs))
    rows = docs.select(F.struct("*").alias("row"), "text")  # the table's own columns may have any name
    masked = secrets.mask_secrets(F.col("text"), F.col("secrets"))
    found = secrets.find_secrets(rows, model).select("row", masked.alias("text"))
    return _with_length(found.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the pieces of the sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
