"""Jobs over the tables of a folder: each applies one operator to a whole table.

The tables are documents (doc_id, text, lang, source), labels (doc_id, quality) and
embeddings (vec_id, embedding). Where an operator returns texts or token ids, the job
gives their digests instead, so that results stay small and can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import (
    languages, licences, near_duplicates, neighbours, packing, phrases, pieces, products, quality, resampling, secrets,
    substrings, vector_duplicates,
)
from rentlens.llm.tokens import tokenizer_file
from rentlens.session import read_table


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), size=2, percent=80)


def locate_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, as kind:start:end, and how many of each fixed kind."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secrets.fit_random_model(secrets.labelled_samples(docs))
    found = F.col("secrets")
    fixed = F.filter(found, lambda x: x["kind"] < 3)
    kinds = F.array(*[F.lit(k) for k in secrets.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")

    return secrets.find_secrets(docs, model).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(found).alias("spans"),
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces that fill training sequences of 2048 tokens, with a checksum of their ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces_ = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=1)
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def group_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.95)


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, and digests of its ids and of the text they decode to."""
    found = pieces.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words it keeps."""
    left = substrings.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def find_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is good, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.judge_quality(docs, quality.learn_quality(docs, read_table(spark, data_dir, "labels")))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of them, by a hash of the id, is held out of the learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = languages.learn_languages(docs.where(~held_out))
    return languages.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def identify_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences and notices that each document carries."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs).select("doc_id", "licences", "licence_sentences")


def find_largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product with every fiftieth one, in steps of 1/256."""
    def weight(x: Column) -> Column:
        return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), F.floor(256 * x.cast("double")))

    weights = F.transform("embedding", weight)
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", weights.alias("weights"))
    return products.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to four words that mostly stand together, the best 2000 of each language."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10)
