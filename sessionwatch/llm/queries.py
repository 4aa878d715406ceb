"""The corpus jobs, each a function of the session and the folder with the tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe_automaton, byte_bpe, exact_dedup, fill_middle, language, mixing, neighbours, quality, repeats, sharding,
               similarity, surrogates)
from .common import documents, saved


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of all with an equal text."""
    return exact_dedup.duplicate_groups(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    return mixing.mixed_copies(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document: equal texts together, bytes balanced over eight shards."""
    return sharding.balanced_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes they decode to, as digests."""
    tokens = byte_bpe.read_ranks(byte_bpe.rank_file(tokenizer_dir))
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark, data_dir), tokens), tokens)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, by shared runs of five words."""
    return similarity.similar_groups(documents(spark, data_dir))


def _held_out() -> Column:
    """A fixed quarter of the documents, by id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from three quarters of them."""
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~_held_out()))
    return language.identify(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, data_dir: str, most_labels: int = 50_000) -> DataFrame:
    """Quality of every document, learned from at most ``most_labels`` labelled ones of three quarters of them."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(os.path.join(data_dir, "labels.parquet")).where("quality is not null").where(~_held_out())
    # Few enough to be broadcast, so that no text is shuffled.
    chosen = saved(labels.select("doc_id", (F.col("quality") == 1).alias("good"))
                         .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels), "chosen-labels")
    model = quality.train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return quality.score(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                             (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth one."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes of passages of 400 bytes that occur elsewhere too."""
    docs = documents(spark, data_dir)
    found = saved(repeats.repeated_spans(docs), "repeated-spans")
    cut = repeats.without_spans(docs, found).select(
        "doc_id", F.size("spans").cast("long").alias("_spans"), F.sha2("kept", 256).alias("_kept"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("_removed"))
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("_whole"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("_spans", F.lit(0)).alias("n_spans"), F.coalesce("_kept", "_whole").alias("kept_sha256"))


def private_surrogates(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with personal data replaced by surrogates.

    The secret key comes from the argument or the session's setting
    ``spark.sessionwatch.surrogateKey``.  Without either, each run draws its
    own, so that nobody can test guesses, and surrogates differ between runs.
    """
    key = key or spark.conf.get("spark.sessionwatch.surrogateKey", None) or secrets.token_hex(32)
    return surrogates.replace_entities(documents(spark, data_dir), key)


def automaton_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """English byte-level BPE ids of every document and the text they decode to, as digests."""
    vocabulary = bpe_automaton.read_vocabulary(bpe_automaton.vocabulary_file(tokenizer_dir))
    coded = bpe_automaton.decode(bpe_automaton.encode(documents(spark, data_dir), vocabulary), vocabulary)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def middle_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and put back again, as digests."""
    cut = fill_middle.restore(fill_middle.fill_in_middle(documents(spark, data_dir)))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2("text", 256).alias("restored_sha256"))
